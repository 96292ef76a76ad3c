"""The ad-bid log: tab-separated text files with 21 fields and no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BID_LOG_SCHEMA = T.StructType([
    T.StructField("bid_id", T.StringType()),
    T.StructField("bid_ts", T.LongType()),          # yyyyMMddHHmmssSSS as logged
    T.StructField("user_key", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("ip", T.StringType()),            # last octet masked
    T.StructField("region", T.IntegerType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("ad_exchange", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("anonymous_url", T.StringType()),
    T.StructField("slot_id", T.StringType()),
    T.StructField("slot_width", T.IntegerType()),
    T.StructField("slot_height", T.IntegerType()),
    T.StructField("slot_visibility", T.IntegerType()),
    T.StructField("slot_format", T.IntegerType()),
    T.StructField("floor_price", T.LongType()),
    T.StructField("creative_id", T.StringType()),
    T.StructField("bid_price", T.LongType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("user_tags", T.StringType()),     # comma-separated tag ids
])

# Text layout of the log files: tabs, no quoting, the word null for a missing value.
TSV_OPTIONS = {"sep": "\t", "quote": "", "nullValue": "null", "emptyValue": "", "header": "false"}


def read_bid_files(spark: SparkSession, path: str) -> DataFrame:
    """Every bid-log file under ``path`` (a folder or a glob) as one DataFrame.

    Fields are parsed against the declared schema only when a query uses
    them; a value that does not fit its type (say a key that is not a whole
    number) fails the job instead of being silently dropped.
    """
    return spark.read.schema(BID_LOG_SCHEMA).options(**TSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def stream_bid_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The bid-log folder as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(BID_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
