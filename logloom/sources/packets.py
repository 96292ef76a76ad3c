"""Decoded packet-capture records and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKETS_DDL = ("packet_id long, ts timestamp, iface string, ip_version int, protocol string, "
               "src_addr string, dst_addr string, length long")
RULES_DDL = "ip string, type int, value double, period long"


def stream_packets(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Packet records landing as Parquet files in ``path``, read as a stream."""
    reader = spark.readStream.schema(PACKETS_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def end_capture(spark: SparkSession, path: str, watermark: str, longest_window: str = "1 hour") -> None:
    """Appends an end-of-capture record to the packet files in ``path``, unless they are empty.

    The record is no packet: all it has is a time, late enough for a stream with this
    ``watermark`` to close every tick and window that is still open. Packets that
    arrive after it count as late.
    """
    last = spark.read.schema(PACKETS_DDL).parquet(path).agg(F.max("ts").alias("ts")).where("ts IS NOT NULL")
    closing = F.expr(f"ts + INTERVAL {watermark} + INTERVAL {longest_window}")
    fields = [F.lit(None).cast(f.dataType).alias(f.name) if f.name != "ts" else closing.alias("ts")
              for f in spark.createDataFrame([], PACKETS_DDL).schema]
    last.select(*fields).coalesce(1).write.mode("append").parquet(path)
