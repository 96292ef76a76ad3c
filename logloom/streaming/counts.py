"""Running counts over files arriving in a folder: access-log traffic per
client and bid counts per key.

The streaming aggregation keeps one state row per key and emits, per
micro-batch, only the keys it changed (update mode). Each batch lands in its
own folder; the current totals are the latest row per key. A restart from the
checkpoint resumes after the last committed batch and replays an
uncommitted one onto the same folder, so files are never lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import access_log as fx
from logloom.sources.bid_log import stream_bid_files
from logloom.streaming.sinks import batch_folder_writer, init_folder, latest_per_key, run_until_caught_up


def _run(updates: DataFrame, output_path: str, checkpoint_path: str) -> None:
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def client_traffic_stream(spark: SparkSession, log_path: str, output_path: str, checkpoint_path: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Processes every log file now in ``log_path``; returns the up-to-date per-client totals."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    line = F.col("value")
    parsed = reader.text(log_path, lineSep="\n").select(fx.client(line).alias("ip"), fx.response_bytes(line).alias("bytes"))
    updates = parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("total_bytes"))
    init_folder(spark, output_path, "ip string, requests long, total_bytes long")
    _run(updates, output_path, checkpoint_path)
    totals = latest_per_key(spark, output_path, ["ip"])
    return totals.select("ip", "requests", "total_bytes", F.expr("total_bytes div requests").alias("avg_bytes"))


def bid_key_counts_stream(spark: SparkSession, bids_path: str, output_path: str, checkpoint_path: str,
                          key: str = "bid_ts", files_per_batch: int | None = None) -> DataFrame:
    """Processes every bid file now in ``bids_path``; returns the up-to-date counts per key."""
    bids = stream_bid_files(spark, bids_path, files_per_batch)
    updates = bids.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    key_type = dict(bids.dtypes)[key]
    init_folder(spark, output_path, f"{key} {key_type}, count long")
    _run(updates, output_path, checkpoint_path)
    return latest_per_key(spark, output_path, [key]).select(key, "count")
