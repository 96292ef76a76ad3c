"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch twice: when a job stops after writing a
batch but before committing it to the checkpoint, the restarted job replays
that batch with the same id and the same input. Each batch is therefore
written to its own folder ``<path>/batch_id=<id>`` in overwrite mode, so a
replay replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.sources.tables import numbered_folders

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"

_STORE = "spark.sql.streaming.stateStore"
#: Keeps stream state in RocksDB, in bounded memory, whatever the number of keys.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "1000",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; the session's own settings come back afterwards.

    A query that has a checkpoint already stays with the store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_folder_writer(path: str, side_effect: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if side_effect is not None:
            side_effect(batch, batch_id)
    return write


def init_folder(spark: SparkSession, path: str, schema) -> None:
    """Creates ``path`` holding no rows, so it can be read before the first batch.

    Leaves an existing folder untouched (a restarted job keeps its output).
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH_COLUMN}=-1")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``batch_folder_writer``, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], compact_after: int = 10) -> DataFrame:
    """For update-mode outputs: the row of the latest batch for every key."""
    def latest(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
        found = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("v"))
        return found.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])

    return _compacted(spark, path, latest, compact_after)


def total_per_key(spark: SparkSession, path: str, keys: Sequence[str], compact_after: int = 10) -> DataFrame:
    """For outputs whose batches hold what they add to each key: the sums over all batches."""
    return _compacted(spark, path, lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in rows.columns if c not in keys and c != BATCH_COLUMN]), compact_after)


def _compacted(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], compact_after: int) -> DataFrame:
    """All batches merged to one row per key.

    Call it once the query has caught up. When more than ``compact_after`` batches have come since the last
    snapshot, the result is kept as the next one, so a long-lived job reads one snapshot and a few
    batches. A snapshot covers committed batches only and counts once it is complete, so
    neither a replayed batch nor an interrupted snapshot can change the result.
    """
    covered = max(numbered_folders(spark, f"{path}/_snapshots/upto=*/_SUCCESS"), default=None)
    newer = sorted(n for n in numbered_folders(spark, f"{path}/{BATCH_COLUMN}=*") if covered is None or n > covered)
    parts = [spark.read.parquet(f"{path}/{BATCH_COLUMN}={n}").withColumn(BATCH_COLUMN, F.lit(n).cast("long")) for n in newer]
    if covered is not None:
        parts.append(spark.read.parquet(f"{path}/_snapshots/upto={covered}").withColumn(BATCH_COLUMN, F.lit(covered).cast("long")))
    merged = merge(reduce(DataFrame.unionByName, parts))
    if len(newer) <= compact_after:
        return merged
    snapshot = f"{path}/_snapshots/upto={newer[-1]}"
    merged.write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
