"""Segmented prefix scans that do not put a whole key into one task.

A running value per key over an ordered column (for example "the last tick
before this one where a condition held, for this address") is usually a
window partitioned by the key. With one key holding a third of the data that
window becomes a single straggler task. Here rows are also split into
buckets of the order column: each (key, bucket) partition computes its local
running value, a small table of per-bucket maxima (one row per key and
bucket) is scanned per key, and the carry from earlier buckets is joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def local_running_max(keys: Sequence[str], bucket: str, order: str, values: Mapping[str, Column],
                      strict: bool = False) -> list[Column]:
    """Window columns ``__local_<name>``: the running maximum inside (keys, bucket).

    Select them where the rows are already partitioned by (keys, bucket), so
    they cost no shuffle of their own; ``add_bucket_carry`` completes them.
    """
    upper = -1 if strict else Window.currentRow
    w = Window.partitionBy(*keys, bucket).orderBy(order).rangeBetween(Window.unboundedPreceding, upper)
    return [F.max(expr).over(w).alias(f"__local_{n}") for n, expr in values.items()]


def add_bucket_carry(df: DataFrame, keys: Sequence[str], bucket: str, values: Mapping[str, Column]) -> DataFrame:
    """Turns ``__local_<name>`` columns into full running maxima ``<name>``.

    Only one row per (keys, bucket) is shuffled: the bucket maxima, scanned
    per key for the carry from earlier buckets, then joined back (broadcast
    by the planner when that summary is small, a shuffle join otherwise).
    """
    per_bucket = df.groupBy(*keys, bucket).agg(*[F.max(expr).alias(f"__bucket_{n}") for n, expr in values.items()])
    w_carry = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, *[F.max(f"__bucket_{n}").over(w_carry).alias(f"__carry_{n}") for n in values])
    # Null-safe on the keys: a null key is one group here, as in groupBy and windows.
    cond = [F.col(f"__rows.{k}").eqNullSafe(F.col(f"__carry.{k}")) for k in keys]
    joined = df.alias("__rows").join(carry.alias("__carry"),
                                     [*cond, F.col(f"__rows.{bucket}") == F.col(f"__carry.{bucket}")], "left")
    kept = [F.col(f"__rows.{c}") for c in df.columns if not c.startswith("__local_")]
    return joined.select(*kept, *[F.greatest(f"__rows.__local_{n}", f"__carry.__carry_{n}").alias(n) for n in values])


def running_max_over_buckets(df: DataFrame, keys: Sequence[str], bucket: str, order: str,
                             values: Mapping[str, Column], strict: bool = False) -> DataFrame:
    """Adds, per name in ``values``, the running maximum of that expression.

    For a row r the maximum runs over rows of the same ``keys`` in earlier
    buckets and, in r's bucket, rows whose ``order`` is before r's (``strict``)
    or not after it. Nulls are ignored; with nothing to take, the value is null.
    ``bucket`` must grow with ``order`` within a key.
    """
    local = df.select("*", *local_running_max(keys, bucket, order, values, strict))
    return add_bucket_carry(local, keys, bucket, values)
