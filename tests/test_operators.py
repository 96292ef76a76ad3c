"""Operators against brute-force Python answers on rows built here.

Rows include nulls, one key holding most of the rows and more partitions
than keys, the cases where a distributed plan goes wrong first.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from logloom.operators.scan import running_max_over_buckets


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.2 else rnd.randint(-50, 50)
        out.append((i, key, rnd.randint(0, 99), value))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("strict", [False, True])
def test_running_max_over_buckets(spark, seed, strict):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, k string, t long, v long").repartition(7)
    df = df.withColumn("b", F.floor(F.col("t") / 10)).withColumn("t", F.col("t") * 1000 + F.col("id"))  # order unique per key
    got = {r.id: r.m for r in running_max_over_buckets(df, ["k"], "b", "t", {"m": F.col("v")}, strict=strict).collect()}
    full = [(i, k, t * 1000 + i, v) for i, k, t, v in rows]
    for i, k, t, _ in full:
        # A null key is a group of its own, as in groupBy.
        before = [v for j, k2, t2, v in full if k2 == k and v is not None and (t2 < t or (not strict and t2 == t))]
        assert got[i] == (max(before) if before else None), (i, k, t)
    assert len(got) == len(rows)
