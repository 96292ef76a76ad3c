"""Bid-log counts and ranks on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.plans import bids
from logloom.sources.bid_log import BID_LOG_SCHEMA, TSV_OPTIONS


def _bids(spark, keys):
    rows = [(f"id{i}", k, None if i % 3 == 0 else f"u{k}") + (None,) * 18 for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, BID_LOG_SCHEMA)


def test_counts_and_tie_break(spark):
    keys = [5] * 3 + [4] * 4 + [1] + [3] * 3 + [2] * 2 + [None]
    counts = bids.key_counts(_bids(spark, keys))
    top = bids.ranked_keys(counts, "bid_ts", 3).collect()
    # 3 and 5 tie at count 3: the smaller key takes the earlier rank.
    assert [(r["rank"], r["bid_ts"], r["count"]) for r in top] == [(1, 4, 4), (2, 3, 3), (3, 5, 3)]
    assert counts.agg(F.sum("count")).first()[0] == len(keys) - 1


def test_k_above_key_count(spark):
    top = bids.ranked_keys(bids.key_counts(_bids(spark, [1, 1, 2])), "bid_ts", 10).collect()
    assert [(r.rank, r.bid_ts) for r in top] == [(1, 1), (2, 2)]


def test_heavy_hitters_threshold(spark):
    keys = [7] * 30 + list(range(1000, 1000 + 20000))
    hh = bids.heavy_hitters(bids.key_counts(_bids(spark, keys)), "bid_ts").collect()
    assert [(r.bid_ts, r.est_count) for r in hh] == [(7, 30)]


def test_top_keys_job_reads_tab_files(spark, tmp_path):
    src = tmp_path / "in"
    _bids(spark, [20260202000000001] * 2 + [20260202000000002]).repartition(3).write.options(**TSV_OPTIONS).csv(str(src))
    out = bids.bid_top_keys(spark, str(src), str(tmp_path / "out"), k=5)
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [(1, "20260202000000001", 2), (2, "20260202000000002", 1)]
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == [
        "1 20260202000000001 2", "2 20260202000000002 1"]


def test_top_keys_job_reads_back_keys_with_spaces(spark, tmp_path):
    rows = [("a", 1, "u", "Mozilla 5 x") + (None,) * 17] * 2
    spark.createDataFrame(rows, BID_LOG_SCHEMA).write.options(**TSV_OPTIONS).csv(str(tmp_path / "in"))
    out = bids.bid_top_keys(spark, str(tmp_path / "in"), str(tmp_path / "out"), key="user_agent")
    assert [tuple(r) for r in out.collect()] == [(1, "Mozilla 5 x", 2)]


def test_top_keys_job_fails_on_non_numeric_key(spark, tmp_path):
    src = tmp_path / "bad"
    src.mkdir()
    # Made-up log line whose timestamp field is not a number.
    (src / "part.tsv").write_text("abc\tnot-a-number\tu1" + "\tnull" * 18 + "\n")
    with pytest.raises(Exception):
        bids.bid_top_keys(spark, str(src), str(tmp_path / "out")).collect()
