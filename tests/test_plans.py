"""Physical-plan checks: native evaluation, pruned scans, no nested-loop joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from logloom.plans import bids, traffic


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_top_k_is_bounded_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(bids.top_bid_keys(spark, sf001))


@pytest.mark.parametrize("query", [traffic.bytes_per_tick, traffic.window_statistics])
def test_raw_packets_are_never_shuffled_by_address(spark, sf001, query):
    """Copies are removed by capture id; only partial sums are dealt out by address."""
    lines = [x for x in plan_text(query(spark, sf001), mode="simple").splitlines() if "Exchange " in x or "partial_sum" in x]
    assert ["partial_sum" in x or "hashpartitioning(ip" in x for x in lines] == [True, True, False]
    assert "hashpartitioning(packet_id" in lines[-1]


def test_rolling_windows_are_dealt_over_more_tasks_as_packets_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(traffic, "TASK_PACKETS", 1000)
    tasks = -(-spark.read.parquet(f"{sf001}/packets.parquet").count() // 1000)
    text = plan_text(traffic.rolling_total(spark, sf001), mode="simple")
    assert any("hashpartitioning(ip" in x and f", {tasks})" in x and "REPARTITION_BY_NUM" in x for x in text.splitlines())
