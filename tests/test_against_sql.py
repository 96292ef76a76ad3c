"""Each query against the DuckDB statement stating what it returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from logloom.plans import  traffic
from tests.conftest import assert_same_rows


def test_rolling_measures_with_tiny_buckets(spark, sf001, duck):
    """Buckets of 7 ticks put most sessions across many buckets: the halo and
    the per-bucket carry must still give the brute-force answer."""
    ticks = traffic.with_rules(traffic.tick_traffic(traffic._packets(spark, sf001)),
                               traffic.resolved_rules(traffic._rules(spark, sf001)))
    sessions = traffic.session_frame(traffic.rolling_frame(ticks, bucket_ticks=7))
    assert_same_rows(sessions.select("ip", "tick", "session_start", "rate_total", "volume_total", "rate"),
                     duck, traffic.ROLLING_STATE_SQL)
    assert_same_rows(traffic.incidents(sessions, "rate", "latched"), duck, traffic.RATE_ALERTS_LATCHED_SQL)
    assert_same_rows(traffic.incidents(sessions, "volume", "edge"), duck, traffic.VOLUME_ALERTS_SQL)
