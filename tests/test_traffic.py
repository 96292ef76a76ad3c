"""Traffic monitor on hand-worked packet series and odd rule tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions.incidents import incident_message
from logloom.plans import traffic as tr
from logloom.sources.packets import PACKETS_DDL, RULES_DDL

BASE = 1_770_000_000  # an epoch second; ticks below are offsets from it
RULES = [("NULL", 1, 1000.0, 5), ("NULL", 2, 5000.0, 10), ("a", 1, 10.0, 2), ("a", 2, 25.0, 3)]
# Bytes per tick for address "a": rate rule 10 over 2 ticks, volume rule 25 over 3, so H = 3.
SERIES = {0: 30, 1: 2, 2: 2, 3: 2, 4: 40, 8: 30}
EDGE = {(0, "ThresholdExceed"), (0, "LimitExceed"), (2, "ThresholdNorm"), (3, "LimitNorm"),
        (4, "ThresholdExceed"), (4, "LimitExceed"), (8, "ThresholdExceed"), (8, "LimitExceed")}
LATCHED = {(0, "ThresholdExceed"), (0, "LimitExceed"), (2, "ThresholdNorm"), (3, "ThresholdNorm"),
           (3, "LimitNorm"), (8, "ThresholdExceed"), (8, "LimitExceed")}


def packet_rows(series=SERIES, ip="a", split_ticks=True):
    rows, pid = [], 1
    for tick, size in series.items():
        parts = [size // 2, size - size // 2] if split_ticks and size > 1 else [size]
        for i, part in enumerate(parts):
            ts = dt.datetime.fromtimestamp(BASE + tick, dt.timezone.utc) + dt.timedelta(milliseconds=100 * i)
            rows.append((pid, ts, "eth0", 4, "TCP", ip, "198.51.100.1", part))
            pid += 1
    return rows


def _sessions(spark, bucket_ticks=tr.BUCKET_TICKS):
    packets = spark.createDataFrame(packet_rows(), PACKETS_DDL)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    ticks = tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rules))
    return tr.session_frame(tr.rolling_frame(ticks, bucket_ticks))


@pytest.mark.parametrize("bucket_ticks", [1, 4, 3600])
def test_worked_example(spark, bucket_ticks):
    s = _sessions(spark, bucket_ticks)
    rows = {r.tick - BASE: r for r in s.collect()}
    assert {t: r.rate for t, r in rows.items()} == {0: 30.0, 1: 16.0, 2: 2.0, 3: 2.0, 4: 21.0, 8: 30.0}
    assert {t: r.volume_total for t, r in rows.items()} == {0: 30, 1: 32, 2: 34, 3: 6, 4: 44, 8: 30}
    assert {t: r.session_start - BASE for t, r in rows.items()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 8: 8}
    for mode, expected in (("edge", EDGE), ("latched", LATCHED)):
        got = set()
        for rule in ("rate", "volume"):
            got |= {(int(dt.datetime.fromisoformat(r.timestamp).replace(tzinfo=dt.timezone.utc).timestamp()) - 1 - BASE,
                     r.incident_type) for r in tr.incidents(s, rule, mode).collect()}
        assert got == expected, mode


def test_observed_equal_to_rule_is_not_exceeded(spark):
    packets = spark.createDataFrame(packet_rows({0: 10, 1: 11}, split_ticks=False), PACKETS_DDL)
    rules = spark.createDataFrame([("NULL", 1, 10.0, 1), ("NULL", 2, 1e9, 1)], RULES_DDL)
    s = tr.session_frame(tr.rolling_frame(tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rules))))
    assert [(r.incident_type, r.fact_value) for r in tr.incidents(s, "rate").collect()] == [("ThresholdExceed", 11.0)]


def test_gap_of_exactly_h_continues_session(spark):
    packets = spark.createDataFrame(packet_rows({0: 1, 3: 1, 7: 1}, split_ticks=False), PACKETS_DDL)
    rules = spark.createDataFrame([("NULL", 1, 100.0, 2), ("NULL", 2, 100.0, 3)], RULES_DDL)
    ticks = tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rules))
    s = tr.session_frame(tr.rolling_frame(ticks, bucket_ticks=2))
    assert sorted((r.tick - BASE, r.session_start - BASE) for r in s.collect()) == [(0, 0), (3, 0), (7, 7)]


def test_copies_and_unusable_rows(spark):
    rows = packet_rows({0: 30}, split_ticks=False)
    copy = rows[0]
    v6 = (99, copy[1], "eth0", 6, "TCP", "a", "b", 10)
    short = (98, copy[1], "eth0", 4, "UDP", "a", "b", None)
    packets = spark.createDataFrame(rows + [copy, copy, v6, short], PACKETS_DDL)
    assert tr.monitored_packets(packets).count() == 1
    assert sorted(tuple(r) for r in tr.quarantine(packets).collect()) == [(1, "duplicate"), (1, "duplicate"), (98, "no_length"), (99, "not_ipv4")]
    assert [r.bytes for r in tr.tick_traffic(packets).collect()] == [30]


def test_rule_violations(spark):
    # Made-up rule tables with deliberate mistakes.
    rules = spark.createDataFrame([("NULL", 1, 1.0, 0), ("x", 3, 1.0, 1), ("y", 2, 1.0, -1), ("z", 1, 1.0, 0)], RULES_DDL)
    got = sorted((r.violation, r.ip, r.type) for r in tr.rule_violations(rules).collect())
    assert got == [("default_count", "NULL", 2), ("default_period", "NULL", 1), ("negative_period", "y", 2), ("unknown_type", "x", 3)]


def test_periods_are_checked_whatever_the_type(spark):
    rules = spark.createDataFrame([("x", 3, 1.0, -1), ("NULL", 4, 1.0, 0), ("NULL", 1, 1.0, 5), ("NULL", 2, 1.0, 5)],
                                  "ip string, type int, value double, period long")
    assert {(r.violation, r.ip) for r in tr.rule_violations(rules).collect()} == {
        ("unknown_type", "x"), ("unknown_type", "NULL"), ("negative_period", "x"), ("default_period", "NULL")}


def test_setup_twice_leaves_the_same_tables(spark):
    rules = spark.createDataFrame([("NULL", 1, 1.0, 5)], "ip string, type int, value double, period long")
    names = {"settings_table": "rules_twice", "statistics_table": "statistics_twice"}
    try:
        for _ in range(2):
            assert [tuple(r) for r in tr.setup_tables(spark, rules, **names).collect()] == [("NULL", 1, 1.0, 5)]
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_resolution_per_category(spark):
    rules = spark.createDataFrame(RULES + [("a", 1, 5.0, 9), ("b ", 2, 7.0, 1), ("B", 1, 3.0, 4)], RULES_DDL)
    got = {r.ip: tuple(r)[1:] for r in tr.resolved_rules(rules).collect()}
    assert got["a"] == (5.0, 9, 25.0, 3)
    assert got["b "] == (1000.0, 5, 7.0, 1)
    assert got["B"] == (3.0, 4, 5000.0, 10)
    assert got[None] == (1000.0, 5, 5000.0, 10)


def test_unknown_rule_type_fails(spark):
    rules = spark.createDataFrame([("x", 7, 1.0, 1)], RULES_DDL)
    with pytest.raises(Exception, match="unknown rule type: 7"):
        tr.decode_rules(rules).collect()


def test_incident_ids_and_messages(spark):
    s = _sessions(spark)
    inc = tr.with_messages(tr.incidents(s, "volume")).orderBy("timestamp").first()
    assert inc.timestamp == dt.datetime.fromtimestamp(BASE + 1, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    assert len(inc.incident_id) == 36 and inc.incident_id.count("-") == 4
    assert inc.message == (f"Incident(uuid={inc.incident_id}, timestamp={inc.timestamp}, ip=a, "
                           "incidentType=LimitExceed, factValue=30.0, thresholdValue=25.0, period=3)")
    again = tr.incidents(_sessions(spark), "volume").orderBy("timestamp").first()
    assert again.incident_id == inc.incident_id


def test_large_doubles_use_exponent(spark):
    row = spark.range(1).select(incident_message(
        F.lit("id"), F.lit("t"), F.lit("ip"), F.lit("LimitExceed"), F.lit(1.0e7), F.lit(12345678.0), F.lit(5))).first()[0]
    assert "factValue=1.0E7, thresholdValue=1.2345678E7, period=5" in row


def test_statistics_append_keeps_earlier_rows(spark):
    import uuid

    packets = spark.createDataFrame(packet_rows({0: 1000, 1: 2000, 70: 500}, split_ticks=False), PACKETS_DDL)
    table = f"stats_{uuid.uuid4().hex[:8]}"
    tr.append_window_statistics(spark, packets, table)
    got = tr.append_window_statistics(spark, packets, table).collect()
    assert len(got) == 4                                   # two windows, appended twice
    first = sorted((r.traffic_consumed, r.average_speed) for r in got)[-1]
    assert first == (2048, 1500.0)                          # 3000 bytes: 2 KiB consumed, 3000 div 2 per packet
