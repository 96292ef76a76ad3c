"""Streams equal their batch form across micro-batches, disorder and restarts."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest

from logloom.plans import traffic as tr
from logloom.sources.bid_log import BID_LOG_SCHEMA
from logloom.sources.packets import PACKETS_DDL, RULES_DDL, end_capture
from logloom.sources.tables import numbered_folders
from logloom.streaming import counts
from logloom.streaming import sinks
from logloom.streaming import traffic as st
from tests.conftest import as_bag
from tests.test_traffic import BASE, RULES, packet_rows


def _append_files(df, path, parts):
    """Writes ``parts`` (lists of rows) as separate files, oldest first."""
    for rows in parts:
        df(rows).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def test_bid_counts_survive_restart(spark, tmp_path):
    def make(rows):
        return spark.createDataFrame(rows, BID_LOG_SCHEMA)

    rows = [(f"b{i}", 20260202000000000 + (i % 7), None) + (None,) * 18 for i in range(60)]
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _append_files(make, src, [rows[:20], rows[20:30]])
    counts.bid_key_counts_stream(spark, src, out, ck, files_per_batch=1)
    _append_files(make, src, [rows[30:45], rows[45:]])
    final = counts.bid_key_counts_stream(spark, src, out, ck, files_per_batch=1)
    again = counts.bid_key_counts_stream(spark, src, out, ck, files_per_batch=1)
    expected = {k: sum(1 for r in rows if r[1] == k) for k in {r[1] for r in rows}}
    assert {r.bid_ts: r["count"] for r in final.collect()} == expected
    assert {r.bid_ts: r["count"] for r in again.collect()} == expected


def _packets_in_files(spark, path, parts):
    _append_files(lambda rows: spark.createDataFrame(rows, PACKETS_DDL), path, parts)


def _closing_row():
    ts = dt.datetime.fromtimestamp(BASE + 4 * 3600, dt.timezone.utc)
    return [(10_000, ts, "eth0", 4, "TCP", "closing", "x", 1)]


def test_monitor_stream_equals_batch(spark, tmp_path):
    rows = packet_rows() + packet_rows({0: 5, 2: 900, 3: 1}, ip="b")
    rows = [(i + 1,) + r[1:] for i, r in enumerate(rows)]
    copy = rows[3]
    late = sorted(rows, key=lambda r: r[1])
    # Out of order: the second half of every split tick and a copy arrive in a later file.
    first, second = late[::2], late[1::2] + [copy]
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rules = spark.createDataFrame(RULES, RULES_DDL)
    _packets_in_files(spark, src, [first, second[:3]])
    st.rolling_state_stream(spark, src, rules, out, ck, files_per_batch=1)
    _packets_in_files(spark, src, [second[3:], _closing_row()])
    streamed = st.rolling_state_stream(spark, src, rules, out, ck, files_per_batch=1)

    packets = spark.createDataFrame(rows, PACKETS_DDL)
    ticks = tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rules))
    batch = tr.session_frame(tr.rolling_frame(ticks))
    cols = ["ip", "tick", "session_start", "rate_total", "volume_total", "rate"]
    assert as_bag(streamed.select(*cols).collect()) == as_bag(batch.select(*cols).collect())

    incidents = st.incidents_of(streamed).drop("message")
    expected = tr.incidents(batch, "rate").unionByName(tr.incidents(batch, "volume"))
    assert as_bag(incidents.collect()) == as_bag(expected.collect())


def test_alert_job_publishes_each_incident_once(spark, tmp_path, monkeypatch):
    """The job stops right after its first messages, before the batch is committed, and replays it later."""
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rules = spark.createDataFrame(RULES, RULES_DDL)
    _packets_in_files(spark, src, [packet_rows(), _closing_row()])
    sent, start = [], st._start
    monkeypatch.setattr(st, "publish", lambda records, servers: sent.extend(r.value for r in records.collect()))

    def stopping(rows, mode, write, checkpoint):
        def write_and_stop(batch, batch_id):
            write(batch, batch_id)
            if sent:
                raise RuntimeError("stopped for the test")
        return start(rows, mode, write_and_stop, checkpoint)

    monkeypatch.setattr(st, "_start", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        st.traffic_alert_stream(spark, src, rules, out, ck, files_per_batch=1)
    monkeypatch.setattr(st, "_start", start)
    assert sent
    assert st.traffic_alert_stream(spark, src, rules, out, ck, files_per_batch=1).count() == 8
    assert len(sent) == len(set(sent)) == 8


@pytest.fixture(scope="module")
def shuffled_day(spark, tmp_path_factory):
    """A day of packets in any order, with copies far apart, ended by an end-of-capture record."""
    rows = packet_rows() + packet_rows({0: 5, 2: 900, 3: 1, 80_000: 7, 80_001: 2000}, ip="b")
    rows = [(i + 1,) + r[1:] for i, r in enumerate(rows)]
    late = sorted(rows, key=lambda r: r[1], reverse=True)
    src = str(tmp_path_factory.mktemp("day") / "src")
    _packets_in_files(spark, src, [late[: len(late) // 2], late[len(late) // 2 :] + late[:3]])
    end_capture(spark, src, "2 days")
    return src, spark.createDataFrame(rows, PACKETS_DDL)


def test_packets_a_day_late_count_in_every_stream(spark, shuffled_day, tmp_path):
    src, packets = shuffled_day
    rules = spark.createDataFrame(RULES, RULES_DDL)
    options = {"files_per_batch": 1, "watermark": "2 days"}

    def folders(name):
        return str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-ck")

    ticks = st.bytes_per_tick_stream(spark, src, *folders("ticks"), **options)
    assert as_bag(ticks.select("ip", "tick", "bytes", "packets").collect()) == as_bag(tr.tick_traffic(packets).collect())

    batch = tr.session_frame(tr.rolling_frame(tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rules))))
    cols = ["ip", "tick", "session_start", "rate_total", "volume_total", "rate"]
    rolling = st.rolling_state_stream(spark, src, rules, *folders("rolling"), **options)
    assert as_bag(rolling.select(*cols).collect()) == as_bag(batch.select(*cols).collect())

    alerts = st.traffic_alert_stream(spark, src, rules, *folders("alerts"), **options)
    expected = tr.incidents(batch, "rate").unionByName(tr.incidents(batch, "volume"))
    assert as_bag(alerts.collect()) == as_bag(expected.collect()) and alerts.count() > 0

    cols = ["time_stamp", "ip", "traffic_consumed", "average_speed"]
    stats = st.traffic_statistics_stream(spark, src, "late_stats_test", str(tmp_path / "stats-ck"), **options)
    assert as_bag(stats.select(*cols).collect()) == as_bag(tr.window_traffic(packets).select(*cols).collect())
    spark.sql("DROP TABLE late_stats_test")


def test_edited_rules_apply_after_a_restart(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _packets_in_files(spark, src, [packet_rows({0: 10, 1: 10, 10_000: 1})])
    for value in (100.0, 5.0):
        rules = spark.createDataFrame([("NULL", 1, value, 60), ("NULL", 2, 1000.0, 60)], RULES_DDL)
        rows = st.rolling_state_stream(spark, src, rules, out, ck, watermark="1 second")
        end_capture(spark, src, "1 second")
    limits = {r.tick - BASE: r.rate_value for r in rows.collect()}
    assert limits == {0: 100.0, 1: 100.0, 10_000: 5.0}


def test_snapshots_replace_older_batches(spark, tmp_path):
    out = str(tmp_path / "out")
    for n in range(6):
        write = sinks.batch_folder_writer(out)
        write(spark.createDataFrame([("a", n), (f"k{n}", n)], "key string, value int"), n)
        got = sinks.latest_per_key(spark, out, ["key"], compact_after=2)
        assert {tuple(r) for r in got.collect()} == {("a", n), *((f"k{i}", i) for i in range(n + 1))}
    assert numbered_folders(spark, f"{out}/_snapshots/upto=*/_SUCCESS") == [2, 5]
    # Batches below the snapshot are no longer read.
    assert all("batch_id=" not in f for f in sinks.latest_per_key(spark, out, ["key"]).inputFiles())


def test_bad_rules_stop_the_stream_before_it_starts(spark, tmp_path):
    rules = spark.createDataFrame([(f"ip{i}", 9, 1.0, 1) for i in range(30)], RULES_DDL)
    with pytest.raises(ValueError, match="ip29"):
        st.traffic_alert_stream(spark, str(tmp_path / "none"), rules, str(tmp_path / "out"), str(tmp_path / "ck"))

def test_per_tick_stream_drops_copies(spark, tmp_path):
    rows = packet_rows({0: 10, 1: 20})
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _packets_in_files(spark, src, [rows, [rows[0], rows[-1]]])
    got = st.bytes_per_tick_stream(spark, src, out, ck, files_per_batch=1)
    assert sorted((r.tick - BASE, r.bytes, r.packets) for r in got.collect()) == [(0, 10, 2), (1, 20, 2)]


def test_statistics_stream_appends_closed_windows(spark, tmp_path):
    rows = packet_rows({0: 100, 30: 2000, 61: 50})
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    _packets_in_files(spark, src, [rows, _closing_row()])
    table = "stats_stream_test"
    got = st.traffic_statistics_stream(spark, src, table, ck, files_per_batch=1)
    expected = tr.window_traffic(spark.createDataFrame(rows, PACKETS_DDL)).select(
        "time_stamp", "ip", "traffic_consumed", "average_speed")
    assert as_bag(got.collect()) == as_bag(expected.collect())
    spark.sql(f"DROP TABLE {table}")


def test_client_traffic_stream(spark, tmp_path):
    src = tmp_path / "log"
    src.mkdir()
    # Made-up log lines for the test.
    (src / "a.log").write_text('1.1.1.1 - - [x] "GET / HTTP/1.1" 200 10 "-" "Mozilla/5"\nbroken\n')
    got = counts.client_traffic_stream(spark, str(src), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in got.collect()) == [("", 1, 0, 0), ("1.1.1.1", 1, 10, 10)]
    (src / "b.log").write_text('1.1.1.1 - - [x] "GET / HTTP/1.1" 200 5 "-" "Mozilla/5"\n')
    got = counts.client_traffic_stream(spark, str(src), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(tuple(r) for r in got.collect()) == [("", 1, 0, 0), ("1.1.1.1", 2, 15, 7)]


def test_monitor_stream_random_series_with_restart(spark, tmp_path):
    import random

    rnd = random.Random(11)
    # Rate/volume periods: zero, shorter and longer than the idle gaps below.
    rules = [("NULL", 1, 300.0, 4), ("NULL", 2, 2000.0, 9), ("p", 1, 50.0, 0), ("p", 2, 800.0, 40),
             ("q", 1, 120.0, 12), ("q", 2, 100.0, 1)]
    rows, pid = [], 1
    for ip in ("p", "q", "r"):
        tick = 0
        for _ in range(60):
            tick += rnd.choice([1, 1, 2, 3, 15, 60])          # idle gaps end sessions for the shorter rules
            for _ in range(rnd.randint(1, 3)):
                ts = dt.datetime.fromtimestamp(BASE + tick, dt.timezone.utc) + dt.timedelta(milliseconds=rnd.randint(0, 999))
                rows.append((pid, ts, "eth0", 4, "UDP", ip, "203.0.113.9", rnd.randint(1, 400)))
                pid += 1
    rows.sort(key=lambda r: r[1])
    # Arrival: three files with up to ~20 minutes of disorder inside the one-hour watermark.
    arrival = sorted(rows, key=lambda r: r[1] + dt.timedelta(seconds=rnd.randint(0, 1200)))
    third = len(arrival) // 3
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rule_df = spark.createDataFrame(rules, RULES_DDL)
    _packets_in_files(spark, src, [arrival[:third]])
    st.rolling_state_stream(spark, src, rule_df, out, ck, files_per_batch=1)      # stop, then resume
    _packets_in_files(spark, src, [arrival[third:2 * third], arrival[2 * third:], _closing_row()])
    streamed = st.rolling_state_stream(spark, src, rule_df, out, ck, files_per_batch=1)

    packets = spark.createDataFrame(rows, PACKETS_DDL)
    batch = tr.session_frame(tr.rolling_frame(tr.with_rules(tr.tick_traffic(packets), tr.resolved_rules(rule_df)),
                                              bucket_ticks=50))
    cols = ["ip", "tick", "session_start", "rate_total", "volume_total", "rate"]
    got = as_bag(streamed.where("ip <> 'closing'").select(*cols).collect())
    assert got == as_bag(batch.select(*cols).collect())
    assert len(got) > 100


def test_packet_state_is_kept_on_disk_in_shared_groups(spark, tmp_path, monkeypatch):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _packets_in_files(spark, src, [[(i, dt.datetime.fromtimestamp(BASE + i % 3, dt.timezone.utc), "eth0", 4, "TCP", f"ip{i % 50}", "x", 10)
                                    for i in range(150)], _closing_row()])
    operators, wait = [], st.run_until_caught_up

    def watched(query):
        wait(query)
        operators.extend(s for p in query.recentProgress for s in p["stateOperators"])

    monkeypatch.setattr(st, "run_until_caught_up", watched)
    monkeypatch.setattr(st, "STATE_GROUPS", 4)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    rows = st.rolling_state_stream(spark, src, rules, out, ck)
    assert rows.where("ip <> 'closing'").count() == 150
    assert operators and all("rocksdbPutCount" in s["customMetrics"] for s in operators)
    assert 0 < max(s["numRowsUpdated"] for s in operators if s["operatorName"] == "applyInPandasWithState") <= 4


def _watch_operators(monkeypatch):
    operators, wait = [], st.run_until_caught_up

    def watched(query):
        wait(query)
        operators.extend(s["operatorName"] for p in query.recentProgress for s in p["stateOperators"])

    monkeypatch.setattr(st, "run_until_caught_up", watched)
    return operators


def test_copies_are_dropped_across_a_restart_without_state_per_packet(spark, tmp_path, monkeypatch):
    rows = packet_rows({0: 10, 1: 20, 5: 30})
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    operators = _watch_operators(monkeypatch)
    _packets_in_files(spark, src, [rows[:3]])
    st.bytes_per_tick_stream(spark, src, out, ck)
    _packets_in_files(spark, src, [rows[1:]])
    got = st.bytes_per_tick_stream(spark, src, out, ck)
    assert as_bag(got.select("ip", "tick", "bytes", "packets").collect()) == as_bag(
        tr.tick_traffic(spark.createDataFrame(rows, PACKETS_DDL)).collect())
    assert not operators


def test_rolling_stream_evaluates_a_group_of_addresses_at_once(spark, tmp_path, monkeypatch):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _packets_in_files(spark, src, [[(i, dt.datetime.fromtimestamp(BASE + i % 3, dt.timezone.utc), "eth0", 4, "TCP", f"ip{i % 50}", "x", 10)
                                    for i in range(150)]])
    end_capture(spark, src, "1 hour")
    operators = _watch_operators(monkeypatch)
    monkeypatch.setattr(st, "STATE_GROUPS", 4)
    assert st.rolling_state_stream(spark, src, spark.createDataFrame(RULES, RULES_DDL), out, ck).count() == 150
    assert set(operators) == {"applyInPandasWithState"}


def test_a_group_of_addresses_is_evaluated_in_one_call():
    """Address 0 goes on with its session, address 1 is new, and a gap ends its first session."""
    place, tick, size = np.array([1, 0, 1, 1]), np.array([100, 12, 101, 200]), np.array([7, 5, 8, 9])
    rules = np.array([[5.0, 5.0], [10, 10], [1000.0, 1000.0], [10, 10]])
    past = np.array([10, st.NEVER]), np.array([10, st.NEVER]), np.array([True, False]), np.array([False, False])
    out, active, after, history = st._evaluate(place, tick, size, rules, past, (np.array([0]), np.array([10]), np.array([60])))
    assert out["place"].tolist() == [0, 1, 1, 1] and out["tick"].tolist() == [12, 100, 101, 200]
    assert out["session_start"].tolist() == [10, 100, 100, 200]
    assert out["rate_total"].tolist() == out["volume_total"].tolist() == [65, 7, 15, 9]
    assert out["rate"].tolist() == [21, 7, 7, 9]
    assert out["rate_incident"].tolist() == [None, "ThresholdExceed", None, "ThresholdExceed"]
    assert active.tolist() == [0, 1] and after[0].tolist() == [12, 200]
    assert [x.tolist() for x in history] == [[0, 0, 1], [10, 12, 200], [60, 5, 9]]
