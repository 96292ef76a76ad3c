"""Access-log parsing and reports on lines written here."""

from __future__ import annotations

from logloom.plans import access_log as al

# Made-up log lines for the test, including broken ones.
LINES = [
    '10.0.0.1 - - [05/Jan/2026:00:00:07 +0000] "GET / HTTP/1.1" 200 1000 "-" "Mozilla/5.0 (X11)"',
    '10.0.0.1 - - [05/Jan/2026:00:00:08 +0000] "GET /a HTTP/1.1" 304 - "-" "msie/6.0"',
    '10.0.0.1 - - [05/Jan/2026:00:00:09 +0000] "GET /b HTTP/1.1" 200 501 "-" "MSIE/7.0"\r',
    '10.0.0.2 - - [05/Jan/2026:00:00:10 +0000] "GET /c HTTP/1.1" 200 7',
    'junk-without-spaces',
    '',
    'host.example - - [05/Jan/2026:00:00:11 +0100] "GET /d HTTP/1.0" 404 20 "-" "plain crawler"',
]


def _parsed(spark):
    return al.parse_lines(spark.createDataFrame([(x,) for x in LINES], "line string"))


def test_fields(spark):
    rows = _parsed(spark).collect()
    assert [r.client for r in rows] == ["10.0.0.1", "10.0.0.1", "10.0.0.1", "10.0.0.2", "", "", "host.example"]
    assert [r.bytes for r in rows] == [1000, 0, 501, 0, 0, 0, 20]
    assert [r.browser_token for r in rows] == ["Mozilla", "msie", "MSIE", "", "", "", ""]


def test_traffic_and_integer_mean(spark):
    got = {r.ip: (r.requests, r.total_bytes, r.avg_bytes) for r in al.client_traffic(_parsed(spark)).collect()}
    assert got["10.0.0.1"] == (3, 1501, 500)
    assert got[""] == (2, 0, 0)
    assert sum(v[0] for v in got.values()) == len(LINES)


def test_browser_shares_are_case_sensitive(spark):
    got = {r.browser: r.lines for r in al.browser_shares(_parsed(spark)).collect()}
    assert got == {"IE": 1, "Mozilla": 1, "Others": 5}


def test_browser_shares_on_empty_log(spark):
    empty = spark.createDataFrame([], "line string")
    got = {r.browser: r.lines for r in al.browser_shares(al.parse_lines(empty)).collect()}
    assert got == {"IE": 0, "Mozilla": 0, "Others": 0}


def test_top_clients_line_format(spark):
    top = al.top_clients(al.client_traffic(_parsed(spark)), 2).collect()
    assert [(r.rank, r.line) for r in top] == [(1, "10.0.0.1,500,1501"), (2, "host.example,20,20")]


def test_report_job_round_trip(spark, tmp_path):
    src = tmp_path / "log"
    spark.createDataFrame([(x,) for x in LINES], "line string").coalesce(2).write.text(str(src))
    out = al.access_log_report(spark, str(src), str(tmp_path / "out"))
    got = sorted(tuple(r) for r in out.collect())
    expected = sorted((r.ip, r.avg_bytes, r.total_bytes) for r in al.client_traffic(_parsed(spark)).collect())
    assert got == expected
    text = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert "10.0.0.1,500,1501" in text


def test_report_keeps_white_space_of_clients(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.log").write_text('\tpc1 - - [05/Jan/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 7 "-" "x"\n')
    written = al.access_log_report(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert [r.ip for r in written.collect()] == [al.parse_lines(
        spark.read.text(str(tmp_path / "log")).toDF("line")).first().client] == ["\tpc1"]
