"""Log entries and visits on lines made up for the test."""

from __future__ import annotations

import uuid
from datetime import datetime

from logloom.plans import web_visits

AT = '[05/Jan/2026:10:00:00 +0000]'
ENTRIES = [
    f'a - - {AT} "GET /x HTTP/1.1" 200 12 "-" "Mozilla/5.0 (X11)"',
    f'a - - {AT} "GET /x HTTP/1.1" 200 12\r',
    'b"[ - u [05/Jan/2026:10:00:00 +0130] "GET /é?q=1 HTTP/1.1" 404 - "" ""\r',
]
REJECTS = [
    "", "junk", f'a - - {AT} "GET /x HTTP/1.1" 200 12 ', f'a - - {AT} "GET /x HTTP/1.1" 200 12 "-"',
    f'a  - - {AT} "GET /x HTTP/1.1" 200 12', f'a - - {AT} "GET /x HTTP/1.1" 200 12\r\r', f'a - - {AT} "GET /x" 200 12',
    'a - - [30/Feb/2026:10:00:00 +0000] "GET /x HTTP/1.1" 200 12', 'a - - [05/JAN/2026:10:00:00 +0000] "GET /x HTTP/1.1" 200 12',
    'a - - [05/Jan/2026:24:00:00 +0000] "GET /x HTTP/1.1" 200 12', f'a - - {AT} "GET /x HTTP/1.1" 200 12\n',
]


def test_lines_are_stored_as_entries_or_kept_apart(spark):
    lines = spark.createDataFrame([(x,) for x in ENTRIES + REJECTS], "line string")
    tables = [f"{x}_{uuid.uuid4().hex[:8]}" for x in ("entries", "rejects")]
    for _ in range(2):  # a second run replaces the rows
        stored = web_visits.load_entries(spark, lines, *tables)
    rows = sorted(stored.selectExpr("client", "date_format(ts, 'HH:mm') AS at", "path", "status", "bytes", "referrer", "agent").collect(),
                  key=lambda r: (r.client, r.agent or ""))
    assert [tuple(r) for r in rows] == [
        ("a", "10:00", "/x", 200, 0, None, None), ("a", "10:00", "/x", 200, 12, "-", "Mozilla/5.0 (X11)"),
        ('b"[', "08:30", "/é?q=1", 404, 0, "", "")]
    assert sorted(r.line for r in spark.table(tables[1]).collect()) == sorted(REJECTS)
    for table in tables:
        spark.sql(f"DROP TABLE {table}")


def test_a_visit_lasts_until_the_idle_time_is_passed(spark):
    def at(seconds):
        return datetime(2026, 1, 5, 10, 29 + seconds // 60, seconds % 60)

    rows = [("a", 0, "/b", 1), ("a", 0, "/a", 2), ("a", 600, "/b", 3), ("a", 1201, "/a", 4), ("b", 600, "/z", 5), ("a", 1801, "/c", 6)]
    requests = spark.createDataFrame([(c, at(s), p, n) for c, s, p, n in rows], "client string, ts timestamp, path string, bytes long")
    got = {(r.client, r.visit_start): tuple(r)[2:] for r in web_visits.visits(requests, 600).collect()}
    assert got == {("a", at(0)): (at(600), 3, 6, 2, "/a"), ("a", at(1201)): (at(1801), 2, 10, 2, "/a"), ("b", at(600)): (at(600), 1, 5, 1, "/z")}
