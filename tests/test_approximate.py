"""Approximate statistics against exact answers computed by DuckDB over the same tables.

Quantiles must be a value of the group whose rank is within 0.01 * n + 1 of
q * n; distinct counts must be within 5 % of the exact count.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from logloom.plans import access_log, bids, traffic


def rank_ok(sorted_values, value, q) -> bool:
    """Some 1-based position r holding ``value`` has |r - q*n| <= 0.01*n + 1."""
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    if lo > hi:
        return False                                   # not a value of the group
    slack = 0.01 * n + 1
    return lo <= q * n + slack and hi >= q * n - slack


def groups(duck, sql):
    """key -> ascending list of values, from rows (key, value)."""
    out: dict = {}
    for k, v in duck.execute(sql).fetchall():
        out.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in out.items()}


def check_quantiles(rows, exact, key, cols_and_q):
    assert {getattr(r, key) for r in rows} == set(exact)
    for r in rows:
        values = exact[getattr(r, key)]
        for col, q in cols_and_q:
            assert rank_ok(values, getattr(r, col), q), (getattr(r, key), col, getattr(r, col))


def test_packet_length_quantiles(spark, sf001, duck):
    exact = groups(duck, traffic.MONITORED_SQL.join(["SELECT ip, size FROM (", ")"]))
    rows = traffic.approx_packet_length_quantiles(spark, sf001).collect()
    check_quantiles(rows, exact, "ip", [("p50", 0.5), ("p99", 0.99)])
    assert all(r.packets == len(exact[r.ip]) for r in rows)


def test_bytes_quantiles(spark, sf001, duck):
    exact = groups(duck, access_log.PARSED_LINES_SQL.join(["SELECT client, bytes FROM (", ")"]))
    rows = access_log.approx_bytes_quantiles_per_client(spark, sf001).collect()
    check_quantiles(rows, exact, "ip", [("p50", 0.5), ("p95", 0.95)])
    singles = [r for r in rows if len(exact[r.ip]) == 1]
    assert all(r.p50 == r.p95 == exact[r.ip][0] for r in singles)


@pytest.mark.parametrize("query, sql, key", [
    (bids.approx_distinct_users_per_day,
     "SELECT strptime(substr(CAST(bid_ts AS VARCHAR), 1, 8), '%Y%m%d')::DATE AS day, count(DISTINCT user_key) "
     "FROM bid_log WHERE bid_ts IS NOT NULL GROUP BY 1", ("day",)),
    (traffic.approx_distinct_peers_per_window,
     "SELECT strftime(make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000), '%Y-%m-%dT%H:%M:%S'), src_addr, "
     "count(DISTINCT dst_addr) FROM packets WHERE ip_version = 4 AND length > 0 GROUP BY 1, 2", ("time_stamp", "ip")),
], ids=["users_per_day", "peers_per_window"])
def test_distinct_counts_within_five_percent(spark, sf001, duck, query, sql, key):
    exact = {tuple(r[:-1]): r[-1] for r in duck.execute(sql).fetchall()}
    rows = query(spark, sf001).collect()
    got = {tuple(r[k] for k in key): r[-1] for r in rows}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert math.isclose(got[k], n, rel_tol=0.05) or (n == 0 and got[k] == 0), (k, got[k], n)
