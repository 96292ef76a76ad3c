"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from logloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="logloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, f)}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def as_bag(rows):
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(df, duck_con, sql):
    res = duck_con.execute(sql)
    expected = res.fetchall()
    got = df.collect()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    diff_a = as_bag(got) - as_bag(expected)
    diff_b = as_bag(expected) - as_bag(got)
    assert not diff_a and not diff_b, f"only spark: {list(diff_a.items())[:5]}; only duckdb: {list(diff_b.items())[:5]}"
