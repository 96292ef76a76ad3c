"""Web access-log reports: traffic per client, top clients and browser shares.

Every line counts, junk included: a line without a space belongs to the
client ``''`` and a line without a byte count serves 0 bytes. All of this is a
single scan plus one hash aggregation with map-side partial aggregation, so
a client sending a large share of the lines only grows one partial
aggregate per task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.functions import access_log as fx
from logloom.operators.ranking import rank_all, top_k
from logloom.sources.tables import load
from logloom.sources.text import read_lines

log = logging.getLogger(__name__)

#: Which lines each browser label counts. The match is case-sensitive on purpose: it reproduces the
#: historical report, where ``MSIE`` agents are counted under Others.
BROWSER_COUNTS = {
    "IE": "count_if(browser_token = 'msie')",
    "Mozilla": "count_if(browser_token = 'Mozilla')",
    "Others": "count_if(browser_token NOT IN ('msie', 'Mozilla'))",
}


# ---------------------------------------------------------------- building blocks

def parse_lines(lines: DataFrame) -> DataFrame:
    """``line`` -> ``line, client, bytes, browser_token``, one row per input line."""
    line = F.col("line")
    return lines.select(
        line,
        fx.client(line).alias("client"),
        fx.response_bytes(line).alias("bytes"),
        fx.browser_token(line).alias("browser_token"),
    )


def client_traffic(parsed: DataFrame) -> DataFrame:
    """Requests, total bytes and integer mean bytes per client."""
    agg = parsed.groupBy(F.col("client").alias("ip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("long").alias("total_bytes"),
    )
    return agg.select("ip", "requests", "total_bytes", F.expr("total_bytes div requests").alias("avg_bytes"))


def _by_total_desc():
    return [F.col("total_bytes").desc(), F.col("ip").asc()]


def browser_shares(parsed: DataFrame) -> DataFrame:
    """Three rows: lines whose token is ``msie`` (IE), ``Mozilla``, and all others."""
    counts = parsed.agg(*[F.expr(count).alias(browser) for browser, count in BROWSER_COUNTS.items()])
    return counts.unpivot([], list(BROWSER_COUNTS), "browser", "lines")


def top_clients(traffic: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(traffic, _by_total_desc(), k)
    return ranked.select(
        "rank", "ip", "avg_bytes", "total_bytes",
        F.concat_ws(",", "ip", F.col("avg_bytes").cast("string"), F.col("total_bytes").cast("string")).alias("line"),
    )


# ---------------------------------------------------------------- queries

def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(load(spark, tables_dir, "access_log"))


def ip_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_traffic(parse_access_log(spark, tables_dir))


def sort_ips_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    traffic = ip_traffic(spark, tables_dir).select("ip", "avg_bytes", "total_bytes")
    return rank_all(traffic, _by_total_desc()).select("rank", "ip", "avg_bytes", "total_bytes")


def top_ips(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return top_clients(ip_traffic(spark, tables_dir), k)


def browser_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browser_shares(parse_access_log(spark, tables_dir))


def approx_bytes_quantiles_per_client(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of response bytes per client.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches across tasks, so a heavy client costs bounded memory.
    The rank error is at most n / accuracy.
    """
    parsed = parse_access_log(spark, tables_dir)
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (
        parsed.groupBy(F.col("client").alias("ip")).agg(q.alias("q"))
        .select("ip", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))
    )


def access_log_report(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Batch job over a log folder: writes ``ip,avg_bytes,total_bytes`` lines.

    The output folder is replaced, rows are sorted by total bytes descending
    (then client), and the five first rows and the browser shares are logged.
    The log is read once: browsers are counted while the clients' lines are summed.
    Returns the written rows, read back from ``output_path``.
    """
    browsers = Observation("browsers")
    parsed = parse_lines(read_lines(spark, log_path)).observe(
        browsers, *[F.expr(count).alias(browser) for browser, count in BROWSER_COUNTS.items()])
    traffic = client_traffic(parsed).select("ip", "avg_bytes", "total_bytes")
    # An explicit null marker keeps the empty client '' distinct from null in the files.
    csv = {"nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    traffic.orderBy(*_by_total_desc()).write.mode("overwrite").options(**csv).csv(output_path)
    written = spark.read.schema("ip string, avg_bytes long, total_bytes long").options(**csv).csv(output_path)
    for row in top_clients(written, 5).select("line").collect():
        log.info("top client: %s", row.line)
    for browser, lines in browsers.get.items():
        log.info("browser %s: %d", browser, lines)
    return written


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``access_log`` that state what the
# queries above return; the tests compare both on the same rows.

PARSED_LINES_SQL = r"""
SELECT line,
       regexp_extract(line, '^([^ ]*) ', 1) AS client,
       coalesce(TRY_CAST(regexp_extract(line, '" \d{3} (\d+) "', 1) AS BIGINT), 0) AS bytes,
       regexp_extract(line, '(?s) "(\w+)/.*"\r?\z', 1) AS browser_token
FROM access_log
"""

CLIENT_TRAFFIC_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT client AS ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(sum(bytes) // count(*) AS BIGINT) AS avg_bytes
FROM p GROUP BY client
"""

CLIENTS_BY_TOTAL_SQL = f"""
WITH t AS ({CLIENT_TRAFFIC_SQL})
SELECT row_number() OVER (ORDER BY total_bytes DESC, ip) AS rank, ip, avg_bytes, total_bytes FROM t
"""

TOP_CLIENTS_SQL = f"""
WITH r AS ({CLIENTS_BY_TOTAL_SQL})
SELECT CAST(rank AS INTEGER) AS rank, ip, avg_bytes, total_bytes,
       ip || ',' || avg_bytes || ',' || total_bytes AS line
FROM r WHERE rank <= 5
"""

BROWSER_SHARES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT 'IE' AS browser, count(*) FILTER (WHERE browser_token = 'msie') AS lines FROM p
UNION ALL SELECT 'Mozilla', count(*) FILTER (WHERE browser_token = 'Mozilla') FROM p
UNION ALL SELECT 'Others', count(*) FILTER (WHERE browser_token NOT IN ('msie', 'Mozilla')) FROM p
"""

CLIENT_REPORT_SQL = f"""
WITH t AS ({CLIENT_TRAFFIC_SQL}) SELECT ip, avg_bytes, total_bytes FROM t
"""
