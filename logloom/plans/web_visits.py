"""Structured access log and the visits in it.

Lines that are exact log entries become typed rows; all others are kept apart
unchanged. Requests of a client with short gaps between them form a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.access_log import response_bytes
from logloom.session import scratch_path
from logloom.sources.tables import load

#: client ident user [time zone] "method path protocol" status bytes, then "referrer" "agent" or nothing.
ENTRY_PATTERN = (r'\A[^ ]+ [^ ]+ [^ ]+ \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} '
                 r'[+-]\d{4}\] "[^ "]+ [^ "]+ [^ "]+" \d{3} (?:\d+|-)(?: "[^"]*" "[^"]*")?\z')
ENTRY_COLUMNS = ("client string, ts timestamp, method string, path string, protocol string, status int, bytes bigint, "
                 "referrer string, agent string")
IDLE_SECONDS = 30 * 60


# ---------------------------------------------------------------- building blocks

def parse_entries(lines: DataFrame) -> DataFrame:
    """``line`` with the columns of its entry; ``ts`` is null if the line is not a log entry with a valid time.

    One final carriage return is ignored. ``referrer`` and ``agent`` are null where the line has none.
    """
    entry = F.regexp_replace("line", r"\r\z", "")
    # The first ten words of an entry have fixed places, and its last quoted texts are counted from the end.
    pieces = lines.select("line", entry.rlike(ENTRY_PATTERN).alias("is_entry"), F.split(entry, " ").alias("w"),
                          F.split(entry, '"').alias("q"))
    time = F.expr("concat(substr(get(w, 3), 2), ' ', left(get(w, 4), 5))")
    return pieces.select(
        "line", F.expr("get(w, 0) AS client"),
        F.when(F.col("is_entry"), F.try_to_timestamp(time, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))).alias("ts"),
        F.expr("substr(get(w, 5), 2) AS method"), F.expr("get(w, 6) AS path"), F.expr("replace(get(w, 7), '\"', '') AS protocol"),
        F.expr("try_cast(get(w, 8) AS int) AS status"), response_bytes(F.col("line")).alias("bytes"),
        F.expr("if(size(w) > 10, try_element_at(q, -4), NULL) AS referrer"),
        F.expr("if(size(w) > 10, try_element_at(q, -2), NULL) AS agent"))


def entries(lines: DataFrame) -> DataFrame:
    """The log entries among ``line`` rows, repeats kept."""
    return parse_entries(lines).where("ts IS NOT NULL").drop("line")


def visits(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Visits of each client: a request more than ``idle_seconds`` after the one before starts a new visit.

    ``requests`` needs ``client, ts, path, bytes``, with whole seconds. Requests within one slot of the
    idle time always share a visit, so gaps are looked for between slots only.
    A client sends one row per slot into that step, however busy it is.
    """
    slot = F.floor(F.unix_timestamp("ts") / idle_seconds).alias("slot")
    paths = requests.groupBy("client", slot, "path").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    slots = paths.groupBy("client", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("client").orderBy("slot")
    gap = F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(by_time))
    starts = slots.withColumn("start", F.when(gap.isNull() | (gap > idle_seconds), F.col("first"))).select(
        "client", "slot", F.max("start").over(by_time).alias("visit_start"))
    return paths.join(starts, ["client", "slot"]).groupBy("client", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.count_distinct("path").alias("pages"), F.min(F.struct("first", "path"))["path"].alias("entry_path"))


def load_entries(spark: SparkSession, lines: DataFrame, entries_table: str = "access_log_entries",
                 rejects_table: str = "access_log_rejects") -> DataFrame:
    """Batch job: put the log entries into one table and all other lines, unchanged, into another.

    Both tables are created when missing and their rows replaced. Lines are parsed once, into a copy that both
    are filled from. Returns the entries as stored.
    """
    path = scratch_path(spark, "parsed-log")
    parse_entries(lines).withColumn("line", F.expr("if(ts IS NULL, line, NULL)")).write.parquet(path)
    parsed = spark.read.parquet(path)
    for table, columns, rows in ((entries_table, ENTRY_COLUMNS, parsed.where("ts IS NOT NULL").drop("line")),
                                 (rejects_table, "line string", parsed.where("ts IS NULL").select("line"))):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")
        rows.write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
    return spark.table(entries_table)


# ---------------------------------------------------------------- queries

def access_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entries(load(spark, tables_dir, "access_log"))


def site_visits(spark: SparkSession, tables_dir: str, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    return visits(access_log_entries(spark, tables_dir), idle_seconds)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``access_log``.

ENTRIES_SQL = r"""
WITH t AS (
  SELECT line, regexp_replace(line, '\r\z', '') AS entry,
         '\A([^ ]+) [^ ]+ [^ ]+ \[(\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (\d+|-)(?: "([^"]*)" "([^"]*)")?\z' AS p
  FROM access_log),
e AS (SELECT *, try_strptime(regexp_extract(entry, p, 2), '%d/%b/%Y:%H:%M:%S %z') AS instant FROM t WHERE regexp_matches(entry, p))
SELECT regexp_extract(entry, p, 1) AS client, make_timestamp(epoch_us(instant)) AS ts, regexp_extract(entry, p, 3) AS method,
       regexp_extract(entry, p, 4) AS path, regexp_extract(entry, p, 5) AS protocol,
       CAST(regexp_extract(entry, p, 6) AS INTEGER) AS status,
       CASE WHEN ends_with(entry, '"') THEN coalesce(TRY_CAST(regexp_extract(entry, p, 7) AS BIGINT), 0) ELSE 0 END AS bytes,
       CASE WHEN ends_with(entry, '"') THEN regexp_extract(entry, p, 8) END AS referrer,
       CASE WHEN ends_with(entry, '"') THEN regexp_extract(entry, p, 9) END AS agent
FROM e WHERE instant IS NOT NULL
"""

VISITS_SQL = f"""
WITH e AS ({ENTRIES_SQL}),
g AS (SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY client ORDER BY ts)) <= 1800 THEN 0 ELSE 1 END AS fresh FROM e),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY client ORDER BY ts) AS visit FROM g)
SELECT client, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(DISTINCT path) AS pages, (list(path ORDER BY ts, path))[1] AS entry_path
FROM v GROUP BY client, visit
"""
