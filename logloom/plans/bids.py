"""Ad-bid log statistics: key frequencies, top keys, heavy hitters, daily users.

Counting is one hash aggregation with map-side partial aggregation: every
task folds its rows into per-key partial counts before the shuffle, so a key
that fills a third of the log still moves one row per task. Top-k uses a
bounded heap per task (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.ranking import top_k
from logloom.sources.bid_log import read_bid_files
from logloom.sources.tables import load


# ---------------------------------------------------------------- building blocks

def key_counts(bids: DataFrame, key: str = "bid_ts") -> DataFrame:
    """Rows per non-null value of ``key``; repeated rows each count."""
    return bids.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def ranked_keys(counts: DataFrame, key: str, k: int, key_as_text: bool = False) -> DataFrame:
    """The k most frequent keys ranked from 1; ties go to the smaller key."""
    tie = F.col(key).cast("string") if key_as_text else F.col(key)
    return top_k(counts, [F.col("count").desc(), tie.asc()], k).select("rank", key, "count")


def heavy_hitters(counts: DataFrame, key: str, min_share: float = 1 / 1500) -> DataFrame:
    """Keys holding more than ``min_share`` of all counted rows, with their counts.

    The total is a scalar subquery over the already partially aggregated
    counts; the cut sits between the 1/1000 share that must be reported and
    the 1/2000 share that must not be.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") > total * F.lit(min_share)).select(key, F.col("count").alias("est_count"))


def log_day() -> Column:
    """Day of a bid, from the first eight digits of ``bid_ts``."""
    return F.to_date(F.substring(F.col("bid_ts").cast("string"), 1, 8), "yyyyMMdd")


def campaign_days(bids: DataFrame) -> DataFrame:
    """Per advertiser and day: bids, distinct users, prices and bids below the floor; delivered copies count once."""
    each = bids.dropDuplicates(["bid_id"])
    return each.groupBy("advertiser_id", log_day().alias("day")).agg(
        F.count(F.lit(1)).alias("bids"), F.count_distinct("user_key").alias("users"),
        F.sum("bid_price").alias("price_total"), F.avg("bid_price").alias("mean_price"),
        F.count_if(F.col("bid_price") < F.col("floor_price")).alias("below_floor"))


def segment_lift(bids: DataFrame) -> DataFrame:
    """Per advertiser and audience tag: bids, distinct users, share of its bids and lift over the market's share.

    Delivered copies and tags repeated in one bid count once. Every bid also
    counts under a null tag, so one aggregation gives the totals as well.
    """
    tags = "array_distinct(filter(transform(split(coalesce(user_tags, ''), ','), x -> trim(x)), x -> x <> ''))"
    counted = (bids.dropDuplicates(["bid_id"])
               .select("advertiser_id", "user_key", F.explode(F.expr(f"array_append({tags}, NULL)")).alias("tag"))
               .groupBy("advertiser_id", "tag").agg(F.count(F.lit(1)).alias("bids"), F.count_distinct("user_key").alias("users")))
    own = counted.where("tag IS NULL").select("advertiser_id", F.col("bids").alias("own_bids"))
    market = counted.where("tag IS NOT NULL").groupBy("tag").agg(F.sum("bids").alias("tag_bids"))
    every = own.agg(F.sum("own_bids")).scalar()
    return (counted.where("tag IS NOT NULL").join(own, "advertiser_id").join(market, "tag")
            .withColumn("share", F.col("bids") / F.col("own_bids"))
            .select("advertiser_id", "tag", "bids", "users", "share",
                    (F.col("share") / (F.col("tag_bids") / every)).alias("lift")))


# ---------------------------------------------------------------- queries

def bid_campaign_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_days(load(spark, tables_dir, "bid_log"))


def audience_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_lift(load(spark, tables_dir, "bid_log"))


def bid_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_counts(load(spark, tables_dir, "bid_log"), "bid_ts")


def top_bid_keys(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return ranked_keys(bid_key_counts(spark, tables_dir), "bid_ts", k)


def top_bid_user_keys(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    counts = key_counts(load(spark, tables_dir, "bid_log"), "user_key")
    return ranked_keys(counts, "user_key", k)


def approx_top_bid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bid_ts values holding a notable share (over 1/1500) of the log.

    Counts are exact: partial aggregation already bounds per-task memory
    (hash maps spill to disk), and an exact count is the tightest estimate.
    """
    return heavy_hitters(bid_key_counts(spark, tables_dir), "bid_ts")


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null user keys per log day, by HyperLogLog++ sketches.

    The day comes from the first eight digits of ``bid_ts``. Sketches are
    merged across tasks, so memory per day is fixed whatever the volume.
    """
    bids = load(spark, tables_dir, "bid_log").where(F.col("bid_ts").isNotNull())
    return bids.groupBy(log_day().alias("day")).agg(F.approx_count_distinct("user_key", rsd).alias("users"))


def bid_top_keys(spark: SparkSession, input_path: str, output_path: str,
                 key: str = "bid_ts", k: int = 100) -> DataFrame:
    """Batch job: rank the k most frequent keys of a folder of bid-log files.

    Writes ``rank key count`` lines (single spaces, no header, rank order) to
    ``output_path``, replacing it, and returns the ranked rows read back.
    Keys compare as text for ties, so bid_ts keeps its 17 digits.
    """
    bids = read_bid_files(spark, input_path)
    counts = key_counts(bids, key).select(F.col(key).cast("string").alias("key"), "count")
    ranked = ranked_keys(counts, "key", k)
    lines = ranked.select(F.concat_ws(" ", F.col("rank").cast("string"), "key", F.col("count").cast("string")).alias("value"), "rank")
    # At most k rows: one ordered file.
    lines.coalesce(1).sortWithinPartitions("rank").select("value").write.mode("overwrite").text(output_path)
    # The key itself may hold spaces.
    part = [F.regexp_extract("value", r"(?s)^(\d+) (.*) (\d+)$", i) for i in (1, 2, 3)]
    return spark.read.text(output_path).select(
        part[0].cast("int").alias("rank"), part[1].alias("key"), part[2].cast("long").alias("count"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view named ``bid_log``.

KEY_COUNTS_SQL = """
SELECT bid_ts, count(*) AS count FROM bid_log WHERE bid_ts IS NOT NULL GROUP BY bid_ts
"""

TOP_KEYS_SQL = f"""
WITH c AS ({KEY_COUNTS_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, bid_ts) AS INTEGER) AS rank, bid_ts, count FROM c)
WHERE rank <= 100
"""

TOP_USER_KEYS_SQL = """
WITH c AS (SELECT user_key, count(*) AS count FROM bid_log WHERE user_key IS NOT NULL GROUP BY user_key)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, user_key) AS INTEGER) AS rank, user_key, count FROM c)
WHERE rank <= 100
"""

HEAVY_HITTERS_SQL = f"""
WITH c AS ({KEY_COUNTS_SQL})
SELECT bid_ts, count AS est_count FROM c WHERE count > (SELECT sum(count) FROM c) / 1500.0
"""

CAMPAIGN_DAYS_SQL = """
WITH b AS (SELECT DISTINCT ON (bid_id) * FROM bid_log)
SELECT advertiser_id, CAST(strptime(substr(CAST(bid_ts AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS bids,
       count(DISTINCT user_key) AS users, CAST(sum(bid_price) AS BIGINT) AS price_total, avg(bid_price) AS mean_price,
       count(*) FILTER (WHERE bid_price < floor_price) AS below_floor
FROM b GROUP BY ALL
"""

SEGMENT_LIFT_SQL = """
WITH b AS (SELECT DISTINCT ON (bid_id) bid_id, advertiser_id, user_key, user_tags FROM bid_log),
     n AS (SELECT advertiser_id, count(*) AS own FROM b GROUP BY advertiser_id),
     t AS (SELECT DISTINCT bid_id, advertiser_id, user_key, trim(tag) AS tag
           FROM (SELECT *, unnest(string_split(user_tags, ',')) AS tag FROM b) WHERE trim(tag) <> ''),
     s AS (SELECT advertiser_id, tag, count(*) AS bids, count(DISTINCT user_key) AS users FROM t GROUP BY ALL)
SELECT advertiser_id, tag, bids, users, bids / own AS share,
       (bids / own) / (sum(bids) OVER (PARTITION BY tag) / (SELECT count(*) FROM b)) AS lift
FROM s JOIN n USING (advertiser_id)
"""

RANKED_KEY_LINES_SQL = f"""
WITH c AS ({KEY_COUNTS_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, CAST(bid_ts AS VARCHAR)) AS INTEGER) AS rank,
                      CAST(bid_ts AS VARCHAR) AS key, count FROM c)
WHERE rank <= 100
"""
