"""Packet-traffic monitor, batch form: rules, per-tick traffic, rolling
measures, activity sessions, rate and volume incidents and window statistics.

Time is cut into ticks of ``tick_seconds`` (1 by default). For one address
with rate rule (Vt, Pt) and volume rule (Vl, Pl), H = max(Pt, Pl):

* b(t) is the address's bytes in tick t (0 when idle); total(t, P) sums b over
  the last P ticks.
* A session starts at the first active tick and at every active tick more
  than H ticks after the previous one; it ends when the retained history of H
  ticks holds only zeros (the eviction tick).
* The rate rule observes total(t, Pt) div min(Pt, t - s + 1), s being the
  session start; the volume rule observes total(t, Pl).
* On active ticks only, an incident is emitted when ``observed > V`` differs
  from the address's flag. In edge mode the flag is the previous active
  tick's outcome in the session; in latched mode it turns true at the first
  incident and stays so for the session.

Scale design. Packets are deduplicated and summed per (address, tick) in one
shuffle. Rolling sums with per-address periods use running sums of +b at t
and -b at t + P events (window frames need literal bounds). Windows are not
partitioned by address alone — one address may send a third of all packets —
but by (address, time bucket). Each bucket spans B >= max(3600, 3H) ticks and
also receives copies of the previous 3H ticks, so everything that looks back
at most a few periods is computed inside the bucket. Only the session start
and the latched flags look back without bound; they come from a segmented
prefix scan over one summary row per (address, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.incidents import incident_message, stable_uuid, utc_text
from logloom.operators.scan import add_bucket_carry, local_running_max, running_max_over_buckets
from logloom.sources.tables import load

DEFAULT_IP = "NULL"          # rule rows for this address text are the defaults
RATE, VOLUME = 1, 2          # rule type codes: 1 = rate (Threshold), 2 = volume (Limit)
RULE_CATEGORIES = {RATE: "Threshold", VOLUME: "Limit"}
RATE_TYPES = ("ThresholdExceed", "ThresholdNorm")
VOLUME_TYPES = ("LimitExceed", "LimitNorm")
HOUR_TICKS = 3600
BUCKET_TICKS = 3600
#: Packets behind the rolling windows of one task, at most on average; it bounds the memory the windows take.
TASK_PACKETS = 100_000

RULE_COLUMNS = ["rate_value", "rate_period", "volume_value", "volume_period"]


def _floor_div(a: Column, b) -> Column:
    """Exact floor division of long columns (``div`` truncates toward zero)."""
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, b)) / b).cast("long")


def tick_of(ts: Column, tick_seconds: int = 1) -> Column:
    """floor(epoch seconds / tick_seconds), computed on exact microseconds."""
    return _floor_div(F.unix_micros(ts), F.lit(tick_seconds * 1_000_000).cast("long"))


# ---------------------------------------------------------------- packets

def is_usable() -> Column:
    """Whether a packet row is IPv4 with a positive length, of any protocol."""
    return (F.col("ip_version") == 4) & F.col("length").isNotNull() & (F.col("length") > 0)


def usable(packets: DataFrame) -> DataFrame:
    """The usable packet rows (copies not yet removed)."""
    return packets.where(is_usable())


def monitored_packets(packets: DataFrame) -> DataFrame:
    """One row per usable capture: packet_id, ts, ip (source address as stored), size, protocol."""
    return usable(packets).dropDuplicates(["packet_id"]).select(
        "packet_id", "ts", F.col("src_addr").alias("ip"), F.col("length").alias("size"), "protocol")


def quarantine(packets: DataFrame) -> DataFrame:
    """Every input row the monitor does not use, with the reason."""
    reason_basic = (
        F.when((F.col("ip_version") != 4) | F.col("ip_version").isNull(), "not_ipv4")
        .when(F.col("length").isNull() | (F.col("length") <= 0), "no_length")
    )
    tagged = packets.select("packet_id", reason_basic.alias("reason"))
    rejected = tagged.where(F.col("reason").isNotNull())
    kept = tagged.where(F.col("reason").isNull()).select("packet_id")
    copies = kept.groupBy("packet_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    extra = copies.select("packet_id", F.explode(F.array_repeat(F.lit("duplicate"), (F.col("n") - 1).cast("int"))).alias("reason"))
    return rejected.unionByName(extra)


def tick_traffic(packets: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """Bytes and packets per (ip, tick) over usable packets, each capture once.

    Raw packets are shuffled by their capture id only, which spreads evenly
    however busy an address is. Each task then sums what it holds per
    (ip, tick), so the second shuffle carries partial sums.
    """
    rows = usable(packets).select(
        "packet_id", F.col("src_addr").alias("ip"), F.col("length").alias("size"),
        tick_of(F.col("ts"), tick_seconds).alias("tick"))
    return rows.dropDuplicates(["packet_id"]).groupBy("ip", "tick").agg(
        F.sum("size").cast("long").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def window_traffic(packets: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per (window, ip): bytes, packets and the derived statistics columns."""
    per_window = tick_traffic(packets, window_seconds).withColumnRenamed("tick", "window")
    end = (F.col("window") + 1) * window_seconds
    return per_window.select(
        utc_text(end).alias("time_stamp"), "ip", "bytes", "packets",
        (F.expr("bytes div 1024") * 1024).alias("traffic_consumed"),
        F.expr("bytes div packets").cast("double").alias("average_speed"),
        (F.col("bytes") / 1048576.0).alias("megabytes"),
        (F.col("bytes") / float(window_seconds)).alias("bytes_per_second"),
    )


# ---------------------------------------------------------------- rules

def decode_rules(rules: DataFrame) -> DataFrame:
    """Rules with their category; an unknown type fails the query."""
    category = (
        F.when(F.col("type") == RATE, F.lit(RULE_CATEGORIES[RATE]))
        .when(F.col("type") == VOLUME, F.lit(RULE_CATEGORIES[VOLUME]))
        .otherwise(F.raise_error(F.concat(F.lit("unknown rule type: "), F.coalesce(F.col("type").cast("string"), F.lit("null")))).cast("string"))
    )
    return rules.select("ip", category.alias("category"), "value", "period")


def rule_violations(rules: DataFrame) -> DataFrame:
    """Every problem that makes the rules unusable; empty means usable."""
    is_default = F.col("ip") == DEFAULT_IP
    known = F.col("type").isin(RATE, VOLUME)
    cols = ["violation", "ip", "type", "value", "period"]
    unknown = rules.where(~known | F.col("type").isNull()).select(F.lit("unknown_type").alias("violation"), "ip", "type", "value", "period")
    counts = rules.agg(*[F.count_if(is_default & (F.col("type") == t)).alias(f"n{t}") for t in (RATE, VOLUME)])
    per_type = counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("type"), F.col(f"n{t}").alias("n")) for t in (RATE, VOLUME)])).alias("c"))
    bad_count = per_type.where(F.col("c.n") != 1).select(
        F.lit("default_count").alias("violation"), F.lit(DEFAULT_IP).alias("ip"), F.col("c.type").cast("int").alias("type"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("long").alias("period"))
    bad_default_period = rules.where(is_default & ~(F.col("period") > 0)).select(
        F.lit("default_period").alias("violation"), "ip", "type", "value", "period")
    negative = rules.where(~is_default & (F.col("period") < 0)).select(
        F.lit("negative_period").alias("violation"), "ip", "type", "value", "period")
    return unknown.unionByName(bad_count).unionByName(bad_default_period).unionByName(negative).select(*cols)


def _best_rule(type_code: int) -> Column:
    # Among several rules of one type the smallest value wins, then the smallest period.
    return F.min(F.when(F.col("type") == type_code, F.struct("value", "period")))


def resolved_rules(rules: DataFrame) -> DataFrame:
    """One rate and one volume rule per named address, plus a null-ip defaults row."""
    defaults = rules.where(F.col("ip") == DEFAULT_IP).agg(_best_rule(RATE).alias("r"), _best_rule(VOLUME).alias("v"))
    d_rate = defaults.select("r").scalar()
    d_volume = defaults.select("v").scalar()
    named = rules.where(F.col("ip") != DEFAULT_IP).groupBy("ip").agg(_best_rule(RATE).alias("r"), _best_rule(VOLUME).alias("v"))
    default_row = defaults.select(F.lit(None).cast("string").alias("ip"), "r", "v")
    both = named.select("ip", F.coalesce("r", d_rate).alias("r"), F.coalesce("v", d_volume).alias("v")).unionByName(default_row)
    return both.select("ip", F.col("r.value").alias("rate_value"), F.col("r.period").alias("rate_period"),
                       F.col("v.value").alias("volume_value"), F.col("v.period").alias("volume_period"))


def with_rules(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds the four rule columns by exact source address; others get the defaults.

    The rules table is a small dimension; the planner broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    defaults = resolved.where(F.col("ip").isNull())
    named = resolved.where(F.col("ip").isNotNull())
    joined = rows.join(named, "ip", "left")
    return joined.select(*rows.columns, *[F.coalesce(F.col(c), defaults.select(c).scalar()).alias(c) for c in RULE_COLUMNS])


# ---------------------------------------------------------------- rolling measures

def rolling_frame(ticks: DataFrame, bucket_ticks: int = BUCKET_TICKS, tasks: int | None = None) -> DataFrame:
    """Per (ip, active tick): rolling totals, rate, hour statistics and edge flags.

    ``ticks`` holds ip, tick, bytes, packets and the four rule columns. All of
    it is computed inside (ip, bucket) partitions; ``session_start`` here is
    only known when the session began less than 2H ticks before the bucket
    (``local_start``) — ``session_frame`` adds the exact value. ``tasks`` is the
    number of tasks that share the work; by default the session decides.
    """
    pt, pl = F.col("rate_period"), F.col("volume_period")
    h = F.greatest(pt, pl)
    q = F.least(F.lit(HOUR_TICKS).cast("long"), h)
    width = F.greatest(F.lit(bucket_ticks).cast("long"), 3 * h)
    base = ticks.select("*", h.alias("H"), q.alias("Q"), width.alias("B"))
    home = _floor_div(F.col("tick"), F.col("B"))
    last = _floor_div(F.col("tick") + 3 * F.col("H"), F.col("B"))
    copies = base.select("*", home.alias("home"), F.explode(F.sequence(home, last)).alias("bucket"))
    b = F.col("bytes")
    zero = F.lit(0).cast("long")

    def event(at, active, d_rate, d_volume, d_hour):
        return F.struct(at.alias("at"), F.lit(active).alias("active"), d_rate.alias("d_rate"),
                        d_volume.alias("d_volume"), d_hour.alias("d_hour"))

    # Rows are dealt out before they become four events each; the windows below keep this partitioning.
    events = copies.repartition(*([tasks] if tasks else []), "ip", "bucket").select(
        "ip", "bucket", "home", "bytes", "packets", *RULE_COLUMNS, "H", "Q", "B",
        F.explode(F.array(
            event(F.col("tick"), 1, b, b, b),
            event(F.col("tick") + pt, 0, -b, zero, zero),
            event(F.col("tick") + pl, 0, zero, -b, zero),
            event(F.col("tick") + F.col("Q"), 0, zero, zero, -b),
        )).alias("e"),
    ).select("*", "e.*").drop("e")

    w = Window.partitionBy("ip", "bucket").orderBy("at")
    summed = events.select(
        "*",
        F.sum("d_rate").over(w).alias("rate_total"),
        F.sum("d_volume").over(w).alias("volume_total"),
        F.sum("d_hour").over(w).alias("hour_total"),
        F.max(F.when(F.col("active") == 1, F.col("at"))).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("prev_tick"),
    ).where(F.col("active") == 1).withColumnRenamed("at", "tick")

    bucket_start = F.col("bucket") * F.col("B")
    is_new = F.col("prev_tick").isNull() | ((F.col("tick") - F.col("prev_tick")) > F.col("H"))
    wa = Window.partitionBy("ip", "bucket").orderBy("tick")
    # Session starts are trustworthy from bucket_start - 2H on (3H of history is present).
    trusted_start = F.when(is_new & (F.col("tick") >= bucket_start - 2 * F.col("H")), F.col("tick"))
    staged = summed.select("*", is_new.alias("is_new"),
                           F.max(trusted_start).over(wa.rangeBetween(Window.unboundedPreceding, 0)).alias("local_start"))
    span = F.col("tick") - F.col("local_start") + 1   # null: the session began long before
    rate = F.when(pt == 0, F.lit(0.0)).otherwise(
        F.expr("rate_total div least(rate_period, coalesce(tick - local_start + 1, rate_period))").cast("double"))
    hour_len = F.least(F.col("Q"), F.coalesce(span, F.col("Q")))
    hour_speed = F.when(hour_len == 0, F.lit(0.0)).otherwise((F.col("hour_total") / hour_len).cast("long").cast("double"))
    measured = staged.select(
        "*", rate.alias("rate"), hour_len.alias("hour_len"), hour_speed.alias("hour_speed"),
        (rate > F.col("rate_value")).alias("rate_exceeded"),
        (F.col("volume_total") > F.col("volume_value")).alias("volume_exceeded"),
    )
    # In-bucket running marks for session_frame, from home rows only (halo
    # copies lack their own history), computed here where the rows are
    # already partitioned by (ip, bucket).
    home_only = {n: F.when(F.col("bucket") == F.col("home"), e) for n, e in _session_marks().items()}
    flagged = measured.select(
        "*",
        F.lag("rate_exceeded").over(wa).alias("prev_rate_exceeded"),
        F.lag("volume_exceeded").over(wa).alias("prev_volume_exceeded"),
        *local_running_max(["ip"], "bucket", "tick", home_only, strict=True),
    ).where(F.col("bucket") == F.col("home"))
    return flagged.select(
        "ip", "tick", "bucket", "bytes", "packets", *RULE_COLUMNS, "H",
        "rate_total", "volume_total", "hour_total", "hour_len", "hour_speed", "rate",
        "is_new", "local_start", "rate_exceeded", "volume_exceeded",
        (~F.col("is_new") & F.coalesce(F.col("prev_rate_exceeded"), F.lit(False))).alias("rate_flag_edge"),
        (~F.col("is_new") & F.coalesce(F.col("prev_volume_exceeded"), F.lit(False))).alias("volume_flag_edge"),
        *[f"__local_{n}" for n in _session_marks()],
    )


def _session_marks() -> dict[str, Column]:
    """Per active tick: the tick itself where a session starts or a rule is exceeded."""
    return {
        "start_before": F.when(F.col("is_new"), F.col("tick")),
        "rate_exceeded_before": F.when(F.col("rate_exceeded"), F.col("tick")),
        "volume_exceeded_before": F.when(F.col("volume_exceeded"), F.col("tick")),
    }


def session_frame(frame: DataFrame) -> DataFrame:
    """Adds the exact ``session_start`` and the latched-mode flags.

    The frame already carries the running marks inside each (ip, bucket);
    it is checkpointed (to the session's checkpoint folder) so the per-bucket
    summary and the rows it is joined back to are the same materialised
    rows, and only that summary (one row per address and bucket) is shuffled.
    """
    frame = frame.checkpoint(eager=True)
    scanned = add_bucket_carry(frame, ["ip"], "bucket", _session_marks())
    start = F.when(F.col("is_new"), F.col("tick")).otherwise(F.col("start_before"))
    return scanned.select("*", start.alias("session_start")).select(
        "*",
        F.coalesce(F.col("rate_exceeded_before") >= F.col("session_start"), F.lit(False)).alias("rate_flag_latched"),
        F.coalesce(F.col("volume_exceeded_before") >= F.col("session_start"), F.lit(False)).alias("volume_flag_latched"),
    )


def incidents(sessions: DataFrame, rule: str, mode: str = "edge", tick_seconds: int = 1) -> DataFrame:
    """Rate (``rule='rate'``) or volume incidents in ``edge`` or ``latched`` mode."""
    if rule not in ("rate", "volume") or mode not in ("edge", "latched"):
        raise ValueError("rule must be rate or volume, mode edge or latched")
    exceed_type, norm_type = RATE_TYPES if rule == "rate" else VOLUME_TYPES
    observed = F.col("rate") if rule == "rate" else F.col("volume_total").cast("double")
    exceeded = F.col(f"{rule}_exceeded")
    flag = F.col(f"{rule}_flag_{mode}")
    kind = F.when(exceeded & ~flag, F.lit(exceed_type)).when(~exceeded & flag, F.lit(norm_type))
    rows = sessions.select("ip", "tick", observed.alias("fact_value"), F.col(f"{rule}_value").alias("threshold_value"),
                           F.col(f"{rule}_period").alias("period"), kind.alias("incident_type")).where(F.col("incident_type").isNotNull())
    return rows.select(
        stable_uuid(F.col("ip"), F.col("tick"), F.col("incident_type")).alias("incident_id"),
        utc_text((F.col("tick") + 1) * tick_seconds).alias("timestamp"),
        "ip", "incident_type", "fact_value", "threshold_value", F.col("period").cast("long").alias("period"),
    )


def alert_runs(frame: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """Episodes above a rule: longest runs of active ticks of one session whose observed value exceeds it.

    ``started`` and ``last_over`` are the ends of the run's first and last tick,
    ``ended`` that of the session's next active tick (null without one). Only
    ticks above a rule, or right after such a one, are looked at.
    """
    ticks = frame.select("ip", "tick", "bucket", F.expr(f"""inline(array(
        struct('{RULE_CATEGORIES[RATE]}' AS category, rate_exceeded AS above, rate_flag_edge AS was_above,
               rate AS observed, rate_value AS threshold_value, rate_period AS period),
        struct('{RULE_CATEGORIES[VOLUME]}' AS category, volume_exceeded AS above, volume_flag_edge AS was_above,
               CAST(volume_total AS double) AS observed, volume_value AS threshold_value, volume_period AS period)
    ))""")).where("above OR was_above").checkpoint()
    runs = running_max_over_buckets(ticks, ["ip", "category"], "bucket", "tick",
                                    {"start": F.expr("if(above AND NOT was_above, tick, NULL)")})
    per_run = runs.groupBy("ip", "category", "start").agg(
        F.expr("max(tick) FILTER (WHERE above) AS last"), F.expr("max(tick) FILTER (WHERE NOT above) AS back"),
        F.expr("count_if(above) AS over_ticks"), F.expr("max(observed) FILTER (WHERE above) AS peak_value"),
        F.max("threshold_value").alias("threshold_value"), F.max("period").cast("long").alias("period"))
    return per_run.select("ip", "category", *(
        utc_text((F.col(c) + 1) * tick_seconds).alias(name)
        for c, name in (("start", "started"), ("last", "last_over"), ("back", "ended"))),
        "over_ticks", "peak_value", "threshold_value", "period")


def speed_ranks(stats: DataFrame, k: int, slowest: bool = False) -> DataFrame:
    """The k fastest or slowest addresses per window (Spark limits each window group before the final sort)."""
    speed = F.col("average_speed")
    w = Window.partitionBy("time_stamp").orderBy(speed.asc() if slowest else speed.desc(), F.col("ip").asc())
    return stats.select("time_stamp", F.row_number().over(w).cast("int").alias("rank"), "ip", "average_speed").where(F.col("rank") <= k)


def network_windows(packets: DataFrame, window_seconds: int = 60, k: int = 3) -> DataFrame:
    """Per window: active addresses, packets and bytes, the k fastest addresses, and the k slowest (slowest last)."""
    stats = window_traffic(packets, window_seconds)
    out = stats.groupBy("time_stamp").agg(F.count(F.lit(1)).alias("addresses"), F.sum("packets").alias("packets"),
                                          F.sum("bytes").alias("bytes"))
    for name, order in (("fastest", "rank"), ("slowest", "-rank")):
        # At most k rows per window are collected.
        ranked = speed_ranks(stats, k, slowest=name == "slowest").groupBy("time_stamp").agg(F.expr(
            f"array_sort(collect_list(struct({order} AS place, ip, average_speed))) AS places"))
        out = out.join(ranked.select("time_stamp", F.expr(
            f"transform(places, x -> struct(x.ip AS ip, x.average_speed AS average_speed)) AS {name}")), "time_stamp")
    return out


def with_messages(incident_rows: DataFrame) -> DataFrame:
    return incident_rows.select("*", incident_message(
        F.col("incident_id"), F.col("timestamp"), F.col("ip"), F.col("incident_type"),
        F.col("fact_value"), F.col("threshold_value"), F.col("period")).alias("message"))


# ---------------------------------------------------------------- queries

def _packets(spark, tables_dir):
    return load(spark, tables_dir, "packets")


def _rules(spark, tables_dir):
    return load(spark, tables_dir, "traffic_rules")


def _ticks_with_rules(spark, tables_dir, tick_seconds=1):
    return with_rules(tick_traffic(_packets(spark, tables_dir), tick_seconds), resolved_rules(_rules(spark, tables_dir)))


def _rolling(spark, tables_dir):
    tasks = max(8, -(-_packets(spark, tables_dir).count() // TASK_PACKETS))
    return rolling_frame(_ticks_with_rules(spark, tables_dir), tasks=tasks)


def _sessions(spark, tables_dir):
    return session_frame(_rolling(spark, tables_dir))


def ipv4_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitored_packets(_packets(spark, tables_dir))


def packet_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(_packets(spark, tables_dir))


def scan_settings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_rules(_rules(spark, tables_dir))


def validate_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_violations(_rules(spark, tables_dir))


def resolve_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_rules(_rules(spark, tables_dir))


def attach_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = monitored_packets(_packets(spark, tables_dir)).select("packet_id", "ts", "ip", "size")
    return with_rules(rows, resolved_rules(_rules(spark, tables_dir)))


def bytes_per_tick(spark: SparkSession, tables_dir: str, tick_seconds: int = 1) -> DataFrame:
    ticks = tick_traffic(_packets(spark, tables_dir), tick_seconds)
    return ticks.select("ip", "tick", F.timestamp_seconds(F.col("tick") * tick_seconds).alias("tick_start"), "bytes", "packets")


def rolling_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _rolling(spark, tables_dir)
    return frame.select("ip", "tick", "rate_period", "rate_total", "volume_period", "volume_total")


def rolling_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sessions(spark, tables_dir).select("ip", "tick", "session_start", "rate")


def trailing_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _rolling(spark, tables_dir)
    return frame.select("ip", "tick", F.col("hour_total").alias("traffic_consumed"), F.col("hour_speed").alias("average_speed"))


def ip_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = _sessions(spark, tables_dir)
    per = sessions.groupBy("ip", "session_start").agg(
        F.max("tick").alias("session_end"), F.count(F.lit(1)).alias("active_ticks"),
        F.sum("bytes").cast("long").alias("bytes"), F.sum("packets").cast("long").alias("packets"), F.max("H").alias("H"))
    return per.select("ip", "session_start", "session_end", "active_ticks", "bytes", "packets",
                      (F.col("session_end") + F.col("H")).alias("evict_tick"))


def rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(_rolling(spark, tables_dir), "rate", "edge")


def volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(_rolling(spark, tables_dir), "volume", "edge")


def rate_alerts_latched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(_sessions(spark, tables_dir), "rate", "latched")


def volume_alerts_latched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents(_sessions(spark, tables_dir), "volume", "latched")


def incident_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _rolling(spark, tables_dir)
    return incidents(frame, "rate", "edge").unionByName(incidents(frame, "volume", "edge"))


def incident_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_messages(incident_records(spark, tables_dir)).select("ip", "timestamp", "incident_type", "message")


def window_statistics(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    return window_traffic(_packets(spark, tables_dir), window_seconds)


def top_speed_per_window(spark: SparkSession, tables_dir: str, window_seconds: int = 60, k: int = 3,
                         slowest: bool = False) -> DataFrame:
    return speed_ranks(window_traffic(_packets(spark, tables_dir), window_seconds), k, slowest)


def traffic_window_report(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    return network_windows(_packets(spark, tables_dir), window_seconds)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_runs(_rolling(spark, tables_dir))


def approx_packet_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    rows = monitored_packets(_packets(spark, tables_dir))
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return rows.groupBy("ip").agg(F.count(F.lit(1)).alias("packets"), q.alias("q")).select(
        "ip", "packets", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p99"))


def approx_distinct_peers_per_window(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    """Distinct destinations per (window, source), counted exactly.

    Groups here are small and numerous (one per address per minute), so a
    HyperLogLog++ sketch per group (kilobytes of registers at a few percent
    error) would outweigh the rows it summarises, in memory and in the
    shuffle. A two-phase distinct count dedups (window, source, destination)
    map-side, shuffles those triples (a busy source spreads over its
    destinations), then counts with partial aggregation; the exact count is
    within any error bound. Repeated captures carry the same destination, so
    no packet-level deduplication is needed first.
    """
    rows = usable(_packets(spark, tables_dir)).select(
        F.col("src_addr").alias("ip"), "dst_addr", tick_of(F.col("ts"), window_seconds).alias("window"))
    agg = rows.groupBy("window", "ip").agg(F.count_distinct("dst_addr").alias("peers"))
    return agg.select(utc_text((F.col("window") + 1) * window_seconds).alias("time_stamp"), "ip",
                      F.greatest(F.col("peers"), F.lit(1)).cast("long").alias("peers"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views ``packets`` and ``traffic_rules``. They state
# the same results by brute force: a self-join for rolling sums and windows
# over whole addresses for sessions and flags.

MONITORED_SQL = """
SELECT packet_id, ts, ip, size, protocol FROM (
  SELECT packet_id, ts, src_addr AS ip, length AS size, protocol,
         row_number() OVER (PARTITION BY packet_id) AS k
  FROM packets WHERE ip_version = 4 AND length > 0) WHERE k = 1
"""

QUARANTINE_SQL = """
SELECT packet_id, reason FROM (
  SELECT packet_id,
         CASE WHEN ip_version IS NULL OR ip_version <> 4 THEN 'not_ipv4'
              WHEN length IS NULL OR length <= 0 THEN 'no_length'
              WHEN row_number() OVER (PARTITION BY packet_id, (ip_version = 4 AND length > 0)) > 1 THEN 'duplicate'
         END AS reason
  FROM packets) WHERE reason IS NOT NULL
"""

DECODED_RULES_SQL = """
SELECT ip, CASE type WHEN 1 THEN 'Threshold' WHEN 2 THEN 'Limit' END AS category, value, period FROM traffic_rules
"""

RESOLVED_RULES_SQL = """
WITH best AS (SELECT ip, type, value, period FROM (
        SELECT *, row_number() OVER (PARTITION BY ip, type ORDER BY value, period) AS k FROM traffic_rules) WHERE k = 1),
     d AS (SELECT max(value) FILTER (WHERE type = 1) AS rv, max(period) FILTER (WHERE type = 1) AS rp,
                  max(value) FILTER (WHERE type = 2) AS vv, max(period) FILTER (WHERE type = 2) AS vp
           FROM best WHERE ip = 'NULL'),
     n AS (SELECT ip, max(value) FILTER (WHERE type = 1) AS rv, max(period) FILTER (WHERE type = 1) AS rp,
                  max(value) FILTER (WHERE type = 2) AS vv, max(period) FILTER (WHERE type = 2) AS vp
           FROM best WHERE ip <> 'NULL' GROUP BY ip)
SELECT n.ip, coalesce(n.rv, d.rv) AS rate_value, coalesce(n.rp, d.rp) AS rate_period,
       coalesce(n.vv, d.vv) AS volume_value, coalesce(n.vp, d.vp) AS volume_period FROM n, d
UNION ALL SELECT NULL, rv, rp, vv, vp FROM d
"""

ATTACHED_SQL = f"""
WITH m AS ({MONITORED_SQL}), r AS ({RESOLVED_RULES_SQL}), d AS (SELECT * FROM r WHERE ip IS NULL)
SELECT m.packet_id, m.ts, m.ip, m.size,
       coalesce(r.rate_value, d.rate_value) AS rate_value, coalesce(r.rate_period, d.rate_period) AS rate_period,
       coalesce(r.volume_value, d.volume_value) AS volume_value, coalesce(r.volume_period, d.volume_period) AS volume_period
FROM m LEFT JOIN r ON m.ip = r.ip, d
"""

TICKS_SQL = f"""
WITH m AS ({MONITORED_SQL})
SELECT ip, epoch_us(ts) // 1000000 AS tick, make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS tick_start,
       CAST(sum(size) AS BIGINT) AS bytes, count(*) AS packets
FROM m GROUP BY ip, epoch_us(ts) // 1000000
"""

_ROLLING_CTE = f"""
WITH t AS ({TICKS_SQL}), r AS ({RESOLVED_RULES_SQL}), d AS (SELECT * FROM r WHERE ip IS NULL),
tr AS (SELECT t.ip, t.tick, t.bytes, t.packets,
              coalesce(r.rate_value, d.rate_value) AS rv, coalesce(r.rate_period, d.rate_period) AS rp,
              coalesce(r.volume_value, d.volume_value) AS vv, coalesce(r.volume_period, d.volume_period) AS vp,
              greatest(coalesce(r.rate_period, d.rate_period), coalesce(r.volume_period, d.volume_period)) AS h
       FROM t LEFT JOIN r ON t.ip = r.ip, d),
roll AS (SELECT a.ip, a.tick, any_value(a.bytes) AS bytes, any_value(a.packets) AS packets,
                any_value(a.rv) AS rv, any_value(a.rp) AS rp, any_value(a.vv) AS vv, any_value(a.vp) AS vp, any_value(a.h) AS h,
                CAST(coalesce(sum(b.bytes) FILTER (WHERE b.tick > a.tick - a.rp), 0) AS BIGINT) AS rate_total,
                CAST(coalesce(sum(b.bytes) FILTER (WHERE b.tick > a.tick - a.vp), 0) AS BIGINT) AS volume_total,
                CAST(coalesce(sum(b.bytes) FILTER (WHERE b.tick > a.tick - least(3600, a.h)), 0) AS BIGINT) AS hour_total
         FROM tr a JOIN tr b ON a.ip = b.ip AND b.tick <= a.tick AND b.tick > a.tick - a.h
         GROUP BY a.ip, a.tick
         UNION ALL
         SELECT ip, tick, bytes, packets, rv, rp, vv, vp, h, 0, 0, 0 FROM tr WHERE h = 0),
s1 AS (SELECT *, lag(tick) OVER (PARTITION BY ip ORDER BY tick) AS prev FROM roll),
s2 AS (SELECT *, max(CASE WHEN prev IS NULL OR tick - prev > h THEN tick END)
                  OVER (PARTITION BY ip ORDER BY tick ROWS UNBOUNDED PRECEDING) AS s FROM s1),
s3 AS (SELECT *, CAST(CASE WHEN rp = 0 THEN 0 ELSE rate_total // least(rp, tick - s + 1) END AS DOUBLE) AS rate FROM s2),
s4 AS (SELECT *, rate > rv AS rx, volume_total > vv AS vx FROM s3),
s5 AS (SELECT *,
          coalesce(lag(rx) OVER (PARTITION BY ip, s ORDER BY tick), false) AS rflag_edge,
          coalesce(lag(vx) OVER (PARTITION BY ip, s ORDER BY tick), false) AS vflag_edge,
          coalesce(bool_or(rx) OVER (PARTITION BY ip, s ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS rflag_latched,
          coalesce(bool_or(vx) OVER (PARTITION BY ip, s ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS vflag_latched
       FROM s4)
"""

ROLLING_TOTAL_SQL = _ROLLING_CTE + """
SELECT ip, tick, rp AS rate_period, rate_total, vp AS volume_period, volume_total FROM s5
"""

ROLLING_RATE_SQL = _ROLLING_CTE + "SELECT ip, tick, s AS session_start, rate FROM s5"

TRAILING_HOUR_SQL = _ROLLING_CTE + """
SELECT ip, tick, hour_total AS traffic_consumed,
       CAST(CASE WHEN least(3600, h, tick - s + 1) = 0 THEN 0 ELSE hour_total // least(3600, h, tick - s + 1) END AS DOUBLE) AS average_speed
FROM s5
"""

SESSIONS_SQL = _ROLLING_CTE + """
SELECT ip, s AS session_start, max(tick) AS session_end, count(*) AS active_ticks, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(packets) AS BIGINT) AS packets, max(tick) + max(h) AS evict_tick
FROM s5 GROUP BY ip, s
"""


def _incidents_sql(rule: str, mode: str) -> str:
    x, flag = ("rx", f"rflag_{mode}") if rule == "rate" else ("vx", f"vflag_{mode}")
    up, down = RATE_TYPES if rule == "rate" else VOLUME_TYPES
    fact, value, period = ("rate", "rv", "rp") if rule == "rate" else ("CAST(volume_total AS DOUBLE)", "vv", "vp")
    return f"""
SELECT ip, tick, {fact} AS fact_value, {value} AS threshold_value, {period} AS period,
       CASE WHEN {x} AND NOT {flag} THEN '{up}' WHEN NOT {x} AND {flag} THEN '{down}' END AS incident_type
FROM s5 WHERE ({x} AND NOT {flag}) OR (NOT {x} AND {flag})
"""


def _incident_rows_sql(inner: str) -> str:
    return f"""
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS incident_id,
       strftime(make_timestamp((tick + 1) * 1000000), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       ip, incident_type, fact_value, threshold_value, period
FROM (SELECT *, md5(ip || '|' || tick || '|' || incident_type) AS h FROM ({inner}))
"""


RATE_ALERTS_SQL = _ROLLING_CTE + _incident_rows_sql(_incidents_sql("rate", "edge"))
VOLUME_ALERTS_SQL = _ROLLING_CTE + _incident_rows_sql(_incidents_sql("volume", "edge"))
RATE_ALERTS_LATCHED_SQL = _ROLLING_CTE + _incident_rows_sql(_incidents_sql("rate", "latched"))
VOLUME_ALERTS_LATCHED_SQL = _ROLLING_CTE + _incident_rows_sql(_incidents_sql("volume", "latched"))
INCIDENTS_SQL = _ROLLING_CTE + _incident_rows_sql(_incidents_sql("rate", "edge") + " UNION ALL " + _incidents_sql("volume", "edge"))
INCIDENT_MESSAGES_SQL = _ROLLING_CTE + f"""
SELECT ip, timestamp, incident_type,
       'Incident(uuid=' || incident_id || ', timestamp=' || timestamp || ', ip=' || ip || ', incidentType=' || incident_type
       || ', factValue=' || CAST(fact_value AS VARCHAR) || ', thresholdValue=' || CAST(threshold_value AS VARCHAR)
       || ', period=' || period || ')' AS message
FROM ({_incident_rows_sql(_incidents_sql("rate", "edge") + " UNION ALL " + _incidents_sql("volume", "edge"))})
"""

DISTINCT_PEERS_SQL = """
SELECT strftime(make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000), '%Y-%m-%dT%H:%M:%S') AS time_stamp,
       src_addr AS ip, greatest(count(DISTINCT dst_addr), 1) AS peers
FROM packets WHERE ip_version = 4 AND length > 0
GROUP BY 1, 2
"""

WINDOW_STATISTICS_SQL = f"""
WITH m AS ({MONITORED_SQL}),
w AS (SELECT ip, epoch_us(ts) // 60000000 AS win, CAST(sum(size) AS BIGINT) AS bytes, count(*) AS packets FROM m GROUP BY ALL)
SELECT strftime(make_timestamp((win + 1) * 60000000), '%Y-%m-%dT%H:%M:%S') AS time_stamp, ip, bytes, packets,
       (bytes // 1024) * 1024 AS traffic_consumed, CAST(bytes // packets AS DOUBLE) AS average_speed,
       bytes / 1048576.0 AS megabytes, bytes / 60.0 AS bytes_per_second
FROM w
"""

TOP_SPEED_SQL = f"""
SELECT * FROM (
  SELECT time_stamp, CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY average_speed DESC, ip) AS INTEGER) AS rank, ip, average_speed
  FROM ({WINDOW_STATISTICS_SQL})) WHERE rank <= 3
"""

NETWORK_WINDOWS_SQL = f"""
SELECT time_stamp, count(*) AS addresses, CAST(sum(packets) AS BIGINT) AS packets, CAST(sum(bytes) AS BIGINT) AS bytes,
       list({{'ip': ip, 'average_speed': average_speed}} ORDER BY average_speed DESC, ip)[1:3] AS fastest,
       list_reverse(list({{'ip': ip, 'average_speed': average_speed}} ORDER BY average_speed, ip)[1:3]) AS slowest
FROM ({WINDOW_STATISTICS_SQL}) GROUP BY time_stamp
"""

ALERT_RUNS_SQL = _ROLLING_CTE + """,
o AS (SELECT ip, 'Threshold' AS category, tick, rx AS above, rflag_edge AS was_above, rate AS observed, rv AS value, rp AS period FROM s5
      UNION ALL SELECT ip, 'Limit', tick, vx, vflag_edge, CAST(volume_total AS DOUBLE), vv, vp FROM s5),
n AS (SELECT *, count(*) FILTER (WHERE above AND NOT was_above) OVER (PARTITION BY ip, category ORDER BY tick) AS run FROM o),
e AS (SELECT ip, category, min(tick) AS first, max(tick) FILTER (WHERE above) AS last, max(tick) FILTER (WHERE NOT above) AS back,
             count(*) FILTER (WHERE above) AS over_ticks, max(observed) FILTER (WHERE above) AS peak_value,
             any_value(value) AS threshold_value, any_value(period) AS period
      FROM n WHERE above OR was_above GROUP BY ip, category, run)
SELECT ip, category, strftime(make_timestamp((first + 1) * 1000000), '%Y-%m-%dT%H:%M:%S') AS started,
       strftime(make_timestamp((last + 1) * 1000000), '%Y-%m-%dT%H:%M:%S') AS last_over,
       strftime(make_timestamp((back + 1) * 1000000), '%Y-%m-%dT%H:%M:%S') AS ended,
       over_ticks, peak_value, threshold_value, period
FROM e
"""


# ---------------------------------------------------------------- catalog tables

SETTINGS_DDL = "ip string, type int, value double, period bigint"


def setup_tables(spark: SparkSession, rules: DataFrame, settings_table: str = "settings",
                 statistics_table: str = "statistics_by_hour") -> DataFrame:
    """Creates the rules and statistics tables, loads the rules, empties the statistics.

    Loading overwrites, so running setup twice leaves the same rules.
    Returns the settings table as stored.
    """
    from logloom.streaming.traffic import create_statistics_table

    spark.sql(f"CREATE TABLE IF NOT EXISTS {settings_table} ({SETTINGS_DDL}) USING parquet")
    create_statistics_table(spark, statistics_table)
    rules.select("ip", F.col("type").cast("int"), F.col("value").cast("double"), F.col("period").cast("long")) \
        .write.insertInto(settings_table, overwrite=True)
    spark.sql(f"TRUNCATE TABLE {statistics_table}")
    spark.catalog.refreshTable(settings_table)
    return spark.table(settings_table)


def append_window_statistics(spark: SparkSession, packets: DataFrame, statistics_table: str = "statistics_by_hour",
                             window_seconds: int = 60) -> DataFrame:
    """Batch form of the statistics sink: appends every window's per-address
    statistics of ``packets`` to ``statistics_table`` (created when missing)
    and returns the table. Rows already in the table stay.
    """
    from logloom.streaming.traffic import create_statistics_table

    create_statistics_table(spark, statistics_table)
    stats = window_traffic(packets, window_seconds).select("time_stamp", "ip", "traffic_consumed", "average_speed")
    stats.write.mode("append").insertInto(statistics_table)
    spark.catalog.refreshTable(statistics_table)
    return spark.table(statistics_table)


def traffic_tables_setup_job(spark: SparkSession, tables_dir: str, settings_table: str = "settings",
                             statistics_table: str = "statistics_by_hour") -> DataFrame:
    return setup_tables(spark, _rules(spark, tables_dir), settings_table, statistics_table)


def alerts_to_topic(spark: SparkSession, tables_dir: str, topic: str = "alerts",
                    kafka_servers: str | None = None) -> DataFrame:
    """Sends every incident's message to ``topic``, or prints it without ``kafka_servers``.

    Returns the records sent (topic, no key, message), which are checkpointed
    so that they are worked out once.
    """
    from logloom.streaming.traffic import alert_records, publish

    records = alert_records(with_messages(incident_records(spark, tables_dir)), topic).checkpoint()
    publish(records, kafka_servers)
    return records

ROLLING_STATE_SQL = _ROLLING_CTE + """
SELECT ip, tick, s AS session_start, rate_total, volume_total, rate FROM s5
"""

STATISTICS_TABLE_SQL = f"""
SELECT time_stamp, ip, traffic_consumed, average_speed FROM ({WINDOW_STATISTICS_SQL})
"""

SETTINGS_TABLE_SQL = "SELECT ip, type, value, period FROM traffic_rules"

ALERT_RECORDS_SQL = _ROLLING_CTE + f"""
SELECT 'alerts' AS topic, CAST(NULL AS VARCHAR) AS key, message AS value FROM ({INCIDENT_MESSAGES_SQL.replace(_ROLLING_CTE, '')})
"""
