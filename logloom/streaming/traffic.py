"""Packet-stream monitor: per-tick traffic, rolling per-address state with
rate and volume incidents, and per-window statistics.

Packets arrive as Parquet files in event-time disorder. Every job keeps IPv4
packets with a positive length, drops repeated captures (same packet_id), and is
restartable from its checkpoint. Packets count however late they are, up to the
``watermark`` each job takes; set it longer than the greatest lateness. Ticks and
windows close once the watermark passes them; after the last packet,
``sources.packets.end_capture`` closes those still open.

What a job has to remember of single packets lies in Parquet files, not in stream state: a
batch is joined with the packets that came before it, which costs far less than a look-up per packet
(``follow_packets``). Each batch writes folders of its own and reads only those of earlier
batches, so a replayed batch gives the same rows.

The rolling state is a second query over the closed ticks. It keeps per-address
state with ``applyInPandasWithState``, in groups of addresses: the last H active
ticks, the session start and the previous tick's outcomes. Ticks of later
batches are always later than every tick closed before, so each tick is evaluated
once, in order, exactly as the batch form does. An event-time timeout at the
address's eviction tick drops its state. A busy address sends at most one row
per second into this step.
"""
from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from logloom.functions.incidents import stable_uuid, utc_text
from logloom.plans import traffic as batch
from logloom.sources.packets import stream_packets
from logloom.streaming.sinks import (BATCH_COLUMN, batch_folder_writer, init_folder, read_batches, run_until_caught_up,
                                     state_on_disk, total_per_key)

log = logging.getLogger(__name__)

WATERMARK = "1 hour"


#: Stands for a missing packet_id: packets without one are copies of one another, as in the batch form.
NO_ID = -(2**63)


def _start(df: DataFrame, mode: str, writer, checkpoint_path: str):
    with state_on_disk(df.sparkSession):
        return (df.writeStream.outputMode(mode).foreachBatch(writer)
                .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def follow_packets(spark: SparkSession, packets_path: str, checkpoint_path: str, write: Callable[[DataFrame, DataFrame, int], None],
                   seconds: int = 1, files_per_batch: int | None = None, watermark: str = WATERMARK) -> None:
    """Runs over the packet files now present and hands each batch to ``write(new, closed, batch_id)``.

    Both tables have ``packet_id, ip, window, size``, the window being a number of ``seconds`` since
    1970. ``new`` has the batch's usable packets without copies of earlier ones, ``closed`` all packets of the windows that the
    watermark has passed with this batch. Packets of windows closed before are too late and left out.
    """
    kept, times = f"{checkpoint_path}/packets", f"{checkpoint_path}/packet-times"
    init_folder(spark, kept, "packet_id long, ip string, window long, size long")
    init_folder(spark, times, "ts timestamp")

    def first_open(last_batch: int) -> int:
        """The first window that the watermark has not passed after a batch."""
        passed = batch.tick_of(F.max("ts") - F.expr(f"INTERVAL {watermark}"), seconds)
        first = read_batches(spark, times).where(F.col(BATCH_COLUMN) <= last_batch).agg(passed).first()[0]
        return NO_ID if first is None else first

    def each(rows: DataFrame, batch_id: int) -> None:
        # An end-of-capture record has neither an id nor a size; only its time counts.
        (rows.where(batch.is_usable() | F.col("packet_id").isNull()).agg(F.max("ts").alias("ts"))
         .write.mode("overwrite").parquet(f"{times}/{BATCH_COLUMN}={batch_id}"))
        before, now = first_open(batch_id - 1), first_open(batch_id)
        still_open = read_batches(spark, kept).where(F.col("window") >= before)
        packets = rows.where(batch.is_usable()).select(
            F.coalesce("packet_id", F.lit(NO_ID)).alias("packet_id"), F.col("src_addr").alias("ip"),
            batch.tick_of(F.col("ts"), seconds).alias("window"), F.col("length").alias("size")).where(F.col("window") >= before)
        (packets.dropDuplicates(["packet_id"])
         .join(still_open.where(F.col(BATCH_COLUMN) < batch_id).select("packet_id"), "packet_id", "left_anti")
         .write.mode("overwrite").parquet(f"{kept}/{BATCH_COLUMN}={batch_id}"))
        still_open = read_batches(spark, kept).where((F.col("window") >= before) & (F.col(BATCH_COLUMN) <= batch_id))
        write(still_open.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN),
              still_open.where(F.col("window") < now).drop(BATCH_COLUMN), batch_id)

    run_until_caught_up(_start(stream_packets(spark, packets_path, files_per_batch), "append", each,
                               f"{checkpoint_path}/packets-checkpoint"))


def per_window(packets: DataFrame) -> DataFrame:
    return packets.groupBy("ip", "window").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("packets"))


# ---------------------------------------------------------------- per-tick traffic

def bytes_per_tick_stream(spark: SparkSession, packets_path: str, output_path: str, checkpoint_path: str,
                          files_per_batch: int | None = None, watermark: str = WATERMARK) -> DataFrame:
    """Bytes and packets per (ip, one-second tick); late rows within the watermark add to their tick."""
    init_folder(spark, output_path, "ip string, tick long, bytes long, packets long")
    write = batch_folder_writer(output_path)
    follow_packets(spark, packets_path, checkpoint_path,
                   lambda new, closed, batch_id: write(per_window(new).withColumnRenamed("window", "tick"), batch_id),
                   files_per_batch=files_per_batch, watermark=watermark)
    totals = total_per_key(spark, output_path, ["ip", "tick"])
    return totals.select("ip", "tick", F.timestamp_seconds("tick").alias("tick_start"), "bytes", "packets")


# ---------------------------------------------------------------- rolling state

#: Addresses share state rows by hash, as a call of the state function costs far more than an address in it.
#: Checkpoints depend on this number.
STATE_GROUPS = 1024

#: One entry per address of the group; the histories stand one after another, each of ``hist_sizes`` ticks.
STATE_SCHEMA = T.StructType([
    T.StructField("ips", T.ArrayType(T.StringType())),
    T.StructField("last_active", T.ArrayType(T.LongType())),
    T.StructField("evict_ticks", T.ArrayType(T.LongType())),
    T.StructField("session_starts", T.ArrayType(T.LongType())),
    T.StructField("rate_exceeded", T.ArrayType(T.BooleanType())),
    T.StructField("volume_exceeded", T.ArrayType(T.BooleanType())),
    T.StructField("hist_sizes", T.ArrayType(T.LongType())),
    T.StructField("hist_ticks", T.ArrayType(T.LongType())),
    T.StructField("hist_bytes", T.ArrayType(T.LongType())),
])

TICK_SUMS_DDL = "ip string, tick long, bytes long"
#: Before every tick.
NEVER = -(2**62)

OUTPUT_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("tick", T.LongType()),
    T.StructField("session_start", T.LongType()),
    T.StructField("rate_total", T.LongType()),
    T.StructField("volume_total", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("rate_value", T.DoubleType()),
    T.StructField("rate_period", T.LongType()),
    T.StructField("volume_value", T.DoubleType()),
    T.StructField("volume_period", T.LongType()),
    T.StructField("rate_incident", T.StringType()),
    T.StructField("volume_incident", T.StringType()),
])


def _monitor(key, batches: Iterator[pd.DataFrame], state):
    """State function over the closed ticks of a group of addresses, each with a state of its own.

    Rules come with the ticks, so a restart with edited rules applies them from
    the next tick on; a longer period then fills up over time. An address is
    forgotten once the watermark has passed its eviction tick, when its history holds only zeros.
    All ticks of the group are evaluated together, as columns in the order of address and time.
    """
    held = state.get if state.exists else [()] * len(STATE_SCHEMA)
    kinds = [object, *[np.int64] * 3, bool, bool, *[np.int64] * 3]
    ips, last, evict, start, rate_over, volume_over, sizes, hist_ticks, hist_bytes = (np.array(x, k) for x, k in zip(held, kinds))
    rows = pd.concat(batches) if not state.hasTimedOut else pd.DataFrame()
    wm_ticks = state.getCurrentWatermarkMs() // 1000
    alive, owner = evict > wm_ticks, np.repeat(np.arange(len(ips)), sizes)
    if len(rows):
        # Known addresses come first and keep their places.
        place, names = pd.factorize(np.concatenate([ips, rows["ip"].to_numpy(object)]), use_na_sentinel=False)
        names = np.where(pd.isna(names), None, names).astype(object)
        more = len(names) - len(ips)
        ips, place = names, place[len(ips):]
        last, start, evict = (np.append(x, np.full(more, NEVER)) for x in (last, start, evict))
        alive, rate_over, volume_over = (np.append(x, np.zeros(more, bool)) for x in (alive, rate_over, volume_over))
        first = np.unique(place, return_index=True)
        rules = np.zeros((4, len(ips)))
        rules[:, first[0]] = rows[batch.RULE_COLUMNS].to_numpy(float)[first[1]].T
        out, active, after, history = _evaluate(place, rows["tick"].to_numpy(np.int64), rows["bytes"].to_numpy(np.int64), rules,
                                                (last, start, rate_over, volume_over), (owner, hist_ticks, hist_bytes))
        last[active], evict[active], start[active], rate_over[active], volume_over[active] = after
        alive[active] = True
        others = ~np.isin(owner, active)
        owner, hist_ticks, hist_bytes = (np.append(x[others], y) for x, y in zip((owner, hist_ticks, hist_bytes), history))
        if len(out["tick"]):
            yield pd.DataFrame({"ip": ips[out.pop("place")], **out})
    if alive.any():
        order = np.argsort(owner, kind="stable")
        order = order[alive[owner[order]]]
        sizes = np.bincount(owner[order], minlength=len(ips))
        kept = [x[alive].tolist() for x in (ips, last, evict, start, rate_over, volume_over, sizes)]
        state.update((*kept, hist_ticks[order].tolist(), hist_bytes[order].tolist()))
        state.setTimeoutTimestamp(int(max(evict[alive].min(), wm_ticks + 1)) * 1000)
    elif state.exists:
        state.remove()


def _evaluate(place: np.ndarray, tick: np.ndarray, size: np.ndarray, rules: np.ndarray, past: tuple, history: tuple) -> tuple:
    """Evaluates closed ticks (edge mode, one-second ticks) of the addresses at ``place``.

    ``rules`` and ``past`` (last active tick, session start, outcomes) have an entry for every address. Returns the output
    columns, the places of the addresses with new ticks, what to remember of these, and their history.
    """
    last, start, rate_over, volume_over = past
    fresh = tick > last[place]   # others are evaluated already
    place, tick, size = place[fresh], tick[fresh], size[fresh]
    active = np.unique(place)
    mine = np.isin(history[0], active)
    is_new = np.append(np.zeros(mine.sum(), bool), np.ones(len(place), bool))
    place, tick, size = (np.append(x[mine], y) for x, y in zip(history, (place, tick, size)))
    if not len(active):
        return {"tick": tick}, active, [active] * 5, (place, tick, size)
    order = np.lexsort((tick, place))
    place, tick, size, is_new = place[order], tick[order], size[order], is_new[order]
    vt, vl = rules[0, place], rules[2, place]
    pt, pl = rules[1, place].astype(np.int64), rules[3, place].astype(np.int64)
    h = np.maximum(pt, pl)

    from_address = np.diff(place, prepend=-1) != 0
    first_new = is_new & (from_address | ~np.append(False, is_new[:-1]))
    begins = is_new & (tick - np.where(first_new, last[place], np.append(0, tick[:-1])) > h)
    session = np.cumsum(from_address | begins) - 1
    starts = np.where(begins, tick, start[place])[from_address | begins][session]
    # Sessions lie one after another on a line, further apart than any period reaches.
    span = int(tick.max() - tick.min()) + 1
    line = session * (2 * span + 1) + tick - tick.min()
    sums = np.append(0, np.cumsum(size))

    def within(period: np.ndarray) -> np.ndarray:
        """The first place of the last ``period`` ticks of a session."""
        return np.searchsorted(line, line - np.minimum(period, span), "right")

    ends = np.arange(1, len(tick) + 1)
    rate_total, volume_total = sums[ends] - sums[within(pt)], sums[ends] - sums[within(pl)]
    rate = (rate_total // np.maximum(np.minimum(pt, tick - starts + 1), 1)).astype(float)

    def incidents(over: np.ndarray, past_over: np.ndarray, exceeded: str, normal: str) -> np.ndarray:
        before = np.where(first_new, past_over[place], np.append(False, over[:-1])) & ~begins
        return np.array([None, exceeded, normal], object)[np.where(over & ~before, 1, np.where(before & ~over, 2, 0))]

    now_rate, now_volume = rate > vt, volume_total > vl
    out = {"place": place, "tick": tick, "session_start": starts, "rate_total": rate_total, "volume_total": volume_total, "rate": rate,
           "rate_value": vt, "rate_period": pt, "volume_value": vl, "volume_period": pl,
           "rate_incident": incidents(now_rate, rate_over, "ThresholdExceed", "ThresholdNorm"),
           "volume_incident": incidents(now_volume, volume_over, "LimitExceed", "LimitNorm")}
    end = np.flatnonzero(np.append(from_address[1:], True))
    after = [x[end] for x in (tick, tick + h + 1, starts, now_rate, now_volume)]
    # The ticks within the last h are the retained history.
    recent = ends > np.repeat(within(h)[end], np.diff(end, prepend=-1))
    return {k: v[is_new] for k, v in out.items()}, active, after, (place[recent], tick[recent], size[recent])


def rolling_state(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Streaming rows of the monitor, one per (ip, closed active tick).

    ``ticks`` is the stream of closed ticks. Rules are validated by the
    caller and joined as a static dimension (broadcast by the planner when
    small); the single default row is taken as literals.
    """
    resolved = batch.resolved_rules(rules)
    defaults = resolved.where(F.col("ip").isNull()).collect()
    if len(defaults) != 1:
        raise ValueError("the rules need exactly one default row per type")
    d = defaults[0]
    # Every tick closed by a later batch is later than all earlier ones, so no
    # delay is needed; the watermark only drives the eviction timeouts.
    timed = ticks.select("ip", "tick", "bytes", F.timestamp_seconds("tick").alias("tick_start")) \
        .withWatermark("tick_start", "0 seconds")
    named = resolved.where(F.col("ip").isNotNull())
    joined = timed.join(named, "ip", "left").select(
        "ip", "tick", "bytes", "tick_start", F.expr(f"pmod(xxhash64(ip), {STATE_GROUPS})").alias("addresses"),
        *[F.coalesce(F.col(c), F.lit(d[c])).alias(c) for c in batch.RULE_COLUMNS])
    return joined.groupBy("addresses").applyInPandasWithState(
        _monitor, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _monitor_rows(spark: SparkSession, packets_path: str, rules: DataFrame, checkpoint_path: str,
                  files_per_batch: int | None, watermark: str) -> DataFrame:
    """Sums and closes the ticks of the packet files now present; returns the monitor's stream over them.

    The ticks and all checkpoints live below ``checkpoint_path``.
    """
    rules = validated(rules)
    ticks_path = f"{checkpoint_path}/closed-ticks"
    init_folder(spark, ticks_path, TICK_SUMS_DDL)
    write = batch_folder_writer(ticks_path)
    follow_packets(spark, packets_path, checkpoint_path,
                   lambda new, closed, batch_id: write(per_window(closed).select("ip", F.col("window").alias("tick"), "bytes"), batch_id),
                   files_per_batch=files_per_batch, watermark=watermark)
    ticks = spark.readStream.schema(TICK_SUMS_DDL).option("recursiveFileLookup", "true").parquet(ticks_path)
    return rolling_state(ticks, rules)


def validated(rules: DataFrame) -> DataFrame:
    """Fails before any stream starts when the rules have violations."""
    problems = batch.rule_violations(rules).collect()
    if problems:
        raise ValueError(f"alert rules are not usable: {[tuple(p) for p in problems]}")
    return rules


def rolling_state_stream(spark: SparkSession, packets_path: str, rules: DataFrame, output_path: str,
                         checkpoint_path: str, files_per_batch: int | None = None,
                         watermark: str = WATERMARK) -> DataFrame:
    """Runs the monitor over the packet files now present; returns every emitted rolling row."""
    state_rows = _monitor_rows(spark, packets_path, rules, checkpoint_path, files_per_batch, watermark)
    init_folder(spark, output_path, OUTPUT_SCHEMA)
    run_until_caught_up(_start(state_rows, "append", batch_folder_writer(output_path), f"{checkpoint_path}/monitor"))
    return read_batches(spark, output_path).drop("batch_id")


def incidents_of(state_rows: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """Incident rows (with id, UTC tick-end time and message) from monitor rows."""
    both = state_rows.select("ip", "tick", F.explode(F.array(
        F.struct(F.col("rate_incident").alias("incident_type"), F.col("rate").alias("fact_value"),
                 F.col("rate_value").alias("threshold_value"), F.col("rate_period").alias("period")),
        F.struct(F.col("volume_incident").alias("incident_type"), F.col("volume_total").cast("double").alias("fact_value"),
                 F.col("volume_value").alias("threshold_value"), F.col("volume_period").alias("period")),
    )).alias("i")).where(F.col("i.incident_type").isNotNull())
    rows = both.select(
        stable_uuid(F.col("ip"), F.col("tick"), F.col("i.incident_type")).alias("incident_id"),
        utc_text((F.col("tick") + 1) * tick_seconds).alias("timestamp"),
        "ip", F.col("i.incident_type").alias("incident_type"), F.col("i.fact_value").alias("fact_value"),
        F.col("i.threshold_value").alias("threshold_value"), F.col("i.period").cast("long").alias("period"),
    )
    return batch.with_messages(rows)


def alert_records(incidents: DataFrame, topic: str = "alerts") -> DataFrame:
    """Message-bus records: the topic, no key, the incident's message as value."""
    return incidents.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("message").alias("value"))


def publish(records: DataFrame, kafka_servers: str | None) -> None:
    """Sends records to Kafka (all replicas acknowledge, no retries) or prints them.

    Printing happens in the tasks that hold the records, not on the driver.
    """
    if kafka_servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("kafka.acks", "all").option("kafka.retries", "0").save())
    else:
        records.select("value").foreachPartition(_print_values)


def _print_values(rows) -> None:
    for r in rows:
        print(r.value, flush=True)


def traffic_alert_stream(spark: SparkSession, packets_path: str, rules: DataFrame, output_path: str,
                         checkpoint_path: str, kafka_servers: str | None = None,
                         files_per_batch: int | None = None, watermark: str = WATERMARK) -> DataFrame:
    """Validates the rules, monitors the packet files and emits each incident once.

    Each batch's incidents are written to the batch's folder before they are
    published, so a replayed batch rewrites the same rows. The ids of what was
    published are kept beside the checkpoint, and a replayed batch sends only the
    rest. Should the job stop between sending and keeping the ids, messages can
    repeat; consumers tell them by their incident id. The returned DataFrame is
    the incident table.
    """
    sent_path = f"{checkpoint_path}/published"
    init_folder(spark, sent_path, "incident_id string")
    state_rows = _monitor_rows(spark, packets_path, rules, checkpoint_path, files_per_batch, watermark)

    def write(batch_rows: DataFrame, batch_id: int) -> None:
        found = incidents_of(batch_rows)
        found.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        written = spark.read.parquet(f"{output_path}/batch_id={batch_id}")
        sent = read_batches(spark, sent_path).where(F.col("batch_id") == batch_id).select("incident_id")
        publish(alert_records(written.join(sent, "incident_id", "left_anti")), kafka_servers)
        written.select("incident_id").write.mode("overwrite").parquet(f"{sent_path}/batch_id={batch_id}")

    init_folder(spark, output_path, "incident_id string, timestamp string, ip string, incident_type string, "
                                    "fact_value double, threshold_value double, period long, message string")
    run_until_caught_up(_start(state_rows, "append", write, f"{checkpoint_path}/monitor"))
    return read_batches(spark, output_path).drop("batch_id", "message")


# ---------------------------------------------------------------- window statistics

STATISTICS_DDL = "time_stamp string, ip string, traffic_consumed bigint, average_speed double"


def closed_window_statistics(packets: DataFrame, window_seconds: int = 60) -> DataFrame:
    return per_window(packets).select(
        utc_text((F.col("window") + 1) * window_seconds).alias("time_stamp"), "ip",
        (F.expr("bytes div 1024") * 1024).alias("traffic_consumed"),
        F.expr("bytes div packets").cast("double").alias("average_speed"),
    )


def create_statistics_table(spark: SparkSession, table: str) -> str:
    """Creates the managed statistics table if needed; returns its folder.

    Batches write sub-folders, so the table reads its folder recursively.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STATISTICS_DDL}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true')")
    return table_location(spark, table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0].data_type


def traffic_statistics_stream(spark: SparkSession, packets_path: str, table: str,
                              checkpoint_path: str, window_seconds: int = 60, k: int = 3,
                              files_per_batch: int | None = None, watermark: str = WATERMARK) -> DataFrame:
    """Appends each closed window's per-address statistics to ``table``.

    Rows of a batch go to their own sub-folder of the table location
    (replaced on replay, so a restart neither loses nor repeats rows); the k
    fastest addresses of each window in the batch are logged.
    """
    location = create_statistics_table(spark, table)

    def write(new: DataFrame, closed: DataFrame, batch_id: int) -> None:
        closed_window_statistics(closed, window_seconds).write.mode("overwrite").parquet(f"{location}/batch-{batch_id:012d}")
        w = Window.partitionBy("time_stamp").orderBy(F.col("average_speed").desc(), F.col("ip").asc())
        top = spark.read.parquet(f"{location}/batch-{batch_id:012d}").select(
            "time_stamp", "ip", "average_speed", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
        for r in top.orderBy("time_stamp", "rank").toLocalIterator():
            log.info("%s %s - %s", r.time_stamp, r.ip, r.average_speed)

    follow_packets(spark, packets_path, checkpoint_path, write, window_seconds, files_per_batch, watermark)
    spark.catalog.refreshTable(table)
    return spark.table(table)
