"""Interleaves sources to target weights by Pfair scheduling.

Documents of a source are cut into blocks. Each source's share of the mix grows
steadily with its weight; when one ends, the others divide its part by their
weights. A block may come from the place on at which its source's share reaches
it, and must come before the share has passed it. Taking the released block with
the earliest deadline at every place keeps each source within one block of its
share at all times, over any length of the mix.

The schedule knows only the sources' sizes and weights. It is worked out in one
pass that holds a few blocks per source, over at most ``MOST_BLOCKS`` blocks however large the
corpus is, and written down in parts, in which Spark looks every block's place up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import scratch_path
from logloom.sources.tables import load

#: Documents per block, and the blocks of a mix: a larger corpus gets larger blocks, so the schedule stays small.
BLOCK_DOCS, MOST_BLOCKS = 8, 4_000_000
#: Weights are whole numbers of so many units over all sources (each has one at least).
WEIGHT_UNITS = 2**40
#: Rows that are numbered together.
BUCKET_ROWS = 2000
#: Target weights default to the source's document count to this power, which favours small sources.
TEMPER = 0.5
#: Blocks of the schedule that are written together.
PART_BLOCKS = 200_000


def earliest_deadline_first(weights: Mapping[str, int], sizes: Mapping[str, int] | None = None) -> Iterator[tuple[str, int]]:
    """Order of all blocks, as (source, number): each between its release and its deadline.

    ``sizes`` are the sources' numbers of blocks, by default their weights.
    """
    sizes = weights if sizes is None else sizes
    ends = [(sizes[s], weights[s]) for s in sorted(weights, key=lambda s: Fraction(sizes[s], weights[s]))]
    # Weight of the sources that are left after so many ends, and blocks of those that ended.
    left, ended = [sum(weights.values())], [0]
    for size, weight in ends:
        left.append(left[-1] - weight)
        ended.append(ended[-1] + size)
    passed = dict.fromkeys(weights, 0)

    def reached(source: str, number: int) -> int:
        """Place at which the source's share is so many blocks, times its weight."""
        weight, k = weights[source], passed[source]
        while ends[k][0] * weight < number * ends[k][1]:
            k += 1
        passed[source] = k
        return left[k] * number + ended[k] * weight

    waiting, ready = [(0, s, 0) for s in sorted(weights) if sizes[s]], []
    for place in range(sum(sizes.values())):
        while waiting and waiting[0][0] <= place:
            _, source, number = heapq.heappop(waiting)
            end = reached(source, number + 1)
            heapq.heappush(ready, (-(-end // weights[source]), source, number))
            if number + 1 < sizes[source]:
                heapq.heappush(waiting, (end // weights[source], source, number + 1))
        yield heapq.heappop(ready)[1:]


def _write_places(spark: SparkSession, order: Iterator[tuple[str, int]], path: str) -> None:
    """Write the place of every block, part by part."""
    schema = pa.schema([("_key", pa.string()), ("_block", pa.int64()), ("mix_block", pa.int64())])
    place, part = 0, list(islice(order, PART_BLOCKS))
    while part or not place:
        columns = [[s for s, _ in part], [j for _, j in part], range(place, place + len(part))]
        spark.createDataFrame(pa.table(columns, schema=schema)).write.mode("append").parquet(path)
        place += len(part) or 1
        part = list(islice(order, PART_BLOCKS))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Give every document its place in the mix: add ``mix_block`` and ``mix_place`` (both from 0).

    ``docs`` needs ``doc_id`` and ``source``. Reading blocks in order keeps each
    source within one block of its weight for as long as it lasts; then the others
    share its part. Every row is placed once, in an order that is random within
    its source. Null is a source of its own; sources without a weight, or with none above 0,
    get the smallest share. Columns of these names in ``docs`` are replaced. ``weights`` default to tempered document counts.
    The driver sees one count per source.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_block", "mix_place")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    counts = {r[0]: r[1] for r in docs.groupBy(key).count().collect()}
    if weights is None:
        shares = {s: n**TEMPER for s, n in counts.items()}
    else:
        shares = {s: max(0.0, weights.get(s[1:] if s else None, 0.0)) for s in counts}
    total = sum(shares.values()) or 1.0
    block_docs = max(BLOCK_DOCS, -(-sum(counts.values()) // MOST_BLOCKS))
    path = scratch_path(spark, "mix-places")
    _write_places(spark, earliest_deadline_first({s: max(1, round(WEIGHT_UNITS * w / total)) for s, w in shares.items()},
                                                 {s: -(-n // block_docs) for s, n in counts.items()}), path)

    buckets = sum(counts.values()) // BUCKET_ROWS + 1
    dealt = docs.select(F.struct(*docs.columns).alias("_row"), key.alias("_key"),
                        F.xxhash64(F.lit(7), "doc_id").alias("_turn")).withColumn("_bucket", F.expr(f"pmod(_turn, {buckets})"))
    before = (docs.select(key.alias("_key"), F.expr(f"pmod(xxhash64(7, doc_id), {buckets})").alias("_bucket"))
              .groupBy("_key", "_bucket").count()
              .select("_key", "_bucket", (F.sum("count").over(Window.partitionBy("_key").orderBy("_bucket"))
                                          - F.col("count")).alias("_before")))
    numbered = (dealt.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_key", "_bucket").orderBy("_turn", "_row.doc_id")) - 1)
        .join(before, ["_key", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
        .withColumn("_block", F.expr(f"_rank div {block_docs}")))
    return (numbered.join(spark.read.parquet(path), ["_key", "_block"])
            .select("_row.*", "mix_block", F.expr(f"_rank % {block_docs}").alias("mix_place")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix with tempered source weights."""
    return mix_sources(load(spark, tables_dir, "documents").select("doc_id", "source"))


def mix_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents with their places in the mix."""
    return mix_sources(docs)
