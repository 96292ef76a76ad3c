"""Finds passages of benchmark items in documents, by SimHash over item-sized windows.

A window as long as the item is laid wherever the two share a shingle in place;
a window that shares none cannot be similar. Windows and items get a SimHash
fingerprint of their words, cut into blocks. Two fingerprints within ``RADIUS`` bits
differ by at most ``BLOCK_RADIUS`` bits in one of their blocks at least, so an index that lists every item under all
values that near to its blocks finds them all by equality joins. The similarity of the weighted
shingle sets then decides. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import scratch_path
from logloom.sources.tables import load

SHINGLE, PERCENT = 5, 80
#: Blocks of 8 bits in a fingerprint, and how far two fingerprints and their nearest blocks may lie apart.
#: Passages at the least similarity lay 7 bits from their item on average and 19 at most, of 30,000 tried.
BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Item shingles up to which their table goes to every task.
BROADCAST_SHINGLES = 200_000

#: Words in lower case: runs of letters and digits, and of everything beyond ASCII.
WORDS = r"array_remove(split(lower(text), r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), '')"
SHINGLES = (f"if(size(words) < {SHINGLE}, CAST(array() AS array<bigint>), transform(sequence(0, size(words) - {SHINGLE}), "
            f"i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(SHINGLE))})))")
# A value that a lambda reads again and again is bound by transform(array(value), name -> ...)[0], so it is worked out once.
FINGERPRINT = ("transform(array(transform(words, x -> xxhash64(x))), hashes -> "
               "aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft("
               "if(aggregate(hashes, 0L, (n, h) -> n + (shiftright(h, b) & 1) * 2 - 1) > 0, 1L, 0L), b)))[0]")
#: Sorted shingles, with repeated ones numbered and hashed anew, so that set operations count them by weight.
WEIGHTED = (f"transform(array(array_sort({SHINGLES})), every -> "
            "transform(every, (x, i) -> xxhash64(x, if(coalesce(get(every, i - 1) <> x, true), 0L, "
            "i + 1 - array_position(every, x)))))[0]")

#: A fingerprint's blocks, and all values near to each of them.
BLOCK_VALUES = f"transform(sequence(0, {BLOCKS - 1}), b -> struct(b, int(shiftrightunsigned(fingerprint, b * 8) & 255) AS bits))"
NEAR_VALUES = (f"flatten(transform({BLOCK_VALUES}, x -> transform("
               f"filter(sequence(0, 255), v -> bit_count(v ^ x.bits) <= {BLOCK_RADIUS}), v -> struct(x.b AS b, v AS bits))))")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, or a passage with a similarity of at least 0.8 to it.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are ignored. One row per document and item with the best window:
    ``doc_id, item_id, start_word, n_words, distance, similarity``. Null texts, items
    below five words and documents without an id have no rows; a repeated item counts once.
    """
    spark = docs.sparkSession
    item_path, hit_path = scratch_path(spark, "items"), scratch_path(spark, "shared-shingles")
    (items.select("item_id", F.expr(WORDS).alias("words")).where(f"size(words) >= {SHINGLE}")
     .dropDuplicates(["item_id", "words"])
     .select(F.monotonically_increasing_id().alias("item"), "item_id", "words",
             F.expr(FINGERPRINT).alias("fingerprint"), F.expr(WEIGHTED).alias("item_weighted"))
     .write.parquet(item_path))
    items = spark.read.parquet(item_path)
    places = (items.select("item", F.size("words").alias("length"), F.posexplode(F.expr(SHINGLES)))
              .toDF("item", "length", "item_at", "shingle"))
    whole = items.select("item", "item_id", F.col("fingerprint").alias("item_print"), "item_weighted")
    index = items.select("item", F.explode(F.expr(NEAR_VALUES)).alias("block"))
    if places.count() <= BROADCAST_SHINGLES:
        places, whole, index = F.broadcast(places), F.broadcast(whole), F.broadcast(index)

    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    hits = (docs.select("doc_id", F.expr(WORDS).alias("words")).select("doc_id", F.posexplode(F.expr(SHINGLES)))
            .toDF("doc_id", "at", "shingle").join(places, "shingle"))
    # A similar window has at least the same part of the item's shingles.
    (hits.groupBy("doc_id", "item", "length", F.expr("greatest(0, at - item_at)").alias("start")).count()
     .groupBy("doc_id", "item", "length").agg(F.sum("count").alias("shared"), F.collect_list("start").alias("starts"))
     .where(f"100 * shared >= {PERCENT} * (length - {SHINGLE - 1})")
     .groupBy("doc_id").agg(F.collect_list(F.struct("item", "length", "starts")).alias("found"))
     .write.parquet(hit_path))
    windows = (docs.join(spark.read.parquet(hit_path), "doc_id").select("doc_id", "found", F.expr(WORDS).alias("words"))
               .select("doc_id", F.explode(F.expr(
                   "flatten(transform(found, f -> transform(f.starts, s -> "
                   "struct(f.item AS item, s AS start, slice(words, s + 1, f.length) AS words))))")).alias("w"))
               .select("doc_id", "w.*").withColumn("fingerprint", F.expr(FINGERPRINT)))
    met = (windows.withColumn("block", F.explode(F.expr(BLOCK_VALUES))).join(index, ["item", "block"])
           .dropDuplicates(["doc_id", "item", "start"]))
    near = (met.join(whole, "item").withColumn("distance", F.expr("bit_count(fingerprint ^ item_print)"))
            .where(f"distance <= {RADIUS}").withColumn("weighted", F.expr(WEIGHTED))
            .withColumn("common", F.expr("size(array_intersect(weighted, item_weighted))"))
            .withColumn("every", F.expr("size(weighted) + size(item_weighted) - common"))
            .where(f"100 * common >= {PERCENT} * every"))
    best = F.max(F.struct(F.expr("common / every AS similarity"), F.expr("-start AS turn"), "start",
                          F.size("words").alias("n_words"), "distance")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.distance", "best.similarity")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: drop documents that hold a benchmark passage."""
    path = scratch_path(spark, "contaminated")
    find_passages(docs, load(spark, tables_dir, "benchmark")).select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)
