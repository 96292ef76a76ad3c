"""Near-duplicate documents by MinHash: banded buckets, star-shaped candidates, exact confirmation.

One pass over the texts makes a one-permutation MinHash signature per document:
its shingle hashes are dealt into bins, each bin keeps its smallest hash, and an
empty bin borrows from a filled one chosen by a fixed random order (optimal
densification). Groups of ``BAND_ROWS`` bins form band keys; documents that
share a key are candidates.

Candidates are compared in two steps. First each bucket links its members to one
of them only (a star), which bounds the pairs by the number of band keys, and
full shingle sets confirm the links. Then buckets whose members are still in
different components are searched completely, so a group whose members are
similar along chains is found whole as well. Buckets around one component are
searched together, in tiles of bounded size, and only documents that share one
of their rarest shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.session import scratch_path
from logloom.sources.tables import load

#: At a similarity of 0.8 a pair shares none of 40 bands of 5 bins once in eight million cases.
BANDS, BAND_ROWS = 40, 5
#: Documents and text bytes on each side of a tile in the complete search.
TILE_DOCS, TILE_BYTES = 256, 4_000_000


def words(text: str | None) -> list[bytes]:
    """Words between white space (space and \\t to \\r), A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; a shorter text is one shingle."""
    tokens = words(text)
    h = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    if not tokens:
        return h
    width = min(size, len(tokens))
    out = np.full(len(tokens) - width + 1, len(tokens) if len(tokens) < size else size, np.uint64)
    for i in range(width):
        out = (out ^ h[i : len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out * np.uint64(0xD6E8FEB86659FD93))


@cache
def _bins(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower hash limit of each bin, and each bin's order of preference for donors."""
    limits = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
    return limits, np.random.default_rng(20).random((bins, bins), np.float32)


def band_keys(hashes: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of the densified one-permutation signature of a non-empty set."""
    limits, order = _bins(bands * rows)
    first = np.searchsorted(hashes, limits)
    filled = np.append(first[1:], len(hashes)) > first
    signature = hashes[np.minimum(first, len(hashes) - 1)]
    if not filled.all():
        donors, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        signature[empty] = signature[donors[np.argmin(order[np.ix_(empty, donors)], axis=1)]]
    key = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _may_link(hashes: list[np.ndarray], component: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the sets that lie in different components and share one of their rarest shingles.

    Two sets similar enough share more shingles than either can leave out of its rarest ones, so no link is missed,
    while sets with nothing in common but frequent shingles never meet.
    """
    n = np.array([len(h) for h in hashes])
    _, shingle, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((shingle, counts[shingle], owner))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(n) - n, n)
    order = order[rank < np.repeat(n * (100 - percent) // 100 + 1, n)]
    order = order[np.argsort(shingle[order], kind="stable")]
    shingle, owner = shingle[order], owner[order]
    starts = np.flatnonzero(np.diff(shingle, prepend=-1))
    stops = np.append(starts[1:], len(shingle))
    found = component[owner]
    mixed = np.minimum.reduceat(found, starts) < np.maximum.reduceat(found, starts)
    meet = np.zeros((len(n), len(n)), bool)
    for start, stop in zip(starts[mixed], stops[mixed]):
        meet[np.ix_(owner[start:stop], owner[start:stop])] = True
    return meet & (component[:, None] != component)


def _links_in_tile(rows: pd.DataFrame, size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the tile's row side and its column side that join different components."""
    side = rows["is_row"].to_numpy(bool)
    docs, first, place = np.unique(rows["doc"].to_numpy(), return_index=True, return_inverse=True)
    component = rows["component"].to_numpy()[first]
    if (component == component[0]).all():
        return
    hashes = [shingle_hashes(t, size) for t in rows["text"].to_numpy()[first]]
    is_row, is_column = np.zeros((2, len(docs)), bool)
    is_row[place[side]] = is_column[place[~side]] = True
    meet = _may_link(hashes, component, percent) & is_row[:, None] & is_column
    known: set[tuple[int, int]] = set()
    for i, j in zip(*np.nonzero(meet)):
        pair = int(min(component[i], component[j])), int(max(component[i], component[j]))
        if pair not in known:
            common = len(np.intersect1d(hashes[i], hashes[j], assume_unique=True))
            if 100 * common >= percent * (len(hashes[i]) + len(hashes[j]) - common):
                known.add(pair)
                yield pair


def _tiles(others: DataFrame) -> DataFrame:
    """Deal the documents that share buckets with a component over tiles in which those outside it meet all others.

    ``others`` has ``main`` (the component), ``doc``, ``component`` and ``size``. Documents mostly share many buckets
    with the same component; they are dealt once for it, not once for each bucket. These rows are read three times below,
    so they are checkpointed: the plan then holds what made them once, not three times.
    """
    placed = (others.groupBy("main", "doc").agg(F.first("component").alias("component"), F.first("size").alias("size"))
              .withColumn("outside", F.expr("component <> main")).checkpoint())
    tiles = (placed.groupBy("main")
             .agg(F.expr(f"greatest(ceil(count(*) / {TILE_DOCS}), ceil(sum(size) / {TILE_BYTES}))").alias("columns"),
                  F.expr(f"greatest(ceil(count_if(outside) / {TILE_DOCS}), "
                         f"ceil(sum(if(outside, size, 0)) / {TILE_BYTES}))").alias("rows"),
                  F.count("*").alias("members"))
             .where("rows > 0 AND members > 1").drop("members"))
    placed = placed.join(tiles, "main")
    as_columns = placed.select("main", "doc", "component", F.lit(False).alias("is_row"),
                               F.explode(F.expr("sequence(0, rows - 1)")).alias("r"),
                               F.expr("pmod(xxhash64(doc), columns)").alias("c"))
    as_rows = placed.where("outside").select("main", "doc", "component", F.lit(True).alias("is_row"),
                                             F.expr("pmod(xxhash64(doc), rows)").alias("r"),
                                             F.explode(F.expr("sequence(0, columns - 1)")).alias("c"))
    return as_columns.union(as_rows)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept`` with one row per input row.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document carrying it. A null or blank text has no shingles and is linked with
    nothing; a text below ``shingle`` words is one shingle. Rows without an id
    are never linked: their component is null and they are kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"]):
                hashes = shingle_hashes(text, shingle)
                linkable = 100 * len(hashes) >= percent * (len(hashes) + 1)
                out.append((doc, len(hashes), len(text or ""), blake2b(hashes.tobytes(), digest_size=16).digest(),
                            band_keys(hashes) if linkable and len(hashes) else None))
            yield pd.DataFrame(out, columns=["doc", "n", "size", "digest", "bands"]).astype({"doc": "Int64"})

    path = scratch_path(spark, "minhash")
    docs.mapInPandas(sketch, "doc long, n long, size long, digest binary, bands array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)
    # Equal sets are linked without comparison: one document stands for each.
    classes = sketches.where("n > 0 AND doc IS NOT NULL").groupBy("digest").agg(F.min("doc").alias("first"))
    firsts = classes.select(F.col("first").alias("doc"))
    entries = (sketches.where("bands IS NOT NULL").join(firsts, "doc", "left_semi").dropDuplicates(["doc"])
               .select("doc", "n", "size", F.explode("bands").alias("bucket")))
    # The hub of a bucket differs from band to band, so a document meets many of its neighbours.
    buckets = (entries.groupBy("bucket")
               .agg(F.min(F.struct(F.xxhash64("doc", "bucket").alias("turn"), "doc", "n")).alias("hub"),
                    F.count("*").alias("members")).where("members > 1").select("bucket", "hub.doc", "hub.n")
               .toDF("bucket", "hub", "hub_n"))
    shared = entries.join(buckets, "bucket").checkpoint()
    stars = (shared.where(f"doc <> hub AND 100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)")
             .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct())
    texts_path = scratch_path(spark, "candidate-texts")
    (docs.join(shared.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
     .write.parquet(texts_path))
    texts = spark.read.parquet(texts_path)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_set = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != held:
                    held, held_set = a, shingle_hashes(text_a, shingle)
                other = shingle_hashes(text_b, shingle)
                common = len(np.intersect1d(held_set, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(held_set) + len(other) - common))
            yield batch.loc[keep, ["a", "b"]]

    links = (stars.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
             .mapInPandas(confirm, "a long, b long").checkpoint())
    found = connected_components(links)
    placed = (shared.select("bucket", "doc", "hub", "size")
              .join(found.toDF("doc", "component"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    mains = placed.where("doc = hub").select("bucket", F.col("component").alias("main"))
    # The hub has met all members already.
    others = placed.join(mains, "bucket").where("doc <> hub").select("main", "doc", "component", "size")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links_in_tile(rows, shingle, percent), columns=["a", "b"], dtype="int64")

    rest = (_tiles(others).join(texts, "doc").groupBy("main", "r", "c")
            .applyInPandas(compare, "a long, b long"))
    merged = connected_components(rest)
    components = (found.join(merged.toDF("component", "lowest"), "component", "left")
                  .select("node", F.coalesce("lowest", "component").alias("component"))
                  .union(merged.join(found.select("node"), "node", "left_anti")))
    return (sketches.join(classes, "digest", "left")
            .withColumn("first", F.expr("if(n > 0 AND doc IS NOT NULL, first, doc)"))
            .join(components.toDF("first", "component"), "first", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles at a similarity of 0.8."""
    return near_duplicates(load(spark, tables_dir, "documents"), shingle=2)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: keep one document of each near-duplicate group, over five-word shingles.

    Rows that repeat an id count as one document, of which one row stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs)
    path = scratch_path(spark, "decided-ids")
    (groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.expr("NOT bool_and(kept) AS copy"), F.expr("count(*) > 1 AS repeated"))
     .where("copy OR repeated").write.parquet(path))
    decided = spark.read.parquet(path)
    single = docs.join(decided.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    if decided.where("repeated").isEmpty():
        return single
    repeated = docs.join(decided.where("repeated AND NOT copy").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return single.union(repeated.dropDuplicates(["doc_id"]))
