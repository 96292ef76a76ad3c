"""Ranked lexical search over an index whose documents are grouped by length.

The index keeps, for every document, how often it holds each term that the asked
items use. A search task deals its documents into strata of equal length
normaliser and keeps the postings of a term within a stratum by falling
frequency. All postings of one frequency in a stratum weigh the same, so each
weight is worked out once, and the first posting of each term bounds what any
document of the stratum can score. An item visits the strata from the highest
bound down and stops once no further one can reach its k-th result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import scratch_path
from logloom.sources.tables import load

#: Characters of item texts searched in one pass; more items take further passes.
BLOCK_CHARS = 2_000_000
#: Documents and postings that a task indexes at a time.
SHARD_DOCS, SHARD_POSTINGS = 32_768, 4_000_000

#: Letters, digits and non-ASCII bytes stay, in lower case; all other bytes become spaces.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def normaliser(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Length normaliser of documents with ``n`` terms, 100 at the mean length."""
    return 75 + 25 * n * documents // max(total, 1)


class Strata:
    """The postings of some documents, by length normaliser, term and falling frequency."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, owner: np.ndarray, term: np.ndarray, tf: np.ndarray, width: int):
        levels, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((-tf, term, stratum[owner]))
        self.ids, self.doc = ids, owner[order]
        place = stratum[owner][order] * width + term[order]
        # One weight per frequency and stratum, shared by all its postings.
        pairs, which = np.unique(np.stack([levels[stratum[self.doc]], tf[order]]), axis=1, return_inverse=True)
        self.impact = (1_000_000_000 * pairs[1] // (1000 * pairs[1] + 12 * pairs[0]))[which.ravel()]
        lists, first, size = np.unique(place, return_index=True, return_counts=True)
        self.first = np.zeros((len(levels), width), np.int64)
        self.size, self.top = self.first.copy(), self.first.copy()
        self.first.flat[lists], self.size.flat[lists], self.top.flat[lists] = first, size, self.impact[first]

    def search(self, term: np.ndarray, weight: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best, given that ``k`` others reach ``floor``."""
        bound = self.top[:, term] @ weight
        order = np.argsort(-bound, kind="stable")
        scores, done, step = np.zeros(len(self.ids), np.int64), 0, 1
        while done < len(order):
            visit = order[done : done + step]
            visit = visit[bound[visit] >= max(floor, 1)]
            if not len(visit):
                break
            first, size = self.first[visit][:, term].ravel(), self.size[visit][:, term].ravel()
            places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            np.add.at(scores, self.doc[places], self.impact[places] * np.repeat(np.tile(weight, len(visit)), size))
            if np.count_nonzero(scores) >= k:
                floor = max(floor, np.partition(scores, len(scores) - k)[len(scores) - k])
            done, step = done + step, step * 2
        found = np.flatnonzero(scores >= max(floor, 1))
        return self.ids[found], scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_block(docs: DataFrame, items: dict[int, Counter], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                words = terms(text)
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                rows.append((doc, len(words), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc", "n", "term", "tf"]).astype({"doc": "Int64"})

    path = scratch_path(spark, "term-counts")
    (docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
     .mapInPandas(count_terms, "doc long, n long, term array<int>, tf array<long>").write.parquet(path))
    index = spark.read.parquet(path)
    documents, total = index.agg(F.expr("count_if(n > 0)"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(index.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1)))
                       for i in range(len(vocabulary))], np.int64)
    asked = {}
    for item, counts in items.items():
        term = np.array([vocabulary[t] for t in counts], np.int64)
        asked[item] = term, weight[term] * np.array(list(counts.values()), np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in asked}

        def visit(rows: pd.DataFrame) -> None:
            sizes = rows["term"].map(len).to_numpy()
            strata = Strata(rows["doc"].to_numpy(np.int64), normaliser(rows["n"].to_numpy(np.int64), documents, total),
                            np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["term"].to_list()).astype(np.int64),
                            np.concatenate(rows["tf"].to_list()).astype(np.int64), len(vocabulary))
            for item, (term, value) in asked.items():
                ids, scores = best[item]
                more = strata.search(term, value, k, scores[-1] if len(scores) == k else 0)
                best[item] = _best(np.append(ids, more[0]), np.append(scores, more[1]), k)

        held, docs_held, postings = [], 0, 0
        for batch in batches:
            held.append(batch)
            docs_held, postings = docs_held + len(batch), postings + int(batch["term"].map(len).sum())
            if docs_held >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                visit(pd.concat(held, ignore_index=True))
                held, docs_held, postings = [], 0, 0
        if docs_held:
            visit(pd.concat(held, ignore_index=True))
        for item, (ids, scores) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return (index.where("doc IS NOT NULL AND size(term) > 0").select("doc", "n", "term", "tf")
            .mapInPandas(search, "item_id long, doc_id long, score long"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest lexical score above 0 for every item.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id`` (long) and ``text``; other columns are
    ignored. Returns ``item_id, rank, doc_id, score``, rank from 1, equal scores by smaller ``doc_id``. A
    term scores more the rarer it is and the more often it stands in a short document. Null and empty texts have no
    terms: such items get no rows, such documents count nowhere. Rows that repeat an ``item_id`` are one item with
    all their terms; rows that repeat a ``doc_id`` are ranked one by one. Items without an id are left out, documents without
    one only count for the statistics. Items are searched in blocks of bounded text, each against all documents.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        asked: dict[int, Counter] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            asked.setdefault(item, Counter()).update(terms(text))
        asked = {item: counts for item, counts in asked.items() if counts}
        if asked:
            found = found.union(_search_block(docs, asked, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that come closest to every benchmark item by their words."""
    return ranked_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
