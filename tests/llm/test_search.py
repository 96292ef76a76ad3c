"""Ranked lexical search against a plain reading of its score."""

from __future__ import annotations

import math
import random
import re

from logloom.llm import lexical_search
from logloom.llm.lexical_search import ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected_ranks(docs, items, k=20):
    def words(text):
        return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))

    held = [(d, words(t)) for d, t in docs]
    n_docs, total = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    df = {}
    for _, w in held:
        for t in set(w):
            df[t] = df.get(t, 0) + 1
    rows = []
    for item, text in items:
        scored = []
        for d, w in held:
            m = 100 - 25 + (25 * len(w) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1)))
                        * (1_000_000_000 * w.count(t) // (1000 * w.count(t) + 12 * m)) for t in words(text) if t in w)
            if score > 0:
                scored.append((-score, d))
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_ranks_match_a_plain_reading(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("Ab", "é", "7x", "Öl") for b in range(15)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.choice([1, 3, 10, 60, 400]))))
            for i in rng.sample(range(1000), 300)]
    docs += [(1001, None), (1002, ""), (1003, "!?"), *[(2000 + i, "Ab1 Ab2 é3") for i in range(30)]]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(15)] + [(90, "ab1 AB1, é3"), (91, None), (92, "unheard")]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(expected_ranks(docs, items))
    assert sorted(map(tuple, ranked_documents(*tables).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    assert sorted(map(tuple, ranked_documents(*tables).collect())) == want


def test_odd_rows_and_empty_tables(odd_docs, no_docs, odd_rows):
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    rows = {(r[0], r[1]) for r in odd_rows if r[0] not in (None, 8)}
    got = [tuple(r) for r in ranked_documents(odd_docs, items).collect()]
    assert {r[0] for r in got} == {5, 6, 7, 8, 9} and len({r[:2] for r in got}) == len(got)
    assert [r[2] for r in sorted(got) if r[0] == 8] == [8, 8] and (5, "Ünï!") in rows
    assert ranked_documents(no_docs, items).count() == ranked_documents(odd_docs, items.limit(0)).count() == 0
