"""Changed, interrupted and very common passages, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logloom.llm.repeated_passages import (LEAST_WORDS, best_chain, next_equal, passages, repeated_passages, seeds,
                                           smallest_in_windows, word_hashes)
from tests.llm.conftest import made_up_text

WORDS = 10**6


def matches(a, b):
    (at_a, seeds_a), (at_b, seeds_b) = seeds(a), seeds(b)
    _, i, j = np.intersect1d(seeds_a, seeds_b, return_indices=True)
    return at_a[i], at_b[j]


@pytest.mark.parametrize("length", [60, 100])
@pytest.mark.parametrize("percent", [10, 15])
def test_nine_of_ten_changed_passages_are_found(length, percent):
    rng, found = random.Random(length + percent), 0
    for i in range(200):
        passage = made_up_text(10_000 + i, length, WORDS)
        changed = list(passage)
        for place in rng.sample(range(length), length * percent // 100):
            changed[place] = f"changed{place}"
        a = word_hashes(" ".join(made_up_text(20_000 + i, 50, WORDS) + passage + made_up_text(30_000 + i, 50, WORDS)))
        b = word_hashes(" ".join(made_up_text(40_000 + i, 70, WORDS) + changed))
        at_a, at_b = matches(a, b)
        found += len(at_a) > 1 and any(True for _ in passages(a, b, at_a, at_b))
    assert found >= 180


def test_ten_changed_words_in_a_row_do_not_end_a_passage():
    passage = made_up_text(1, 60, WORDS)
    a = word_hashes(" ".join(passage))
    b = word_hashes(" ".join(passage[:25] + made_up_text(2, 10, WORDS) + passage[35:]))
    assert list(passages(a, b, *matches(a, b))) == [(0, 60, 0, 60, 50 / 60)]
    c = word_hashes(" ".join(passage[:25] + made_up_text(2, 16, WORDS) + passage[41:]))
    assert list(passages(a, c, *matches(a, c))) == []


def test_added_and_missing_words_shift_a_passage():
    passage = made_up_text(3, 90, WORDS)
    a = word_hashes(" ".join(passage))
    b = word_hashes(" ".join(passage[:30] + ["added", "words"] + passage[30:60] + passage[63:]))
    assert list(passages(a, b, *matches(a, b))) == [(0, 90, 0, 89, 87 / 90)]


def test_exact_passages_match_brute_force(spark):
    rng = random.Random(5)
    shared = [made_up_text(50 + i, rng.randrange(40, 80), WORDS) for i in range(12)]
    texts = {}
    for doc in range(90):
        parts = [made_up_text(100 + doc, 30, WORDS)]
        for k in rng.sample(range(12), 2):
            parts += [shared[k][rng.randrange(15) :], made_up_text(1000 + 20 * doc + k, 25, WORDS)]
        texts[doc] = [w for part in parts for w in part]
    seen, expected = set(), set()
    for doc, words in texts.items():
        windows = {tuple(words[i : i + LEAST_WORDS]) for i in range(len(words) - LEAST_WORDS + 1)}
        if windows & seen:
            expected.add(doc)
        seen |= windows
    rows = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")
    found = repeated_passages(rows).collect()
    assert all(r.other_id < r.doc_id for r in found)
    # Two passages near each other may count as one with changed words between them.
    assert expected <= {r.doc_id for r in found}
    assert {r.doc_id for r in found if r.similarity == 1} <= expected


def test_every_document_with_a_very_common_passage_is_found(spark):
    passage = made_up_text(7, 55, WORDS)
    rows = [(i, " ".join(made_up_text(3000 + i, 20, WORDS) + passage)) for i in range(1500)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {(r.doc_id, r.start_word, r.stop_word) for r in found} == {(i, 20, 75) for i in range(1, 1500)}


def test_changed_passages_are_found_though_earlier_documents_hold_all_their_phrases(spark):
    texts, pairs = [], []
    for i in range(20):
        passage = made_up_text(60_000 + i, 66, WORDS)
        changed = [f"changed{i}x{k}" if k % 22 == 21 else w for k, w in enumerate(passage)]
        parts = [passage[k : k + 30] for k in range(0, 40, 9)]
        for part in [*parts, passage, changed]:
            texts.append(made_up_text(70_000 + len(texts), 30, WORDS) + part + made_up_text(80_000 + len(texts), 30, WORDS))
        pairs.append((len(texts) - 1, len(texts) - 2))
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == set(pairs)


def test_large_ids_are_kept_exactly(spark):
    text = " ".join(made_up_text(1, 80, 10**6))
    docs = spark.createDataFrame([(2**60 + 1, text), (2**60 + 3, text), (5, "short")], "doc_id long, text string")
    assert [(r.doc_id, r.other_id) for r in repeated_passages(docs).collect()] == [(2**60 + 3, 2**60 + 1)]


def test_short_ways_find_what_the_general_ones_find(monkeypatch):
    rng = np.random.default_rng(7)
    for _ in range(300):
        a, b = rng.integers(0, rng.integers(2, 30), (2, 20)).astype(np.uint64)
        a, b = a[: rng.integers(1, 21)], b[: rng.integers(1, 21)]
        near = next_equal(a, b)
        with monkeypatch.context() as general:
            general.setattr("logloom.llm.repeated_passages.NEAR", 0)
            assert near == next_equal(a, b)
        width = int(rng.integers(1, len(a) + 1))
        windows = np.lib.stride_tricks.sliding_window_view(a, width)
        assert smallest_in_windows(a, width).tolist() == sorted({i + int(w.argmin()) for i, w in enumerate(windows)})
        at, other = np.cumsum(rng.choice([1, 9, 150, 400], (2, 12)), axis=1)
        # A last match that steps back belongs to no best chain here, and sends the rest through the general way.
        assert best_chain(at, other) == best_chain(np.append(at, 10**6), np.append(other, 0))
