"""Near-duplicates, repeated passages and benchmark passages against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logloom.llm.components import connected_components
from logloom.llm.decontamination import find_passages
from logloom.llm.near_dedup import _may_link, _tiles, keep_first_copies, near_duplicates, shingle_hashes
from logloom.llm.repeated_passages import repeated_passages
from tests.llm.conftest import made_up_text


def expected_groups(rows, size, percent=80):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    lowest = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) \
                        and lowest[a] < lowest[b]:
                    lowest[b], changed = lowest[a], True
    return {d: (len(sets[d]), lowest[d], lowest[d] == d) for d in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force_along_chains(spark, size):
    rng, rows = random.Random(3), []
    for family in range(6):
        words = made_up_text(family, 60)
        for step in range(12):  # every text differs a little from the one before, and the ends differ much
            words = list(words)
            words[rng.randrange(60)] = f"new{family}-{step}"
            rows.append((len(rows) * 7 % 101, " ".join(words)))
    rows += [(200, "a b"), (201, "a b"), (202, "a"), (203, "a"), (204, None), (205, " "), (206, "a b c d e"), (207, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected_groups(rows, size)


def test_half_similar_documents_are_not_compared(spark):
    notice = made_up_text(40, 100)
    rows = [(i, " ".join(notice + made_up_text(500 + i, 100, 10**6))) for i in range(300)]
    rows += [(300 + i, rows[i][1] + " more") for i in range(0, 300, 10)]
    hashes = [shingle_hashes(text, 2) for _, text in rows]
    meet = np.argwhere(np.triu(_may_link(hashes, np.arange(len(rows)), 80)))
    assert {(i, 300 + i // 10) for i in range(0, 300, 10)} <= {tuple(x) for x in meet.tolist()}
    assert len(meet) < len(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).where("NOT kept").collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(300 + i, i) for i in range(0, 300, 10)}


def test_documents_that_share_many_buckets_meet_once(spark):
    rows = [(1, doc, 1 if doc < 600 else doc, 100) for doc in range(2, 620) for _ in range(40)]
    dealt = _tiles(spark.createDataFrame(rows, "main long, doc long, component long, size long")).collect()
    assert len(dealt) == len(set(dealt)) == 618 + 20 * 3
    tiles = {}
    for r in dealt:
        tiles.setdefault((r.r, r.c), ([], []))[r.is_row].append(r.doc)
    met = {(a, b) for columns, outside in tiles.values() for a in outside for b in columns}
    assert met == {(a, b) for a in range(600, 620) for b in range(2, 620)}


def test_plans_do_not_repeat_what_made_tiles_and_components(spark, tmp_path, capsys):
    path = str(tmp_path / "shared")
    spark.range(2, 9).selectExpr("id % 2 AS main", "id AS doc", "id AS component", "id AS size").write.parquet(path)
    shared = spark.read.parquet(path)
    assert shared.inputFiles() and not _tiles(shared).inputFiles()
    capsys.readouterr()
    connected_components(shared.selectExpr("main AS a", "doc AS b")).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}


def test_odd_rows_and_empty_tables(odd_docs, no_docs, odd_rows):
    got = near_duplicates(odd_docs).collect()
    assert len(got) == len(odd_rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} >= {(6, 6, True), (7, 6, False), (1, 1, True), (None, None, True)}
    assert {(r.doc_id, r.other_id) for r in repeated_passages(odd_docs).collect()} == {(7, 6)}
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert {(r.doc_id, r.item_id) for r in find_passages(odd_docs, items).collect()} == {(6, 6), (6, 7), (7, 6), (7, 7)}
    for empty in (near_duplicates(no_docs), repeated_passages(no_docs), find_passages(no_docs, items),
                  find_passages(odd_docs, items.limit(0))):
        assert empty.count() == 0


def test_shared_passages_are_found_with_changes(spark):
    passage = made_up_text(50, 80, 10**6)
    changed = passage[:40] + ["other"] + passage[42:]
    rows = [(i, " ".join(made_up_text(60 + i, 100, 10**6) + p + made_up_text(80 + i, 90, 10**6)))
            for i, p in enumerate([passage, changed, passage[:30], [], passage])]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 4} and {r.other_id for r in found.values()} == {0}
    assert (found[4].start_word, found[4].stop_word, found[4].similarity) == (100, 180, 1.0)
    assert (found[1].start_word, found[1].stop_word, found[1].other_stop) == (100, 179, 180)


def test_long_runs_of_one_word_are_found_beside_short_ones(spark):
    def text(i, *runs):
        return " ".join(w for n in runs for w in [*made_up_text(100 + i + n, 30, 10**6), *["la"] * n])

    rows = [(1, text(1, 20, 70)), (2, text(2, 30, 15, 55)), (3, text(3, 40, 45)), (4, text(4, 90, 25))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id, r.stop_word - r.start_word) for r in found} == {(2, 1, 55), (4, 1, 70)}


def test_benchmark_passages_at_the_threshold(spark):
    item = made_up_text(7, 40, 10**6)
    near = item[:39] + ["changed"]
    far = item[:13] + ["changed"] + item[14:26] + ["changed"] + item[27:]
    around = made_up_text(8, 50, 10**6)
    docs = spark.createDataFrame([(i, " ".join(around + x + around).upper()) for i, x in enumerate([item, near, far, []])],
                                 "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, ", ".join(item)), (2, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start_word, round(r.similarity, 3)) for r in found.collect()} == {
        (0, 1, 50, 1.0), (1, 1, 50, round(35 / 37, 3))}


def test_cut_benchmark_passages_are_found_however_far_their_fingerprints_lie(spark):
    items = [(i, made_up_text(1000 + i, 40, 10**6)) for i in range(400)]
    docs = [(i, " ".join(words[:36] + made_up_text(2000 + i, 20, 10**6))) for i, words in items]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 0.8) for i in range(400)]
    assert max(r.distance for r in found) > 15


def test_passages_are_found_though_earlier_documents_hold_parts_of_them(spark):
    rows = []
    for i in range(0, 200, 10):
        passage = made_up_text(3000 + i, 60, 10**6)
        for k, part in enumerate([passage[:40], passage[20:], passage, passage]):
            rows.append((i + k, " ".join(made_up_text(4000 + i + k, 30, 10**6) + part + made_up_text(5000 + i + k, 30, 10**6))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(*sorted((r.doc_id, r.other_id)), r.start_word, r.stop_word) for r in found} == {
        (i + 2, i + 3, 30, 90) for i in range(0, 200, 10)}


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, "one two three four five six", "a")] * 3 + [(2, "another text of its own", "a"), (3, "one two three four five six", "b"),
                                                            (None, "no id", "c"), (None, "no id", "c")]
    kept = keep_first_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert sorted((r.doc_id or 0, r.source) for r in kept.collect()) == [(0, "c"), (0, "c"), (1, "a"), (2, "a")]
