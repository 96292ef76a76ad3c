"""Passages that documents share, exactly or with small changes, by collinear chaining of seeds.

Seeds are hashes of ``SEED_WORDS`` words; of every ``SEED_WINDOW`` neighbouring ones the
smallest is kept, so two texts that share ``SEED_WORDS + SEED_WINDOW - 1`` words in a row share a
seed. Documents that share two seeds are compared, which nearly all passages with a few changed words have. Each place of a seed is linked to one earlier
document that holds it, which bounds the links by the number of seeds however common a passage is. Documents read
together are linked among themselves first, so only one of them stands for a common seed in the shuffle. The links
between two documents are chained in text order, with a cost for gaps, and the texts are then
aligned along the chain.

That earlier document may hold only a phrase or a part of a passage that later ones share whole.
So the seeds that some document shares with its earlier one outside any passage are taken in pairs, two
that stand near each other: documents with the same pair are linked to the first of them and to the one before, and aligned.
At last, where seeds are shared, all windows of ``LEAST_WORDS`` words that lie in no passage
found so far are linked to an earlier document with the same window, and aligned too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.near_dedup import words
from logloom.session import scratch_path, write_scratch
from logloom.sources.tables import load

SEED_WORDS, SEED_WINDOW = 6, 8
GAP_COST = 0.02
LEAST_WORDS, PERCENT = 50, 80
#: An alignment goes on after changed words where so many equal ones follow.
RESUME = 3
#: Changed words up to which all places of two texts are compared with each other at once.
NEAR = 24
#: Documents whose seeds are linked among themselves before the shuffle.
TOGETHER = 500


def word_hashes(text: str | None) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words(text))), ">u8").astype(np.uint64)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the first smallest value of each window, each place once, in rising order."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at[np.append(True, at[1:] != at[:-1])]


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's seeds."""
    n = len(hashes) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        grams = (grams ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    width = min(SEED_WINDOW, n)
    at = smallest_in_windows(grams, width)
    # A long run of one word has a seed of its own, at its first two places: it meets other long runs, not the many short ones.
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    lengths = np.diff(starts, append=n)
    long = lengths > LEAST_WORDS - SEED_WORDS
    if long.any():
        own = np.concatenate([starts[long], starts[long] + 1])
        at = np.union1d(at[~np.repeat(long, lengths)[at]], own)
        grams[own] = ~grams[own]
    return at, grams[at].view(np.int64)


def whole_windows(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows of ``LEAST_WORDS`` words that may be shared, from the places of shared seeds.

    Seeds of a shared window are never further apart than ``SEED_WINDOW``, nor is the first or last from its end.
    """
    n, at = len(hashes) - LEAST_WORDS + 1, np.sort(at)
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.diff(at) > SEED_WINDOW)
    starts = np.clip(at[np.append(0, gaps + 1)] - SEED_WINDOW + 1, 0, n)
    stops = np.clip(at[np.append(gaps, len(at) - 1)] + SEED_WINDOW + SEED_WORDS - LEAST_WORDS, 0, n)
    places = np.unique(np.concatenate([np.arange(a, b) for a, b in zip(starts, stops)]))
    base = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    back = np.cumprod(np.full(n, pow(base, -1, 2**64), np.uint64))
    return places, ((sums[places + LEAST_WORDS] - sums[places]) * back[places]).view(np.int64)


def best_chain(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Indexes of the best chain of matches that rise in both texts; ``a`` rises strictly.

    A match adds ``SEED_WORDS``, and every word between neighbours costs ``GAP_COST``.
    A Fenwick tree over the places in ``b`` holds the best chain end up to each place. Where ``b`` rises too, that is
    always the match before.
    """
    if (b[1:] > b[:-1]).all():
        start = best_start = best_end = 0
        score = most = float(SEED_WORDS)
        reach = (GAP_COST * (a + b)).tolist()
        for i in range(1, len(reach)):
            gain = score + reach[i - 1] - reach[i]
            if gain <= 0:
                start = i
            score = SEED_WORDS + max(gain, 0.0)
            if score > most:
                most, best_start, best_end = score, start, i
        return list(range(best_start, best_end + 1))
    _, place = np.unique(b, return_inverse=True)
    size = int(place.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = [0.0] * len(a), [-1] * len(a)
    for i, (x, y, p) in enumerate(zip(a.tolist(), b.tolist(), place.tolist())):
        best, at = (-np.inf, -1), p
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP_COST * (x + y)
        score[i] = SEED_WORDS + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
        entry, at = (score[i] + GAP_COST * (x + y), i), p + 1
        while at <= size:
            tree[at] = max(tree[at], entry)
            at += at & -at
    at, chain = int(np.argmax(score)), []
    while at >= 0:
        chain.append(at)
        at = before[at]
    return chain[::-1]


def next_equal(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """Nearest places from which ``RESUME`` words of both texts are equal."""
    n = min(len(a), len(b)) - RESUME + 1
    if n > 0:
        same = np.flatnonzero(a[: n + RESUME - 1] == b[: n + RESUME - 1])
        ahead = np.flatnonzero(same[RESUME - 1 :] - same[: len(same) - RESUME + 1] == RESUME - 1)
        straight = int(same[ahead[0]]) if len(ahead) else None
        near = n if straight is None else straight + 1
        if near <= NEAR:
            return next_equal_near(a[: near + RESUME - 1], b[: near + RESUME - 1], straight)
        # Added or missing words shift one text against the other.
        _, x, y = np.intersect1d(a[:near], b[:near], return_indices=True)
        for i in np.argsort(x + y, kind="stable").tolist():
            if straight is not None and x[i] + y[i] >= 2 * straight:
                break
            if (a[x[i] : x[i] + RESUME] == b[y[i] : y[i] + RESUME]).all():
                return int(x[i]), int(y[i])
        if straight is not None:
            return straight, straight
    return None


def next_equal_near(a: np.ndarray, b: np.ndarray, straight: int | None) -> tuple[int, int] | None:
    """``next_equal`` for a few words, of which ``straight`` is the nearest place without a shift."""
    same = a[:, None] == b
    n = len(a) - RESUME + 1
    resumed = same[:n, :n].copy()
    for i in range(1, RESUME):
        resumed &= same[i : i + n, i : i + n]
    x, y = np.nonzero(resumed)
    if len(x):
        # Only the first place of a word in either text counts.
        first = (same[x].argmax(axis=1) == y) & (same[:, y].argmax(axis=0) == x)
        x, y = x[first], y[first]
    if len(x):
        best = np.lexsort((a[x], x + y))[0]
        if straight is None or x[best] + y[best] < 2 * straight:
            return int(x[best]), int(y[best])
    return None if straight is None else (straight, straight)


def equal_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs ``(place, other place, words)`` of equal words from the starts of two texts on.

    Between two runs may lie half as many changed words as there are equal ones before, and always a fifth of the
    least passage.
    """
    i = j = equal = 0
    runs = []
    while True:
        n, width, run = min(len(a) - i, len(b) - j), 64, 0
        while run < n:
            differ = np.flatnonzero(a[i + run : i + min(run + width, n)] != b[j + run : j + min(run + width, n)])
            if len(differ):
                run += int(differ[0])
                break
            run, width = min(run + width, n), width * 4
        if run:
            runs.append((i, j, run))
        i, j, equal = i + run, j + run, equal + run
        most = max(equal // 2, LEAST_WORDS * (100 - PERCENT) // 100)
        reach, step = 0, None
        while step is None and reach < most:
            reach = min(max(4 * reach, 16), most)
            step = next_equal(a[i : i + reach + RESUME], b[j : j + reach + RESUME])
        if step is None:
            return runs
        if step[0] == step[1]:
            runs += [(i + x, j + x, 1) for x in np.flatnonzero(a[i : i + step[0]] == b[j : j + step[0]]).tolist()]
        i, j = i + step[0], j + step[1]


def longest_alike(runs: list[tuple[int, int, int]]) -> tuple[int, int, int, int, float] | None:
    """The longest stretch of rising runs of which ``PERCENT`` of the words are equal, if it has ``LEAST_WORDS``."""
    at, other, size = np.array(runs, np.int64).T
    gaps = np.maximum(at[1:] - at[:-1], other[1:] - other[:-1]) - size[:-1]
    # Gains up to the end of each run, and before its start: a stretch is alike if the first is not below the second.
    gain = np.cumsum((100 - PERCENT) * size - PERCENT * np.append(0, gaps))
    before = gain - (100 - PERCENT) * size
    lowest, best, stretch = np.minimum.accumulate(before), 0, None
    for last in range(len(runs)):
        first = int(np.searchsorted(-lowest, -gain[last]))
        longest = max(at[last] - at[first], other[last] - other[first]) + size[last]
        if longest > best:
            best, stretch = longest, (first, last)
    first, last = stretch
    start, stop, start_b, stop_b = at[first], at[last] + size[last], other[first], other[last] + size[last]
    if min(stop - start, stop_b - start_b) < LEAST_WORDS:
        return None
    longest = max(stop - start, stop_b - start_b)
    return int(start), int(stop), int(start_b), int(stop_b), float(size[first : last + 1].sum() / longest)


def passages(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Shared passages ``(start, stop, other start, other stop, similarity)`` of two texts, from their seed matches."""
    order = np.argsort(at_a, kind="stable")
    at_a, at_b = at_a[order], at_b[order]
    while len(at_a):
        chain = best_chain(at_a, at_b)
        left = np.ones(len(at_a), bool)
        left[chain] = False
        end = end_b = seen = seen_b = 0
        for x, y in zip(at_a[chain].tolist(), at_b[chain].tolist()):
            if x < seen or y < seen_b:
                continue
            back = equal_runs(a[end:x][::-1], b[end_b:y][::-1])
            runs = [(x - i - n, y - j - n, n) for i, j, n in back[::-1]] + [(x + i, y + j, n) for i, j, n in equal_runs(a[x:], b[y:])]
            if not runs:
                continue
            start, start_b, seen, seen_b = *runs[0][:2], runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
            found = longest_alike(runs)
            if found:
                start, seen, start_b, seen_b, _ = found
                end, end_b = seen, seen_b
                yield found
            left &= ~((at_a >= start) & (at_a < seen) & (at_b >= start_b) & (at_b < seen_b))
        at_a, at_b = at_a[left], at_b[left]


def seed_pairs(at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all pairs of a text's seeds that start within ``LEAST_WORDS`` words, from places in rising order."""
    places, pairs = [at[:0]], [seed[:0]]
    for step in range(1, len(at)):
        near = np.flatnonzero(at[step:] - at[:-step] < LEAST_WORDS)
        if not len(near):
            break
        mixed = (seed[near].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ seed[near + step].view(np.uint64)
        places.append(at[near])
        pairs.append((mixed * np.uint64(0xD6E8FEB86659FD93)).view(np.int64))
    return np.concatenate(places), np.concatenate(pairs)


def link_together(docs: np.ndarray, at: np.ndarray, seed: np.ndarray, before: bool = False) -> pd.DataFrame:
    """Places of seeds in rising order of documents, linked to the first document among them that holds the seed.

    With ``before`` they are linked to the last document before their own as well.
    """
    order = np.argsort(seed, kind="stable")
    is_first = np.ones(len(order), bool)
    is_first[1:] = seed[order[1:]] != seed[order[:-1]]
    hub = np.empty_like(order)
    hub[order] = order[is_first][np.cumsum(is_first) - 1]
    row, other = np.arange(len(order)), hub
    if before:
        here, last = order[1:], order[:-1]
        more = ~is_first[1:] & (docs[here] != docs[last]) & (docs[last] != docs[hub[here]])
        row, other = np.append(row, here[more]), np.append(hub, last[more])
    alone = docs[other] == docs[row]
    return pd.DataFrame({"doc": docs[row], "at": at[row], "seed": seed[row], "other": pd.arrays.IntegerArray(docs[other], alone),
                         "other_at": pd.arrays.IntegerArray(at[other], alone)})


def links_to_earlier(places: DataFrame, before: bool = False) -> DataFrame:
    """Link every place of a seed that is not linked yet to the first document that holds the seed.

    With ``before`` it is linked to the last place before it as well. Linked places are dealt out by document, so a seed
    that very many documents hold does not meet in one task.
    """
    seed = Window.partitionBy("seed", F.expr("if(other IS NULL, NULL, doc)")).orderBy("doc", "at")
    place = F.struct("doc", "at")
    earlier = F.first(place).over(seed.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if before:
        places = (places.withColumn("earlier", F.array(earlier, F.coalesce(F.lag(place).over(seed), place)))
                  .withColumn("first", F.explode(F.expr("if(other IS NULL, array_distinct(earlier), slice(earlier, 1, 1))"))).drop("earlier"))
    else:
        places = places.withColumn("first", earlier)
    return (places.withColumn("other_at", F.expr("if(other IS NULL, first.at, other_at)"))
            .withColumn("other", F.coalesce("other", "first.doc")).where("doc <> other").drop("first"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. One row per
    passage: ``doc_id, start_word, stop_word``, the same for ``other_id``, and the share of
    equal words. Changed, added or missing words within a passage are allowed, up to a fifth.
    A passage in many documents is paired with an earlier one of them, so
    all of its documents appear and are connected through it, not each with each. Rows without an id or text have none; a
    repeated id counts once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc IS NOT NULL AND text IS NOT NULL")

    def sow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), TOGETHER):
                rows = batch[part : part + TOGETHER].sort_values("doc")
                found = [seeds(word_hashes(text)) for text in rows["text"]]
                yield link_together(np.repeat(rows["doc"].to_numpy(), [len(at) for at, _ in found]),
                                    *(np.concatenate(x) for x in zip(*found)))

    place = "doc long, at int, seed long, other long, other_at int"
    match_path, text_path, found_path = (scratch_path(spark, x) for x in ("seed-matches", "passage-texts", "seed-passages"))
    write_scratch(links_to_earlier(docs.mapInPandas(sow, place)).groupBy("doc", "other")
                  .agg(F.collect_set(F.struct("at", "other_at", "seed")).alias("matches")), match_path)
    linked = spark.read.parquet(match_path)
    # One seed alone is mostly a phrase that both documents have by chance.
    matches = linked.where("size(matches) > 1")
    # A shared window of the least length has a seed in each of its stretches of ``SEED_WINDOW`` places.
    places = LEAST_WORDS - SEED_WORDS + 1
    least = places // SEED_WINDOW
    shared = (linked.select("doc", F.explode("matches.at").alias("at"))
              .union(linked.select("other", F.explode("matches.other_at"))).groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("at"))
              .where(f"size(at) >= {least} AND exists(sequence({least - 1}, size(at) - 1), i -> at[i] - at[i - {least - 1}] < {places})"))
    touched = matches.select(F.explode(F.array("doc", "other")).alias("doc")).union(shared.select("doc")).distinct()
    write_scratch(docs.join(touched, "doc", "left_semi").dropDuplicates(["doc"]), text_path)
    texts = spark.read.parquet(text_path)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, other_words = None, np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            for doc, other, at, other_at, text, other_text in batch.itertuples(index=False):
                if other != held:
                    held, other_words = other, word_hashes(other_text)
                out += [(doc, start, stop, other, start_b, stop_b, similarity) for start, stop, start_b, stop_b, similarity
                        in passages(word_hashes(text), other_words, np.asarray(at, np.int64), np.asarray(other_at, np.int64))]
            yield pd.DataFrame(out, columns=["doc_id", "start_word", "stop_word", "other_id", "other_start", "other_stop",
                                             "similarity"])

    def compared(matches: DataFrame, texts: DataFrame) -> DataFrame:
        return (matches.join(texts, "doc").join(texts.toDF("other", "other_text"), "other")
                .select("doc", "other", "matches.at", "matches.other_at", "text", "other_text")
                .mapInPandas(compare, "doc_id long, start_word long, stop_word long, other_id long, other_start long, "
                                      "other_stop long, similarity double"))

    write_scratch(compared(matches, texts), found_path)
    first_found = spark.read.parquet(found_path)

    def pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), TOGETHER):
                rows = batch[part : part + TOGETHER].sort_values("doc")
                found = [seed_pairs(np.asarray(at, np.int64), np.asarray(seed, np.int64)) for at, seed in zip(rows["at"], rows["seed"])]
                yield link_together(np.repeat(rows["doc"].to_numpy(), [len(at) for at, _ in found]),
                                    *(np.concatenate(x) for x in zip(*found)), before=True)

    # Documents whose common words lie in passages with the same earlier one are connected by it. Any others share seeds that
    # some document holds outside its passages with the earlier document.
    covered = first_found.groupBy(F.col("doc_id").alias("doc")).agg(
        F.collect_list(F.struct("start_word", "stop_word", "other_id", "other_start")).alias("mine"))
    links = linked.join(covered, "doc", "left").select("doc", "other", "mine", F.inline("matches"))
    open_seeds = links.where("NOT coalesce(exists(mine, a -> a.other_id = other AND at >= a.start_word AND at < a.stop_word), false)")
    held = linked.select("doc", "other", F.inline("matches"))
    held = (held.select("doc", "at", "seed").union(held.select("other", "other_at", "seed"))
            .join(open_seeds.select("seed").distinct(), "seed", "left_semi")
            .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("at", "seed"))).alias("places")).where("size(places) > 1")
            .select("doc", "places.at", "places.seed"))
    there = "at - a.start_word + a.other_start"
    connected = f"""exists(mine, a -> at >= a.start_word AND at < a.stop_word AND (
        a.other_id = other AND abs({there} - other_at) < {LEAST_WORDS}
        OR exists(theirs, b -> other_at >= b.start_word AND other_at < b.stop_word AND a.other_id = b.other_id
                  AND abs({there} - (other_at - b.start_word + b.other_start)) < {LEAST_WORDS})))"""
    pair_path, more_text_path, more_path = (scratch_path(spark, x) for x in ("pair-matches", "pair-texts", "pair-passages"))
    write_scratch(links_to_earlier(held.mapInPandas(pair_up, place), before=True)
                  .groupBy("doc", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("matches"))
                  .join(matches.select("doc", "other", F.col("matches.at").alias("tried")), ["doc", "other"], "left")
                  .join(covered, "doc", "left").join(covered.toDF("other", "theirs"), "other", "left")
                  .select("doc", "other", "tried", "mine", "theirs", F.inline("matches"))
                  .where(f"NOT coalesce(array_contains(tried, at), false) AND NOT coalesce({connected}, false)")
                  .groupBy("doc", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("matches")), pair_path)
    pairs = spark.read.parquet(pair_path)
    write_scratch(docs.join(pairs.select(F.explode(F.array("doc", "other")).alias("doc")).distinct(), "doc", "left_semi")
                  .dropDuplicates(["doc"]), more_text_path)
    write_scratch(compared(pairs, spark.read.parquet(more_text_path)), more_path)
    found = first_found.union(spark.read.parquet(more_path))

    def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), TOGETHER):
                found = []
                for doc, text, at, starts, stops in batch[part : part + TOGETHER].sort_values("doc").itertuples(index=False):
                    places, windows = whole_windows(word_hashes(text), np.asarray(at, np.int64))
                    is_open = np.ones(len(places), bool)
                    for start, stop in zip(*(() if x is None else x for x in (starts, stops))):
                        is_open[np.searchsorted(places, start) : np.searchsorted(places, stop - LEAST_WORDS, "right")] = False
                    found.append((np.full(len(places), doc), places, windows, is_open))
                docs, places, windows, is_open = (np.concatenate(x) for x in zip(*found))
                rows = link_together(docs, places, windows).assign(is_open=is_open)
                # A linked window that lies in a known passage has nothing left to find.
                yield rows[is_open | rows["other"].isna()]

    in_passages = found.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("start_word", "stop_word")).alias("covered"))
    windows = (texts.join(shared, "doc").join(in_passages, "doc", "left")
               .select("doc", "text", "at", "covered.start_word", "covered.stop_word").mapInPandas(widen, f"{place}, is_open boolean"))
    # One link in so many words is enough for an alignment.
    links = (links_to_earlier(windows).where("is_open")
             .groupBy("doc", "other", F.expr("at - other_at AS shift"), F.expr(f"at div {LEAST_WORDS} AS part"))
             .agg(F.min("at").alias("at"))
             .groupBy("doc", "other").agg(F.collect_list(F.struct("at", F.expr("at - shift AS other_at"))).alias("matches")))
    return found.union(compared(links, texts))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that the documents share."""
    return repeated_passages(load(spark, tables_dir, "documents"))
