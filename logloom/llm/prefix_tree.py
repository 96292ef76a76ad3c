"""Shared openings of conversations as a prefix tree, for planning prompt reuse.

Every distinct turn becomes a fixed-length record, so a conversation is a string of
records and its order is that of the tree. Distinct conversations are cut into shards of
neighbours. Each shard packs its part of the tree into a double array over dense
turn ids: a child stands at BASE of its parent plus its turn's id, and CHECK names the
parent. Nodes are then counted by walking the arrays. A node above a cut is met in
several shards; their counts are added, and only the last shard that holds it, which
can tell from the next shard's first conversation, counts it as a node of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import scratch_path

#: Turns in a shard, roughly.
SHARD_TURNS = 500_000
#: Bytes of a turn's record: its digest and the length of its text.
DIGEST, RECORD = 16, 20
NODE = ("key binary, parent binary, depth long, first long, n_convs long, n_children long, n_leaves long, saved long")


class DoubleArray:
    """A trie in two arrays: the child of ``s`` by turn ``c`` is ``base[s] + c`` if ``check`` there says ``s``."""

    def __init__(self, turns: int):
        self.base = np.zeros(turns + 2, np.int64)
        self.check = np.full(turns + 2, -1, np.int64)
        self.check[0] = 0  # the root's own place
        self._low = self._next = 1  # no place below the first is free; siblings are placed from the second on

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Place the children of nodes that have none yet; the pairs are distinct and sorted by parent."""
        places = np.empty(len(parents), np.int64)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(starts, len(parents)))
        for a, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            codes = turns[a : a + size]
            codes = codes - codes.min()
            self._grow(self._next + int(codes.max()) + 1)
            while (self.check[self._next + codes] >= 0).any():
                self._next += 1
                self._grow(self._next + int(codes.max()) + 1)
            places[a : a + size] = self._next + codes
            self.check[places[a : a + size]] = parents[a]
        # Only children fit any free place, so they fill the gaps.
        single, window = starts[sizes == 1], 2 * len(parents)
        while len(single):
            self._grow(self._low + window)
            free = np.flatnonzero(self.check[self._low : self._low + window] < 0)[: len(single)]
            if len(free) == len(single):
                places[single] = self._low + free
                self.check[places[single]] = parents[single]
                self._low += int(free[-1]) + 1
                break
            window *= 2
        self.base[parents] = places - turns
        return places

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children's places, -1 where there is none."""
        places = self.base[nodes] + turns
        known = (places > 0) & (places < len(self.check)) & (turns >= 0)
        known[known] = self.check[places[known]] == nodes[known]
        return np.where(known, places, -1)


def shard_nodes(sequences: list[bytes], members: np.ndarray, first: np.ndarray, following: bytes | None) -> pd.DataFrame:
    """The tree nodes of distinct ``sequences`` held by ``members`` conversations each, ``first`` their smallest id.

    ``following`` is the next shard's first sequence: nodes on its path are counted there.
    """
    depth = np.array([len(s) // RECORD for s in sequences])
    data = np.frombuffer(b"".join(sequences), np.dtype([("digest", f"V{DIGEST}"), ("length", ">u4")]))
    dense: dict[bytes, int] = {}
    codes = np.fromiter((dense.setdefault(d, len(dense)) for d in data["digest"].tolist()), np.int64, len(data))
    start = np.cumsum(depth) - depth
    trie = DoubleArray(len(dense))
    # Pack the tree level by level.
    at = np.zeros(len(sequences), np.int64)
    for level in range(depth.max(initial=0)):
        going = np.flatnonzero(depth > level)
        turns = codes[start[going] + level]
        pairs = np.unique(np.stack([at[going], turns]), axis=1)
        trie.add_children(*pairs)
        at[going] = trie.child(at[going], turns)
    # Walk every sequence through the arrays and sum up at its nodes.
    size = len(trie.check)
    count, length = np.zeros(size, np.int64), np.zeros(size, np.int64)
    lowest = np.full(size, np.iinfo(np.int64).max)
    at, levels = np.zeros(len(sequences), np.int64), [np.array([0])]
    np.add.at(count, at, members)
    np.minimum.at(lowest, at, first)
    for level in range(depth.max(initial=0)):
        going = np.flatnonzero(depth > level)
        record = start[going] + level
        at[going] = trie.child(at[going], codes[record])
        np.add.at(count, at[going], members[going])
        np.minimum.at(lowest, at[going], first[going])
        length[at[going]] = data["length"][record]
        levels.append(np.unique(at[going]))
    own = np.ones(size, np.int64)
    if following is not None:
        node, place = np.array([0]), 0
        while node[0] >= 0:
            own[node] = 0
            turn = following[place : place + DIGEST]
            node, place = trie.child(node, np.array([dense.get(turn, -1)])), place + RECORD
    children, held = np.zeros(size, np.int64), np.zeros(size, bool)
    for nodes in levels[1:]:
        np.add.at(children, trie.check[nodes], own[nodes])
        held[trie.check[nodes]] = True
    leaves, saved = own * ~held, (count - own) * length
    for nodes in levels[:0:-1]:
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])
    # A node's key is the digest of its records, continued from its parent's.
    turn_of = {code: digest for digest, code in dense.items()}
    above, out = {0: md5()}, [(md5().digest(), None, 0)]
    for level, nodes in enumerate(levels[1:], 1):
        states = {}
        for place in nodes.tolist():
            parent = int(trie.check[place])
            states[place] = state = above[parent].copy()
            state.update(turn_of[place - int(trie.base[parent])] + int(length[place]).to_bytes(4, "big"))
            out.append((state.digest(), above[parent].digest(), level))
        above = states
    order = np.concatenate(levels)
    return pd.DataFrame(out, columns=["key", "parent", "depth"]).assign(
        first=lowest[order], n_convs=count[order], n_children=children[order], n_leaves=leaves[order], saved=saved[order])


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of every key; rows come sorted by key and id."""
    key, state = None, None
    for batch in batches:
        done = []
        for group, ids in batch.groupby("key", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if group == key:
                state.update(b"," + text)
                continue
            if state is not None:
                done.append((key, state.hexdigest()))
            key, state = group, sha256(text)
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if state is not None:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` needs ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered
    by ``turn``, null first, ties by role and text; a null role or text counts as empty. ``conversations`` may
    name all ids in a column ``conv_id``, so that those without turns count as well. Rows without an id are left out.

    A node of depth d is a distinct sequence of first d turns; conversations that start with it are its members.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, itself included), ``saved_tokens`` (characters that need not be
    read again when members share their turns, over the subtree) and ``ends_sha256`` (hash of the ids of conversations that
    end here, in order, joined by commas). Without conversations there are no rows.

    A conversation is held whole by one task, as 20 bytes a turn. Equal conversations count as one sequence.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    record = F.expr("concat(md5(concat(length(role), ':', role, text)), lpad(hex(length(text)), 8, '0'))")
    records = turns.select("conv_id", F.struct("turn", "role", F.xxhash64("text").alias("order"), record.alias("record")).alias("r"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        records = records.unionByName(ids, allowMissingColumns=True)
    path = scratch_path(spark, "turn-sequences")
    (records.groupBy("conv_id").agg(F.sort_array(F.collect_list("r")).alias("r"))
     .select("conv_id", F.expr("unhex(array_join(r.record, ''))").alias("sequence")).write.parquet(path))
    whole = spark.read.parquet(path)
    path = scratch_path(spark, "distinct-sequences")
    (whole.groupBy("sequence").agg(F.count("*").alias("members"), F.min("conv_id").alias("first")).write.parquet(path))
    distinct = spark.read.parquet(path)
    rows, size = distinct.agg(F.count("*"), F.coalesce(F.sum(F.length("sequence")), F.lit(0))).first()
    shards = size // (RECORD * SHARD_TURNS)
    # Some sequences, evenly drawn, are the shards' first ones.
    cuts = sorted(bytes(r[0]) for r in distinct.where(
        F.pmod(F.xxhash64("sequence"), F.lit(max(rows // shards, 1))) == 0).select("sequence").collect()) if shards else []

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shard=[bisect_right(cuts, bytes(s)) for s in batch["sequence"]])

    def count(shard: pd.DataFrame) -> pd.DataFrame:
        place = int(shard["shard"].iloc[0])
        return shard_nodes([bytes(s) for s in shard["sequence"]], shard["members"].to_numpy(), shard["first"].to_numpy(),
                           cuts[place] if place < len(cuts) else None)

    path = scratch_path(spark, "tree-nodes")
    (distinct.mapInPandas(deal, "sequence binary, members long, first long, shard long").groupBy("shard")
     .applyInPandas(count, NODE).groupBy("key")
     .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("conv_id"),
          *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved"))).write.parquet(path))
    nodes = spark.read.parquet(path)
    ends = (whole.select(F.expr("unhex(md5(sequence))").alias("key"), "conv_id").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInPandas(_hashed_ids, "key binary, ends_sha256 string"))
    return (nodes.join(nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
            .join(ends, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
