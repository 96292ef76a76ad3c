"""Near-duplicate embeddings by a dual traversal of cover trees.

Vectors count as points on the unit sphere, where a cosine limit is a distance
limit. A cover tree nests levels of centres whose radii halve. Two trees are
walked together: a pair of nodes whose balls lie too far apart is dropped whole, a
pair whose balls lie close enough is counted whole, and only the rest is opened,
down to single vectors, whose cosine decides.

Vectors are dealt into cells around sampled centres first. A vector also visits
every other cell that may hold a partner of it, so each cell can be searched on
its own. Cells of any size are cut into tiles that fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.session import scratch_path
from logloom.sources.tables import load

#: Vectors on each side of a tile, and the most cell centres sampled for all labels together.
TILE, CENTRES = 4096, 2048
#: Room for rounding in every bound; single pairs are decided by their cosine.
SLACK = 1e-6


class CoverTree:
    """Points in tree order, and per level the first point, end, radius and children of every node.

    Level ``i`` covers its points by balls of radius ``2 / 2**i`` around some of them. A node's centre
    is its first point and stays a centre on all lower levels; the last level holds single points.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # first, end, radius
        self.children: list[np.ndarray] = []  # place of each node's first child on the next level
        first, end, limit = np.array([0]), np.array([len(points)]), 2.0
        while True:
            radius = np.array([np.sqrt(max(0.0, 2 - 2 * (points[self.order[a:b]] @ points[self.order[a]]).min()))
                               if b - a > 1 else 0.0 for a, b in zip(first, end)])
            self.levels.append((first, end, radius))
            if len(first) == len(points):
                break
            limit /= 2
            starts, counts = [], []
            for a, b in zip(first, end):
                cuts = [0] if b - a == 1 else self._split(points, a, b, limit if limit > SLACK else -1.0)
                starts += [a + c for c in cuts]
                counts.append(len(cuts))
            self.children.append(np.concatenate([[0], np.cumsum(counts)]))
            first = np.array(starts)
            end = np.append(first[1:], len(points))
        self.points = points[self.order]

    def _split(self, points: np.ndarray, a: int, b: int, limit: float) -> list[int]:
        """Regroup the node ``a:b`` around centres within ``limit`` of their points; return the groups' starts."""
        members = self.order[a:b]
        owner = np.full(len(members), -1)
        centres = 0
        for low in range(0, len(members), 256):
            # A block first joins the centres of earlier blocks, then finds its own.
            block = np.arange(low, min(low + 256, len(members)))
            block = block[owner[block] < 0]
            near = 2 - 2 * points[members[block]] @ points[members[block]].T <= limit * abs(limit)
            np.fill_diagonal(near, True)
            new = []
            for i in range(len(block)):
                if owner[block[i]] < 0:
                    free = near[i] & (owner[block] < 0)
                    owner[block[free]] = centres + len(new)
                    new.append(block[i])
            later = np.arange(low + 256, len(members))
            later = later[owner[later] < 0]
            if len(later) and new:
                apart = 2 - 2 * points[members[later]] @ points[members[new]].T
                best = apart.argmin(axis=1)
                close = apart[np.arange(len(later)), best] <= limit * abs(limit)
                owner[later[close]] = centres + best[close]
            centres += len(new)
        # Centres are the first of their group, as blocks are read in order.
        order = np.argsort(owner, kind="stable")
        self.order[a:b] = members[order]
        return np.flatnonzero(np.diff(owner[order], prepend=-1)).tolist()


def _merge(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; every place keeps pointing at the first place of its group."""
    while True:
        x, y = lowest[a], lowest[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(lowest, np.maximum(x, y), np.minimum(x, y))
        while (lowest[lowest] != lowest).any():
            lowest[:] = lowest[lowest]


def dual_traversal(left: CoverTree, right: CoverTree, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each left point, weighted by ``copies`` of the right ones, and the groups that links form.

    Both follow the trees' order; groups name places in left followed by right.
    """
    limit = np.sqrt(2 - 2 * cosine)
    total = np.concatenate([[0], np.cumsum(copies)])
    links = np.zeros(len(left.points) + 1, np.int64)
    lowest = np.arange(len(left.points) + len(right.points))
    shift = len(left.points)

    def gather(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = end - first
        return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size), np.repeat(first, size)

    def opened(tree: CoverTree, level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        """The nodes' children; nodes of the last level stand for themselves."""
        if level == len(tree.children):
            return level, nodes
        return level + 1, gather(tree.children[level][nodes], tree.children[level][nodes + 1])[0]

    # Every entry holds one left node with all right nodes of a level that are still undecided for it.
    stack = [(0, 0, 0, np.array([0]))]
    while stack:
        i, a, j, b = stack.pop()
        (i, rows), (j, columns) = opened(left, i, np.array([a])), opened(right, j, b)
        first_b, end_b, radius_b = (x[columns] for x in right.levels[j])
        for low in range(0, len(rows), 512):
            part = rows[low : low + 512]
            first_a, end_a, radius_a = (x[part] for x in left.levels[i])
            product = left.points[first_a] @ right.points[first_b].T
            apart = np.sqrt(np.maximum(2 - 2 * product, 0))
            reach = radius_a[:, None] + radius_b[None, :]
            single = (end_a - first_a)[:, None] * (end_b - first_b)[None, :] == 1
            inside = np.where(single, product >= cosine, apart + reach <= limit - SLACK)
            x, y = np.nonzero(inside)
            if len(x):
                np.add.at(links, first_a[x], total[end_b[y]] - total[first_b[y]])
                np.add.at(links, end_a[x], total[first_b[y]] - total[end_b[y]])
                _merge(lowest, first_a[x], first_b[y] + shift)
                used = np.unique(x)
                _merge(lowest, *gather(first_a[used], end_a[used]))
                used = np.unique(y)
                _merge(lowest, *(p + shift for p in gather(first_b[used], end_b[used])))
            undecided = ~inside & ~single & (apart - reach <= limit + SLACK)
            stack += [(i, int(part[p]), j, columns[undecided[p]]) for p in np.flatnonzero(undecided.any(axis=1))]
    return np.cumsum(links)[:-1], lowest


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers, all of one length) and ``label``; other
    columns are ignored. Returns ``vec_id, n_links, component_id, kept``, one row per input row: the other
    vectors linked directly, the smallest id reachable by links, and whether that is the vector's own. A row whose label is null, or
    whose vector is null, empty, zero or holds null or non-finite components, links with nothing. Equal vectors are
    searched as one and counted each; rows that repeat an id count as vectors of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    usable = F.expr("""label IS NOT NULL AND id IS NOT NULL AND v IS NOT NULL
        AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(v, x -> x <> 0)""")
    # Two independent hashes name a label's distinct vectors.
    rows = rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.struct(
        F.xxhash64("label", "v").alias("h"), F.xxhash64("v", F.lit(1), "label").alias("g"))))
    path = scratch_path(spark, "distinct-vectors")
    (rows.where("key IS NOT NULL").groupBy("key")
     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v"))
     .write.parquet(path))
    points = spark.read.parquet(path)
    share = max(TILE, points.count() // CENTRES)
    centres: dict[str, np.ndarray] = {}
    for label, v in points.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("label", "v").limit(2 * CENTRES).collect():
        v = np.array(v) / np.abs(v).max()
        centres.setdefault(label, []).append(v / np.linalg.norm(v))
    centres = {label: np.array(c) for label, c in centres.items()}
    limit = np.sqrt(2 - 2 * cosine)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector in the cell of its nearest centre, and as a guest where the border is within the limit."""
        for batch in batches:
            for label, part in batch.groupby("label"):
                v = np.stack(part["v"])
                v = v / np.abs(v).max(axis=1)[:, None]
                v /= np.linalg.norm(v, axis=1)[:, None]
                part = part.assign(v=list(v), cell=0, home=True)
                c = centres.get(label)
                if c is None or len(c) == 1:
                    yield part
                    continue
                near = v @ c.T
                home = near.argmax(axis=1)
                gap = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))[home]
                visits = near.max(axis=1)[:, None] - near <= (limit + SLACK) * gap + SLACK
                for cell in range(len(c)):
                    yield part[visits[:, cell]].assign(cell=cell, home=home[visits[:, cell]] == cell)

    path = scratch_path(spark, "vector-cells")
    (points.select("id", "copies", "label", "v")
     .mapInPandas(route, "id long, copies long, label string, v array<double>, cell int, home boolean").write.parquet(path))
    cells = spark.read.parquet(path)
    sizes = cells.groupBy("label", "cell").agg(F.expr(f"int(ceil(count_if(home) / {TILE}))").alias("rows"),
                                               F.expr(f"int(ceil(count(*) / {TILE}))").alias("columns")).where("rows > 0")
    placed = cells.join(sizes, ["label", "cell"])
    left = (placed.where("home").withColumn("r", F.expr("int(pmod(xxhash64(id), rows))"))
            .withColumn("c", F.explode(F.expr("sequence(0, columns - 1)"))))
    right = (placed.withColumn("c", F.expr("int(pmod(xxhash64(id, 1), columns))"))
             .withColumn("r", F.explode(F.expr("sequence(0, rows - 1)"))))
    tile = ["label", "cell", "r", "c"]

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if one.empty or other.empty:
            return pd.DataFrame({"id": [], "n": [], "other": []}, dtype="int64")
        a, b = CoverTree(np.stack(one["v"])), CoverTree(np.stack(other["v"]))
        links, lowest = dual_traversal(a, b, other["copies"].to_numpy()[b.order], cosine)
        ids = np.concatenate([one["id"].to_numpy()[a.order], other["id"].to_numpy()[b.order]])
        out = pd.DataFrame({"id": ids, "n": np.append(links, np.zeros(len(other), np.int64)), "other": ids[lowest]})
        return out[(out["n"] > 0) | (out["id"] != out["other"])]

    path = scratch_path(spark, "vector-links")
    (left.select(*tile, "id", "v").toDF(*tile, "id", "v").groupBy(*tile)
     .cogroup(right.select(*tile, "id", "v", "copies").toDF(*tile, "id", "v", "copies").groupBy(*tile))
     .applyInPandas(compare, "id long, n long, other long").write.parquet(path))
    found = spark.read.parquet(path)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = (points.select("key", "id").join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
               .join(groups.toDF("id", "component"), "id", "left")
               .select("key", F.expr("coalesce(n, 1) - 1").alias("n_links"), F.coalesce("component", "id").alias("component")))
    return (rows.select("id", "key").join(counted, "key", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.93 or more."""
    return similar_vectors(load(spark, tables_dir, "embeddings"))
