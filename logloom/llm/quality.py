"""Quality classifier: kernel ridge regression over document statistics.

Random Fourier features approximate a Gaussian kernel over standardised text
statistics, so the fit is a linear ridge whose normal equations are summed per
partition. Isotonic regression then turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load

#: Most labelled rows to learn from: those with the smallest hash of their id.
TRAINING_ROWS = 20_000
FEATURES, WIDTH, RIDGE = 256, 4.0, 1.0
HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 4) = 2"
#: Scores from here on count as good.
THRESHOLD = 0.7

_KINDS = np.zeros(256, np.int64)
_KINDS[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
_KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
_KINDS[[*b"0123456789"]] = 3
_KINDS[[*b" \t\r"]] = 4
_KINDS[[*b"\n"]] = 5
_KINDS[[*b".,;:'\"?-()"]] = 6
_KINDS[[*b"!"]] = 7


def statistics(text: str | None) -> np.ndarray:
    """Fixed-length description of a text; an empty one gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(16)
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=8) / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    distinct = len(set(words))
    return np.array([*kinds, np.log1p(len(words)), lengths.mean(), lengths.std(), lengths.max() ** 0.5,
                     np.log(distinct) / np.log1p(len(words)), len(set(lines)) / len(lines),
                     np.log1p(len(words) / len(lines)), np.mean(lengths == 1)])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step values of ``labels`` over ``scores`` (pool adjacent violators): block centres and means."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for score, label in zip(scores[order], labels[order]):
        blocks.append([label, 1.0, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, centre = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], (total, count, centre))]
    total, count, centre = np.array(blocks).T
    # One good and one bad row of prior keep the ends off 0 and 1.
    return centre / count, (total + labels.mean()) / (count + 1)


class QualityModel:
    """Standardisation, random features, ridge weights and calibration."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray) -> None:
        self.mean, self.scale = mean, scale
        rng = np.random.default_rng(9)
        self.directions = rng.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features with a constant; far outliers are drawn in to ten deviations."""
        x = np.clip((stats - self.mean) / self.scale, -10, 10)
        z = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases)
        return np.hstack([z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1; a small part of the raw score keeps equal steps in order."""
        raw = self.raw(stats)
        return np.clip(0.999 * np.interp(raw, *self.steps) + 0.001 / (1 + np.exp(-np.clip(raw, -50, 50))), 0, 1)


def _sums(batches: Iterator[pd.DataFrame], features) -> Iterator[pd.DataFrame]:
    """One row per partition: the sums of z zᵀ and z y."""
    total = None
    for batch in batches:
        if len(batch):
            z = features(np.stack(batch["stats"]))
            y = batch["label"].to_numpy(float)
            part = np.column_stack([z.T @ z, z.T @ y])
            total = part if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"sums": [total.ravel()]})


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` documents (``doc_id, text``) with a 0/1 ``label`` in ``labels`` (``doc_id, label``).

    The bound keeps what reaches the driver fixed: partial sums from four tasks,
    and one score per training row for the calibration. Without labelled
    rows the model answers 0.5 throughout.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    # At most `rows` pairs of numbers, so sending them to every task is safe.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.col("label").cast("double"), describe("text").alias("stats"))
              .repartition(4).checkpoint())
    spread = sample.select(F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not spread:
        return QualityModel(np.zeros(16), np.ones(16))
    mean, scale = np.array([r[1] for r in spread]), np.array([max(r[2], 1e-6) for r in spread])
    model = QualityModel(mean, scale)
    parts = sample.mapInPandas(partial(_sums, features=model.features), "sums array<double>").collect()
    total = sum(np.array(p["sums"]) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.diag([RIDGE] * FEATURES + [1e-6])
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(stats)))

    fitted = sample.select(raw("stats").alias("raw"), "label").toPandas()
    model.steps = isotonic(fitted["raw"].to_numpy(), fitted["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is good; null and empty texts get one too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, 16)))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labelled ones that are not held out."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(f"NOT ({HELD_OUT})").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels)
    scored = score_quality(docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", F.expr(f"int(score >= {THRESHOLD})").alias("predicted"))
