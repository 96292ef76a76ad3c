"""Language identification with hyperdimensional profiles.

Every letter class has a random vector of +1 and -1. A trigram is bound from its
letters' vectors, each permuted by its place, by multiplying them; a text or a
language is the bundle (sum) of its trigrams' vectors. A document gets the
language whose bundle has the largest cosine with its own.

Bundles are linear in trigram counts, so the counts per language are summed by
Spark, and the products of trigram vectors with the language bundles, which are
all that a prediction needs, are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load

DIMENSIONS = 4096
CLASSES = 64
#: Label of a text without letters.
UNDETERMINED = "und"
#: A long text whose cosine with every language is lower is in none of them. Short texts are
#: less like their language: at so many trigrams the limit is half as high.
LEAST_COSINE, HALF_LENGTH = 0.18, 50
#: Rows whose id hashes to this remainder are held out from training.
HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 4) = 2"


@cache
def _letter_classes() -> np.ndarray:
    """Class of each code point: 0 for what is no letter, a-z apart, other letters dealt over the rest."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % (CLASSES - 27)
    table[97:123] = np.arange(1, 27)
    return table


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text, as numbers, with their counts; word ends count as a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.concatenate([[0], _letter_classes()[points], [0]]).astype(np.int64)
    classes = classes[np.append(True, (classes[1:] > 0) | (classes[:-1] > 0))]
    if len(classes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], return_counts=True)


def _bound(codes: np.ndarray) -> np.ndarray:
    """Vector of each trigram."""
    letters = np.random.default_rng(6).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return (np.roll(letters, 2, 1)[codes // CLASSES**2] * np.roll(letters, 1, 1)[codes // CLASSES % CLASSES]
            * letters[codes % CLASSES])


class Profiles:
    """Language bundles, reduced to each trigram's product with them."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has ``lang``, ``code`` and ``n``: trigram counts per language."""
        self.languages = sorted(counts["lang"].unique())
        self.codes = np.sort(counts["code"].unique()).astype(np.int64)
        weights = np.zeros((len(self.languages), len(self.codes)), np.float32)
        weights[np.searchsorted(self.languages, counts["lang"]), np.searchsorted(self.codes, counts["code"])] = counts["n"]
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        blocks = range(0, len(self.codes), 4096)
        bundles = sum((weights[:, i : i + 4096] @ _bound(self.codes[i : i + 4096]).astype(np.float32) for i in blocks),
                      np.zeros((len(self.languages), DIMENSIONS), np.float32))
        bundles /= np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)
        self.products = np.concatenate([np.zeros((0, len(self.languages)), np.float32), *(
            _bound(self.codes[i : i + 4096]).astype(np.float32) @ bundles.T for i in blocks)])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and cosine, from 0 to 1; the length of a text's bundle is its expected one."""
        return self._nearest(*trigrams(text))

    def knows(self, text: str | None) -> bool:
        """Whether a text is near enough to a learned language, for its length, to be in one."""
        codes, counts = trigrams(text)
        return self._nearest(codes, counts)[1] > LEAST_COSINE * counts.sum() / (counts.sum() + HALF_LENGTH)

    def _nearest(self, codes: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        cosines = (counts * (self.codes[at] == codes)) @ self.products[at] / np.sqrt(DIMENSIONS * (counts @ counts))
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def fit_profiles(docs: DataFrame) -> Profiles:
    """Learn from all rows of ``docs`` (``text``, ``lang``) with a language and a text.

    Counts are summed by Spark; the driver gets one row per language and trigram.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(CLASSES**3, np.int64)
                for text in texts:
                    codes, counts = trigrams(text)
                    total[codes] += counts
                codes = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "code": codes, "n": total[codes]})

    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInPandas(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    return Profiles(counts.toPandas())


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` (a learned language, or ``und`` for a text without letters) and ``lang_score``.

    Only ``text`` is read. With no learned language every text is ``und``.
    """
    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    return (docs.withColumn("_language", predict("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "lang_score": F.col("_language.lang_score")})
            .drop("_language"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from the labelled ones that are not held out."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang", F.expr(HELD_OUT).alias("held_out"))
    profiles = fit_profiles(docs.where("held_out IS NOT TRUE"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: drop documents without letters, and noise or text in a language that is not learned."""
    profiles = fit_profiles(docs.select("text", "lang", F.expr(HELD_OUT).alias("held_out")).where("held_out IS NOT TRUE"))
    known = F.pandas_udf(lambda texts: texts.map(profiles.knows).astype(bool), "boolean")
    return docs.where(known("text"))
