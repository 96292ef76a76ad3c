"""Licence scan: notice phrases by Aho-Corasick, licence expressions by a shunting-yard parser."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load

#: Notice phrases and the licence each one names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices: they add labels, but no places.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons zero": "cc0",
    "all rights reserved": "proprietary",
}
#: An identifier tag; a licence expression follows it in the text.
TAG = "spdx license identifier"
#: How far a licence binds those who pass the work on, from 0 (free) to 1 (not at all allowed), by prefix.
OBLIGATIONS = {
    "cc0": 0.0, "unlicense": 0.0, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.25, "cc-by-nc": 0.9,
    "cc-by-sa": 0.7, "cc-by": 0.3, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8, "agpl": 0.9, "proprietary": 1.0,
}
UNKNOWN_OBLIGATION = 0.5

_AFTER_TAG = re.compile(r"SPDX-License-Identifier\s*:[ \t]*([^\r\n]*)", re.I | re.A)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: ASCII letters in lower case, digits and everything beyond ASCII stay; the rest separates words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def obligation(label: str) -> float:
    """How strongly one licence binds, by its longest known prefix."""
    known = [p for p in OBLIGATIONS if label.startswith(p)]
    return OBLIGATIONS[max(known, key=len)] if known else UNKNOWN_OBLIGATION


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences of an expression such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``, and its obligation.

    ``or`` leaves the choice, so the mildest side counts; ``and`` binds to both,
    so the strictest counts; ``with`` grants an exception, which eases its
    licence by a quarter. None if the expression is malformed.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, strict_right), (left, strict_left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, strict_left * 0.75))
        else:
            values.append((left | right, (min if operator == "or" else max)(strict_left, strict_right)))

    operand_next = True
    for token in map(str.lower, _TOKEN.findall(expression)):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token in _BINDING and not operand_next:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif operand_next and token not in _BINDING and token != ")":
            values.append(({token}, obligation(token)))
            operand_next = False
        else:
            return None
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None) -> tuple[int, list[tuple[int, str]], set[str], float]:
    """Number of words, places (word index, label) of base phrases, all labels, and the strictest obligation."""
    line = b" ".join((text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()).decode("latin-1")
    n_words = line.count(" ") + 1 if line else 0
    places: list[tuple[int, str]] = []
    labels: set[str] = set()
    strictest, at, before, tagged = 0.0, 0, 0, False
    line = f" {line} "
    for end, phrase in _automaton().iter(line):
        before += line.count(" ", at, end)
        at = end
        if phrase == TAG:
            tagged = True
            continue
        label = PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        strictest = max(strictest, obligation(label))
        if phrase in PHRASES:
            places.append((before - phrase.count(" ") - 1, label))
    if tagged:
        for expression in _AFTER_TAG.findall(text):
            if value := evaluate(expression.strip().removesuffix("*/").removesuffix("-->")):
                labels |= value[0]
                strictest = max(strictest, value[1])
    return n_words, places, labels, strictest


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices and identifier tags per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    input row: ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of
    places of the main phrases, with the smallest and largest word index (null
    without any); ``base_labels`` and ``labels``: licences named by these
    phrases, and by further phrases and tagged expressions too; ``score``: the
    strictest obligation found, 0 without a licence. A null text counts as empty;
    malformed expressions add nothing.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                n_words, places, labels, score = scan_text(text)
                at = [p for p, _ in places]
                out.append((doc, n_words, len(at), min(at, default=None), max(at, default=None),
                            ",".join(sorted({x for _, x in places})), ",".join(sorted(labels)), score))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                             "labels", "score"]).astype(
                {"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier tags of all documents."""
    return scan_licenses(load(spark, tables_dir, "documents"))
