"""Licence scan, secret scan and web archives over whole tables against plain versions in Python."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from logloom.llm import licenses, secrets, warc

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_licenses(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def plain_secrets(text: str | None) -> tuple:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found))
    return *(sum(kind == k for _, kind, _ in found) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()


def scanned_texts(data_root: str) -> list[tuple]:
    """The documents, and made-up texts in which notices and credentials stand close together."""
    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rng = random.Random(12)
    # All credentials here are made up for the test.
    parts = ["GNU", "general", "public", "LICENSE", "apache", "cc", "BY", "mit", "é", "İ", "\0", "K", "😀", "token", "=", ":", '"', "Api_Key",
             "secret", "abcdefgh", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "passwd", "GNU General Public License", "cc by"]
    made_up = [(10**6 + i, "".join(rng.choice(parts) + rng.choice(["", " ", " ", "-", "\n"]) for _ in range(150))) for i in range(300)]
    return [(d["doc_id"], d["text"]) for d in docs] + made_up + [(10**6 - 1, None), (10**6 - 2, "")]


def test_licenses_and_secrets_match_plain_scans(spark, data_root):
    texts = scanned_texts(data_root)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'s' AS source")
    found = licenses.scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {d: plain_licenses(t) for d, t in texts}
    found = secrets.scan_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {d: plain_secrets(t) for d, t in texts}


def test_archived_pages_match_plain_digests(spark, data_root):
    pages = pq.read_table(f"{data_root}/sf0.001/pages.parquet", columns=["page_id", "html"]).to_pylist()
    payloads = {p["page_id"]: (p["html"] or "").encode() for p in pages}
    stored = {payload: page for page, payload in sorted(payloads.items())}
    want = {}
    for page, payload in payloads.items():
        to = stored[payload] if len(payload) >= 1000 and stored[payload] != page else None
        want[page] = len(payload), hashlib.sha1(payload).hexdigest(), "response" if to is None else "revisit", to
    found = warc.archived_pages(spark, f"{data_root}/sf0.001").drop("url").collect()
    assert len(found) == len(pages) and {r[0]: tuple(r)[1:] for r in found} == want
