"""Secret scan: finds credentials, and tells copied examples from live ones by who owns them.

A value that many sources share is an example from some manual; one that only a
single owner has, and that looks random, is likely in use. So the scan first
finds all candidates in every text, then counts the documents and sources of
each value over the whole corpus. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.session import scratch_path
from logloom.sources.tables import load

#: What stands between a key's lines: white space, also as escapes, and the quotes or marks around quoted lines.
_BREAK = r"(?:[\s\x22\x27,>#*]|\\[nr])*+"
#: A private key up to its END line. Without one the key ends with its text: headers, full lines and a last short line.
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+("
                r"(?:[^-]++|-(?!----))*+(?=-----END [A-Z ]*PRIVATE KEY-----)"
                rf"|(?:(?:{_BREAK}[A-Za-z-]+:[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{20,}}+={{0,2}}+)++"
                rf"(?:{_BREAK}[A-Za-z0-9+/]{{1,19}}+(?:={{1,2}}+|(?![^\r\n\\\x22\x27])))?+)?+"
                r")(?:-----END [A-Z ]*PRIVATE KEY-----)?+")
#: Kinds in the order in which they are listed: a cheap test for texts that may hold one, the pattern with its
#: value as group 1, and least lengths of the whole match and of the value.
KINDS = {
    "assign": (r"lower(text) RLIKE r'password|passwd|secret|token|api_?key'",
               r"(?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)", 0, 8),
    "access": ("contains(text, 'AKIA')", r"(AKIA[A-Z0-9]+)", 16, 0),
    "hex": ("text RLIKE '[0-9a-f]{32}'", r"([0-9a-f]{32,})", 32, 0),
    "private_key": ("contains(text, 'PRIVATE KEY-----')", _PRIVATE_KEY, 0, 0),
    "github": ("contains(text, 'gh')", r"\b(gh[pousr]_[A-Za-z0-9]{36,})", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
#: Values of at least so many sources are examples.
EXAMPLE_OWNERS = 3
#: Live values look random: so many different characters, and digits or capitals among small letters.
LOOKS_RANDOM = "size(array_distinct(split(value, ''))) >= 6 AND value RLIKE '[0-9]|[a-z][A-Z]'"
MASK = "[secret]"
_PIECE = "array<struct<place int, rank int, gap int, size int, lead int, value string>>"


def _pieces(rank: int, kind: str) -> str:
    """SQL for all matches of one kind: length of the text before each since the last one, its own length and its value."""
    test, pattern, _, _ = KINDS[kind]
    lead = "instr(x.`1`, x.`2`) - 1" if kind == "private_key" else "length(x.`1`) - length(x.`2`)"
    return f"""
      if({test},
         transform(arrays_zip(slice(split(text, r'{pattern}', -1), 1, size(regexp_extract_all(text, r'{pattern}', 0))),
                              regexp_extract_all(text, r'{pattern}', 0), regexp_extract_all(text, r'{pattern}', 1)),
                   (x, i) -> struct(i AS place, {rank} AS rank, length(x.`0`) AS gap, length(x.`1`) AS size, {lead} AS lead,
                                    x.`2` AS value)),
         CAST(array() AS {_PIECE}))"""


def _scanned(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_key, source, pieces`` for every document, written down so that texts are read once."""
    texts = docs.select("doc_id", F.col("source").cast("string"), F.xxhash64("text").alias("text_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    pieces = F.expr(f"concat({', '.join(_pieces(i, k) for i, k in enumerate(KINDS))})")
    path = scratch_path(docs.sparkSession, "secrets")
    (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "source", pieces.alias("pieces"))
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _judged(scanned: DataFrame) -> DataFrame:
    """One row per match: its span, its value's start, and whether the value is ``live`` by its owners over the corpus."""
    so_far = Window.partitionBy("row", "rank").orderBy("place")
    names, least, least_value = (", ".join(map(repr, x)) for x in (KINDS, *zip(*(k[2:] for k in KINDS.values()))))
    matches = (scanned.select("row", "doc_id", "text_key", "source", F.explode("pieces").alias("x"))
               .select("row", "doc_id", "text_key", "source", "x.*")
               .withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
               .where(f"size >= get(array({least}), rank) AND length(value) >= get(array({least_value}), rank)")
               .withColumns({"start": F.expr("stop - size"), "kind": F.expr(f"get(array({names}), rank)")}))
    # Copies of a private key count as one however their lines are broken.
    bare = r"if(kind = 'private_key', regexp_replace(value, r'\\[nr]|[^A-Za-z0-9+/=]', ''), value)"
    matches = matches.withColumn("digest", F.expr(f"sha2({bare}, 256)"))
    owners = matches.groupBy("digest", "source").count().groupBy("digest").agg(F.count("*").alias("owners"))
    return matches.join(owners, "digest").withColumn("live", F.expr(f"owners < {EXAMPLE_OWNERS} AND {LOOKS_RANDOM}"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets per document of ``docs`` (``doc_id, text, source``); other columns are ignored.

    One row per input row: ``n_assign``, ``n_access`` and ``n_hex`` count the main kinds and
    ``base_sha256`` digests their spans; ``spans`` lists all kinds as
    ``kind:start:end``, in code points with the end exclusive, by start;
    ``n_live`` and ``n_example`` part the matches by ownership. A null text
    counts as empty, a null source as one owner.
    """
    scanned = _scanned(docs)
    found = _judged(scanned).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "stop", "kind"))).alias("found"),
        F.expr("count_if(live) AS n_live"), F.expr("count_if(NOT live) AS n_example"))
    listed = "coalesce(array_join(transform({0}, x -> concat_ws(':', x.kind, x.start, x.stop)), ','), '')"
    base = f"filter(found, x -> x.rank < {len(BASE_KINDS)})"
    counts = (f"CAST(coalesce(size(filter(found, x -> x.kind = '{k}')), 0) AS long) AS n_{k}" for k in BASE_KINDS)
    return scanned.select("row", "doc_id").join(found, "row", "left").withColumn(
        "found", F.coalesce("found", F.expr("CAST(array() AS array<struct<start int, rank int, stop int, kind string>>)"))).select(
        "doc_id", *map(F.expr, counts), F.expr(f"sha2({listed.format(base)}, 256) AS base_sha256"),
        F.expr(f"{listed.format('found')} AS spans"), F.expr("coalesce(n_live, 0L) AS n_live"), F.expr("coalesce(n_example, 0L) AS n_example"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, judged by their owners over the whole table."""
    return scan_secrets(load(spark, tables_dir, "documents"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: put a mask over live credentials where they stand; all documents and the copied examples stay."""
    live = (_judged(_scanned(docs)).where("live").select("doc_id", "text_key", F.expr("start + lead AS start"),
                                                         F.expr("start + lead + length(value) AS stop")).distinct())
    # Spans that overlap share a mask; ``after`` is where the last one ended.
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    masks = (live.withColumn("after", F.coalesce(F.max("stop").over(before), F.lit(0))).groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.expr("if(start >= after, struct(after, start), NULL)"))).alias("_kept"),
                  F.max("stop").alias("_rest")))
    path = scratch_path(spark, "live-secrets")
    masks.write.parquet(path)
    masks = spark.read.parquet(path).toDF("_doc", "_text", "_kept", "_rest")
    masked = F.expr(f"""if(_rest IS NULL, text, concat(array_join(transform(_kept,
        x -> concat(substring(text, x.after + 1, x.start - x.after), '{MASK}')), ''), substring(text, _rest + 1)))""")
    out = (docs.join(masks, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_text")), "left")
           .withColumn("text", masked))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.expr("if(_rest IS NULL, n_chars, CAST(length(text) AS long))"))
    return out.select(*docs.columns)
