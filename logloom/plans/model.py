"""Response model: data dictionary, applicant features, split, linear fit, scoring.

The dictionary is parsed by a Spark job (whole files, regular expressions,
higher-order array functions). Its field list is small metadata and is the
only thing brought to the driver, together with one-hot widths and the model
coefficients. Feature vectors are built in one projection per applicant row
(no per-field joins or zips), the split hashes the row id so it does not
depend on partitioning. Applicant lines are parsed once per job: the parsed values
are written down, and widths, fit, metrics and scores read them. A fitted model can be
kept in a folder and score other applicants later.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import lenient_double_sql
from logloom.operators.numbering import number_lines
from logloom.operators.ranking import rank_all
from logloom.session import scratch_path
from logloom.sources.dictionary import read_dictionary_files
from logloom.sources.labels import read_labels
from logloom.sources.tables import load, numbered_folders

log = logging.getLogger(__name__)

MODEL_DDL = ("intercept double, coefficients array<double>, width int, numeric array<int>, categorical array<int>, "
             "widths array<int>")

NUMERIC, CATEGORICAL = "NUMERIC", "CATEGORICAL"
TARGET_FIELD = 50
# First line of a block: number, ') ', title, ': ', kind.
HEADER_PATTERN = r"^(\d+)\) (\w[\w ,()'/]*): (\w+)$"
# Level line: tab, code, ': ', label.
LEVEL_PATTERN = r"^\t(\d+): (.*)$"


# ---------------------------------------------------------------- dictionary

def parse_dictionary(texts: DataFrame) -> DataFrame:
    """``file_name, content`` -> one row per (file_name, field_id).

    Blocks whose first line is not a field header are skipped; an unknown
    kind fails the query; of two blocks with one id the later wins.
    """
    blocks = texts.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("content", "\r", ""), "\n\n+")).alias("pos", "block"),
    )
    lines = blocks.select("file_name", "pos", F.filter(F.split("block", "\n"), lambda l: l != "").alias("lines"))
    header = F.get(F.col("lines"), 0)
    parsed = lines.where(header.rlike(HEADER_PATTERN)).select(
        "file_name", "pos",
        (F.regexp_extract(header, HEADER_PATTERN, 1).cast("int") - 1).alias("field_id"),
        F.trim(F.regexp_extract(header, HEADER_PATTERN, 2)).alias("title"),
        F.upper(F.regexp_extract(header, HEADER_PATTERN, 3)).alias("kind"),
        F.transform(
            F.filter(F.slice("lines", 2, 1 << 30), lambda l: l.rlike(LEVEL_PATTERN)),
            lambda l: F.struct(F.regexp_extract(l, LEVEL_PATTERN, 1).cast("int").alias("code"),
                               F.trim(F.regexp_extract(l, LEVEL_PATTERN, 2)).alias("label")),
        ).alias("levels"),
    )
    checked = parsed.select(
        "file_name", "pos", "field_id", "title",
        F.when(F.col("kind").isin(NUMERIC, CATEGORICAL), F.col("kind"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown field kind: "), F.col("kind"))).cast("string")).alias("kind"),
        "levels",
    )
    latest = checked.groupBy("file_name", "field_id").agg(F.max_by(F.struct("title", "kind", "levels"), "pos").alias("f"))
    return latest.select("file_name", "field_id", "f.title", "f.kind", "f.levels")


def input_fields(fields: DataFrame, target: int = TARGET_FIELD) -> DataFrame:
    """Model inputs: every field but the target; field_id is the position in a data line."""
    return fields.where(F.col("field_id") != target).select("field_id", "title", "kind")


@dataclass(frozen=True)
class Layout:
    """Field positions by kind, read once from the (small) dictionary."""
    width: int
    numeric: tuple[int, ...]
    categorical: tuple[int, ...]

    @staticmethod
    def of(fields: DataFrame) -> "Layout":
        rows = fields.select("field_id", "kind").orderBy("field_id").collect()
        return Layout(
            width=len(rows),
            numeric=tuple(r.field_id for r in rows if r.kind == NUMERIC),
            categorical=tuple(r.field_id for r in rows if r.kind == CATEGORICAL),
        )


# ---------------------------------------------------------------- features

def parse_values(applicants: DataFrame, width: int) -> DataFrame:
    """``row_id, line`` -> ``row_id, values``: ``width`` doubles per row.

    Decimal commas become points, fields split on ';', short lines are padded
    with 0 and unreadable values become 0.
    """
    if width == 0:
        return applicants.select("row_id", F.array().cast("array<double>").alias("values"))
    # Split once per row; one expression per position (the width comes from the
    # dictionary) keeps the parse inside whole-stage code generation, which
    # higher-order array functions would leave.
    split = applicants.select("row_id", F.split(F.translate("line", ",", "."), ";").alias("fields"))
    parsed = ", ".join(lenient_double_sql(f"coalesce(get(fields, {i}), '')") for i in range(width))
    return split.select("row_id", F.expr(f"array({parsed})").alias("values"))


def category_code(field_id: int, values: str = "values") -> Column:
    """The field's value as a code; anything but a whole number >= 0 fails the query."""
    v = f"get({values}, {field_id})"
    ok = f"{v} >= 0 AND {v} = floor({v}) AND NOT isnan({v}) AND {v} != CAST('Infinity' AS DOUBLE)"
    error = f"raise_error(concat('field {field_id}: categorical code must be a whole number >= 0, got ', CAST({v} AS STRING)))"
    return F.expr(f"CASE WHEN {ok} THEN CAST({v} AS INT) ELSE CAST({error} AS INT) END")


def category_widths(values: DataFrame, layout: Layout) -> dict[int, int]:
    """Per categorical field, the largest code over all rows (one aggregation)."""
    if not layout.categorical:
        return {}
    row = values.agg(*[F.max(category_code(f)).alias(f"w{f}") for f in layout.categorical]).first()
    return {f: int(row[f"w{f}"] or 0) for f in layout.categorical}


def one_hot_sql(code: str, width: int) -> str:
    """SQL for ``width`` doubles, 1.0 at ``code``; the largest code (== width) is all zeros."""
    return f"transform(array_repeat(0.0D, {width}), (x, i) -> CASE WHEN i = {code} THEN 1.0D ELSE 0.0D END)"


def one_hot(code: str, width: int) -> Column:
    return F.expr(one_hot_sql(code, width))


def encode(values: DataFrame, layout: Layout, widths: dict[int, int]) -> DataFrame:
    """One row per (row_id, categorical field) with its one-hot block."""
    coded = values.select("row_id", *[category_code(f).alias(f"code_{f}") for f in layout.categorical])
    blocks = F.array(*[
        F.struct(F.lit(f).alias("field_id"), F.col(f"code_{f}").alias("code"),
                 one_hot(f"code_{f}", widths[f]).alias("one_hot"))
        for f in layout.categorical
    ])
    return coded.select("row_id", F.explode(blocks).alias("b")).select("row_id", "b.field_id", "b.code", "b.one_hot")


def assemble(values: DataFrame, layout: Layout, widths: dict[int, int], keep: tuple[str, ...] = ()) -> DataFrame:
    """Numeric fields in id order, then each categorical field's one-hot block in id order.

    ``keep`` names further columns of ``values`` carried through unchanged.
    """
    # Codes first, so each is computed (and checked) once per row, not once per one-hot slot.
    coded = values.select("row_id", *keep, "values",
                          *[category_code(f).alias(f"code_{f}") for f in layout.categorical])
    numeric = f"CAST(array({', '.join(f'get(values, {f})' for f in layout.numeric)}) AS ARRAY<DOUBLE>)"
    blocks = [one_hot_sql(f"code_{f}", widths[f]) for f in layout.categorical]
    return coded.select("row_id", *keep, F.expr(f"concat({', '.join([numeric, *blocks])})").alias("features"))


def labelled(values: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows present on both sides, paired by row id."""
    return values.join(targets.select("row_id", F.col("target").cast("int").alias("label")), "row_id").select("row_id", "label", "values")


def split_rows(rows: DataFrame, seed: int = 1) -> DataFrame:
    """'train' when the first hex digit of md5('<seed>:<row_id>') is 0-7, else 'test'."""
    digit = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string"))), 1, 1)
    return rows.select("*", F.when(digit < "8", "train").otherwise("test").alias("split"))


# ---------------------------------------------------------------- model

@dataclass
class Fitted:
    intercept: float
    coefficients: list[float]
    iterations: int
    objective_history: list[float]


def fit(train: DataFrame) -> Fitted:
    """Least squares with intercept, no penalty, on ``label`` and ``features`` (array).

    Spark sums means, deviations and correlations of features and label over all
    rows; only these reach the driver, which solves the normal equations there. Where features
    depend on each other many solutions fit equally well, and the one of least norm is
    returned; constant features get 0.
    """
    data = train.select(array_to_vector(F.expr("concat(features, array(CAST(label AS double)))")).alias("x")).persist()
    try:
        stats = data.select(Summarizer.metrics("mean", "std", "count").summary(F.col("x")).alias("s")).first().s
        if not stats["count"]:
            return Fitted(0.0, [], 0, [])
        mean, std = stats["mean"].toArray(), stats["std"].toArray()
        coefs = np.zeros(len(mean) - 1)
        varying = np.flatnonzero(std[:-1] > 1e-12 * np.maximum(1.0, np.abs(mean[:-1])))
        if len(varying) and std[-1] > 0:
            together = np.append(varying, len(mean) - 1)
            related = Correlation.corr(data, "x").first()[0].toArray()[np.ix_(together, together)]
            values, vectors = np.linalg.eigh(related[:-1, :-1])
            free = values <= 1e-10 * values[-1]
            scaled = vectors[:, ~free] @ ((vectors[:, ~free].T @ related[:-1, -1]) / values[~free])
            solution = scaled * std[-1] / std[varying]
            if free.any():
                unseen = vectors[:, free] / std[varying][:, None]
                solution -= unseen @ np.linalg.lstsq(unseen, solution, rcond=None)[0]
            coefs[varying] = solution
        return Fitted(float(mean[-1] - coefs @ mean[:-1]), coefs.tolist(), 0, [])
    finally:
        data.unpersist()


def _double_sql(x: float) -> str:
    """A double literal that reads back as exactly ``x``."""
    return f"CAST('{x!r}' AS DOUBLE)" if x != x or x in (float("inf"), float("-inf")) else f"{x!r}D"


def predictions(rows: DataFrame, model: Fitted) -> DataFrame:
    """Adds ``prediction`` = intercept + coefficients . features (a native dot product)."""
    coefs = f"CAST(array({', '.join(map(_double_sql, model.coefficients))}) AS ARRAY<DOUBLE>)"
    dot = F.expr(f"{_double_sql(model.intercept)} + "
                 f"aggregate(zip_with(features, {coefs}, (a, b) -> a * b), 0.0D, (total, x) -> total + x)")
    return rows.select("*", dot.alias("prediction"))


def fit_metrics(scored: DataFrame, *by: str) -> DataFrame:
    """rows, RMSE, r2 and mean residual of ``label`` vs ``prediction``, for all rows or per group."""
    y = F.col("label").cast("double")
    r = y - F.col("prediction")
    agg = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("sse"), F.sum(r).alias("sr"),
                     F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return agg.select(
        *by, F.col("n").alias("rows"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
        (F.col("sr") / F.col("n")).alias("mean_residual"),
    )


# ---------------------------------------------------------------- pipeline

@dataclass
class Prepared:
    layout: Layout
    widths: dict[int, int]
    values: DataFrame
    features: DataFrame
    rows: DataFrame          # row_id, label, features, split


def prepare(dictionary: DataFrame, applicants: DataFrame, targets: DataFrame,
            target: int = TARGET_FIELD, seed: int = 1) -> Prepared:
    spark = applicants.sparkSession
    layout = Layout.of(input_fields(parse_dictionary(dictionary), target))
    path = scratch_path(spark, "applicant-values")
    parse_values(applicants, layout.width).write.parquet(path)
    values = spark.read.parquet(path)
    widths = category_widths(values, layout)
    features = assemble(values, layout, widths)
    rows = split_rows(assemble(labelled(values, targets), layout, widths, keep=("label",)), seed)
    return Prepared(layout, widths, values, features, rows)


def _prepared(spark, tables_dir, **kw) -> Prepared:
    return prepare(load(spark, tables_dir, "field_dictionary"), load(spark, tables_dir, "applicant_rows"),
                   load(spark, tables_dir, "response_targets"), **kw)


def _fitted(p: Prepared) -> Fitted:
    return fit(p.rows.where(F.col("split") == "train"))


# ---------------------------------------------------------------- kept models

def keep_model(spark: SparkSession, path: str, model: Fitted, layout: Layout, widths: dict[int, int]) -> None:
    """Stores a model with all that scoring needs, as the next version in ``path``.

    ``read_model`` takes the newest complete version, so readers never see half a model
    and the one before stays at hand.
    """
    version = max(numbered_folders(spark, f"{path}/version=*"), default=0) + 1
    row = (model.intercept, model.coefficients, layout.width, list(layout.numeric), list(layout.categorical),
           [widths[f] for f in layout.categorical])
    spark.createDataFrame([row], MODEL_DDL).coalesce(1).write.parquet(f"{path}/version={version}")


def read_model(spark: SparkSession, path: str) -> tuple[Fitted, Layout, dict[int, int]]:
    """The newest model kept in ``path``."""
    versions = numbered_folders(spark, f"{path}/version=*/_SUCCESS")
    if not versions:
        raise ValueError(f"no model is kept in {path}")
    m = spark.read.parquet(f"{path}/version={max(versions)}").first()
    return (Fitted(m.intercept, list(m.coefficients), 0, []), Layout(m.width, tuple(m.numeric), tuple(m.categorical)),
            dict(zip(m.categorical, m.widths)))


def score(spark: SparkSession, values: DataFrame, path: str) -> DataFrame:
    """``row_id, prediction`` for parsed applicants by the model kept in ``path``; nothing is fitted.

    A code above the largest one known to the model counts as that one, all zeros.
    """
    model, layout, widths = read_model(spark, path)
    return predictions(assemble(values, layout, widths), model).select("row_id", "prediction")


def score_new_applicants(spark: SparkSession, dictionary: DataFrame, applicants: DataFrame, targets: DataFrame,
                         model_path: str, target: int = TARGET_FIELD, seed: int = 1) -> DataFrame:
    """Batch job: fit on the labelled applicants, keep the model in ``model_path``, and score the others with it."""
    p = prepare(dictionary, applicants, targets, target, seed)
    keep_model(spark, model_path, _fitted(p), p.layout, p.widths)
    return score(spark, p.values.join(targets, "row_id", "left_anti"), model_path)


# ---------------------------------------------------------------- queries

def scan_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dictionary(load(spark, tables_dir, "field_dictionary"))


def select_fields_by_kind(spark: SparkSession, tables_dir: str, target: int = TARGET_FIELD) -> DataFrame:
    return input_fields(scan_data_dictionary(spark, tables_dir), target)


def parse_applicant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = Layout.of(select_fields_by_kind(spark, tables_dir))
    return parse_values(load(spark, tables_dir, "applicant_rows"), layout.width)


def join_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(parse_applicant_rows(spark, tables_dir), load(spark, tables_dir, "response_targets"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = Layout.of(select_fields_by_kind(spark, tables_dir))
    values = parse_values(load(spark, tables_dir, "applicant_rows"), layout.width)
    return encode(values, layout, category_widths(values, layout))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).features


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    return split_rows(join_by_position(spark, tables_dir), seed).select("row_id", "split")


def fit_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients by feature index, -1 for the intercept; the index range is data-sized."""
    p = _prepared(spark, tables_dir)
    m = _fitted(p)
    coefs = F.array(*[F.lit(c) for c in [m.intercept, *m.coefficients]]).cast("array<double>")
    one = spark.range(1).select(F.posexplode(coefs).alias("i", "coefficient"))
    return one.select((F.col("i") - 1).cast("int").alias("feature_index"), "coefficient")


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    m = _fitted(p)
    scored = predictions(p.rows.where(F.col("split") == "train"), m)
    return fit_metrics(scored).select(F.col("rows").alias("training_rows"), "rmse", "r2", "mean_residual",
                                      F.lit(m.iterations).cast("int").alias("iterations"))


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    m = _fitted(p)
    return predictions(p.rows.where(F.col("split") == "test"), m).select("row_id", "label", "prediction")


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = predict(spark, tables_dir)
    return fit_metrics(scored).select(F.col("rows").alias("test_rows"), "rmse")


def gains(scored: DataFrame, groups: int = 10) -> DataFrame:
    """How many responders the best-scored applicants hold, in ``groups`` equal steps (larger ones first).

    ``scored`` has ``row_id, label, prediction``. ``captured`` is the share of all
    responders up to a group; it and ``lift`` are null when nobody responded.
    """
    ranked = rank_all(scored.select("row_id", "label", "prediction"), [F.col("prediction").desc(), F.col("row_id").asc()])
    group = F.expr(f"""CASE WHEN rank <= n % {groups} * (n div {groups} + 1) THEN (rank - 1) div (n div {groups} + 1) + 1
                       ELSE (rank - 1 - n % {groups}) div (n div {groups}) + 1 END""").cast("int")
    counts = (ranked.withColumn("n", ranked.agg(F.count(F.lit(1))).scalar()).groupBy(group.alias("group_no"))
              .agg(F.count(F.lit(1)).alias("applicants"), F.count_if(F.col("label") == 1).alias("responders")))
    # One row per group from here on.
    return counts.selectExpr(
        "group_no", "applicants", "responders", "responders / applicants AS response_rate",
        "try_divide(responders / applicants, sum(responders) OVER () / sum(applicants) OVER ()) AS lift",
        "try_divide(sum(responders) OVER (ORDER BY group_no), sum(responders) OVER ()) AS captured")


def response_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gains(predict(spark, tables_dir))


def response_model(spark: SparkSession, dictionary: DataFrame, applicants: DataFrame, targets: DataFrame,
                   target: int = TARGET_FIELD, seed: int = 1) -> DataFrame:
    """Train on one half and evaluate on the other; one row of metrics."""
    p = prepare(dictionary, applicants, targets, target, seed)
    m = _fitted(p)
    log.info("iterations: %d; objective history: %s", m.iterations, m.objective_history)
    halves = fit_metrics(predictions(p.rows, m), "split")
    # One row per half from here on.
    return halves.agg(*[F.expr(f"{of}(CASE WHEN split = '{half}' THEN {value} END)").alias(name) for name, half, value, of in (
        ("train_rows", "train", "rows", "sum"), ("test_rows", "test", "rows", "sum"), ("train_rmse", "train", "rmse", "max"),
        ("r2", "train", "r2", "max"), ("test_rmse", "test", "rmse", "max"))]).fillna(0, ["train_rows", "test_rows"])


def applicant_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions for all applicants whose response is not known; the model is kept in ``model_path``."""
    return score_new_applicants(spark, load(spark, tables_dir, "field_dictionary"), load(spark, tables_dir, "applicant_rows"),
                                load(spark, tables_dir, "response_targets"), model_path or scratch_path(spark, "response-model"))


def response_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_model(spark, load(spark, tables_dir, "field_dictionary"), load(spark, tables_dir, "applicant_rows"),
                          load(spark, tables_dir, "response_targets"))


def response_model_files(spark: SparkSession, dictionary_path: str, features_path: str, labels_path: str,
                         target: int = TARGET_FIELD, seed: int = 1) -> DataFrame:
    """The response model over text exports instead of tables.

    ``features_path`` holds ';'-separated applicant lines with decimal commas,
    ``labels_path`` one whole number per line; line k of the features goes
    with line k of the labels (positions count through the files in name
    order), and lines beyond the shorter side drop out. The position is the
    row id, so the split is reproducible for the same files.
    """
    applicants = number_lines(spark, features_path).select(F.col("line_no").alias("row_id"), "line")
    targets = read_labels(spark, labels_path).select(F.col("line_no").alias("row_id"), F.col("label").alias("target"))
    return response_model(spark, read_dictionary_files(spark, dictionary_path), applicants, targets, target, seed)


def data_dictionary_ingest(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Parse every dictionary file under ``input_path`` and write the field table.

    The output folder is replaced; an unknown kind fails the write job, so no
    partial table is left behind. Returns the written table.
    """
    fields = parse_dictionary(read_dictionary_files(spark, input_path))
    fields.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views ``applicant_rows`` and ``response_targets``
# for the dictionary of the bundled export (50 input fields).

PARSED_VALUES_SQL = r"""
SELECT row_id, list_transform(range(0, 50), lambda i:
         CASE WHEN regexp_full_match(trim(coalesce(string_split(translate(line, ',', '.'), ';')[i + 1], '')),
                                     '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN CAST(trim(string_split(translate(line, ',', '.'), ';')[i + 1]) AS DOUBLE)
              WHEN trim(coalesce(string_split(translate(line, ',', '.'), ';')[i + 1], '')) IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
              WHEN trim(coalesce(string_split(translate(line, ',', '.'), ';')[i + 1], '')) = '-Infinity' THEN '-Infinity'::DOUBLE
              ELSE 0.0 END) AS values
FROM applicant_rows
"""

LABELLED_SQL = f"""
SELECT v.row_id, CAST(t.target AS INTEGER) AS label, v.values
FROM ({PARSED_VALUES_SQL}) v JOIN response_targets t ON v.row_id = t.row_id
"""

SPLIT_SQL = """
SELECT a.row_id, CASE WHEN substr(md5('1:' || a.row_id), 1, 1) < '8' THEN 'train' ELSE 'test' END AS split
FROM applicant_rows a JOIN response_targets t ON a.row_id = t.row_id
"""

LINE_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS line_no, line FROM applicant_rows
"""
