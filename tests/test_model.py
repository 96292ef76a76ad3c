"""Dictionary parsing, feature building and the linear fit on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators.numbering import number_lines
from logloom.plans import model as md
from logloom.sources.labels import read_labels

DICTIONARY = (
    "1) Age: NUMERIC\n\n"
    "2) Has a job: categorical\r\n\t0: no\r\n\t1: yes, full time \r\n\n"
    "Notes) this block has no number: NUMERIC\n\n"
    "3) Income, yearly : Numeric\n\n"
    "4) Region (free text): CATEGORICAL\n\tentered by staff\n\n"
    "5) Response: CATEGORICAL\n\t0: no\n\t1: yes\n\n"
    "3) Income, monthly: NUMERIC\n"
)


def _fields(spark, text=DICTIONARY):
    return md.parse_dictionary(spark.createDataFrame([("d.txt", text)], "file_name string, content string"))


def test_dictionary_blocks(spark):
    rows = {r.field_id: r for r in _fields(spark).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[1].kind == "CATEGORICAL" and [tuple(x) for x in rows[1].levels] == [(0, "no"), (1, "yes, full time")]
    assert rows[2].title == "Income, monthly"          # the later block with the same id wins
    assert rows[3].title == "Region (free text)" and rows[3].levels == []


def test_unknown_kind_fails(spark):
    with pytest.raises(Exception, match="unknown field kind: TEXT"):
        _fields(spark, "1) Name: TEXT\n").collect()


def test_values_are_lenient(spark):
    # Made-up export lines with unreadable values.
    lines = [(0, "1,5;NaN;;n/a;1e3"), (1, " 12,5;-;Infinity;?"), (2, "7")]
    values = md.parse_values(spark.createDataFrame(lines, "row_id long, line string"), 5)
    got = {r.row_id: r.values for r in values.collect()}
    assert got[0] == [1.5, 0.0, 0.0, 0.0, 1000.0]
    assert got[1][:3] == [12.5, 0.0, math.inf] and got[1][3:] == [0.0, 0.0]
    assert got[2] == [7.0, 0.0, 0.0, 0.0, 0.0]


def test_one_hot_and_assembly(spark):
    layout = md.Layout(width=3, numeric=(0,), categorical=(1, 2))
    values = spark.createDataFrame([(0, [5.0, 2.0, 0.0]), (1, [6.0, 0.0, 0.0]), (2, [7.0, 1.0, 0.0])],
                                   "row_id long, values array<double>")
    widths = md.category_widths(values, layout)
    assert widths == {1: 2, 2: 0}
    enc = {(r.row_id, r.field_id): r.one_hot for r in md.encode(values, layout, widths).collect()}
    assert enc[(0, 1)] == [0.0, 0.0] and enc[(1, 1)] == [1.0, 0.0] and enc[(2, 1)] == [0.0, 1.0]
    assert enc[(0, 2)] == []
    feats = {r.row_id: r.features for r in md.assemble(values, layout, widths).collect()}
    assert feats[2] == [7.0, 0.0, 1.0]


def test_negative_code_fails(spark):
    layout = md.Layout(width=2, numeric=(0,), categorical=(1,))
    values = spark.createDataFrame([(0, [1.0, -1.0])], "row_id long, values array<double>")
    with pytest.raises(Exception, match="whole number"):
        md.category_widths(values, layout)


def test_split_is_stable(spark):
    rows = spark.range(0, 2000).withColumnRenamed("id", "row_id")
    a = md.split_rows(rows).where(F.col("split") == "train").count()
    b = md.split_rows(rows.repartition(7)).where(F.col("split") == "train").count()
    assert a == b and 800 < a < 1200


def test_fit_recovers_planted_model(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = 0.5 + x @ np.array([2.0, -1.0, 0.25])
    rows = [(i, float(y[i]), [float(v) for v in x[i]] + [3.0]) for i in range(400)]   # last feature is constant
    train = spark.createDataFrame(rows, "row_id long, label double, features array<double>")
    m = md.fit(train)
    assert m.intercept == pytest.approx(0.5, abs=1e-8)
    assert m.coefficients == pytest.approx([2.0, -1.0, 0.25, 0.0], abs=1e-8)
    metrics = md.fit_metrics(md.predictions(train, m)).first()
    assert metrics.rmse == pytest.approx(0.0, abs=1e-7) and metrics.r2 == pytest.approx(1.0)


def test_fit_matches_exact_least_squares_on_tables(spark, sf001):
    p = md._prepared(spark, sf001)
    train = p.rows.where(F.col("split") == "train")
    m = md.fit(train)
    rows = train.collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    varying = X.max(0) != X.min(0)
    Xc = X[:, varying] - X[:, varying].mean(0)
    coef = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
    exact = np.zeros(X.shape[1])
    exact[varying] = coef
    assert np.allclose(m.coefficients, exact, rtol=1e-6, atol=1e-6)
    assert m.intercept == pytest.approx(y.mean() - X.mean(0) @ exact, abs=1e-6)


def test_dependent_features_get_the_least_norm_solution(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 4)) * [1, 50, 1, 1]
    x = np.column_stack([x, x[:, 0] + x[:, 1], 2 * x[:, 2], np.ones(60)])
    y = x[:, 0] - 0.1 * x[:, 1] + x[:, 2] + rng.normal(size=60)
    train = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "label double, features array<double>")
    m = md.fit(train)
    exact = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    assert np.allclose(m.coefficients, exact, atol=1e-8)
    assert m.intercept == pytest.approx(y.mean() - x.mean(0) @ exact, abs=1e-8)


def test_metrics_of_large_labels(spark):
    scored = spark.createDataFrame([(4_000_000_000, 4e9), (0, 0.0)], "label long, prediction double")
    assert md.fit_metrics(scored).first().r2 == 1.0


def test_line_numbers_across_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(1000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    path = str(tmp_path / "lines")
    df.repartitionByRange(5, "i").sortWithinPartitions("i").select("line").write.option("maxRecordsPerFile", 150).text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = number_lines(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_no for r in got] == list(range(1000))
    assert [r.line for r in got] == lines


def _write_lines(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{x}\n" for x in lines))


def test_labels_read_by_position_and_reject_text(spark, tmp_path):
    _write_lines(tmp_path / "ok", "a.txt", ["1", " 0 ", "+1"])
    _write_lines(tmp_path / "ok", "b.txt", ["-3"])
    got = [tuple(r) for r in read_labels(spark, str(tmp_path / "ok")).orderBy("line_no").collect()]
    assert got == [(0, 1), (1, 0), (2, 1), (3, -3)]
    _write_lines(tmp_path / "bad", "a.txt", ["1", "yes"])
    with pytest.raises(Exception, match="not a whole number: yes"):
        read_labels(spark, str(tmp_path / "bad")).collect()


def test_file_model_equals_table_model(spark, tmp_path):
    # Made-up export: two numeric fields and one categorical, over two feature files and one label file.
    rng = np.random.default_rng(3)
    n = 80
    lines = [f"{x:.3f}".replace(".", ",") + f";{y:.2f};{int(c)}" for x, y, c in
             zip(rng.normal(size=n), rng.normal(size=n), rng.integers(0, 3, size=n))]
    labels = [int(v) for v in rng.integers(0, 2, size=n)]
    text = "1) A: NUMERIC\n\n2) B: NUMERIC\n\n3) C: CATEGORICAL\n\t0: x\n\t1: y\n\t2: z\n\n4) Response: CATEGORICAL\n"
    _write_lines(tmp_path / "features", "part-0.txt", lines[:50])
    _write_lines(tmp_path / "features", "part-1.txt", lines[50:])
    _write_lines(tmp_path / "labels", "labels.txt", labels + [1])     # one label without a feature line drops out
    (tmp_path / "dictionary").mkdir()
    (tmp_path / "dictionary" / "fields.txt").write_text(text)
    from_files = md.response_model_files(spark, str(tmp_path / "dictionary"), str(tmp_path / "features"),
                                         str(tmp_path / "labels"), target=3).first()
    dictionary = spark.createDataFrame([("d", text)], "file_name string, content string")
    applicants = spark.createDataFrame(list(enumerate(lines)), "row_id long, line string")
    targets = spark.createDataFrame(list(enumerate(labels)), "row_id long, target int")
    from_tables = md.response_model(spark, dictionary, applicants, targets, target=3).first()
    assert from_files.train_rows + from_files.test_rows == n
    assert (from_files.train_rows, from_files.test_rows) == (from_tables.train_rows, from_tables.test_rows)
    for c in ("train_rmse", "r2", "test_rmse"):
        assert from_files[c] == pytest.approx(from_tables[c], rel=1e-9)


def test_metrics_match_numpy_on_held_out_rows(spark, sf001):
    p = md._prepared(spark, sf001)
    rows = p.rows.collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    X, y = np.array([r.features for r in train]), np.array([r.label for r in train], dtype=float)
    varying = X.max(0) != X.min(0)
    A = np.column_stack([np.ones(len(X)), X[:, varying]])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]

    def predict(m):
        return beta[0] + m[:, varying] @ beta[1:]

    Xt, yt = np.array([r.features for r in test]), np.array([r.label for r in test], dtype=float)
    train_rmse = float(np.sqrt(np.mean((y - predict(X)) ** 2)))
    test_rmse = float(np.sqrt(np.mean((yt - predict(Xt)) ** 2)))
    r2 = 1 - np.sum((y - predict(X)) ** 2) / np.sum((y - y.mean()) ** 2)

    summary = md.training_summary(spark, sf001).first()
    assert summary.training_rows == len(train)
    assert summary.rmse == pytest.approx(train_rmse, rel=1e-6) and summary.r2 == pytest.approx(r2, rel=1e-6)
    held_out = md.evaluate_rmse(spark, sf001).first()
    assert held_out.test_rows == len(test) and held_out.rmse == pytest.approx(test_rmse, rel=1e-6)
    job = md.response_model_job(spark, sf001).first()
    assert (job.train_rows, job.test_rows) == (len(train), len(test))
    assert job.train_rmse == pytest.approx(train_rmse, rel=1e-6) and job.test_rmse == pytest.approx(test_rmse, rel=1e-6)
    assert job.r2 <= 1.0
    scored = {r.row_id: r.prediction for r in md.predict(spark, sf001).collect()}
    assert np.allclose([scored[r.row_id] for r in test], predict(Xt), rtol=1e-6, atol=1e-6)


def test_dictionary_ingest_round_trip(spark, tmp_path):
    src = tmp_path / "dictionary"
    (src / "en").mkdir(parents=True)
    (src / "en" / "a b+c.txt").write_text(DICTIONARY)
    (src / "b.txt").write_text("1) Only field: NUMERIC\n")
    written = md.data_dictionary_ingest(spark, str(src), str(tmp_path / "fields"))
    expected = md.parse_dictionary(spark.createDataFrame(
        [("en/a b+c.txt", DICTIONARY), ("b.txt", "1) Only field: NUMERIC\n")],
        "file_name string, content string"))

    def key(r):
        return (r.file_name, r.field_id, r.title, r.kind, tuple(map(tuple, r.levels)))

    assert sorted(map(key, written.collect())) == sorted(map(key, expected.collect()))


def test_gains_by_equal_groups(spark):
    from logloom.plans.model import gains

    rows = [(i, int(i in (0, 1, 5, 22)), float(-(i // 2))) for i in range(23)]
    got = gains(spark.createDataFrame(rows, "row_id long, label int, prediction double")).orderBy("group_no").collect()
    assert [r.applicants for r in got] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2] and [r.group_no for r in got] == list(range(1, 11))
    assert [r.responders for r in got] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert got[1].captured == 0.75 and got[-1].captured == 1 and abs(got[0].lift - 2 / 3 * 23 / 4) < 1e-9
    nobody = gains(spark.createDataFrame([(1, 0, 0.5)], "row_id long, label int, prediction double")).collect()
    assert [tuple(r) for r in nobody] == [(1, 1, 0, 0.0, None, None)]


def test_a_kept_model_scores_applicants_without_a_response(spark, data_root, tmp_path):
    tables, path = f"{data_root}/sf0.001", str(tmp_path / "model")
    scores = md.applicant_scoring(spark, tables, path)
    first = {r.row_id: r.prediction for r in scores.collect()}
    known = {r.row_id for r in spark.read.parquet(f"{tables}/response_targets.parquet").collect()}
    rows = {r.row_id for r in spark.read.parquet(f"{tables}/applicant_rows.parquet").collect()}
    assert set(first) == rows - known and first

    p = md._prepared(spark, tables)
    kept, layout, widths = md.read_model(spark, path)
    assert (layout, widths) == (p.layout, p.widths)
    assert np.allclose([kept.intercept, *kept.coefficients], [(m := md._fitted(p)).intercept, *m.coefficients])
    # Scoring again with the kept model gives the same; a newer model takes its place.
    again = md.score(spark, p.values.where(F.col("row_id").isin(list(first))), path)
    assert {r.row_id: r.prediction for r in again.collect()} == first
    md.keep_model(spark, path, md.Fitted(7.0, [0.0] * len(kept.coefficients), 0, []), layout, widths)
    assert {r.prediction for r in md.score(spark, p.values.limit(5), path).collect()} == {7.0}
    with pytest.raises(ValueError, match="no model"):
        md.read_model(spark, str(tmp_path / "none"))
