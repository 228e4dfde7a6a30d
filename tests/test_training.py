"""Solvers, grouped training, vocabularies as tables, saved models and the whole training cycle."""

import math
import random
import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tagflow.operators import encoding
from tagflow.operators.encoding import fit_one_hot
from tagflow.operators.profiles import number_within_groups
from tagflow.operators.tagging import band_matches, tag_by_range
from tagflow.plans import model_jobs
from tagflow.plans.classify import fit_naive_bayes
from tagflow.plans.drivers import success_drivers
from tagflow.plans.logistic import distinct_rows, fit_logistic, fit_logistic_stage, fit_quasi_newton
from tagflow.sources.config import SpecLine


def vectors(df, *columns):
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(float(rng.randint(0, 2)), float(rng.randint(0, 1)), float(rng.random() < 0.7)) for _ in range(400)]
    return spark.createDataFrame(rows, "a double, b double, label double")


def test_grouped_rows_give_the_same_weights(labelled):
    groups = distinct_rows(labelled, ["a", "b", "label"])
    assert groups.count() <= 12
    one_by_one, _ = fit_logistic(vectors(labelled, "a", "b"))
    grouped, _ = fit_logistic(vectors(groups, "a", "b"), weight_col="weight")
    assert grouped == pytest.approx(one_by_one, abs=1e-9)


def test_quasi_newton_reaches_the_known_optimum(spark):
    # With one flag, the best weight is the log odds of the label where the flag is set.
    rows = spark.createDataFrame([(1.0, 1.0, 3.0), (1.0, 0.0, 1.0), (0.0, 1.0, 2.0), (0.0, 0.0, 5.0)], "a double, label double, weight double")
    weights, intercept = fit_quasi_newton(vectors(rows, "a"), weight_col="weight")
    assert weights == pytest.approx([math.log(3)], abs=1e-6) and intercept == 0
    assert fit_logistic_stage(vectors(rows, "a"), solver="quasi_newton", weight_col="weight").getWeights() == pytest.approx(weights)
    assert fit_quasi_newton(vectors(rows.filter("a > 5"), "a")) == ([], 0.0)
    with pytest.raises(ValueError):
        fit_logistic_stage(vectors(rows, "a"), solver="other")


def test_naive_bayes_keeps_every_label(spark):
    # Made-up labels whose text differs between Python and Spark.
    labels = [20240101.0, 0.0001, -1.0, 1e22]
    rows = [(float(i == k), label) for _ in range(5) for k, label in enumerate(labels) for i in [k]]
    df = spark.createDataFrame([tuple(float(k == labels.index(label)) for k in range(4)) + (label,) for _, label in rows], "a double, b double, c double, d double, label double")
    features = vectors(df, "a", "b", "c", "d")
    out = PipelineModel(fit_naive_bayes(features)).transform(features).select("label", "prediction").distinct().collect()
    assert sorted(map(tuple, out)) == sorted((x, x) for x in labels)


def test_odds_ratios_equal_newtons_method(spark):
    spec = [SpecLine(1, 0, "SEX", 112000, "sex"), SpecLine(2, 1, "CITY", 113000, "city")]
    tags = [(1, 112001, "0", 112000), (2, 112002, "1", 112000), (3, 113001, "x", 113000), (4, 113002, "y", 113000), (5, 113003, "z", 113000)]
    dictionary = spark.createDataFrame(tags, "id bigint, tag_code bigint, tag_value string, parent_tag_code bigint")
    rng = random.Random(8)
    rows = [(str(i), rng.choice(["0", "1", "1"]), rng.choice(["x", "y", "z", "?", None]), "30", rng.choice("1123")) for i in range(300)]
    attempts = spark.createDataFrame(rows, "mios_trans_code string, sex string, city string, user_age string, trans_stat string")
    found = success_drivers(attempts, dictionary, spec)
    got = {(r.parent_tag_code, r.tag_value): (r.baseline_value, r.rows, r.odds_ratio) for r in found.odds.collect()}

    cities = [r[2] if r[2] in ("x", "y", "z") else "none" for r in rows]
    base = max("xyz", key=lambda c: (cities.count(c), -ord(c)))
    columns = [("112000", "0", [r[1] == "0" for r in rows])] + [("113000", c, [v == c for v in cities]) for c in ("x", "y", "z", "none") if c != base]
    x = np.column_stack([np.ones(len(rows)), *[np.array(c[2], float) for c in columns]])
    y = np.array([r[4] == "1" for r in rows], float)
    w, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [2e-4] * len(columns))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    for (parent, value, flags), weight in zip(columns, w[1:]):
        if value != "none":
            assert got[int(parent), value][1:] == (sum(flags), pytest.approx(math.exp(weight), rel=1e-4))
    assert got[112000, "1"][2] == got[113000, base][2] == 1.0 and {v[0] for k, v in got.items() if k[0] == 113000} == {base}
    assert found.model.transform(spark.createDataFrame([("112001", None, None)], "slot_112000 string, slot_113000 string, slot_111800 string")).count() == 1


def test_vocabulary_table_is_saved_with_the_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INLINE_VOCABULARY", 100)
    df = spark.range(1500).selectExpr("id", "concat('v', least(id, 999)) AS wide", "id % 3 AS narrow").withColumn("narrow", F.col("narrow").cast("string"))
    stages, names = fit_one_hot(df, ["wide", "narrow"], drop_last=False)
    PipelineModel(stages).write().save(f"{tmp_path}/model")
    shutil.move(f"{tmp_path}/model", f"{tmp_path}/moved")
    rows = spark.createDataFrame([("v999", "0"), ("v0", None), ("new", "2"), (None, "1")], "wide string, narrow string")
    for model in (PipelineModel(stages), PipelineModel.load(f"{tmp_path}/moved")):
        out = {(r["wide"], r["narrow"]): [r[n] for n in names] for r in model.transform(rows).collect()}
        assert [v.size for v in out["v999", "0"]] == [1000, 3]
        # The most frequent value comes first, equal ones by value.
        assert out["v999", "0"][0][0] == 1.0 and out["v0", None][0][1] == 1.0
        assert [out["new", "2"][0].numNonzeros(), out[None, "1"][0].numNonzeros(), out["v0", None][1].numNonzeros()] == [0, 0, 0]


def test_ranges_cut_large_groups(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"), (F.col("id") * 7919 % 4001).alias("o"))
    got = number_within_groups(rows, "g", [F.desc("o")], ranges=6)
    want = {}
    for r in sorted(rows.collect(), key=lambda r: -r["o"]):
        want.setdefault(r["g"], []).append(r["o"])
    assert sorted(map(tuple, got.collect())) == sorted((g, o, i + 1, len(v)) for g, v in want.items() for i, o in enumerate(v))


def test_many_bands_equal_a_scan_of_all_bands(spark):
    rng = random.Random(9)
    edges = [(i, lo, lo + rng.choice([0, 1, 3, 40, 900])) for i in range(300) for lo in [rng.randint(0, 2000)]]
    bands = spark.createDataFrame([(i, 111801 + i, f"{lo}-{hi}", 111800) for i, lo, hi in edges], "id bigint, tag_code bigint, tag_value string, parent_tag_code bigint")
    ages = [None, "x", -5, 0, 1999, 2900, 5000, *[rng.randint(0, 3000) for _ in range(200)]]
    people = spark.createDataFrame([(i, None if a is None else str(a)) for i, a in enumerate(ages)], "n int, user_age string")
    got = {}
    for r in tag_by_range(people, bands, "user_age", ["n"]).collect():
        got.setdefault(r["n"], []).append(r["tag_code"])
    want = {n: [111801 + i for i, lo, hi in edges if isinstance(a, int) and lo <= a < hi] or [None] for n, a in enumerate(ages)}
    assert got == want


def test_a_hundred_thousand_bands_in_one_expression(spark):
    Band = type(spark.createDataFrame([(1,)], "id int").first())
    make = lambda i: Band(id=i, tag_code=i, parent_tag_code=1, lo=10 * i, hi=10 * i + 10)
    rows = spark.range(0, 1_000_000, 997).withColumn("hit", band_matches(F.col("id").cast("int"), [make(i) for i in range(100_000)]))
    assert rows.filter("size(hit) <> 1 or hit[0].id <> id div 10").count() == 0


def test_a_saved_model_serves_until_a_table_changes(spark, sf001, tmp_path, monkeypatch):
    for name in model_jobs.MODEL_INPUTS:
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    trained = []
    train = model_jobs.train_and_save
    monkeypatch.setattr(model_jobs, "train_and_save", lambda *a: trained.append(1) or train(*a))
    model_jobs.saved_tag_model(spark, str(tmp_path))
    model_jobs.saved_tag_model(spark, str(tmp_path))
    assert len(trained) == 1
    (tmp_path / "feature_spec.parquet").chmod(0o644)
    rows = spark.read.parquet(f"{sf001}/feature_spec.parquet").orderBy("line_no").limit(5)
    rows.toPandas().to_parquet(tmp_path / "feature_spec.parquet")
    model_jobs.saved_tag_model(spark, str(tmp_path))
    assert len(trained) == 2


def test_the_cycle_scores_lines_alone_as_in_a_batch(spark, sf001):
    scored = model_jobs.retrain_and_score(spark, sf001)
    assert scored.columns[0] == "line_id" and scored.columns[-2:] == ["tags", "predict_label"] and len(scored.columns) == 56
    fields = [c for c in scored.columns if c not in ("line_id", "tags", "predict_label")]
    outcomes = scored.groupBy(*fields).agg(F.count_distinct("tags", "predict_label").alias("n"))
    assert outcomes.filter("n <> 1").count() == 0
    # The bands' codes come before all others.
    assert scored.filter("tags like '%\\_1118__%'").count() == 0 and scored.filter("tags like '1118%'").count() > 0


def test_profile_segments(spark, sf001):
    assigned = model_jobs.segment_by_profile(spark, sf001)
    groups = {r["cluster"] for r in assigned.distinct().collect()}
    assert 2 <= len(groups) <= 10 and groups <= set(range(10))
    rows = spark.read.parquet(f"{sf001}/debit_attempts.parquet").filter("mios_trans_code <> 'MIOS_TRANS_CODE'").count()
    assert assigned.count() == rows


def test_success_models_are_compared_on_the_same_rows(spark, sf001):
    rows = model_jobs.compare_success_models(spark, sf001).collect()
    assert {r["model"] for r in rows} == set(model_jobs.SUCCESS_MODELS)
    assert len({(r["test_rows"], r["success_hits"] + r["success_misses"], r["baseline"]) for r in rows}) == 1
    for r in rows:
        assert r["test_rows"] == r["success_hits"] + r["success_misses"] + r["failure_hits"] + r["failure_misses"]


def test_compared_models_are_those_of_the_single_jobs(spark, sf001):
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    compared = {r["model"]: r for r in model_jobs.compare_success_models(spark, sf001).collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= persisted, "the attempts stay in memory"
    for name in model_jobs.SUCCESS_MODELS:
        cells = {(r["label"], r["prediction"]): r["count"] for r in getattr(model_jobs, name)(spark, sf001).groupBy("label", "prediction").count().collect()}
        found = compared[name]
        counts = {(1.0, 1.0): found["success_hits"], (1.0, 0.0): found["success_misses"], (0.0, 0.0): found["failure_hits"], (0.0, 1.0): found["failure_misses"]}
        assert {k: n for k, n in counts.items() if n} == cells
