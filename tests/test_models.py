import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tagflow.plans.classify import accuracy, fit_naive_bayes, naive_bayes_parameters
from tagflow.plans.logistic import LinearScoreModel, fit_logistic
from tagflow.operators.sampling import split_side
from tagflow.operators.encoding import fit_one_hot


def small(spark):
    return spark.createDataFrame(
        [
            (1.0, Vectors.dense([1, 0, 2])),
            (1.0, Vectors.dense([1, 0, 1])),
            (1.0, Vectors.dense([1, 0, 0])),
            (5.0, Vectors.dense([0, 1, 0])),
            (5.0, Vectors.dense([0, 1, 1])),
        ],
        ["label", "features"],
    )


def test_naive_bayes_formula_and_original_labels(spark):
    df = small(spark)
    model = PipelineModel(fit_naive_bayes(df))
    labels, prior, theta = naive_bayes_parameters(model)
    assert labels == [1.0, 5.0]
    assert prior == pytest.approx([math.log(4 / 7), math.log(3 / 7)])
    assert theta[0] == pytest.approx([math.log(4 / 9), math.log(1 / 9), math.log(4 / 9)])
    assert theta[1] == pytest.approx([math.log(1 / 6), math.log(1 / 2), math.log(1 / 3)])
    preds = [r.prediction for r in model.transform(df).collect()]
    assert preds == [1.0, 1.0, 1.0, 5.0, 5.0]


def test_naive_bayes_save_load_and_single_row(spark, tmp_path):
    df = small(spark)
    model = PipelineModel(fit_naive_bayes(df))
    path = str(tmp_path / "nb")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    batch = [r.prediction for r in again.transform(df).collect()]
    alone = [again.transform(spark.createDataFrame([row], df.schema)).first().prediction for row in df.collect()]
    assert batch == alone == [r.prediction for r in model.transform(df).collect()]


def test_logistic_ten_steps(spark):
    df = small(spark).withColumn("y", F.when(F.col("label") == 1.0, 1.0).otherwise(0.0))
    w, steps = fit_logistic(df, "features", "y")
    assert steps == 10
    assert w == pytest.approx([0.982850240, -0.867537162, 0.416565589], abs=1e-8)
    scored = LinearScoreModel(w).transform(df.union(spark.createDataFrame([(0.0, Vectors.dense([0, 0, 0]), 0.0)], df.schema)))
    assert [r.prediction for r in scored.collect()] == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0]


def test_logistic_stage_round_trip(spark, tmp_path):
    m = LinearScoreModel([0.5, -1.0])
    path = str(tmp_path / "lr")
    PipelineModel([m]).write().overwrite().save(path)
    loaded = PipelineModel.load(path).stages[0]
    assert loaded.getWeights() == [0.5, -1.0]


def test_accuracy_empty_is_null(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = accuracy(empty).first()
    assert r.rows == 0 and r.accuracy is None


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).cast("string").alias("b"))
    a = df.withColumn("side", split_side(["k", "b"], 0.2)).orderBy("k").collect()
    b = df.repartition(7).withColumn("side", split_side(["k", "b"], 0.2)).orderBy("k").collect()
    assert a == b
    share = sum(r.side == "test" for r in a) / len(a)
    assert abs(share - 0.2) < 0.01


def test_one_hot_drop_last_and_full(spark):
    # The six-row index example: a, b, c, a, a, c.
    df = spark.createDataFrame([(i, c) for i, c in enumerate("abcaac")], "id int, category string")
    stages, vecs = fit_one_hot(df, ["category"], drop_last=True)
    out = PipelineModel(stages).transform(df).orderBy("id").collect()
    assert [r[vecs[0]].toArray().tolist() for r in out] == [[1, 0], [0, 0], [0, 1], [1, 0], [1, 0], [0, 1]]
    stages, vecs = fit_one_hot(df, ["category"], drop_last=False)
    out = PipelineModel(stages).transform(df).orderBy("id").collect()
    assert [r[vecs[0]].toArray().tolist() for r in out] == [[1, 0, 0], [0, 0, 1], [0, 1, 0], [1, 0, 0], [1, 0, 0], [0, 1, 0]]
    unseen = spark.createDataFrame([(9, "zz"), (10, None)], df.schema)
    assert [r[vecs[0]].toArray().tolist() for r in PipelineModel(stages).transform(unseen).collect()] == [[0, 0, 0], [0, 0, 0]]


def test_calibrated_split_hits_share_on_small_data(spark):
    from tagflow.operators.sampling import train_test_split

    df = spark.range(0, 300).select(F.col("id").cast("string").alias("k"))
    a = train_test_split(df, ["k"], 0.2)
    b = train_test_split(df.repartition(5), ["k"], 0.2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.filter(F.col("side") == "test").count() / 300
    assert abs(share - 0.2) <= 0.01


def test_wide_vocabularies_stay_a_table(spark, monkeypatch):
    from tagflow.operators import encoding

    df = spark.createDataFrame([(i, c) for i, c in enumerate("abcaac")], "id int, category string")
    monkeypatch.setattr(encoding, "MAX_INLINE_VOCABULARY", 1)
    stages, vecs = fit_one_hot(df, ["category"], drop_last=True)
    assert type(stages[0]).__name__ == "VocabularyIndexer"
    out = PipelineModel(stages).transform(df).orderBy("id").collect()
    assert [r[vecs[0]].toArray().tolist() for r in out] == [[1, 0], [0, 0], [0, 1], [1, 0], [1, 0], [0, 1]]


def test_category_indexer_tricky_labels_round_trip(spark, tmp_path):
    from tagflow.operators.encoding import CategoryIndexer

    # Made-up category values with quotes, backslashes, tabs, CR and wide spaces.
    labels = ['=a"b', "=c\\d", "=\te\r", "=全　角", "="]
    df = spark.createDataFrame([(v,) for v in labels + ["=unseen", None]], "c string")
    ix = CategoryIndexer(inputCols=["c"], outputCols=["i"], labels=[labels])
    path = str(tmp_path / "ix")
    PipelineModel([ix]).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    got = [r.i for r in loaded.transform(df).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0]
    meta = loaded.transform(df).schema["i"].metadata["ml_attr"]
    assert meta["vals"] == [*labels, "__unknown"]


def test_tag_recipe_list_matches_recipes(spark):
    from tagflow.plans import recipes
    from tagflow.sources.config import SpecLine

    spec = [SpecLine(1, 41, "USER_AGE", 111000, "age"), SpecLine(2, 42, "USER_SEX", 112000, "sex")]
    assert [n for n in recipes.RECIPES if recipes.recipe(n, spec).needs_tags] == list(recipes.TAG_RECIPES)


def test_logistic_on_no_rows(spark):
    empty = small(spark).limit(0)
    w, steps = fit_logistic(empty.withColumn("y", F.lit(1.0)), "features", "y")
    assert steps == 0 and all(v == 0.0 for v in w)


def test_logistic_single_class(spark):
    one = small(spark).withColumn("y", F.lit(1.0))
    w, steps = fit_logistic(one, "features", "y")
    assert steps >= 1 and all(v > 0 for v in w)


def test_column_stats_empty_and_single(spark):
    from tagflow.operators.cluster import column_stats

    empty = spark.createDataFrame([], "x array<double>")
    assert column_stats(empty).count() == 0
    one = spark.createDataFrame([([1.0, 0.0],)], "x array<double>")
    assert sorted(tuple(r) for r in column_stats(one).collect()) == [(0, 1.0, None, 1), (1, 0.0, None, 0)]
