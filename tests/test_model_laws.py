"""Laws of the model jobs on the attempt history and the click log."""


import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tagflow.operators import cluster
from tagflow.plans import click_jobs, inputs, model_jobs, recipes, tag_model
from tagflow.sources.sinks import shared_folder


@pytest.fixture(scope="module")
def trained(spark, sf01):
    return tag_model.train_tag_model(inputs.attempts(spark, sf01), inputs.dictionary(spark, sf01), inputs.spec(spark, sf01))


def test_tag_classifier_accuracy_and_share(trained, spark, sf01):
    m = trained.metrics()
    assert m["accuracy"] >= 0.6
    total = m["test_rows"] + m["train_rows"]
    assert abs(m["test_rows"] / total - 0.2) <= 0.01
    got = trained.predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert got == pytest.approx(m["accuracy"])
    assert {r[0] for r in trained.predictions.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_keys_stay_on_one_side(trained):
    sides = trained.prepared.groupBy("trans_code", "trans_bat_no").agg(F.countDistinct("side").alias("n"))
    assert sides.filter(F.col("n") > 1).count() == 0


def test_saved_model_scores_lines_alone_as_in_batch(trained, spark, sf01):
    path = shared_folder(spark, "test-model")
    trained.model.write().overwrite().save(path)
    model = PipelineModel.load(path)
    lines = inputs.batch_lines(spark, sf01)
    d, spec = inputs.dictionary(spark, sf01), inputs.spec(spark, sf01)
    batch = {r.line_id: r.predict_label for r in tag_model.score_lines(lines, d, spec, model).collect()}
    before = {r.line_id: r.predict_label for r in tag_model.score_lines(lines, d, spec, trained.model).collect()}
    assert batch == before
    some = sorted(batch)[:5]
    for line_id in some:
        one = lines.filter(F.col("line_id") == line_id)
        assert tag_model.score_lines(one, d, spec, model).first().predict_label == batch[line_id]
    texts = lines.groupBy("line").agg(F.collect_set("line_id").alias("ids")).filter(F.size("ids") > 1).collect()
    for t in texts:
        scored = {batch.get(i) for i in t.ids}
        assert len(scored) == 1


@pytest.mark.parametrize("name,floor", [("profile_nb", 0.6), ("transaction_nb", 0.75), ("onehot_tags_nb", 0.6)])
def test_recipe_accuracy(spark, sf01, name, floor):
    r = recipes.run_attempt_recipe(name, inputs.attempts(spark, sf01), inputs.dictionary(spark, sf01), inputs.spec(spark, sf01))
    assert r.metrics()["accuracy"] >= floor


@pytest.mark.parametrize("name", ["profile_tags_nb", "raw_tags_nb"])
def test_recipe_predicts_training_labels(spark, sf01, name):
    r = recipes.run_attempt_recipe(name, inputs.attempts(spark, sf01), inputs.dictionary(spark, sf01), inputs.spec(spark, sf01))
    seen = {x[0] for x in recipes.drop_header_rows(inputs.attempts(spark, sf01)).select(recipes.multiclass_label("trans_stat")).distinct().collect()}
    preds = {x[0] for x in r.predictions.select("prediction").distinct().collect()}
    assert preds <= seen


def test_click_recipe(spark, sf01):
    r = recipes.run_click_recipe(click_jobs.examples(spark, sf01))
    m = r.metrics()
    assert m["accuracy"] >= 0.6
    total = inputs.click_lines(spark, sf01).count()
    assert abs(m["test_rows"] / total - 0.2) <= 0.01


def test_segments(spark, sf01):
    out = model_jobs.segment_records(spark, sf01)
    assert out.count() == inputs.attempt_rows(spark, sf01).count()
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2}
    prepared, stages = model_jobs.segment_features(inputs.attempt_rows(spark, sf01))
    encoded = PipelineModel(stages).transform(prepared)
    model = cluster.fit_bisecting_kmeans(encoded, 3)
    assigned = cluster.assign_clusters(model, encoded)
    per_feature = assigned.groupBy(F.col("features").cast("string")).agg(F.countDistinct("cluster").alias("n"))
    assert per_feature.filter(F.col("n") > 1).count() == 0
    assert cluster.total_cost(assigned) <= cluster.single_cluster_cost(encoded) + 1e-9


def test_click_clusters(spark, sf01):
    ex = click_jobs.examples(spark, sf01)
    model = cluster.fit_bisecting_kmeans(ex, 10)
    assigned = cluster.assign_clusters(model, ex)
    assert assigned.select("cluster").distinct().count() <= 10
    per_x = assigned.groupBy(F.col("x").cast("string")).agg(F.countDistinct("cluster").alias("n"))
    assert per_x.filter(F.col("n") > 1).count() == 0
    assert cluster.total_cost(assigned) <= cluster.single_cluster_cost(ex) + 1e-6


def test_attach_predictions_keeps_unscored(spark, sf01):
    out = model_jobs.attach_predictions(spark, sf01)
    assert out.count() >= inputs.attempt_rows(spark, sf01).count()
    assert out.filter(F.col("predict_label").isNull()).count() > 0


def test_batch_score_summary_counts_lines(spark, sf01):
    out = model_jobs.batch_score_summary(spark, sf01).collect()
    lines = inputs.batch_lines(spark, sf01)
    data = lines.filter(~F.col("line").contains("MIOS_TRANS_CODE") & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert sum(r.data_lines for r in out) == data
    assert all(r.predicted_failures <= r.scored <= r.data_lines for r in out)


def test_saved_model_reproduces_training_predictions(spark, sf01):
    trained = model_jobs.train_tag_classifier(spark, sf01)
    again = model_jobs.hold_out_predictions(spark, sf01)
    assert sorted(map(tuple, trained.collect())) == sorted(map(tuple, again.collect()))
