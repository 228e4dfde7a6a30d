"""Any label, any number of categories, and inputs given as text or as addresses."""

import json
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tagflow.operators.encoding import fit_one_hot
from tagflow.plans import cli
from tagflow.plans.classify import fit_naive_bayes
from tagflow.sources.sinks import read_table, write_parquet, write_table
from tagflow.sources.tables import is_parquet


def test_negative_and_fractional_labels_are_predicted_as_themselves(spark):
    rows = [(label, Vectors.dense([i == k for i in range(3)])) for k, label in enumerate((-1.0, 2.5, 7.0)) for _ in range(5)]
    train = spark.createDataFrame(rows + [(None, Vectors.dense([1.0, 1.0, 1.0]))], ["label", "features"])
    predicted = PipelineModel(fit_naive_bayes(train)).transform(train.filter("label is not null"))
    assert predicted.filter("label <> prediction").count() == 0 and predicted.count() == 15


def test_many_classes_and_categories(spark):
    df = spark.range(1500).select(F.col("id").cast("double").alias("label"), F.col("id").cast("string").alias("c"))
    stages, vectors = fit_one_hot(df, ["c"], drop_last=False)
    encoded = PipelineModel(stages).transform(df).withColumnRenamed(vectors[0], "features")
    assert encoded.first().features.size == 1500
    assert len(fit_naive_bayes(encoded)) == 2


def test_csv_keeps_backslashes_apart_from_null(spark):
    values = [None, "", "\\N", "\\", "\\\\N", "a\\N", " x ", 'q"q', "two\nlines"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t")
    write_table(df, path)
    assert [r.v for r in read_table(spark, path, df.schema).orderBy("i").collect()] == values


def test_addresses_of_one_place_overlap(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="overlap-test-"), "t")
    df = spark.range(3)
    df.write.parquet(path)
    with pytest.raises(ValueError):
        write_parquet(df, f"file://{path}", source_paths=[path])
    assert is_parquet(spark, f"file://{path}") and not is_parquet(spark, "/no/such/place")


def test_scoring_text_equals_scoring_a_table(spark, sf001, capsys):
    t = lambda name: os.path.join(sf001, f"{name}.parquet")
    out = tempfile.mkdtemp(prefix="score-test-")
    common = ["--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--model", f"{out}/model"]
    cli.main(["train", "--data", t("debit_attempts"), *common, "--result", f"{out}/trained"])
    lines = spark.read.parquet(t("debit_batch_lines"))
    lines.select("line").write.option("lineSep", "\n").text(f"{out}/text")
    found = []
    for source in (t("debit_batch_lines"), f"file://{out}/text"):
        cli.main(["score", "--lines", source, *common, "--result", f"{out}/scored"])
        schema = "line_id bigint, file_name string, line_no int, line string, field_count int, predict_label double"
        scored = read_table(spark, f"{out}/scored", spark.createDataFrame([], schema).schema)
        found.append(sorted((r.line, r.field_count, r.predict_label is None, r.predict_label or 0) for r in scored.collect()))
    assert found[0] == found[1] and len(found[0]) > 100
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["job"] == "score"
