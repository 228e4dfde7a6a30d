"""Differential checks of the models against the RDD-based pyspark.mllib implementations."""

import warnings

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tagflow.plans import click_jobs
from tagflow.plans.classify import fit_naive_bayes, naive_bayes_parameters
from tagflow.plans.logistic import fit_logistic


@pytest.fixture(scope="module")
def clicks(spark, sf001):
    ex = click_jobs.examples(spark, sf001)
    return ex, [(float(r.y), list(r.x)) for r in ex.select("y", "x").collect()]


def test_logistic_matches_mllib_gradient_descent(spark, clicks):
    from pyspark.mllib.classification import LogisticRegressionWithSGD
    from pyspark.mllib.regression import LabeledPoint

    ex, local = clicks
    ours, _ = fit_logistic(ex.withColumn("y01", F.when(F.col("y") == 1, 1.0).otherwise(0.0)), "features", "y01")
    points = spark.sparkContext.parallelize([LabeledPoint(1.0 if y == 1 else 0.0, x) for y, x in local], 4)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        theirs = LogisticRegressionWithSGD.train(points, iterations=10, step=1.0, miniBatchFraction=1.0, regParam=0.0, intercept=False)
    assert ours == pytest.approx(list(theirs.weights), abs=1e-9)


def test_naive_bayes_matches_mllib(spark, clicks):
    from pyspark.mllib.classification import NaiveBayes as MllibNaiveBayes
    from pyspark.mllib.regression import LabeledPoint

    ex, local = clicks
    labels, prior, theta = naive_bayes_parameters(PipelineModel(fit_naive_bayes(ex)))
    points = spark.sparkContext.parallelize([LabeledPoint(y, x) for y, x in local], 4)
    theirs = MllibNaiveBayes.train(points, 1.0)
    assert labels == [float(v) for v in theirs.labels]
    assert prior == pytest.approx(list(theirs.pi), abs=1e-12)
    for ours_row, their_row in zip(theta, theirs.theta, strict=True):
        assert ours_row == pytest.approx(list(their_row), abs=1e-12)
