"""Ten-step full-batch logistic regression and its saveable scoring stage.

Binary logistic regression without intercept or regularisation, fitted by
plain gradient descent on the whole training set::

    w = 0
    for t = 1..iterations:
        w_new = w - (1 / sqrt(t)) * mean((sigmoid(w . x) - y) * x)
        stop after this step when |w_new - w| < tol * max(|w_new|, 1)

Each step is one distributed aggregation (``Summarizer`` sums partial
gradients per partition; one vector of D numbers reaches the driver).  The
training rows are persisted for the passes.  Rows that are equal in all features and the label can be
grouped first (:func:`distinct_rows`): each step then reads one row per group.

Ten steps stop far from the optimum.  :func:`fit_quasi_newton` goes all the way with Spark ML's own
``LogisticRegression``, which gives other weights; the caller picks the solver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(x: Column, w: list[float]) -> Column:
    weights = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def distinct_rows(df: DataFrame, columns: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """Each distinct combination of the columns once, with its number of rows as ``weight``.

    A row counts as ``weight_col`` rows (default: one).
    """
    rows = F.count("*") if weight_col is None else F.sum(weight_col)
    return df.groupBy(*columns).agg(rows.cast("double").alias("weight"))


class LinearScoreModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts 1.0 when ``w . x + intercept > 0``, else 0.0."""

    weights = Param(Params._dummy(), "weights", "linear weights, one per feature", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "added to every score", typeConverter=TypeConverters.toFloat)

    def __init__(self, weights: list[float] | None = None, featuresCol: str = "features", predictionCol: str = "prediction", intercept: float = 0.0):
        super().__init__()
        self._setDefault(weights=[], intercept=0.0, featuresCol="features", predictionCol="prediction")
        self._set(featuresCol=featuresCol, predictionCol=predictionCol)
        if intercept:
            self._set(intercept=float(intercept))
        if weights is not None:
            self._set(weights=[float(v) for v in weights])

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getIntercept(self) -> float:
        return self.getOrDefault(self.intercept)

    def margin(self) -> Column:
        return _dot(vector_to_array(F.col(self.getFeaturesCol())), self.getWeights()) + F.lit(self.getIntercept())

    def chance(self) -> Column:
        """The probability of label 1."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = self.margin()
        return dataset.withColumn(self.getPredictionCol(), F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    iterations: int = 10,
    tol: float = 1e-3,
    weight_col: str | None = None,
) -> tuple[list[float], int]:
    """Weights and the number of steps taken.  A row counts as ``weight_col`` rows (default: one).

    Per step, each row's error ``e = sigmoid(w . x) - y`` is computed once;
    the gradient sum ``sum(e * x)`` is taken as two weighted vector sums
    (rows with positive error weighted by ``e``, rows with negative error by
    ``-e``), since ``Summarizer`` weights must be non-negative.
    """
    data = train.select(
        F.col(features_col).alias("v"),
        vector_to_array(F.col(features_col)).alias("x"),
        F.col(label_col).cast("double").alias("y"),
        (F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")).alias("n"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = data.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.max(F.size("x")).alias("d")).first()
        n, d = float(first.n), int(first.d or 0)
        w = [0.0] * d
        if n == 0 or d == 0:
            return w, 0
        # Summarizer skips zero-weight rows and fails when a side has none
        # (all errors of one sign).  Two zero vectors, weighted +1 and -1,
        # keep both sides non-empty and add nothing to the sums.
        guard = train.sparkSession.createDataFrame([(Vectors.sparse(d, [], []), 1.0), (Vectors.sparse(d, [], []), -1.0)], ["v", "e"])
        steps = 0
        for t in range(1, iterations + 1):
            err = (F.col("n") * (F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(F.col("x"), w))) - F.col("y"))).alias("e")
            scored = data.select("v", err).unionByName(guard)
            sums = scored.select(
                Summarizer.metrics("sum").summary(F.col("v"), F.greatest(F.col("e"), F.lit(0.0))).alias("pos"),
                Summarizer.metrics("sum").summary(F.col("v"), F.greatest(-F.col("e"), F.lit(0.0))).alias("neg"),
            ).first()
            total = sums.pos["sum"].toArray() - sums.neg["sum"].toArray()
            step = 1.0 / math.sqrt(t)
            w_new = [wi - step * gi / n for wi, gi in zip(w, total)]
            steps = t
            diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(w_new, w)))
            norm = math.sqrt(sum(a * a for a in w_new))
            w = w_new
            if diff < tol * max(norm, 1.0):
                break
        return w, steps
    finally:
        data.unpersist()


def fit_quasi_newton(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
    intercept: bool = False,
    l2: float = 0.0,
) -> tuple[list[float], float]:
    """Weights and intercept that minimise the mean log loss plus ``l2`` times the sum of squared weights.

    A feature with one value in all rows gets the weight 0.  No rows give no weights.
    """
    if train.isEmpty():
        return [], 0.0
    solver = LogisticRegression(
        featuresCol=features_col, labelCol=label_col, fitIntercept=intercept, regParam=2 * l2, standardization=False, tol=1e-12, maxIter=1000, family="binomial"
    )
    model = (solver if weight_col is None else solver.setWeightCol(weight_col)).fit(train)
    return model.coefficients.toArray().tolist(), model.intercept


SOLVERS = ("gradient", "quasi_newton")


def fit_logistic_stage(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    iterations: int = 10,
    solver: str = "gradient",
    weight_col: str | None = None,
) -> LinearScoreModel:
    """A scoring stage fitted by ``gradient`` (``iterations`` plain steps) or ``quasi_newton`` (to the optimum)."""
    if solver == "gradient":
        weights, _ = fit_logistic(train, features_col, label_col, iterations, weight_col=weight_col)
    elif solver == "quasi_newton":
        weights, _ = fit_quasi_newton(train, features_col, label_col, weight_col)
    else:
        raise ValueError(f"unknown solver {solver!r}")
    return LinearScoreModel(weights=weights, featuresCol=features_col, predictionCol="prediction")
