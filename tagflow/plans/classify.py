"""Multinomial Naive Bayes that predicts original label values.

Spark ML's ``NaiveBayes`` numbers the classes it sees in ascending label
order and predicts that class *index*; with labels 1 and 5 it predicts 0 and
1.  The fitted stages here add a SQL step that maps the index back to the
label value, so a saved pipeline predicts real labels (1..5, or 0/1).  An
exact tie goes to the smaller label, as the index argmax takes the first.

With ``lambda`` the smoothing and ``N``, ``C``, ``D`` the rows, classes and
features, the model is::

    log_prior[c] = ln((n[c] + lambda) / (N + C * lambda))
    log_lik[c][j] = ln((s[c][j] + lambda) / (sum_j s[c][j] + D * lambda))

Training is one aggregation by label (partial sums per partition, one row
per class to the driver).
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_labels(df: DataFrame, label_col: str = "label") -> list[float]:
    """Sorted distinct label values; a fitted model holds a row of numbers for each of them anyway."""
    return sorted(float(r[0]) for r in df.select(label_col).distinct().collect() if r[0] is not None)


def label_index(label_col: str, labels: list[float]) -> Column:
    """The place of a label in ``labels`` (from 0), null for any other value."""
    # Matched as numbers: as text, 20240101.0 and 2.0240101E7 would be two labels.
    place = F.array_position(F.array(*[F.lit(v) for v in labels]).cast("array<double>"), F.col(label_col).cast("double"))
    return F.when(place > 0, place - 1).cast("double")


def label_mapper(labels: list[float], index_col: str = "class_index", output_col: str = "prediction") -> SQLTransformer:
    """SQL stage turning a class index into its label value."""
    values = ", ".join(f"CAST({v!r} AS DOUBLE)" for v in labels)
    return SQLTransformer(
        statement=f"SELECT *, element_at(array({values}), CAST({index_col} AS INT) + 1) AS {output_col} FROM __THIS__"
    )


def fit_naive_bayes(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    smoothing: float = 1.0,
    prediction_col: str = "prediction",
    weight_col: str | None = None,
) -> list[Transformer]:
    """Fitted stages: Naive Bayes (class index) and the index-to-label map.

    Any numeric label is a class, negative and fractional ones included: the
    classifier sees their numbers 0, 1, ... in ascending order.  Rows without
    a label are not trained on.  A row counts as ``weight_col`` rows (default: one).
    """
    labels = class_labels(train, label_col)
    indexed = train.withColumn("class_number", label_index(label_col, labels)).filter("class_number is not null")
    trainer = NaiveBayes(
        featuresCol=features_col,
        labelCol="class_number",
        predictionCol="class_index",
        rawPredictionCol="",
        probabilityCol="",
        smoothing=smoothing,
        modelType="multinomial",
    )
    model = (trainer if weight_col is None else trainer.setWeightCol(weight_col)).fit(indexed)
    return [model, label_mapper(labels, "class_index", prediction_col)]


def naive_bayes_parameters(model: PipelineModel | list[Transformer]) -> tuple[list[float], list[float], list[list[float]]]:
    """``(labels, log_prior, log_lik)`` of a fitted pipeline's Naive Bayes stage."""
    stages = model.stages if isinstance(model, PipelineModel) else model
    nb = next(s for s in stages if isinstance(s, NaiveBayesModel))
    mapper = next(s for s in stages if isinstance(s, SQLTransformer) and "class_index" in s.getStatement())
    labels = [float(x) for x in re.findall(r"CAST\(([^ ]+) AS DOUBLE\)", mapper.getStatement())]
    theta = nb.theta.toArray().tolist()
    return labels, nb.pi.toArray().tolist(), theta


def accuracy(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` (null when there are no rows)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction_col) == F.col(label_col)).alias("correct"),
    ).select(
        "rows",
        "correct",
        F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).cast("double").alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )
