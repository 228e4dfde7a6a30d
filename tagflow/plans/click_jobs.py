"""Click-log jobs: cleaning, statistics, Naive Bayes, logistic regression and clustering."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators import cluster
from tagflow.plans import _sql, inputs, recipes
from tagflow.plans.classify import accuracy as _accuracy, confusion_matrix as _confusion, fit_naive_bayes, naive_bayes_parameters
from tagflow.plans.logistic import LinearScoreModel, fit_logistic
from tagflow.sources.clicks import click_examples

# Fixed per-position weights applied to the click features.
CLICK_WEIGHTS = [1.0, 0.5, 2.0, 0.0, 1.0, 1.0, 3.0, 0.25]


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return click_examples(inputs.click_lines(spark, folder))


def recipe_click_nb(spark: SparkSession, folder: str) -> DataFrame:
    return recipes.run_click_recipe(examples(spark, folder)).predictions


def scale_elementwise(spark: SparkSession, folder: str) -> DataFrame:
    return examples(spark, folder).select("line_no", cluster.scale_elementwise(F.col("x"), CLICK_WEIGHTS).alias("scaled"))


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cluster.column_stats(examples(spark, folder), "x")


def _nb_model(spark: SparkSession, folder: str) -> tuple[DataFrame, PipelineModel]:
    ex = examples(spark, folder)
    return ex, PipelineModel(fit_naive_bayes(ex))


def nb_train(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and log likelihoods of Naive Bayes fitted on every click line."""
    _, model = _nb_model(spark, folder)
    labels, prior, theta = naive_bayes_parameters(model)
    rows = [(int(lab), j, float(prior[c]), float(v)) for c, lab in enumerate(labels) for j, v in enumerate(theta[c])]
    return spark.createDataFrame(rows, "label int, position int, log_prior double, log_lik double")


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    ex, model = _nb_model(spark, folder)
    return model.transform(ex).select("line_no", F.col("prediction").cast("int").alias("prediction"))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    ex, model = _nb_model(spark, folder)
    return _accuracy(model.transform(ex).withColumn("label", F.col("y").cast("double")))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    ex, model = _nb_model(spark, folder)
    scored = model.transform(ex).select(F.col("y").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    return _confusion(scored)


def _lr_weights(spark: SparkSession, folder: str) -> tuple[DataFrame, list[float]]:
    ex = examples(spark, folder).withColumn("y01", F.when(F.col("y") == 1, F.lit(1.0)).otherwise(F.lit(0.0)))
    weights, _ = fit_logistic(ex, "features", "y01")
    return ex, weights


def lr_train(spark: SparkSession, folder: str) -> DataFrame:
    _, weights = _lr_weights(spark, folder)
    return spark.createDataFrame([(j, float(w)) for j, w in enumerate(weights)], "position int, weight double")


def lr_predict(spark: SparkSession, folder: str) -> DataFrame:
    ex, weights = _lr_weights(spark, folder)
    return LinearScoreModel(weights).transform(ex).select("line_no", F.col("prediction").cast("int").alias("prediction"))


def bisecting_kmeans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ex = examples(spark, folder)
    model = cluster.fit_bisecting_kmeans(ex, k)
    return cluster.assign_clusters(model, ex).select("line_no", "cluster")


def cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared distances from click vectors to their label's mean vector."""
    summary = cluster.cluster_summary(examples(spark, folder), "y")
    return summary.select(F.col("y").alias("label"), F.col("rows").alias("lines"), "cost")


# Reference SQL (DuckDB) stating what the jobs above compute.

_FIELDS = "list_transform(string_split(line, chr(9)), lambda f: replace(f, '\"', ''))"
_CLEAN = f"CASE WHEN f = '?' THEN 0.0 ELSE greatest(coalesce({_sql.as_double('f')}, 0.0), 0.0) END"
_EXAMPLES = f"""(
  SELECT line_no, list_transform(fs[5:len(fs) - 1], lambda f: {_CLEAN}) AS x, {_sql.as_int('fs[len(fs)]')} AS y
  FROM (SELECT line_no, {_FIELDS} AS fs FROM web_click_lines))"""
_CELLS = "(SELECT line_no, y, generate_subscripts(x, 1) AS j, unnest(x) AS v FROM ex)"
_PARAMS = f"""
WITH ex AS MATERIALIZED {_EXAMPLES},
cls AS (SELECT y, count(*) AS n FROM ex GROUP BY y),
tot AS (SELECT count(*) AS big_n, count(DISTINCT y) AS c, max(len(x)) AS d FROM ex),
sc AS (SELECT y, j, sum(v) AS s FROM {_CELLS} GROUP BY y, j),
st AS (SELECT y, sum(s) AS total FROM sc GROUP BY y),
params AS (
  SELECT sc.y AS label, sc.j AS j, ln((cls.n + 1) / (tot.big_n + tot.c)) AS log_prior, ln((sc.s + 1) / (st.total + tot.d)) AS log_lik
  FROM sc JOIN st USING (y) JOIN cls USING (y) CROSS JOIN tot),
scores AS (
  SELECT c.line_no, p.label, any_value(p.log_prior) + sum(p.log_lik * c.v) AS score
  FROM {_CELLS} c JOIN params p ON p.j = c.j GROUP BY c.line_no, p.label),
pred AS (
  SELECT line_no, label AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, label) AS r FROM scores) WHERE r = 1)"""

NB_TRAIN_SQL = f"""{_PARAMS}
SELECT CAST(label AS INTEGER) AS label, CAST(j - 1 AS INTEGER) AS position, log_prior, log_lik FROM params
"""

NB_PREDICT_SQL = f"""{_PARAMS}
SELECT line_no, CAST(prediction AS INTEGER) AS prediction FROM pred
"""

ACCURACY_SQL = f"""{_PARAMS}
SELECT count(*) AS rows, count(*) FILTER (WHERE pred.prediction = ex.y) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pred.prediction = ex.y) / count(*) END AS accuracy
FROM ex JOIN pred USING (line_no)
"""

CONFUSION_MATRIX_SQL = f"""{_PARAMS}
SELECT ex.y AS label, CAST(pred.prediction AS INTEGER) AS prediction, count(*) AS rows
FROM ex JOIN pred USING (line_no) GROUP BY 1, 2
"""

CLUSTER_COST_SQL = f"""
WITH ex AS MATERIALIZED {_EXAMPLES},
mu AS (SELECT y, j, avg(v) AS m FROM {_CELLS} GROUP BY y, j),
lines AS (SELECT y, count(*) AS n FROM ex GROUP BY y)
SELECT c.y AS label, any_value(lines.n) AS lines, sum((c.v - mu.m) * (c.v - mu.m)) AS cost
FROM {_CELLS} c JOIN mu ON mu.y IS NOT DISTINCT FROM c.y AND mu.j = c.j JOIN lines ON lines.y IS NOT DISTINCT FROM c.y
GROUP BY c.y
"""

COLUMN_STATS_SQL = f"""
WITH ex AS MATERIALIZED {_EXAMPLES}
SELECT CAST(j - 1 AS INTEGER) AS position, avg(v) AS mean, var_samp(v) AS variance, count(*) FILTER (WHERE v <> 0) AS nonzeros
FROM {_CELLS} GROUP BY j
"""

SCALE_ELEMENTWISE_SQL = f"""
SELECT line_no, list_transform(list_zip(x, {CLICK_WEIGHTS}), lambda p: p[1] * p[2]) AS scaled
FROM {_EXAMPLES}
"""


def _logistic_sql(iterations: int = 10, tol: float = 1e-3) -> str:
    """The full-batch gradient steps unrolled, one CTE per step, with the early stop."""
    parts = [
        f"ex AS MATERIALIZED (SELECT line_no, x, CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END AS y FROM {_EXAMPLES})",
        "cells AS MATERIALIZED (SELECT line_no, y, generate_subscripts(x, 1) AS j, unnest(x) AS v FROM ex)",
        "dims AS (SELECT DISTINCT j FROM cells)",
        "n AS (SELECT count(*) AS n FROM ex)",
        "w0 AS (SELECT j, 0.0 AS w FROM dims)",
    ]
    for t in range(1, iterations + 1):
        parts.append(
            f"m{t} AS (SELECT ex.line_no, ex.y, coalesce(sum(w{t - 1}.w * c.v), 0.0) AS margin FROM ex "
            f"LEFT JOIN cells c ON c.line_no = ex.line_no LEFT JOIN w{t - 1} ON w{t - 1}.j = c.j GROUP BY ex.line_no, ex.y)"
        )
        parts.append(
            f"w{t} AS (SELECT w{t - 1}.j, w{t - 1}.w - (1.0 / sqrt({t})) * coalesce(g.g, 0.0) / (SELECT n FROM n) AS w FROM w{t - 1} "
            f"LEFT JOIN (SELECT c.j, sum((1.0 / (1.0 + exp(-m.margin)) - m.y) * c.v) AS g FROM cells c "
            f"JOIN m{t} m ON m.line_no = c.line_no GROUP BY c.j) g ON g.j = w{t - 1}.j)"
        )
        parts.append(
            f"s{t} AS (SELECT {t} AS t, sqrt(sum((a.w - b.w) * (a.w - b.w))) < {tol} * greatest(sqrt(sum(a.w * a.w)), 1.0) AS stop "
            f"FROM w{t} a JOIN w{t - 1} b ON a.j = b.j)"
        )
    unions = " UNION ALL ".join(f"SELECT {t} AS t, j, w FROM w{t}" for t in range(1, iterations + 1))
    stops = " UNION ALL ".join(f"SELECT * FROM s{t}" for t in range(1, iterations + 1))
    parts.append(f"ws AS ({unions})")
    parts.append(f"last AS (SELECT coalesce(min(t) FILTER (WHERE stop), {iterations}) AS t FROM ({stops}))")
    parts.append("weights AS (SELECT ws.j, ws.w FROM ws JOIN last ON ws.t = last.t)")
    return "WITH " + ",\n".join(parts)


LR_TRAIN_SQL = f"""{_logistic_sql()}
SELECT CAST(j - 1 AS INTEGER) AS position, w AS weight FROM weights
"""

LR_PREDICT_SQL = f"""{_logistic_sql()}
SELECT ex.line_no, CASE WHEN coalesce(sum(weights.w * c.v), 0.0) > 0 THEN 1 ELSE 0 END AS prediction
FROM ex LEFT JOIN cells c ON c.line_no = ex.line_no LEFT JOIN weights ON weights.j = c.j
GROUP BY ex.line_no
"""
