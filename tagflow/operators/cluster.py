"""Divisive k-means segmentation, cluster cost and per-position statistics.

Cluster centres reported here are the means of the rows assigned to each
cluster, and costs are sums of squared distances to those means.  Both come
from one aggregation per cluster (``Summarizer`` mean, variance and count;
the within-cluster sum of squares is ``sum_j variance_j * (n - 1)``), so no
row is ever joined back to its centre.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.sampling import DEFAULT_SEED


def fit_bisecting_kmeans(df: DataFrame, k: int, features_col: str = "features", seed: int = DEFAULT_SEED, max_iter: int = 20, weight_col: str | None = None) -> BisectingKMeansModel:
    """Divisive k-means; a row counts as ``weight_col`` rows (default: one)."""
    kmeans = BisectingKMeans(k=k, featuresCol=features_col, predictionCol="cluster", seed=seed, maxIter=max_iter)
    return (kmeans if weight_col is None else kmeans.setWeightCol(weight_col)).fit(df)


def assign_clusters(model: BisectingKMeansModel, df: DataFrame) -> DataFrame:
    """Add ``cluster`` (int); rows with equal features always share a cluster."""
    return model.transform(df).withColumn("cluster", F.col("cluster").cast("int"))


def _sum_squares(n, variance) -> F.Column:
    return F.aggregate(vector_to_array(variance), F.lit(0.0), lambda acc, v: acc + v) * (n - F.lit(1))


def cluster_summary(assigned: DataFrame, group_col: str = "cluster", features_col: str = "features") -> DataFrame:
    """``(group, rows, centre array<double>, cost)`` per group, centre = mean of its rows."""
    stats = assigned.groupBy(group_col).agg(
        Summarizer.metrics("mean", "variance", "count").summary(F.col(features_col)).alias("s")
    )
    return stats.select(
        F.col(group_col),
        F.col("s.count").alias("rows"),
        vector_to_array(F.col("s.mean")).alias("centre"),
        F.when(F.col("s.count") > 1, _sum_squares(F.col("s.count"), F.col("s.variance"))).otherwise(F.lit(0.0)).alias("cost"),
    )


def total_cost(assigned: DataFrame, group_col: str = "cluster", features_col: str = "features") -> float:
    """Sum of squared distances from rows to their group means."""
    row = cluster_summary(assigned, group_col, features_col).agg(F.sum("cost").alias("c")).first()
    return float(row.c or 0.0)


def single_cluster_cost(df: DataFrame, features_col: str = "features") -> float:
    """Sum of squared distances to the overall mean (the one-cluster cost)."""
    return total_cost(df.withColumn("_all", F.lit(0)), "_all", features_col)


def column_stats(df: DataFrame, values_col: str = "x") -> DataFrame:
    """Per array position: mean, sample variance (null when n < 2) and non-zero count.

    Positions are exploded and aggregated by position with map-side partial
    aggregation (one row per position per partition is shuffled); an empty
    input gives an empty result.
    """
    cells = df.select(F.posexplode(F.col(values_col)).alias("position", "v"))
    return cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.avg("v").alias("mean"),
        F.var_samp("v").alias("variance"),
        F.count_if(F.col("v") != 0).alias("nonzeros"),
    )


def scale_elementwise(values, weights: list[float]) -> F.Column:
    """Position-by-position product with a constant weight vector (array<double>)."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.zip_with(values if not isinstance(values, str) else F.col(values), w, lambda a, b: a * b)
