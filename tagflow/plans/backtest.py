"""How the success model would have done in use: train on the past, test on the next month.

Naive Bayes needs only counts, so no month trains a model of its own.  Rows are
counted once for each combination of month and tags, and running sums over
the months give every month's model at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.operators.tagging import slot_columns
from tagflow.plans import inputs
from tagflow.plans.tag_model import prepare_attempts
from tagflow.sources.sinks import stored

CLASSES = ("failed", "paid")


def _earlier(counts: DataFrame, months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each month of ``months``, the counts of all months before it."""
    later = months.select(F.col("month").alias("tested"))
    return counts.join(F.broadcast(later), F.col("month") < F.col("tested")).groupBy("tested", *keys).agg(*[F.sum(c).alias(c) for c in CLASSES])


def _log_odds(paid: Column, failed: Column, paid_all: Column, failed_all: Column) -> Column:
    """Smoothed log share among paid rows minus that among failed rows."""
    return F.log((paid + 1) / paid_all) - F.log((failed + 1) / failed_all)


def backtest(rows: DataFrame, slots: Sequence[str], decimals: int = 9) -> DataFrame:
    """One row per ``month`` but the first, tested with the model of all earlier months.

    ``rows`` has ``month`` (text), ``label`` (1.0 paid, 0.0 failed) and the tag ``slots``.  Each slot's
    least frequent tag in training is left out, the largest of equals.  New tags and empty slots say nothing.
    Chances of payment are rounded to ``decimals`` decimals; below one half a failure is predicted.
    ``auc`` is the share of pairs of a failed and a paid row in which the failed one has the
    lower chance (equal chances count half), null without pairs.  A class that no earlier row has gets
    no chance.  An empty table or a single month gives no rows.
    """
    counted = rows.groupBy("month", *slots).agg(F.count_if(F.col("label") == 0).alias("failed"), F.count_if(F.col("label") == 1).alias("paid"))
    cells = stored(counted.withColumn("cell", F.monotonically_increasing_id()), "backtest_cells")
    # Debit months are few, however many attempts there are.
    months = cells.select("month").distinct()

    tags = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(s).alias("tag")) for i, s in enumerate(slots)]))
    tagged = cells.select("month", "cell", *CLASSES, tags.alias("held")).select("month", "cell", *CLASSES, "held.*").filter("tag <> ''")
    per_month = tagged.groupBy("month", "slot", "tag").agg(*[F.sum(c).alias(c) for c in CLASSES])
    rarest_first = Window.partitionBy("tested", "slot").orderBy(F.col("failed") + F.col("paid"), F.desc("tag"))
    known = _earlier(per_month, months, ["slot", "tag"]).withColumn("nth", F.row_number().over(rarest_first)).filter("nth > 1")

    width = known.groupBy("tested").agg(F.count("*").alias("width"), *[F.sum(c).alias(f"{c}_tags") for c in CLASSES])
    trained = _earlier(cells.groupBy("month").agg(*[F.sum(c).alias(c) for c in CLASSES]), months, [])
    models = trained.withColumnsRenamed({c: f"{c}_rows" for c in CLASSES}).join(width, "tested", "left").fillna(0)
    weights = known.join(F.broadcast(models), "tested").select(
        F.col("tested").alias("month"),
        "slot",
        "tag",
        _log_odds(F.col("paid"), F.col("failed"), F.col("paid_tags") + F.col("width"), F.col("failed_tags") + F.col("width")).alias("weight"),
    )

    # Weights add up in slot order, so equal tags always give equal chances.
    scored = tagged.join(weights, ["month", "slot", "tag"]).groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("slot", "weight"))).alias("weights"))
    prior = F.log((F.col("paid_rows") + 1) / (F.col("failed_rows") + 1))
    odds = F.aggregate(F.coalesce("weights", F.array().cast("array<struct<slot:int,weight:double>>")), prior, lambda total, w: total + w.weight)
    chance = F.when(F.col("paid_rows") == 0, 0.0).when(F.col("failed_rows") == 0, 1.0).otherwise(1 / (1 + F.exp(-odds)))
    tested = (
        cells.join(scored, "cell", "left")
        .join(F.broadcast(models.withColumnRenamed("tested", "month")), "month")
        .withColumn("chance", F.round(chance, decimals))
        .groupBy("month", "chance")
        .agg(F.first(F.col("paid_rows") + F.col("failed_rows")).alias("train_rows"), *[F.sum(c).alias(c) for c in CLASSES])
    )

    lower = Window.partitionBy("month").orderBy("chance").rowsBetween(Window.unboundedPreceding, -1)
    # Twice the number of pairs in the right order; pairs may outgrow 64 bits.
    below = (2 * F.coalesce(F.sum("failed").over(lower), F.lit(0)) + F.col("failed")).cast("decimal(19,0)")
    fails = F.col("chance") < 0.5
    total = {c: F.sum(c) for c in CLASSES}
    pairs = 2.0 * total["failed"] * total["paid"]
    return (
        tested.withColumn("ordered", below * F.col("paid").cast("decimal(19,0)"))
        .groupBy("month")
        .agg(
            F.first("train_rows").alias("train_rows"),
            (total["failed"] + total["paid"]).alias("test_rows"),
            total["failed"].alias("failures"),
            F.coalesce(F.sum(F.when(fails, F.col("failed") + F.col("paid"))), F.lit(0)).alias("predicted_failures"),
            (F.sum(F.when(fails, F.col("failed")).otherwise(F.col("paid"))) / (total["failed"] + total["paid"])).alias("accuracy"),
            F.when(pairs > 0, F.sum("ordered").cast("double") / pairs).alias("auc"),
        )
    )


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The tag-slot success model on each debit month, trained on all earlier ones."""
    spec = inputs.spec(spark, folder)
    rows = prepare_attempts(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), spec, test_share=None, keep=["trans_code"])
    return backtest(rows.withColumn("month", F.substring("trans_code", 1, 6)), slot_columns(spec))
