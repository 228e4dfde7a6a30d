"""What drives a successful debit: the odds ratio of each tag, all other tags being equal."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.labels import binary_label
from tagflow.operators.encoding import CategoryIndexer
from tagflow.operators.tagging import slot_columns, tag_records
from tagflow.plans.logistic import LinearScoreModel, distinct_rows, fit_quasi_newton
from tagflow.sources.config import SpecLine
from tagflow.sources.sinks import stored
from tagflow.sources.tables import drop_header_rows

L2 = 1e-4
NO_TAG = "none"


@dataclass
class Drivers:
    """``odds``: ``(parent_tag_code, tag_value, baseline_value, rows, odds_ratio)``; ``model`` scores rows with tag slots."""

    odds: DataFrame
    model: PipelineModel


def success_drivers(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], l2: float = L2) -> Drivers:
    """Odds ratios from a logistic regression on the tags that the attempts hold.

    Each parent's tag is compared with the parent's most frequent one (of equals the smallest value),
    whose ratio is 1.  Having no tag counts as a value of its own but is not listed.  Weights minimise the mean log loss
    plus ``l2`` times their sum of squares.  The model reads each distinct combination of tags once.
    """
    slots = slot_columns(spec)
    rows = drop_header_rows(attempts).withColumn("label", binary_label("trans_stat").cast("double"))
    tagged = tag_records(rows, dictionary, spec, keep=["label"], with_slots=True)
    groups = stored(distinct_rows(tagged, [*slots, "label"]), "drivers")

    # At most one block of codes for each parent, with the number of rows.
    cells = groups.select("weight", F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(s).alias("code")) for s in slots])).alias("cell"))
    held = cells.filter("cell.code is not null").groupBy("cell.slot", "cell.code").agg(F.sum("weight").cast("bigint").alias("rows"))
    values = dictionary.select(F.col("tag_code").cast("string").alias("code"), "parent_tag_code", "tag_value")
    found = sorted(held.join(values, "code").collect(), key=lambda r: (r["slot"], -r["rows"], r["tag_value"]))
    tags = {s: [r for r in found if r["slot"] == s] for s in slots}

    # The baseline is no label of the indexer, so it encodes as zeros.
    labels = [[*[r["code"] for r in tags[s][1:]], NO_TAG] for s in slots]
    filled = ", ".join(f"coalesce({s}, '{NO_TAG}') AS {s}__tag" for s in slots)
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        CategoryIndexer(inputCols=[f"{s}__tag" for s in slots], outputCols=[f"{s}__idx" for s in slots], labels=labels),
    ]
    encoder = OneHotEncoder(inputCols=[f"{s}__idx" for s in slots], outputCols=[f"{s}__vec" for s in slots], dropLast=True)
    stages.append(encoder.fit(PipelineModel(stages).transform(groups.filter("false"))))
    stages.append(VectorAssembler(inputCols=[f"{s}__vec" for s in slots], outputCol="features"))
    weights, intercept = fit_quasi_newton(PipelineModel(stages).transform(groups), weight_col="weight", intercept=True, l2=l2)
    model = PipelineModel([*stages, LinearScoreModel(weights=weights, intercept=intercept)])

    out, at = [], 0
    for s, names in zip(slots, labels):
        for k, r in enumerate(tags[s]):
            ratio = math.exp(weights[at + k - 1]) if k else 1.0
            out.append((r["parent_tag_code"], r["tag_value"], tags[s][0]["tag_value"], r["rows"], ratio))
        at += len(names)
    schema = "parent_tag_code bigint, tag_value string, baseline_value string, rows bigint, odds_ratio double"
    return Drivers(attempts.sparkSession.createDataFrame(out, schema), model)
