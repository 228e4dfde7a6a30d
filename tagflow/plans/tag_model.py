"""The tag-slot success model: train, score, evaluate.

Each attempt is tagged with the dictionary; every tag parent becomes one
*slot* holding the matched code with the lowest dictionary id (or nothing).
Slots are one-hot encoded with the least frequent code dropped (an empty
slot is all zeros), concatenated in slot order, and fed to multinomial
Naive Bayes or to the ten-step logistic regression.

The saved model is a ``PipelineModel`` holding the encoders *and* the
classifier, so scoring never refits the vocabulary on new data: a code
unseen in training encodes as zeros.  Tagging itself is not part of the
model; it takes the dictionary and spec given at scoring time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.labels import binary_label
from tagflow.operators.encoding import fit_one_hot
from tagflow.operators.sampling import DEFAULT_SEED, calibrated_cut, split_side
from tagflow.operators.tagging import slot_columns, spec_rules, tag_records
from tagflow.plans.classify import accuracy, fit_naive_bayes
from tagflow.plans.logistic import distinct_rows, fit_logistic_stage
from tagflow.sources.config import SpecLine
from tagflow.sources.lines import data_lines, name_fields, split_fields
from tagflow.sources.sinks import stored
from tagflow.sources.tables import drop_header_rows

KEYS = ("trans_code", "trans_bat_no")
ROW_ID = "mios_trans_code"
EXPECTED_WIDTH = 53


@dataclass
class TrainResult:
    """A fitted model, its hold-out predictions and the prepared rows."""

    model: PipelineModel
    predictions: DataFrame
    prepared: DataFrame

    def release(self) -> None:
        """Drop the persisted training rows once the outputs are written."""
        self.prepared.unpersist()

    def metrics(self) -> dict:
        """Test accuracy and row counts (one aggregation)."""
        acc = accuracy(self.predictions).first()
        sides = {r.side: r.n for r in self.prepared.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {
            "test_rows": int(acc.rows),
            "correct": int(acc.correct),
            "accuracy": acc.accuracy,
            "train_rows": int(sides.get("train", 0)),
        }


def prepare_attempts(
    attempts: DataFrame,
    dictionary: DataFrame,
    spec: Sequence[SpecLine],
    label: Column | None = None,
    test_share: float | None = 0.2,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (ROW_ID, *KEYS),
) -> DataFrame:
    """Header rows dropped, tagged into slots, labelled and assigned a split side (none without a ``test_share``)."""
    rows = drop_header_rows(attempts)
    label = binary_label("trans_stat") if label is None else label
    if test_share is None:
        side = F.lit(None).cast("string")
    else:
        side = split_side(KEYS, test_share, seed, calibrated_cut(rows, KEYS, test_share, seed))
    labelled = rows.withColumn("label", label).withColumn("side", side)
    return tag_records(labelled, dictionary, spec, keep=[*keep, "label", "side"], with_slots=True)


def attempt_groups(attempts: DataFrame, columns: Sequence[str], test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Attempts that agree in the raw ``columns``, ``trans_stat`` and the split side as one row, with their number as ``weight``.

    Text is then parsed and tagged once for each group, not for each attempt.
    """
    rows = drop_header_rows(attempts)
    side = split_side(KEYS, test_share, seed, calibrated_cut(rows, KEYS, test_share, seed))
    return distinct_rows(rows.withColumn("side", side), [*dict.fromkeys(columns), "trans_stat", "side"])


def tagged_groups(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """The :func:`slot_groups` of the attempts, without a table of all prepared rows."""
    groups = attempt_groups(attempts, [s.column for s in spec_rules(spec)]).withColumn("label", binary_label("trans_stat"))
    return slot_groups(tag_records(groups, dictionary, spec, keep=["label", "side", "weight"], with_slots=True), spec, "weight")


def slot_groups(prepared: DataFrame, spec: Sequence[SpecLine], weight_col: str | None = None) -> DataFrame:
    """Prepared rows that agree in all slots, the label and the split side as one row, with their number as ``weight``.

    There are few different combinations of tags, however many attempts there are.  All that a model learns is in
    these groups, and they are stored, so the passes of several models never touch the attempts again.
    """
    return stored(distinct_rows(prepared, [*slot_columns(spec), "label", "side"], weight_col), "slot_groups")


def fit_slot_encoder(prepared: DataFrame, spec: Sequence[SpecLine], weight_col: str | None = None) -> list:
    """Drop-last one-hot of every slot over all rows, assembled into ``features``."""
    stages, vectors = fit_one_hot(prepared, slot_columns(spec), drop_last=True, weight_col=weight_col)
    return [*stages, VectorAssembler(inputCols=vectors, outputCol="features", handleInvalid="error")]


def fit_tag_model(
    groups: DataFrame,
    spec: Sequence[SpecLine],
    algorithm: str = "naive_bayes",
    smoothing: float = 1.0,
    iterations: int = 10,
    solver: str = "gradient",
) -> PipelineModel:
    """Encoders fitted on all :func:`slot_groups` and the classifier on those of the training side."""
    encoder = fit_slot_encoder(groups, spec, weight_col="weight")
    train = PipelineModel(encoder).transform(groups.filter(F.col("side") == "train"))
    if algorithm == "naive_bayes":
        classifier = fit_naive_bayes(train, smoothing=smoothing, weight_col="weight")
    elif algorithm == "logistic":
        classifier = [fit_logistic_stage(train, iterations=iterations, solver=solver, weight_col="weight")]
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    return PipelineModel([*encoder, *classifier])


def train_tag_model(
    attempts: DataFrame,
    dictionary: DataFrame,
    spec: Sequence[SpecLine],
    algorithm: str = "naive_bayes",
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    smoothing: float = 1.0,
    iterations: int = 10,
    solver: str = "gradient",
) -> TrainResult:
    """Fit encoders on all rows and the classifier on the training side.

    ``solver`` is the logistic regression's (see :mod:`tagflow.plans.logistic`).  Both algorithms train on
    each combination of tags once, weighted by its number of rows.

    ``predictions`` holds one row per test row (repeats included) with
    ``mios_trans_code, trans_code, trans_bat_no, label, prediction``.
    """
    prepared = prepare_attempts(attempts, dictionary, spec, test_share=test_share, seed=seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    model = fit_tag_model(slot_groups(prepared, spec), spec, algorithm, smoothing, iterations, solver)
    test = prepared.filter(F.col("side") == "test")
    predictions = model.transform(test).select(ROW_ID, *KEYS, "label", "prediction")
    return TrainResult(model, predictions, prepared)


def all_rows_with_predictions(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel, test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every data row with its columns, ``tags`` and ``predict_label`` on test rows only (null elsewhere)."""
    rows = drop_header_rows(attempts)
    cols = list(rows.columns)
    labelled = rows.withColumn("side", split_side(KEYS, test_share, seed, calibrated_cut(rows, KEYS, test_share, seed)))
    tagged = tag_records(labelled, dictionary, spec, keep=[*cols, "side"], with_slots=True)
    scored = model.transform(tagged)
    ordered = [*KEYS, *[c for c in cols if c not in KEYS]]
    return scored.select(
        *ordered,
        "tags",
        F.when(F.col("side") == "test", F.col("prediction")).alias("predict_label"),
    )


def batch_line_slots(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], width: int = EXPECTED_WIDTH) -> DataFrame:
    """Data lines (headers and blanks dropped) with ``field_count``, ``tags`` and slots.

    Fields are taken by 0-based position from the split line; ``tags`` and
    slots are null for a line without exactly ``width`` fields.
    """
    data = data_lines(lines)
    positions = {s.column: F.get(F.col("fields"), s.position) for s in spec}
    tagged = tag_records(data, dictionary, spec, keep=[c for c in data.columns if c != "fields"], columns=positions, with_slots=True)
    ok = F.col("field_count") == width
    slots = slot_columns(spec)
    return tagged.select(
        *[c for c in tagged.columns if c not in ("tags", *slots)],
        F.when(ok, F.col("tags")).alias("tags"),
        *[F.when(ok, F.col(s)).alias(s) for s in slots],
    )


def tag_batch_lines(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """``(line_id, field_count, tags)`` for every data line; null tags on wrong widths."""
    return batch_line_slots(lines, dictionary, spec).select("line_id", "field_count", "tags")


def score_lines(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel, width: int = EXPECTED_WIDTH) -> DataFrame:
    """``(line_id, predict_label)`` for every line with exactly ``width`` fields.

    A pure per-line transformation: a line's prediction does not depend on
    the other lines of the batch, and the same code works on a stream.
    """
    tagged = batch_line_slots(lines, dictionary, spec, width).filter(F.col("field_count") == width)
    return model.transform(tagged).select("line_id", F.col("prediction").alias("predict_label"))


def score_all_lines(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel) -> DataFrame:
    """Every data line with ``predict_label``; unscored (wrong-width) lines get null."""
    scored = model.transform(batch_line_slots(lines, dictionary, spec))
    label = F.when(F.col("field_count") == EXPECTED_WIDTH, F.col("prediction"))
    return scored.select("line_id", "file_name", "line_no", "line", "field_count", label.alias("predict_label"))


def scored_fields(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel, width: int = EXPECTED_WIDTH) -> DataFrame:
    """``line``, ``fields`` and ``predict_label`` of every line with exactly ``width`` fields, for reports."""
    slots = batch_line_slots(lines, dictionary, spec, width).filter(F.col("field_count") == width).withColumn("fields", split_fields(F.col("line")))
    return model.transform(slots).select("line", "fields", F.col("prediction").alias("predict_label"))


def score_named_lines(
    lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel, names: Sequence[str]
) -> DataFrame:
    """Every data line as ``line_id``, its fields under their names, ``tags`` and ``predict_label``.

    A line of another width than ``names`` is not scored: its tags and label are null and
    missing fields are null.
    """
    slots = batch_line_slots(lines, dictionary, spec, len(names)).withColumn("fields", split_fields(F.col("line")))
    # The fields travel as one column, so that no name can clash with the model's working columns.
    scored = model.transform(slots.select("line_id", "field_count", "tags", "fields", *slot_columns(spec)))
    label = F.when(F.col("field_count") == len(names), F.col("prediction"))
    return scored.select("line_id", *name_fields(scored, names), "tags", label.alias("predict_label"))


def evaluate_model(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], model: PipelineModel) -> DataFrame:
    """One row: scored rows, correct rows and accuracy of a saved model on labelled attempts."""
    prepared = prepare_attempts(attempts, dictionary, spec, test_share=None)
    return accuracy(model.transform(prepared))
