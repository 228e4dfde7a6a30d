"""Feature recipes: one runner, several named presets.

A recipe is an ordered list of features, a label, a split and a model.  A
feature is a scalar (a number per row), a full-width one-hot block, a
drop-last one-hot block or a raw tag code.  The runner fits all encoders
over every row in one pass, assembles the vector in recipe order, fits the
model on the training side of a key-hash split and predicts the test side.

Presets (attempt columns unless noted):

* ``profile_nb``: sex flag, mio_class, one-hot of sys_no, city, education
  and insurance type, transfer flag, marital status (3 when missing), the
  three level columns; binary label; Naive Bayes; test share 0.2.
* ``profile_lr``: the same features with the ten-step logistic regression.
* ``transaction_nb``: transfer flag, mio_class, amount, bank status (3008
  when missing), one-hot of sys_no; multiclass; test share 0.4.  Bank status
  follows the outcome in this source, so the model sees the label.
* ``profile_tags_nb``: ``profile_nb`` without the channel, then the raw tag
  code of each slot (0 when empty); multiclass.
* ``onehot_tags_nb``: one-hot of sys_no, of every tag slot and of insurance
  type, then the three levels; multiclass.
* ``raw_tags_nb``: the raw tag code of every slot; multiclass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.labels import binary_label, flag_equals, int_flag, multiclass_label
from tagflow.functions.numbers import impute_sentinel, number_or_zero
from tagflow.operators.encoding import fit_one_hot
from tagflow.operators.sampling import DEFAULT_SEED, calibrated_cut, split_side
from tagflow.operators.tagging import slot_columns, tag_records
from tagflow.plans.classify import accuracy, fit_naive_bayes
from tagflow.plans.logistic import distinct_rows, fit_logistic_stage
from tagflow.plans.tag_model import KEYS, ROW_ID, attempt_groups
from tagflow.sources.config import SpecLine
from tagflow.sources.sinks import stored
from tagflow.sources.tables import drop_header_rows


@dataclass(frozen=True)
class Feature:
    """One recipe input: ``kind`` is 'scalar', 'onehot' (full width) or 'onehot_drop_last'."""

    name: str
    expr: Column
    kind: str = "scalar"


def scalar(name: str, expr: Column) -> Feature:
    return Feature(name, expr.cast("double"), "scalar")


def category_value(expr: Column) -> Column:
    """A category as a one-hot input: the stored text behind a '=' marker.

    The marker keeps the empty string a category of its own (encoder
    attribute names cannot be empty) while null stays null (all zeros).
    """
    return F.concat(F.lit("="), expr.cast("string"))


def onehot(name: str, expr: Column | None = None, drop_last: bool = False) -> Feature:
    e = F.col(name) if expr is None else expr
    return Feature(name, category_value(e), "onehot_drop_last" if drop_last else "onehot")


@dataclass
class Recipe:
    name: str
    features: list[Feature]
    label: Column
    test_share: float = 0.2
    algorithm: str = "naive_bayes"
    needs_tags: bool = False
    keys: Sequence[str] = field(default_factory=lambda: list(KEYS))


@dataclass
class RecipeResult:
    model: PipelineModel
    predictions: DataFrame

    def metrics(self) -> dict:
        acc = accuracy(self.predictions).first()
        return {"test_rows": int(acc.rows), "correct": int(acc.correct), "accuracy": acc.accuracy}


def fit_features(prepared: DataFrame, features: Sequence[Feature], weight_col: str | None = None) -> list:
    """Fitted stages that encode the named feature columns and join them to ``features``, in order."""
    full = [f.name for f in features if f.kind == "onehot"]
    dropped = [f.name for f in features if f.kind == "onehot_drop_last"]
    stages_full, vec_full = fit_one_hot(prepared, full, drop_last=False, weight_col=weight_col)
    stages_drop, vec_drop = fit_one_hot(prepared, dropped, drop_last=True, suffix="_dvec", weight_col=weight_col)
    vec_of = {v.removesuffix("_vec"): v for v in vec_full} | {v.removesuffix("_dvec"): v for v in vec_drop}
    inputs = []
    for f in features:
        if f.kind == "scalar":
            inputs.append(f.name)
        elif f.name in vec_of:
            inputs.append(vec_of[f.name])
    return [*stages_full, *stages_drop, VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")]


def fit_recipe(prepared: DataFrame, features: Sequence[Feature], algorithm: str = "naive_bayes", solver: str = "gradient", weight_col: str | None = None) -> PipelineModel:
    """Encoders fitted on all prepared rows and the classifier on the training side; a row counts as ``weight_col`` rows (default: one)."""
    encoder = fit_features(prepared, features, weight_col)
    encode = PipelineModel(encoder).transform
    train = prepared.filter(F.col("side") == "train")
    if algorithm == "naive_bayes":
        classifier = fit_naive_bayes(encode(train), weight_col=weight_col)
    elif algorithm == "logistic":
        groups = train if weight_col else distinct_rows(train, [*dict.fromkeys(f.name for f in features), "label"])
        classifier = [fit_logistic_stage(encode(groups), solver=solver, weight_col=weight_col or "weight")]
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    return PipelineModel([*encoder, *classifier])


def run_recipe(
    df: DataFrame,
    features: Sequence[Feature],
    label: Column,
    keys: Sequence[str],
    carry: Sequence[str],
    test_share: float,
    algorithm: str = "naive_bayes",
    seed: int = DEFAULT_SEED,
    solver: str = "gradient",
) -> RecipeResult:
    """Fit encoders on all rows and the model on the training side; predict the test side."""
    cut = calibrated_cut(df, keys, test_share, seed)
    prepared = df.select(
        *[F.col(c) for c in dict.fromkeys([*carry, *keys])],
        label.cast("double").alias("label"),
        split_side(keys, test_share, seed, cut).alias("side"),
        *[f.expr.alias(f.name) for f in features],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_recipe(prepared, features, algorithm, solver)
    predictions = model.transform(prepared.filter(F.col("side") == "test")).select(
        *dict.fromkeys([*carry, *keys]), "label", "prediction"
    )
    return RecipeResult(model, predictions)


# The attempt columns that the profile features read.
PROFILE_COLUMNS = (
    "user_sex",
    "mio_class",
    "sys_no",
    "user_address",
    "education",
    "insurance_type",
    "trans_class",
    "marital",
    "custom_level",
    "insurance_level",
    "insurance_channel",
)


def _profile_features(with_channel: bool = True) -> list[Feature]:
    feats = [
        scalar("sex", int_flag("user_sex", 1)),
        scalar("mio_class_num", number_or_zero("mio_class")),
        onehot("sys_no"),
        onehot("user_address"),
        onehot("education"),
        onehot("insurance_type"),
        scalar("transfer_flag", flag_equals("trans_class", "F", 0, 1)),
        scalar("marital_num", F.coalesce(impute_sentinel("marital", 3.0), F.lit(3.0))),
        scalar("custom_level_num", number_or_zero("custom_level")),
        scalar("insurance_level_num", number_or_zero("insurance_level")),
    ]
    if with_channel:
        feats.append(scalar("insurance_channel_num", number_or_zero("insurance_channel")))
    return feats


def segment_features() -> list[Feature]:
    """The profile features that attempts are clustered by."""

    def number(column: str, default: float) -> Feature:
        return scalar(f"{column}_num", F.coalesce(impute_sentinel(column, default), F.lit(default)))

    return [
        number("user_sex", 3.0),
        number("mio_class", 0.0),
        *[onehot(c) for c in ("sys_no", "user_address", "education", "insurance_type")],
        scalar("transfer_flag", flag_equals("trans_class", "F", 0, 1)),
        number("marital", 3.0),
        number("custom_level", 0.0),
        number("insurance_level", 0.0),
    ]


def _raw_slot_features(spec: Sequence[SpecLine]) -> list[Feature]:
    return [scalar(f"{s}_code", F.coalesce(F.col(s).try_cast("double"), F.lit(0.0))) for s in slot_columns(spec)]


def recipe(name: str, spec: Sequence[SpecLine] | None = None) -> Recipe:
    """A named preset (see the module docstring)."""
    binary = binary_label("trans_stat")
    multi = multiclass_label("trans_stat")
    if name == "profile_nb":
        return Recipe(name, _profile_features(), binary)
    if name == "profile_lr":
        return Recipe(name, _profile_features(), binary, algorithm="logistic")
    if name == "transaction_nb":
        return Recipe(
            name,
            [
                scalar("transfer_flag", flag_equals("trans_class", "F", 0, 1)),
                scalar("mio_class_num", number_or_zero("mio_class")),
                scalar("amount", number_or_zero("trans_amnt")),
                scalar("bank_status", F.coalesce(impute_sentinel("bank_trans_stat", 3008.0), F.lit(3008.0))),
                onehot("sys_no"),
            ],
            multi,
            test_share=0.4,
        )
    if spec is None:
        raise ValueError(f"recipe {name!r} needs the feature spec")
    if name == "profile_tags_nb":
        return Recipe(name, _profile_features(with_channel=False) + _raw_slot_features(spec), multi, needs_tags=True)
    if name == "onehot_tags_nb":
        return Recipe(
            name,
            [
                onehot("sys_no"),
                *[onehot(s) for s in slot_columns(spec)],
                onehot("insurance_type"),
                scalar("custom_level_num", number_or_zero("custom_level")),
                scalar("insurance_level_num", number_or_zero("insurance_level")),
                scalar("insurance_channel_num", number_or_zero("insurance_channel")),
            ],
            multi,
            needs_tags=True,
        )
    if name == "raw_tags_nb":
        return Recipe(name, _raw_slot_features(spec), multi, needs_tags=True)
    raise ValueError(f"unknown recipe {name!r}")


RECIPES = ("profile_nb", "profile_lr", "transaction_nb", "profile_tags_nb", "onehot_tags_nb", "raw_tags_nb")
# Recipes whose features include tag slots (they need a dictionary and a spec).
TAG_RECIPES = ("profile_tags_nb", "onehot_tags_nb", "raw_tags_nb")


def run_attempt_recipe(
    name: str,
    attempts: DataFrame,
    dictionary: DataFrame | None = None,
    spec: Sequence[SpecLine] | None = None,
    seed: int = DEFAULT_SEED,
    solver: str = "gradient",
) -> RecipeResult:
    """Run a preset on the attempt table (header rows dropped; tagged when needed)."""
    r = recipe(name, spec)
    rows = drop_header_rows(attempts)
    if r.needs_tags:
        if dictionary is None or spec is None:
            raise ValueError(f"recipe {name!r} needs a dictionary and a spec")
        rows = tag_records(rows, dictionary, spec, keep=rows.columns, with_slots=True)
    return run_recipe(rows, r.features, r.label, r.keys, [ROW_ID], r.test_share, r.algorithm, seed, solver)


def profile_groups(attempts: DataFrame) -> DataFrame:
    """Attempts that agree in all features of the profile recipes, the label and the split side as one row, with their number as ``weight``."""
    r = recipe("profile_nb")
    groups = attempt_groups(attempts, PROFILE_COLUMNS, r.test_share)
    rows = groups.select("side", "weight", r.label.cast("double").alias("label"), *[f.expr.alias(f.name) for f in r.features])
    return stored(distinct_rows(rows, [*[f.name for f in r.features], "label", "side"], "weight"), "profile_groups")


def run_click_recipe(examples: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED) -> RecipeResult:
    """Naive Bayes on the cleaned click log, split on ``line_no``."""
    cut = calibrated_cut(examples, ["line_no"], test_share, seed)
    prepared = examples.select(
        "line_no", "label", split_side(["line_no"], test_share, seed, cut).alias("side"), "features"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.filter(F.col("side") == "train")
    model = PipelineModel(fit_naive_bayes(train))
    predictions = model.transform(prepared.filter(F.col("side") == "test")).select("line_no", "label", "prediction")
    return RecipeResult(model, predictions)
