"""Model jobs over a data folder: the tag-slot model, recipes, encoders and segments."""

from __future__ import annotations

import hashlib
import json
import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import __version__
from tagflow.functions.labels import int_flag
from tagflow.operators import cluster, encoding, selection
from tagflow.operators.dictionary import build_tag_dictionary
from tagflow.operators.sampling import train_test_split as _split
from tagflow.plans import _sql, drivers, inputs, recipes, tag_model
from tagflow.plans.logistic import distinct_rows
from tagflow.plans.retrain import retrain
from tagflow.sources.config import load_column_names
from tagflow.sources.sinks import checkpoint_base, shared_folder, stored
from tagflow.sources.tables import path_exists, table_state

KEYS = ["trans_code", "trans_bat_no"]
CATEGORY_COLUMNS = ("user_address", "education", "insurance_type")

# The tables that a saved tag model depends on.
MODEL_INPUTS = ("debit_attempts", "tag_dictionary_prev", "feature_spec")


def _manifest(spark: SparkSession, folder: str, algorithm: str) -> str:
    """Where the manifest of the model for these very tables lies.

    The name holds the state of the tables and the version of the library, so a change of either asks for a new model.
    """
    state = [__version__, algorithm, *[table_state(spark, os.path.join(folder, f"{t}.parquet")) for t in MODEL_INPUTS]]
    return os.path.join(checkpoint_base(spark), "models", hashlib.sha256(json.dumps(state).encode()).hexdigest())


def train_and_save(spark: SparkSession, folder: str, algorithm: str = "naive_bayes") -> tag_model.TrainResult:
    """Train the tag-slot model on the folder's attempts and save it with its encoders."""
    result = tag_model.train_tag_model(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder), algorithm)
    _save(spark, folder, algorithm, result.model)
    return result


def _save(spark: SparkSession, folder: str, algorithm: str, model: PipelineModel) -> None:
    """Save a tag-slot model as the one for the folder.

    The model goes to a fresh folder under the cluster's checkpoint directory.  A manifest written last
    names the folder, so later scoring, in this process or another, loads a whole model or none.
    """
    path = shared_folder(spark, "models", algorithm)
    model.write().overwrite().save(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").text(_manifest(spark, folder, algorithm))


def saved_tag_model(spark: SparkSession, folder: str, algorithm: str = "naive_bayes") -> PipelineModel:
    """The saved tag-slot model for the folder, trained and saved first if there is none or a table has changed.

    Scoring always goes through a save and a load, so the encoders used are
    exactly those stored with the classifier.
    """
    manifest = _manifest(spark, folder, algorithm)
    if not path_exists(spark, os.path.join(manifest, "_SUCCESS")):
        train_and_save(spark, folder, algorithm)
    return PipelineModel.load(spark.read.text(manifest).first()["value"])


def train_tag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of the Naive Bayes tag-slot model (which is saved)."""
    return train_and_save(spark, folder, "naive_bayes").predictions


def train_tag_lr(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of the logistic tag-slot model (which is saved)."""
    return train_and_save(spark, folder, "logistic").predictions


def hold_out_predictions(spark: SparkSession, folder: str, algorithm: str = "naive_bayes") -> DataFrame:
    """The saved model's predictions on the test side of the split (as training reports them).

    The split is a deterministic function of the data, so these are the
    rows and predictions the training job returned, without refitting.
    """
    model = saved_tag_model(spark, folder, algorithm)
    prepared = tag_model.prepare_attempts(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))
    test = prepared.filter(F.col("side") == "test")
    return model.transform(test).select(tag_model.ROW_ID, *KEYS, "label", "prediction")


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """New delivery lines scored with the saved tag model."""
    model = saved_tag_model(spark, folder)
    return tag_model.score_lines(inputs.batch_lines(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder), model)


def batch_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: data lines, scored lines, predicted failures and their share.

    Scores every line with the saved tag model; lines of the wrong width are
    counted as unscored.  One partial aggregation per file.
    """
    model = saved_tag_model(spark, folder)
    scored = tag_model.score_all_lines(inputs.batch_lines(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder), model)
    summary = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("predict_label").alias("scored"),
        F.count_if(F.col("predict_label") == 0.0).alias("predicted_failures"),
    )
    return summary.withColumn(
        "failure_share", F.when(F.col("scored") > 0, F.col("predicted_failures") / F.col("scored")).cast("double")
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    model = saved_tag_model(spark, folder)
    return tag_model.evaluate_model(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder), model)


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt rows left-joined to the hold-out predictions on the two-column key."""
    preds = hold_out_predictions(spark, folder)
    rows = inputs.attempt_rows(spark, folder).select("mios_trans_code", *KEYS)
    return selection.attach_predictions(rows, preds, KEYS).select("mios_trans_code", *KEYS, "predict_label")


def _recipe(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        needs_tags = name in recipes.TAG_RECIPES
        dictionary = inputs.dictionary(spark, folder) if needs_tags else None
        spec = inputs.spec(spark, folder) if needs_tags else None
        return recipes.run_attempt_recipe(name, inputs.attempts(spark, folder), dictionary, spec).predictions

    run.__name__ = f"recipe_{name}"
    run.__doc__ = f"Hold-out predictions of the ``{name}`` recipe."
    return run


recipe_profile_nb = _recipe("profile_nb")
recipe_profile_lr = _recipe("profile_lr")
recipe_transaction_nb = _recipe("transaction_nb")
recipe_profile_tags_nb = _recipe("profile_tags_nb")
recipe_onehot_tags_nb = _recipe("onehot_tags_nb")
recipe_raw_tags_nb = _recipe("raw_tags_nb")


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Slots indexed by frequency, one-hot encoded drop-last and assembled, fitted over all rows."""
    spec = inputs.spec(spark, folder)
    prepared = tag_model.prepare_attempts(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), spec, test_share=None)
    encoder = PipelineModel(tag_model.fit_slot_encoder(prepared, spec))
    return encoder.transform(prepared).select("mios_trans_code", "label", vector_to_array(F.col("features")).alias("features"))


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.string_index(inputs.attempt_rows(spark, folder), CATEGORY_COLUMNS)


def one_hot_drop_last(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.one_hot_drop_last(inputs.attempt_rows(spark, folder), CATEGORY_COLUMNS)


def one_hot_full(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.one_hot_full(inputs.attempt_rows(spark, folder), CATEGORY_COLUMNS)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select("mios_trans_code", encoding.assemble_flags().alias("features"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.attempt_rows(spark, folder).select("mios_trans_code", *KEYS)
    return _split(rows, KEYS, test_share=0.2)


def retrain_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines with their named fields, tags and predicted outcome, by a dictionary and a model made from the attempts."""
    names = load_column_names(inputs.schema_lines(spark, folder))
    lines = inputs.batch_lines(spark, folder)
    cycle = retrain(inputs.attempts(spark, folder), lines, inputs.spec(spark, folder), inputs.fixed_tags(spark, folder), names)
    return cycle.scored.filter(F.col("tags").isNotNull())


def fit_drivers(spark: SparkSession, folder: str) -> tuple[drivers.Drivers, DataFrame]:
    """The odds model of the attempts and its dictionary; both are saved together."""
    attempts, spec = inputs.attempts(spark, folder), inputs.spec(spark, folder)
    path = shared_folder(spark, "models", "drivers")
    build_tag_dictionary(attempts, spec, inputs.fixed_tags(spark, folder)).write.parquet(f"{path}/dictionary")
    dictionary = spark.read.parquet(f"{path}/dictionary")
    found = drivers.success_drivers(attempts, dictionary, spec)
    found.model.write().save(f"{path}/model")
    return found, dictionary


def success_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much each tag raises or lowers the odds of a successful debit."""
    return fit_drivers(spark, folder)[0].odds


SUCCESS_MODELS = {"train_tag_classifier": "naive_bayes", "train_tag_lr": "logistic", "recipe_profile_nb": "naive_bayes", "recipe_profile_lr": "logistic"}


def compare_success_models(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out results of the four models of debit success, all trained and tested on the same rows.

    Attempts are split by the same hash of their key for all models, so the sides agree.  They are read once for the
    two tag models and once for the two profile models.  Rows that are equal to a model get equal predictions,
    so training and testing both go over groups of them.  The tag models are saved.
    """
    attempts, spec = inputs.attempts(spark, folder), inputs.spec(spark, folder)
    by_tags = tag_model.tagged_groups(attempts, inputs.dictionary(spark, folder), spec)
    by_profile = recipes.profile_groups(attempts)
    results = []
    for name, algorithm in SUCCESS_MODELS.items():
        if name.startswith("recipe_"):
            groups, model = by_profile, recipes.fit_recipe(by_profile, recipes.recipe(name.removeprefix("recipe_")).features, algorithm, weight_col="weight")
        else:
            groups, model = by_tags, tag_model.fit_tag_model(by_tags, spec, algorithm)
            _save(spark, folder, algorithm, model)
        hits = model.transform(groups.filter(F.col("side") == "test")).groupBy("label", "prediction").agg(F.sum("weight").cast("bigint").alias("n"))
        results.append(hits.select(F.lit(name).alias("model"), "label", "prediction", "n"))
    named = spark.createDataFrame([(name,) for name in SUCCESS_MODELS], "model string")
    cells = named.join(reduce(DataFrame.unionByName, results), "model", "left")

    def count(label: float, prediction: float) -> Column:
        return F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("prediction") == prediction), F.col("n"))), F.lit(0))

    counts = cells.groupBy("model").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"),
        count(1.0, 1.0).alias("success_hits"),
        count(1.0, 0.0).alias("success_misses"),
        count(0.0, 0.0).alias("failure_hits"),
        count(0.0, 1.0).alias("failure_misses"),
    )
    successes = F.col("success_hits") + F.col("success_misses")
    tested = F.col("test_rows") > 0
    return counts.withColumns(
        {
            "accuracy": F.when(tested, (F.col("success_hits") + F.col("failure_hits")) / F.col("test_rows")).cast("double"),
            "baseline": F.when(tested, F.greatest(successes, F.col("test_rows") - successes) / F.col("test_rows")).cast("double"),
        }
    )


def segment_features(df: DataFrame) -> tuple[DataFrame, list]:
    """Sex flag then a full-width one-hot of the source system, as ``features``."""
    prepared = df.select("mios_trans_code", int_flag("user_sex", 1).cast("double").alias("sex"), recipes.category_value(F.col("sys_no")).alias("sys_no"))
    stages, vecs = encoding.fit_one_hot(prepared, ["sys_no"], drop_last=False)
    assembler = VectorAssembler(inputCols=["sex", *vecs], outputCol="features")
    return prepared, [*stages, assembler]


def segment_records(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every attempt's segment (0..k-1) from divisive k-means on sex and source system."""
    prepared, stages = segment_features(inputs.attempt_rows(spark, folder))
    encoded = PipelineModel(stages).transform(prepared)
    model = cluster.fit_bisecting_kmeans(encoded, k)
    return cluster.assign_clusters(model, encoded).select("mios_trans_code", "cluster")


def profile_segments(attempts: DataFrame, k: int = 10) -> DataFrame:
    """Attempts with ``features`` and their segment by profile, as ``cluster``.

    There are far fewer different profiles than attempts.  The clustering reads each of them once, weighted by
    its number of attempts.
    """
    features = recipes.segment_features()
    rows = attempts.select("mios_trans_code", *[f.expr.alias(f.name) for f in features])
    groups = stored(distinct_rows(rows, [f.name for f in features]), "segments")
    encoder = PipelineModel(recipes.fit_features(groups, features))
    model = cluster.fit_bisecting_kmeans(encoder.transform(groups), k, weight_col="weight")
    return cluster.assign_clusters(model, encoder.transform(rows))


def segment_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt's segment (0..9) by its profile features."""
    return profile_segments(inputs.attempt_rows(spark, folder)).select("mios_trans_code", "cluster")


# Reference SQL (DuckDB) stating what the jobs above compute.

_VALUE_COUNTS = f"""(
  SELECT column_name, value, count(*) AS rows
  FROM (SELECT {', '.join(CATEGORY_COLUMNS)} FROM {_sql.ATTEMPTS})
       UNPIVOT (value FOR column_name IN ({', '.join(CATEGORY_COLUMNS)}))
  GROUP BY ALL)"""
_INDEXED = f"""(
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE "C") - 1 AS INTEGER) AS idx,
         CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS k
  FROM {_VALUE_COUNTS})"""

STRING_INDEX_SQL = f"""
SELECT column_name, value, rows, idx FROM {_INDEXED}
"""

ONE_HOT_DROP_LAST_SQL = f"""
SELECT column_name, value, k - 1 AS width, CASE WHEN idx < k - 1 THEN idx END AS pos FROM {_INDEXED} WHERE k > 1
"""

ONE_HOT_FULL_SQL = f"""
SELECT column_name, value, k AS width, idx AS pos FROM {_INDEXED}
"""

_INSURANCE = ", ".join(
    f"CASE WHEN {_sql.trim('insurance_type')} = '{v}' THEN 1.0 ELSE 0.0 END" for v in encoding.INSURANCE_TYPES
)

ASSEMBLE_FEATURES_SQL = f"""
SELECT mios_trans_code,
       CAST([CASE WHEN trans_class IS NOT DISTINCT FROM 'F' THEN 0.0 ELSE 1.0 END,
        CASE WHEN {_sql.as_int('user_sex')} = 1 THEN 1.0 ELSE 0.0 END, {_INSURANCE}] AS DOUBLE[]) AS features
FROM {_sql.ATTEMPTS}
"""
