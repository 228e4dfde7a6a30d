"""Field cleaning and line handling jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions import categories as cat
from tagflow.functions.labels import binary_label as _binary, flag_equals, int_flag, multiclass_label as _multi
from tagflow.functions.numbers import clamp_negative as _clamp, impute_sentinel as _impute, parse_double, parse_int
from tagflow.functions.text import java_trim
from tagflow.operators.sampling import preview as _preview
from tagflow.plans import _sql, inputs
from tagflow.sources import clicks
from tagflow.sources.config import load_column_names
from tagflow.sources.lines import drop_header_lines as _drop_header_lines, split_lines as _split_lines
from tagflow.operators.quality import named_lines

# Columns read as non-negative numbers for the models.
CLAMPED_COLUMNS = ("trans_amnt", "mio_class", "custom_level", "insurance_level", "insurance_channel")
# Missing or negative code defaults: bank status 3008 (insufficient funds), sex and marital 3 (unknown).
SENTINELS = {"bank_trans_stat": 3008.0, "user_sex": 3.0, "marital": 3.0}


def binary_label(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select("mios_trans_code", _binary("trans_stat").alias("label"))


def multiclass_label(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select("mios_trans_code", _multi("trans_stat").alias("label"))


def flag_encode(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select(
        "mios_trans_code",
        flag_equals("trans_class", "F", 0, 1).alias("transfer_flag"),
        int_flag("user_sex", 1).alias("sex_flag"),
    )


def clamp_negative(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select("mios_trans_code", *[_clamp(c).alias(c) for c in CLAMPED_COLUMNS])


def impute_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select("mios_trans_code", *[_impute(c, v).alias(c) for c, v in SENTINELS.items()])


def parse_number(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select(
        "mios_trans_code", parse_double("trans_amnt").alias("amount"), parse_int("user_age").alias("age")
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.attempt_rows(spark, folder).select(
        "mios_trans_code", java_trim(F.col("user_address")).alias("user_address"), java_trim(F.col("acc_cust_name")).alias("acc_cust_name")
    )


def age_group(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.profiles(spark, folder).select("id", "user_age", cat.age_group("user_age").alias("age_group"))


def category_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.profiles(spark, folder).select(
        "id",
        cat.map_category("user_address", cat.CITY_CODES).alias("city_code"),
        cat.map_category("education", cat.EDUCATION_CODES).alias("education_code"),
        cat.map_category("insurance_type", cat.INSURANCE_CODES).alias("insurance_code"),
    )


def select_columns(spark: SparkSession, folder: str, start: int = 41, end_from_right: int = 1) -> DataFrame:
    """Columns by half-open position slice ``[start, width - end_from_right)``, header rows included."""
    df = inputs.attempts(spark, folder)
    return df.select(df.columns[start : len(df.columns) - end_from_right])


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` attempts in key order, for inspection."""
    rows = inputs.attempt_rows(spark, folder).select("mios_trans_code", "trans_code", "trans_bat_no", "trans_stat")
    return _preview(rows, n, ["trans_code", "trans_bat_no", "mios_trans_code"])


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _split_lines(inputs.batch_lines(spark, folder))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_header_lines(inputs.batch_lines(spark, folder)).select("line_id", "file_name", "line_no")


def name_fields(spark: SparkSession, folder: str) -> DataFrame:
    names = load_column_names(inputs.schema_lines(spark, folder))
    return named_lines(inputs.batch_lines(spark, folder), names)


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.click_lines(spark, folder).select("line_no", clicks.click_fields("line").alias("fields"))


def replace_missing_token(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.click_lines(spark, folder).select("line_no", clicks.raw_features(clicks.click_fields("line")).alias("features"))


# Reference SQL (DuckDB) stating what the jobs above compute.

BINARY_LABEL_SQL = f"""
SELECT mios_trans_code, CAST(CASE WHEN {_sql.as_double('trans_stat')} = 1 THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM {_sql.ATTEMPTS}
"""

MULTICLASS_LABEL_SQL = f"""
SELECT mios_trans_code, coalesce({_sql.as_double('trans_stat')}, 0.0) AS label
FROM {_sql.ATTEMPTS}
"""

FLAG_ENCODE_SQL = f"""
SELECT mios_trans_code,
       CASE WHEN trans_class IS NOT DISTINCT FROM 'F' THEN 0 ELSE 1 END AS transfer_flag,
       CASE WHEN {_sql.as_int('user_sex')} = 1 THEN 1 ELSE 0 END AS sex_flag
FROM {_sql.ATTEMPTS}
"""


def _clamped(c: str) -> str:
    x = _sql.as_double(c)
    return (
        f"CASE WHEN {c} IS NULL OR {_sql.trim(c)} = '' THEN 0.0 "
        f"WHEN {x} IS NOT NULL THEN CASE WHEN {x} < 0 THEN 0.0 ELSE {x} END END AS {c}"
    )


CLAMP_NEGATIVE_SQL = f"""
SELECT mios_trans_code, {', '.join(_clamped(c) for c in CLAMPED_COLUMNS)}
FROM {_sql.ATTEMPTS}
"""


def _imputed(c: str, v: float) -> str:
    x = _sql.as_double(c)
    return (
        f"CASE WHEN {c} IS NULL OR {_sql.trim(c)} = '' THEN {v} "
        f"WHEN {x} IS NOT NULL THEN CASE WHEN {x} < 0 THEN {v} ELSE {x} END END AS {c}"
    )


IMPUTE_SENTINEL_SQL = f"""
SELECT mios_trans_code, {', '.join(_imputed(c, v) for c, v in SENTINELS.items())}
FROM {_sql.ATTEMPTS}
"""

PARSE_NUMBER_SQL = f"""
SELECT mios_trans_code, {_sql.as_double('trans_amnt')} AS amount, {_sql.as_int('user_age')} AS age
FROM {_sql.ATTEMPTS}
"""

NORMALIZE_TEXT_SQL = f"""
SELECT mios_trans_code, {_sql.trim('user_address')} AS user_address, {_sql.trim('acc_cust_name')} AS acc_cust_name
FROM {_sql.ATTEMPTS}
"""

AGE_GROUP_SQL = f"""
SELECT id, user_age,
       CASE WHEN a IS NULL OR a <= 0 THEN 0 WHEN a <= 20 THEN 1 WHEN a <= 30 THEN 2 WHEN a <= 40 THEN 3 ELSE 4 END AS age_group
FROM (SELECT *, {_sql.as_int('user_age')} AS a FROM customer_profiles)
"""


def _ordinal(c: str, mapping: dict) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CASE {_sql.trim(c)} {arms} ELSE 0 END"


CATEGORY_ORDINALS_SQL = f"""
SELECT id,
       {_ordinal('user_address', cat.CITY_CODES)} AS city_code,
       {_ordinal('education', cat.EDUCATION_CODES)} AS education_code,
       {_ordinal('insurance_type', cat.INSURANCE_CODES)} AS insurance_code
FROM customer_profiles
"""

SELECT_COLUMNS_SQL = """
SELECT user_age, user_sex, user_address, marital, education, profession, vocation, insurance_type, accord,
       custom_level, insurance_level
FROM debit_attempts
"""

PREVIEW_SQL = f"""
SELECT mios_trans_code, trans_code, trans_bat_no, trans_stat
FROM {_sql.ATTEMPTS}
ORDER BY trans_code COLLATE "C", trans_bat_no COLLATE "C", mios_trans_code COLLATE "C"
LIMIT 10
"""

DROP_HEADER_LINES_SQL = """
SELECT line_id, file_name, line_no FROM debit_batch_lines WHERE NOT contains(line, 'MIOS_TRANS_CODE')
"""
