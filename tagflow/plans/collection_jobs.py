"""Jobs for collecting premiums and for profiles over time, on the tables of one folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.text import java_trim
from tagflow.operators import collection, profile_history
from tagflow.plans import _sql, inputs, tag_model
from tagflow.plans.model_jobs import fit_drivers, saved_tag_model
from tagflow.sources.sinks import stored
from tagflow.sources.tables import load_table, spread


def _exports(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "profile_exports"))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines with their fields and the saved model's prediction."""
    model = saved_tag_model(spark, folder)
    return tag_model.scored_fields(inputs.batch_lines(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder), model)


def contracts_in_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts whose latest premiums could not be collected."""
    return collection.contracts_in_arrears(inputs.attempts(spark, folder))


def customers_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose new debits are predicted to fail."""
    return collection.customers_at_risk(_scored(spark, folder), inputs.attempts(spark, folder))


def score_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against real failure shares per debit month."""
    return collection.score_drift_by_month(_scored(spark, folder), inputs.attempts(spark, folder))


def untagged_delivery_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values in new delivery lines without a tag in the stored dictionary."""
    return collection.untagged_values(inputs.batch_lines(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))


def repair_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines restored to their 53 fields where the fault is a known one."""
    return collection.repair_lines(inputs.batch_lines(spark, folder)).select("line_id", "field_count", "repair", "fixed_line")


def forecast_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line, fields, chance``: each new debit's chance of success, by a model of the attempts alone.

    Lines are repaired first and equal ones count once; payouts are left out.
    """
    found, dictionary = fit_drivers(spark, folder)
    # Stored, as a condition on the repaired line would repeat the whole repair.
    repaired = stored(collection.repair_lines(inputs.batch_lines(spark, folder)), "repaired").filter("fixed_line is not null")
    lines = repaired.select(F.col("fixed_line").alias("line"), F.lit(0).alias("line_id")).distinct()
    slots = tag_model.batch_line_slots(lines, dictionary, inputs.spec(spark, folder)).withColumn("fields", F.split("line", "\t", -1))
    debits = slots.filter(java_trim(F.get("fields", F.lit(collection.SEQUENCE))) != collection.PAYOUT)
    *encoder, score = found.model.stages
    return PipelineModel(encoder).transform(debits).select("line", "fields", score.chance().alias("chance"))


def forecast_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Premium due and expected from the new debits, per branch and month; the lines behind it are stored."""
    return collection.expected_collections(stored(forecast_lines(spark, folder), "forecast"))


def profile_upsert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer profile with its validity range."""
    return profile_history.profile_history(_exports(spark, folder))


def profile_tag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that customers gained or lost with each version of their profile."""
    return profile_history.profile_tag_changes(profile_upsert_history(spark, folder), inputs.profile_dictionary(spark, folder))


def profile_at_debit(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt with the customer profile known on its debit day."""
    return profile_history.profile_at_debit(inputs.attempts(spark, folder), _exports(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above compute.

_FIELDS = ", ".join(profile_history.PROFILE_FIELDS)
_DATA_LINES = """(SELECT *, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM debit_batch_lines
  WHERE NOT contains(line, 'MIOS_TRANS_CODE') AND line NOT IN ('', chr(13)))"""

CONTRACTS_IN_ARREARS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, {_sql.as_bigint('mios_trans_code')} AS counter FROM {_sql.ATTEMPTS}) WHERE counter IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trans_code, trans_bat_no ORDER BY counter DESC) = 1),
rows AS (
  SELECT cntr_no, counter, substr(trans_code, 1, 6) AS month, {_sql.as_int('trans_stat')} AS status, {_sql.as_double('trans_amnt')} AS amount
  FROM latest WHERE cntr_no IS NOT NULL AND {_sql.trim('trans_bat_seq')} IS DISTINCT FROM '42'),
marked AS (
  SELECT *, max(CASE WHEN status = 1 THEN month END) OVER (PARTITION BY cntr_no) AS paid_month,
    row_number() OVER (PARTITION BY cntr_no, month ORDER BY counter DESC) = 1 AS last FROM rows)
SELECT cntr_no, min(month) AS unpaid_since, CAST(count(DISTINCT month) AS INTEGER) AS unpaid_months, count(*) AS attempts,
  sum(CASE WHEN last AND amount >= 0 THEN amount ELSE 0.0 END) AS open_amount, arg_max(struct_pack(s := status), (month, counter)).s AS last_status
FROM marked WHERE paid_month IS NULL OR month > paid_month GROUP BY cntr_no
"""

REPAIR_DELIVERY_LINES_SQL = f"""
WITH cut AS (SELECT line_id, f, len(f) AS n FROM {_DATA_LINES}),
replied AS (SELECT *, CASE WHEN n IN (51, 52) THEN f[1:35] || ['', ''] || f[36:] ELSE f END AS r FROM cut),
fixed AS (SELECT *, CASE WHEN n IN (52, 54) THEN r[1:46] || r[48:] ELSE r END AS x FROM replied),
named AS (SELECT *, CASE WHEN n = 53 THEN 'none' WHEN n NOT IN (51, 52, 54) OR (n <> 51 AND r[47] <> '')
  OR NOT regexp_full_match(x[41], '[0-9]+') THEN 'failed' WHEN n = 51 THEN 'reply' WHEN n = 54 THEN 'tab' ELSE 'both' END AS repair FROM fixed)
SELECT line_id, CAST(n AS INTEGER) AS field_count, repair, CASE WHEN repair <> 'failed' THEN array_to_string(x, chr(9)) END AS fixed_line FROM named
"""

UNTAGGED_DELIVERY_VALUES_SQL = f"""
WITH lines AS (SELECT line_id, f FROM {_DATA_LINES} WHERE len(f) = 53),
cells AS (SELECT l.line_id AS rid, s.column_name AS col, l.f[s.position + 1] AS v, s.parent FROM lines l, {_sql.feature_spec()} s),
hits AS (SELECT DISTINCT rid, parent_tag_code FROM {_sql.tag_matches('cells', _sql.dictionary('tag_dictionary_prev'))})
SELECT CASE WHEN parent = 111000 THEN 111800 ELSE parent END AS parent_tag_code, col AS column_name, {_sql.trim('v')} AS tag_value,
  count(*) AS lines, count(*) / (SELECT count(*) FROM lines) AS share
FROM cells WHERE (rid, CASE WHEN parent = 111000 THEN 111800 ELSE parent END) NOT IN (SELECT (rid, parent_tag_code) FROM hits)
GROUP BY ALL
"""

PROFILE_UPSERT_HISTORY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM profile_exports),
steps AS (SELECT *, row({_FIELDS}) AS p, lag(row({_FIELDS})) OVER w AS before, row_number() OVER w AS n FROM rows WINDOW w AS (PARTITION BY id ORDER BY exported_at, export_id)),
starts AS (SELECT * FROM steps WHERE n = 1 OR p IS DISTINCT FROM before)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, {_FIELDS}, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
  lead(id) OVER w IS NULL AS is_current FROM starts WINDOW w AS (PARTITION BY id ORDER BY exported_at, export_id)
"""

PROFILE_AT_DEBIT_SQL = f"""
WITH days AS (
  SELECT row_number() OVER () AS rid, mios_trans_code, trans_code, upper({_sql.trim('bankacc_id_no')}) AS card,
    CASE WHEN regexp_full_match(plnmio_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(plnmio_date AS DATE) END AS day
  FROM {_sql.ATTEMPTS}),
known AS (SELECT DISTINCT *, upper({_sql.trim('card_no')}) AS card FROM profile_exports WHERE {_sql.trim('card_no')} <> ''),
found AS (SELECT d.*, k.export_id, k.exported_at, k.user_age, k.marital FROM days d LEFT JOIN known k ON k.card = d.card AND k.exported_at <= d.day)
SELECT mios_trans_code, trans_code, export_id, exported_at, user_age, marital FROM found
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY exported_at DESC NULLS LAST, export_id DESC) = 1
"""
