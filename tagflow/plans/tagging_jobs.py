"""Tagging jobs over a data folder: records, delivery lines, profiles and tag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.vectors import expand_tag_slots, tag_codes_vector
from tagflow.operators import reports, tagging
from tagflow.operators.dictionary import BAND_PARENT
from tagflow.plans import _sql, inputs
from tagflow.plans.tag_model import tag_batch_lines as _tag_batch_lines

ROW = ("mios_trans_code", "trans_code", "trans_bat_no")
TAG_SLOTS = 7


def tag_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt with the string of tag codes it matches."""
    rows = inputs.attempt_rows(spark, folder)
    return tagging.tag_records(rows, inputs.dictionary(spark, folder), inputs.spec(spark, folder), keep=ROW)


def tag_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines tagged by field position; wrong widths get null tags."""
    return _tag_batch_lines(inputs.batch_lines(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))


def tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return tagging.tag_profiles(inputs.profiles(spark, folder), inputs.profile_dictionary(spark, folder))


def tag_by_value(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.attempt_rows(spark, folder)
    return tagging.tag_by_value(rows, inputs.dictionary(spark, folder), inputs.spec(spark, folder), keep=["mios_trans_code"])


def tag_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ages matched to every hand-written band containing them."""
    bands = inputs.fixed_tags(spark, folder).withColumn("id", F.col("seq").cast("bigint"))
    rows = inputs.attempt_rows(spark, folder)
    return tagging.tag_by_range(rows, bands, "user_age", keep=["mios_trans_code"], parent=BAND_PARENT)


def tag_by_number(spark: SparkSession, folder: str) -> DataFrame:
    rules = [r for r in tagging.PROFILE_RULES if r.mode == "integer"]
    return tagging.tag_by_number(inputs.profiles(spark, folder), inputs.profile_dictionary(spark, folder), rules, keep=["id"])


def concat_tags(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.attempt_rows(spark, folder)
    tagged, names = tagging.with_tag_matches(rows, inputs.dictionary(spark, folder), tagging.spec_rules(inputs.spec(spark, folder)))
    return tagged.select("mios_trans_code", tagging.match_codes(names).alias("codes"), tagging.tag_string(names).alias("tags"))


def expand_tags(spark: SparkSession, folder: str) -> DataFrame:
    tagged = tag_records(spark, folder)
    slots = expand_tag_slots(F.col("tags"), TAG_SLOTS)
    return tagged.select("mios_trans_code", F.col("tags").alias("features"), *[s.alias(f"feature{i + 1}") for i, s in enumerate(slots)])


def parse_vector(spark: SparkSession, folder: str) -> DataFrame:
    return tag_records(spark, folder).select("mios_trans_code", tag_codes_vector(F.col("tags")).alias("vec"))


def tag_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tag_success_rates(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tag_cooccurrence(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))


def feature_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_label_counts(inputs.attempts(spark, folder), inputs.dictionary(spark, folder), inputs.spec(spark, folder))


def profile_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_tag_counts(inputs.profiles(spark, folder), inputs.profile_dictionary(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above compute.

_DIC = _sql.dictionary("tag_dictionary_prev")
_PDIC = _sql.dictionary("profile_tag_dictionary")
_ROWS = f"(SELECT row_number() OVER () AS rid, * FROM {_sql.ATTEMPTS})"
_CELLS = "(SELECT rid, col, v FROM (UNPIVOT da ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE v))"
_WITH_MATCHES = f"""
WITH da AS MATERIALIZED {_ROWS},
m AS {_sql.tag_matches(_CELLS, _DIC)}"""
_TAGS = "(SELECT rid, string_agg(CAST(tag_code AS VARCHAR), '_' ORDER BY id) AS tags FROM m GROUP BY rid)"

TAG_RECORDS_SQL = f"""{_WITH_MATCHES}
SELECT da.mios_trans_code, da.trans_code, da.trans_bat_no, coalesce(t.tags, '') AS tags
FROM da LEFT JOIN {_TAGS} t USING (rid)
"""

CONCAT_TAGS_SQL = f"""{_WITH_MATCHES}
SELECT da.mios_trans_code, coalesce(t.codes, []) AS codes, coalesce(t.tags, '') AS tags
FROM da LEFT JOIN (
  SELECT rid, list(tag_code ORDER BY id) AS codes, string_agg(CAST(tag_code AS VARCHAR), '_' ORDER BY id) AS tags
  FROM m GROUP BY rid) t USING (rid)
"""

EXPAND_TAGS_SQL = f"""{_WITH_MATCHES},
t AS (SELECT da.mios_trans_code, coalesce(t.tags, '') AS tags FROM da LEFT JOIN {_TAGS} t USING (rid))
SELECT mios_trans_code, tags AS features,
       {', '.join(f"CASE WHEN tags = '' THEN NULL ELSE string_split(tags, '_')[{i}] END AS feature{i}" for i in range(1, TAG_SLOTS + 1))}
FROM t
"""

PARSE_VECTOR_SQL = f"""{_WITH_MATCHES},
t AS (SELECT da.mios_trans_code, coalesce(t.tags, '') AS tags FROM da LEFT JOIN {_TAGS} t USING (rid))
SELECT mios_trans_code,
       CASE WHEN tags = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform(string_split(tags, '_'), lambda x: CAST(x AS DOUBLE)) END AS vec
FROM t
"""

TAG_BY_VALUE_SQL = f"""
WITH da AS MATERIALIZED {_ROWS},
m AS (
  SELECT c.rid, d.parent_tag_code, d.tag_code FROM {_CELLS} c
  JOIN {_sql.feature_spec()} s ON upper(c.col) = s.column_name AND s.parent NOT IN (111000, 111800)
  JOIN {_DIC} d ON d.parent_tag_code = s.parent AND d.tag_value = {_sql.trim('c.v')})
SELECT da.mios_trans_code, m.parent_tag_code, m.tag_code FROM da LEFT JOIN m USING (rid)
"""

_BAND_LO, _BAND_HI = _sql.range_bounds("b.tag_value")

TAG_BY_RANGE_SQL = f"""
SELECT a.mios_trans_code, b.tag_code
FROM {_sql.ATTEMPTS} a LEFT JOIN {_sql.fixed_tags()} b
  ON {_BAND_LO} <= {_sql.as_int('a.user_age')} AND {_sql.as_int('a.user_age')} < {_BAND_HI}
"""

_PROFILE_LO, _PROFILE_HI = _sql.range_bounds("d.tag_value")
_PROFILE_MATCHES = f"""(
  SELECT p.rid, d.id, d.tag_code, d.parent_tag_code FROM p JOIN {_PDIC} d
  ON (d.parent_tag_code = 100101 AND {_PROFILE_LO} <= {_sql.as_int('p.user_age')} AND {_sql.as_int('p.user_age')} < {_PROFILE_HI})
  OR (d.parent_tag_code = 100102 AND {_sql.as_int('p.user_sex')} = {_sql.as_int('d.tag_value')})
  OR (d.parent_tag_code = 100103 AND p.user_address = d.tag_value)
  OR (d.parent_tag_code = 100104 AND {_sql.as_int('p.marital')} = {_sql.as_int('d.tag_value')})
  OR (d.parent_tag_code = 100105 AND {_sql.trim('p.education')} = d.tag_value)
  OR (d.parent_tag_code = 100106 AND {_sql.trim('p.profession')} = d.tag_value)
  OR (d.parent_tag_code = 100107 AND {_sql.trim('p.vocation')} = d.tag_value))"""
_PROFILES = "(SELECT row_number() OVER () AS rid, * FROM customer_profiles)"

TAG_PROFILES_SQL = f"""
WITH p AS MATERIALIZED {_PROFILES}, m AS {_PROFILE_MATCHES}
SELECT p.id, p.name, p.card_no, coalesce(t.tags, '') AS tags FROM p LEFT JOIN {_TAGS} t USING (rid)
"""

TAG_BY_NUMBER_SQL = f"""
WITH p AS MATERIALIZED {_PROFILES}, m AS {_PROFILE_MATCHES}
SELECT p.id, m.parent_tag_code, m.tag_code
FROM p LEFT JOIN (SELECT * FROM m WHERE parent_tag_code IN (100102, 100104)) m USING (rid)
"""

PROFILE_TAG_COUNTS_SQL = f"""
WITH p AS MATERIALIZED {_PROFILES}, m AS {_PROFILE_MATCHES},
tags AS (SELECT tag_code, arg_min(parent_tag_code, id) AS parent_tag_code, arg_min(tag_value, id) AS tag_value FROM {_PDIC} GROUP BY tag_code),
c AS (SELECT tag_code, count(DISTINCT rid) AS profiles FROM m GROUP BY tag_code)
SELECT tags.tag_code, tags.parent_tag_code, tags.tag_value, coalesce(c.profiles, 0) AS profiles
FROM tags LEFT JOIN c USING (tag_code)
"""

TAG_SUCCESS_RATES_SQL = f"""{_WITH_MATCHES},
carried AS (SELECT DISTINCT rid, tag_code FROM m),
tags AS (SELECT tag_code, arg_min(parent_tag_code, id) AS parent_tag_code, arg_min(tag_value, id) AS tag_value FROM {_DIC} GROUP BY tag_code),
c AS (
  SELECT carried.tag_code, count(*) AS rows,
         count(*) FILTER (WHERE {_sql.as_double('da.trans_stat')} = 1) AS successes
  FROM carried JOIN da USING (rid) GROUP BY carried.tag_code)
SELECT c.tag_code, tags.parent_tag_code, tags.tag_value, c.rows, c.successes, c.successes / c.rows AS success_rate
FROM c JOIN tags USING (tag_code)
"""

TAG_COOCCURRENCE_SQL = f"""{_WITH_MATCHES},
carried AS (SELECT DISTINCT rid, tag_code FROM m)
SELECT a.tag_code AS tag_a, b.tag_code AS tag_b, count(*) AS rows
FROM carried a JOIN carried b ON a.rid = b.rid AND a.tag_code < b.tag_code
GROUP BY 1, 2
"""

FEATURE_LABEL_COUNTS_SQL = f"""{_WITH_MATCHES},
rules AS (
  SELECT parent FROM {_sql.feature_spec()} WHERE parent NOT IN (111000, 111800)
  UNION ALL SELECT 111800 WHERE EXISTS (SELECT 1 FROM {_sql.feature_spec()} WHERE parent = 111000)),
slot AS (SELECT rid, parent_tag_code, arg_min(tag_code, id) AS code FROM m GROUP BY rid, parent_tag_code)
SELECT r.parent AS parent_tag_code, s.code AS tag_code, {_sql.as_int('da.trans_stat')} AS status, count(*) AS rows
FROM da CROSS JOIN rules r LEFT JOIN slot s ON s.rid = da.rid AND s.parent_tag_code = r.parent
GROUP BY 1, 2, 3
"""

_LINES = """(
  SELECT line_id AS rid, line_id, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
  FROM debit_batch_lines
  WHERE NOT contains(line, 'MIOS_TRANS_CODE') AND regexp_replace(line, '\\r$', '') <> '')"""

TAG_BATCH_LINES_SQL = f"""
WITH l AS MATERIALIZED {_LINES},
cells AS (
  SELECT l.rid, s.column_name AS col, l.f[s.position + 1] AS v
  FROM l JOIN {_sql.feature_spec()} s ON len(l.f) = 53 WHERE l.f[s.position + 1] IS NOT NULL),
m AS {_sql.tag_matches('cells', _DIC)}
SELECT l.line_id, CAST(len(l.f) AS INTEGER) AS field_count,
       CASE WHEN len(l.f) = 53 THEN coalesce(t.tags, '') END AS tags
FROM l LEFT JOIN {_TAGS} t USING (rid)
"""
