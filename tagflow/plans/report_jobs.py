"""Reports and data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators import profiles as prof
from tagflow.operators import quality, reports
from tagflow.plans import _sql, inputs
from tagflow.sources.tables import drop_header_rows, load_table
from tagflow.sources.config import load_column_names

# High-cardinality attempt columns whose distinct counts are estimated.
WIDE_COLUMNS = ("cust_no", "cntr_no", "bank_acc_no", "bankacc_id_no", "acc_cust_name", "ext01")


def status_mix_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_mix_by_branch(inputs.attempts(spark, folder))


def monthly_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_failure_reasons(inputs.attempts(spark, folder))


def customer_attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_attempt_history(inputs.attempts(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_deliveries(inputs.attempts(spark, folder))


def contract_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contract_amount_totals(inputs.attempts(spark, folder))


def monthly_success_rate_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_success_rate_by_branch(inputs.attempts(spark, folder))


def approx_value_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_value_cardinality(inputs.attempts(spark, folder), WIDE_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles(inputs.attempts(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each input table, counted where they are read."""
    attempts = load_table(spark, folder, "debit_attempts")
    others = ("debit_batch_lines", "customer_profiles", "web_click_lines")
    return reports.count_rows(
        {"debit_attempts": attempts, "debit_attempts_data": drop_header_rows(attempts)} | {name: load_table(spark, folder, name) for name in others}
    )


def reply_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome statuses against the bank reply codes they should carry."""
    return reports.reply_code_consistency(inputs.attempts(spark, folder))


def success_by_attempt_order(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate of first, second, ... attempts of each customer."""
    return reports.success_by_attempt_order(inputs.attempts(spark, folder))


def validate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows with the first rule they break."""
    _, quarantined = quality.validate_attempts(inputs.attempts(spark, folder))
    return quarantined.select("mios_trans_code", "trans_code", "trans_bat_no", "reason")


def dedupe_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_attempts(inputs.attempts(spark, folder))


def batch_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_file_audit(inputs.batch_lines(spark, folder))


def convert_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines of the right width as a typed table of named attempt columns."""
    names = load_column_names(inputs.schema_lines(spark, folder))
    table, _ = quality.convert_batch_lines(inputs.batch_lines(spark, folder), names)
    return table


def enrich_attempts_with_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.enrich_attempts_with_profiles(inputs.attempts(spark, folder), inputs.profiles(spark, folder))


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile export merged into an empty master: one current record per customer id."""
    people = inputs.profiles(spark, folder)
    empty_master = spark.createDataFrame([], people.schema)
    return prof.upsert_profiles(empty_master, people)


def group_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return prof.group_by_suffix(inputs.profiles(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above compute.

_STATUS = _sql.as_int("trans_stat")
_AMOUNT = f"(CASE WHEN {_sql.as_double('trans_amnt')} >= 0 THEN {_sql.as_double('trans_amnt')} END)"

STATUS_MIX_BY_BRANCH_SQL = f"""
WITH c AS (
  SELECT mgr_branch_no, bank_code, {_STATUS} AS status, count(*) AS attempts
  FROM {_sql.UNIQUE_ATTEMPTS} GROUP BY ALL)
SELECT mgr_branch_no, bank_code, status, attempts,
       attempts / sum(attempts) OVER (PARTITION BY mgr_branch_no, bank_code) AS share
FROM c
"""

MONTHLY_FAILURE_REASONS_SQL = f"""
SELECT substr(trans_code, 1, 6) AS month, {_STATUS} AS status, count(*) AS failures,
       coalesce(sum({_AMOUNT}), 0.0) AS amount_total, count(*) - count({_AMOUNT}) AS missing_amounts
FROM {_sql.UNIQUE_ATTEMPTS}
WHERE {_STATUS} IN (2, 3, 4, 5)
GROUP BY 1, 2
"""

CUSTOMER_ATTEMPT_HISTORY_SQL = f"""
SELECT cust_no, count(*) AS attempts, count(*) FILTER (WHERE {_STATUS} = 1) AS successes,
       min(substr(trans_code, 1, 6)) AS first_month, max(substr(trans_code, 1, 6)) AS last_month,
       arg_max({_STATUS}, {_sql.as_bigint('mios_trans_code')}) AS last_status
FROM {_sql.UNIQUE_ATTEMPTS}
GROUP BY cust_no
"""

LATE_DELIVERIES_SQL = f"""
WITH r AS (
  SELECT mios_trans_code, trans_code, substr(trans_code, 1, 6) AS d,
         TRY_CAST(substr(trans_code, 1, 4) AS INTEGER) AS dy, TRY_CAST(substr(trans_code, 5, 2) AS INTEGER) AS dm,
         CASE WHEN regexp_full_match(generate_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(generate_date AS DATE) END AS g
  FROM {_sql.ATTEMPTS})
SELECT mios_trans_code, trans_code, d AS debit_month, strftime(g, '%Y%m') AS generate_month,
       CAST((year(g) * 12 + month(g)) - (dy * 12 + dm) AS INTEGER) AS months_late
FROM r
WHERE regexp_full_match(d, '[0-9]{{6}}') AND dm BETWEEN 1 AND 12 AND g IS NOT NULL
  AND (year(g) * 12 + month(g)) - (dy * 12 + dm) > 0
"""

CONTRACT_AMOUNT_TOTALS_SQL = f"""
SELECT cntr_no, count(*) AS attempts, count(*) FILTER (WHERE {_STATUS} = 1) AS successes,
       coalesce(sum(CASE WHEN {_STATUS} = 1 THEN {_AMOUNT} END), 0.0) AS collected,
       count(DISTINCT cust_no) AS customers
FROM {_sql.UNIQUE_ATTEMPTS}
GROUP BY cntr_no
"""

MONTHLY_SUCCESS_RATE_BY_BRANCH_SQL = f"""
SELECT mgr_branch_no, substr(trans_code, 1, 6) AS month, count(*) AS attempts,
       count(*) FILTER (WHERE {_STATUS} = 1) AS successes,
       count(*) FILTER (WHERE {_STATUS} = 1) / count(*) AS success_rate
FROM {_sql.UNIQUE_ATTEMPTS}
GROUP BY 1, 2
"""

COUNT_ROWS_SQL = f"""
SELECT 'debit_attempts' AS name, count(*) AS rows FROM debit_attempts
UNION ALL SELECT 'debit_attempts_data', count(*) FROM {_sql.ATTEMPTS}
UNION ALL SELECT 'debit_batch_lines', count(*) FROM debit_batch_lines
UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
UNION ALL SELECT 'web_click_lines', count(*) FROM web_click_lines
"""

_DATE_OK = (
    "(regexp_full_match(plnmio_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(plnmio_date AS DATE) IS NOT NULL)"
)

VALIDATE_ATTEMPTS_SQL = f"""
SELECT mios_trans_code, trans_code, trans_bat_no, reason FROM (
  SELECT *, CASE
    WHEN mios_trans_code IS NOT DISTINCT FROM 'MIOS_TRANS_CODE' THEN 'header'
    WHEN {_STATUS} IS NULL OR {_STATUS} NOT BETWEEN 1 AND 5 THEN 'status'
    WHEN {_sql.trim('trans_amnt')} IS NULL
      OR NOT regexp_full_match({_sql.trim('trans_amnt')}, '([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})') THEN 'amount'
    WHEN plnmio_date IS NULL OR NOT {_DATE_OK} THEN 'date'
    WHEN {_sql.as_int('user_age')} IS NULL OR {_sql.as_int('user_age')} NOT BETWEEN 0 AND 120 THEN 'age'
    WHEN {_STATUS} BETWEEN 1 AND 4 AND bank_trans_stat IS NULL THEN 'reply'
  END AS reason
  FROM debit_attempts)
WHERE reason IS NOT NULL
"""

DEDUPE_ATTEMPTS_SQL = f"""
SELECT trans_code, trans_bat_no, * EXCLUDE (trans_code, trans_bat_no, c__, rn__) FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_code, trans_bat_no ORDER BY c__ DESC) AS rn__
  FROM (SELECT *, {_sql.as_bigint('mios_trans_code')} AS c__ FROM {_sql.ATTEMPTS}) WHERE c__ IS NOT NULL)
WHERE rn__ = 1
"""

BATCH_FILE_AUDIT_SQL = """
WITH k AS (
  SELECT file_name, received_at, line,
         contains(line, 'MIOS_TRANS_CODE') AS h,
         NOT contains(line, 'MIOS_TRANS_CODE') AND regexp_replace(line, '\\r$', '') = '' AS b
  FROM debit_batch_lines),
t AS (
  SELECT file_name, line, h, b, NOT h AND NOT b AS d, count(*) AS n, min(received_at) AS received_at
  FROM k GROUP BY file_name, line, h, b)
SELECT file_name, min(received_at) AS received_at, sum(n)::BIGINT AS lines,
       sum(CASE WHEN h THEN n ELSE 0 END)::BIGINT AS headers, sum(CASE WHEN b THEN n ELSE 0 END)::BIGINT AS blanks,
       sum(CASE WHEN d THEN n ELSE 0 END)::BIGINT AS data,
       sum(CASE WHEN d AND len(string_split(regexp_replace(line, '\\r$', ''), chr(9))) <> 53 THEN n ELSE 0 END)::BIGINT AS bad_width,
       sum(CASE WHEN d THEN n - 1 ELSE 0 END)::BIGINT AS repeats
FROM t GROUP BY file_name
"""

ENRICH_ATTEMPTS_WITH_PROFILES_SQL = f"""
WITH p0 AS (SELECT upper({_sql.trim('card_no')}) AS k, id, marital FROM customer_profiles WHERE card_no IS NOT NULL),
m AS (SELECT k, max(id) AS mid FROM p0 GROUP BY k),
p AS (SELECT p0.k, m.mid AS profile_id, max(p0.marital) AS profile_marital
      FROM p0 JOIN m ON p0.k = m.k AND p0.id = m.mid GROUP BY p0.k, m.mid)
SELECT a.mios_trans_code, a.trans_code, p.profile_id, p.profile_marital
FROM {_sql.ATTEMPTS} a LEFT JOIN p ON upper({_sql.trim('a.bankacc_id_no')}) = p.k
"""

GROUP_BY_SUFFIX_SQL = """
SELECT right(card_no, 2) AS suffix, id,
       CAST(row_number() OVER (PARTITION BY right(card_no, 2) ORDER BY id) AS INTEGER) AS member_no,
       count(*) OVER (PARTITION BY right(card_no, 2)) AS group_size
FROM customer_profiles WHERE card_no IS NOT NULL AND length(card_no) >= 2
"""

_EXPECTED = " ".join(f"WHEN {k} THEN {'NULL' if v is None else repr(v)}" for k, v in reports.EXPECTED_REPLY.items())

REPLY_CODE_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT {_STATUS} AS status, {_sql.trim('bank_trans_stat')} AS bank_trans_stat, count(*) AS rows
  FROM {_sql.UNIQUE_ATTEMPTS} GROUP BY 1, 2)
SELECT status, bank_trans_stat, rows, CAST(CASE status {_EXPECTED} END AS VARCHAR) AS expected_reply,
       CASE WHEN status IN ({', '.join(str(k) for k in reports.EXPECTED_REPLY)})
            THEN bank_trans_stat IS NOT DISTINCT FROM (CASE status {_EXPECTED} END) END AS consistent
FROM c
"""

SUCCESS_BY_ATTEMPT_ORDER_SQL = f"""
WITH u AS (
  SELECT cust_no, mios_trans_code, {_sql.as_bigint('mios_trans_code')} AS counter, {_STATUS} AS status
  FROM {_sql.UNIQUE_ATTEMPTS} WHERE {_sql.as_bigint('mios_trans_code')} IS NOT NULL),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY cust_no ORDER BY counter, mios_trans_code COLLATE "C", status NULLS FIRST) AS INTEGER) AS attempt_no FROM u)
SELECT attempt_no, count(*) AS attempts, count(*) FILTER (WHERE status = 1) AS successes,
       count(*) FILTER (WHERE status = 1) / count(*) AS success_rate
FROM n GROUP BY attempt_no
"""
