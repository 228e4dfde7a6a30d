"""Data-quality jobs: layout validation, de-duplication, file audits, conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.numbers import parse_int, parse_long
from tagflow.functions.text import java_trim, remove_final_cr
from tagflow.sources.lines import FIELD_SEPARATOR, data_lines, is_blank_line, is_header_line, name_fields
from tagflow.sources.tables import HEADER_MARKER, drop_header_rows

ROW_ID = "mios_trans_code"
ATTEMPT_KEY = ("trans_code", "trans_bat_no")
# Amounts: non-negative with at most two decimals.
AMOUNT_PATTERN = r"^([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MAX_AGE = 120


def broken_rule(row_id: str = ROW_ID):
    """The first layout rule a row breaks, or null.

    Rules in order: ``header``; ``status`` (not an integer 1-5); ``amount``
    (not a non-negative number with at most two decimals); ``date``
    (``plnmio_date`` not a real yyyy-MM-dd date); ``age`` (not an integer
    0-120); ``reply`` (status 1-4 without a bank status).  ``mio_date`` is
    not checked: day 30 in February is normal for this source.
    """
    st = parse_int("trans_stat")
    amount = java_trim(F.col("trans_amnt"))
    date = F.col("plnmio_date")
    date_ok = date.rlike(DATE_PATTERN) & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    age = parse_int("user_age")
    return (
        F.when(F.col(row_id).eqNullSafe(HEADER_MARKER), F.lit("header"))
        .when(st.isNull() | (st < 1) | (st > 5), F.lit("status"))
        .when(amount.isNull() | ~amount.rlike(AMOUNT_PATTERN), F.lit("amount"))
        .when(date.isNull() | ~date_ok, F.lit("date"))
        .when(age.isNull() | (age < 0) | (age > MAX_AGE), F.lit("age"))
        .when(st.between(1, 4) & F.col("bank_trans_stat").isNull(), F.lit("reply"))
    )


def validate_attempts(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: passed rows unchanged; quarantined rows with ``reason``."""
    checked = attempts.withColumn("reason", broken_rule())
    passed = checked.filter(F.col("reason").isNull()).drop("reason")
    quarantined = checked.filter(F.col("reason").isNotNull())
    return passed, quarantined


def dedupe_attempts(attempts: DataFrame, key: Sequence[str] = ATTEMPT_KEY) -> DataFrame:
    """One row per attempt key: the row with the largest integer row counter.

    Rows whose counter is not an integer are dropped.  The largest counters are
    found from keys and counters alone, so whole rows are shuffled once.  They are
    dealt by key and counter, which spreads the corrections of one key over tasks.
    """
    rows = drop_header_rows(attempts).withColumn("_counter", parse_long(ROW_ID)).filter(F.col("_counter").isNotNull())
    rows = rows.select(F.struct(*key).alias("_key"), "_counter", F.struct(*[c for c in attempts.columns if c not in key]).alias("_row"))
    # A row without content marks the latest counter of each key.  One sort then serves for exact copies and marks, where a join would sort both sides.
    marks = rows.groupBy("_key").agg(F.max("_counter").alias("_counter"))
    marked = rows.unionByName(marks, allowMissingColumns=True).repartition("_key", "_counter")
    picked = marked.groupBy("_key", "_counter").agg(F.first("_row", ignorenulls=True).alias("_row"), F.bool_or(F.col("_row").isNull()).alias("_latest"))
    return picked.filter("_latest").select("_key.*", "_row.*")


def batch_file_audit(lines: DataFrame, width: int = 53) -> DataFrame:
    """Per delivered file: line counts by kind, wrong widths and repeated data lines.

    Repeats are counted in two partial aggregations (per file and line text,
    then per file), so a very large file is combined inside each task.
    """
    kinds = lines.select(
        "file_name",
        "received_at",
        "line",
        is_header_line(F.col("line")).alias("is_header"),
        (~is_header_line(F.col("line")) & is_blank_line(F.col("line"))).alias("is_blank"),
    ).withColumn("is_data", ~F.col("is_header") & ~F.col("is_blank"))
    per_text = kinds.groupBy("file_name", "line", "is_header", "is_blank", "is_data").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at")
    )
    bad = F.col("is_data") & (F.size(F.split(remove_final_cr(F.col("line")), "\t", -1)) != width)
    return per_text.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("is_header"), F.col("n")).otherwise(0)).alias("headers"),
        F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.col("is_data"), F.col("n")).otherwise(0)).alias("data"),
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad_width"),
        F.sum(F.when(F.col("is_data"), F.col("n") - 1).otherwise(0)).alias("repeats"),
    ).select(
        "file_name",
        "received_at",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "headers", "blanks", "data", "bad_width", "repeats")],
    )


def wrong_width_lines(lines: DataFrame, width: int = 53, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Data lines whose field count is not ``width``: ``(line_id, file_name, line_no, field_count, line)``."""
    data = data_lines(lines, sep=sep)
    return data.filter(F.col("field_count") != width).select("line_id", "file_name", "line_no", "field_count", "line")


def convert_batch_lines(lines: DataFrame, names: Sequence[str], sep: str = FIELD_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """``(table, rejects)``: lines with exactly ``len(names)`` fields as named string columns.

    ``table`` has ``line_id, file_name, received_at`` and one column per
    name, values unchanged (empty stays '').  ``rejects`` has the other
    data lines whole, with their field count, so that they can be repaired.
    """
    data = data_lines(lines, sep=sep)
    ok = data.filter(F.col("field_count") == len(names))
    table = ok.select("line_id", "file_name", "received_at", *name_fields(ok, names))
    return table, wrong_width_lines(lines, len(names), sep)


def named_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Data lines with fields under their names (short lines give null) and ``field_count``."""
    data = data_lines(lines)
    return data.select("line_id", "field_count", *name_fields(data, names))
