"""Loading the standard tables of a data folder.

The large tables pass through :func:`tagflow.sources.tables.spread`, so a
table stored in a single row group is still processed by every core.

A data folder holds one Parquet table per name: the attempt history, the
delivery lines awaiting scoring, customer profiles, the click log and the
configuration tables (feature spec, fixed tags, dictionaries, schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.sources.config import SpecLine, load_feature_spec, parse_fixed_tags, parse_tag_dictionary
from tagflow.sources.tables import drop_header_rows, load_table, spread


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "debit_attempts"))


def attempt_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts without header rows."""
    return drop_header_rows(attempts(spark, folder))


def batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "debit_batch_lines"))


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "customer_profiles"))


def click_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "web_click_lines"))


def spec(spark: SparkSession, folder: str) -> list[SpecLine]:
    return load_feature_spec(load_table(spark, folder, "feature_spec"))


def fixed_tags(spark: SparkSession, folder: str) -> DataFrame:
    return parse_fixed_tags(load_table(spark, folder, "fixed_tags"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored attempt-tag dictionary."""
    return parse_tag_dictionary(load_table(spark, folder, "tag_dictionary_prev"))


def profile_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return parse_tag_dictionary(load_table(spark, folder, "profile_tag_dictionary"))


def schema_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "attempt_schema")
