"""The web-click log: quoted tab-separated lines of numeric features and a 0/1 label.

Layout of a line: four ignored fields, the numeric features, then the label.
Fields may be wrapped in double quotes; '?' marks a missing feature.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.numbers import parse_double, parse_int
from tagflow.functions.text import strip_quotes

IGNORED_FIELDS = 4
MISSING_TOKEN = "?"


def click_fields(line="line") -> Column:
    """The line split on tab (empty fields kept), every '"' removed from each field."""
    c = F.col(line) if isinstance(line, str) else line
    return F.transform(F.split(c, "\t", -1), lambda f: strip_quotes(f))


def feature_fields(fields: Column) -> Column:
    """Fields 4 .. second-last."""
    n = F.greatest(F.size(fields) - F.lit(IGNORED_FIELDS + 1), F.lit(0))
    return F.slice(fields, IGNORED_FIELDS + 1, n)


def raw_features(fields: Column) -> Column:
    """'?' gives 0.0, other fields read as decimals (negatives kept, junk null)."""
    return F.transform(
        feature_fields(fields),
        lambda f: F.when(f == MISSING_TOKEN, F.lit(0.0)).otherwise(parse_double(f)),
    )


def clean_features(fields: Column) -> Column:
    """Model input: '?', negatives and unreadable values all give 0.0."""
    return F.transform(
        feature_fields(fields),
        lambda f: F.when(f == MISSING_TOKEN, F.lit(0.0)).otherwise(F.greatest(F.coalesce(parse_double(f), F.lit(0.0)), F.lit(0.0))),
    )


def click_label(fields: Column) -> Column:
    """The last field as an integer."""
    return parse_int(F.get(fields, F.size(fields) - 1))


def click_examples(df: DataFrame, line_col: str = "line", id_col: str = "line_no") -> DataFrame:
    """``(line_no, x array<double>, y int, label double, features vector)``."""
    fields = click_fields(line_col)
    parsed = df.select(F.col(id_col), fields.alias("fields"))
    return parsed.select(
        id_col,
        clean_features(F.col("fields")).alias("x"),
        click_label(F.col("fields")).alias("y"),
    ).select(
        id_col,
        "x",
        "y",
        F.col("y").cast("double").alias("label"),
        array_to_vector(F.col("x")).alias("features"),
    )
