"""Tag strings to slots and numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions._col import as_col


def split_tags(col, sep: str = "_") -> Column:
    """Split a tag string into its parts; '' and null give an empty array."""
    c = as_col(col)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, sep, -1))


def expand_tag_slots(col, n: int, sep: str = "_") -> list[Column]:
    """The 1st..n-th parts of a tag string as separate columns, null past the end."""
    parts = split_tags(col, sep)
    return [F.get(parts, i) for i in range(n)]


def tag_codes_vector(col, sep: str = "_") -> Column:
    """The parts of a tag string read as doubles, in order (array<double>)."""
    return F.transform(split_tags(col, sep), lambda x: x.try_cast("double"))
