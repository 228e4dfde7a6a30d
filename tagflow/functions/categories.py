"""Fixed category mappings: ordinal lookups and right-closed bucketing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions._col import as_col
from tagflow.functions.numbers import parse_int
from tagflow.functions.text import java_trim

# Ordinal codes for profile categories: city, education level and insurance
# type.  Any value not listed maps to 0.
CITY_CODES = {"Alder Bay": 1, "Brightwater": 2, "Copperfield": 3, "Dunmore Heights": 4}
EDUCATION_CODES = {"doctorate": 1, "master": 2, "bachelor": 3, "college": 4, "high school": 5}
INSURANCE_CODES = {"health": 1, "motor": 2, "travel": 3, "accident": 4, "household": 5}

# Upper edges of the right-closed age groups: (0,20] -> 1, (20,30] -> 2,
# (30,40] -> 3, above 40 -> 4; zero, negative and unreadable ages -> 0.
AGE_GROUP_EDGES = (0, 20, 30, 40)


def map_category(col, mapping: Mapping[str, int], default: int = 0, trim: bool = True) -> Column:
    """Look a (trimmed) value up in a fixed mapping; unknown and null give ``default``."""
    key = java_trim(col) if trim else as_col(col)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))])
    return F.coalesce(F.try_element_at(lookup, key), F.lit(int(default)))


def bucket_right_closed(value: Column, edges: Sequence[int], default: int = 0) -> Column:
    """Bucket number for right-closed intervals (e0,e1] -> 1, (e1,e2] -> 2, ..., above last -> n.

    Values at or below the first edge, and nulls, give ``default``.
    Spark's ``Bucketizer`` closes the left side, so the chain is written out.
    """
    expr = F.when(value.isNull() | (value <= edges[0]), F.lit(default))
    for i in range(1, len(edges)):
        expr = expr.when(value <= edges[i], F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def age_group(col) -> Column:
    """Right-closed age group of the trimmed integer age (see ``AGE_GROUP_EDGES``)."""
    return bucket_right_closed(parse_int(col), AGE_GROUP_EDGES)
