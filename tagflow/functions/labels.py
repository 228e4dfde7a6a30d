"""Labels and 0/1 flags derived from status and category columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions._col import as_col
from tagflow.functions.numbers import parse_double, parse_int


def binary_label(col, positive: float = 1.0) -> Column:
    """1.0 when the trimmed status reads as the number ``positive`` ('1', ' 1', '01', '1.0'), else 0.0."""
    return F.when(parse_double(col) == float(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def multiclass_label(col, default: float = 0.0) -> Column:
    """The trimmed status read as a number; null, blank or junk gives ``default``."""
    return F.coalesce(parse_double(col), F.lit(float(default)))


def flag_equals(col, value: str, on_match: int = 0, otherwise: int = 1) -> Column:
    """``on_match`` when the cell is exactly ``value`` (null-safe), else ``otherwise``.

    The transfer class flag is ``flag_equals('trans_class', 'F', 0, 1)``: 'F'
    gives 0 and anything else, null included, gives 1.
    """
    return F.when(as_col(col).eqNullSafe(value), F.lit(on_match)).otherwise(F.lit(otherwise))


def int_flag(col, value: int = 1) -> Column:
    """1 when the trimmed cell reads as the integer ``value`` ('01' qualifies), else 0."""
    return F.when(parse_int(col) == int(value), F.lit(1)).otherwise(F.lit(0))
