"""Number parsing that never fails the job on bad text.

Delivery files hold numbers as text that may be padded, zero-prefixed,
negative, blank or junk (``n/a``, ``?``).  Spark's ``try_cast`` alone is too
lenient for this data (it accepts ``NaN``, ``Infinity`` and a trailing ``d``),
so every parse first checks the trimmed text against a plain decimal or
integer pattern and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions._col import as_col
from tagflow.functions.text import java_trim

# Plain decimal notation: optional sign, digits with an optional fraction, or
# a bare fraction.  No exponent, no NaN/Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Plain integer notation: optional sign and digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _strict(value: Column, text: Column, kind: str) -> Column:
    """Fail the query on non-blank text that does not read as ``kind``."""
    bad = value.isNull() & text.isNotNull() & (text != "")
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not a valid {kind}: "), text))).otherwise(value)


def parse_double(col, strict: bool = False) -> Column:
    """Trimmed text read as a double; null when blank or not a plain decimal.

    With ``strict`` a non-blank value that does not read fails the query.
    """
    t = java_trim(col)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return _strict(value, t, "number") if strict else value


def parse_int(col, strict: bool = False) -> Column:
    """Trimmed text read as an int (' 34' and '034' give 34; '34.0' gives null)."""
    t = java_trim(col)
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    return _strict(value, t, "integer") if strict else value


def parse_long(col) -> Column:
    """Trimmed text read as a bigint, for row counters and codes."""
    t = java_trim(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def _blank(col) -> Column:
    c = as_col(col)
    return c.isNull() | (java_trim(c) == "")


def clamp_negative(col) -> Column:
    """Number with negatives set to 0.0; null or blank give 0.0; junk gives null."""
    x = parse_double(col)
    return (
        F.when(_blank(col), F.lit(0.0))
        .when(x.isNotNull(), F.when(x < 0, F.lit(0.0)).otherwise(x))
        .otherwise(F.lit(None).cast("double"))
    )


def number_or_zero(col) -> Column:
    """Model input: like :func:`clamp_negative` but unreadable text also gives 0.0."""
    return F.coalesce(clamp_negative(col), F.lit(0.0))


def impute_sentinel(col, default: float) -> Column:
    """Number, or ``default`` when null, blank or negative; junk gives null; zero is kept."""
    x = parse_double(col)
    return (
        F.when(_blank(col), F.lit(float(default)))
        .when(x.isNotNull(), F.when(x < 0, F.lit(float(default))).otherwise(x))
        .otherwise(F.lit(None).cast("double"))
    )


def replace_missing_token(col, token: str = "?", value: float = 0.0) -> Column:
    """The missing token becomes ``value``; other text is read as a decimal (negatives kept)."""
    c = as_col(col)
    return F.when(c == token, F.lit(float(value))).otherwise(parse_double(c))


def parse_range_bounds(col) -> tuple[Column, Column]:
    """Split ``lo-hi`` on '-' into integer bounds.

    Exactly two parts that both read as integers give ``(lo, hi)``; anything
    else (``60-``, ``-5-10``, blank) gives two nulls, so bounds are never
    negative or open-ended.
    """
    parts = F.split(as_col(col), "-", -1)
    lo = parse_int(F.get(parts, 0))
    hi = parse_int(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lo.isNotNull() & hi.isNotNull()
    return F.when(ok, lo), F.when(ok, hi)
