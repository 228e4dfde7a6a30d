"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.functions._col import as_col

# Characters removed by a Java-style trim: every code point from U+0000 to
# U+0020 (NUL, tab, CR, LF, space, ...).  Wider Unicode spaces such as the
# ideographic space U+3000 are kept.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def java_trim(col) -> Column:
    """Strip leading and trailing characters whose code point is at most 32.

    Spark's ``trim`` only removes spaces; delivery files also carry tabs and
    carriage returns at the edges of a cell, which the tag lookup ignores.
    """
    return F.btrim(as_col(col), F.lit(CONTROL_AND_SPACE))


def remove_final_cr(col) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    c = as_col(col)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_quotes(col) -> Column:
    """Remove every double quote, inner ones included."""
    return F.translate(as_col(col), '"', "")


def normalize_text(col, upper: bool = False) -> Column:
    """Trim like :func:`java_trim`; optionally upper-case (used for column names)."""
    t = java_trim(col)
    return F.upper(t) if upper else t
