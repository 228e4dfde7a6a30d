"""Configuration tables: feature spec, hand-written tags, stored dictionaries, schema.

Each arrives as ``(line_no, line)`` rows, the raw lines of a small file.  The
parsers are DataFrame transformations; the two loaders that return Python
values (:func:`load_feature_spec`, :func:`load_column_names`) collect a
configuration table whose size is bounded by the number of tagged columns,
because those values shape the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.numbers import parse_int, parse_long, parse_range_bounds
from tagflow.functions.text import java_trim, remove_final_cr

SPEC_HEADER = "feature_col_index"
DICTIONARY_HEADER = "TAG_CODE"
DICTIONARY_COLUMNS = (
    "id",
    "tag_code",
    "tag_value",
    "tag_name",
    "parent_tag_code",
    "parent_tag_name",
    "tag_desc",
)


@dataclass(frozen=True)
class SpecLine:
    """One tagged column: its 0-based position, name, parent code and parent name."""

    seq: int
    position: int
    column_name: str
    parent_code: int
    parent_name: str

    @property
    def column(self) -> str:
        """Column name as used in the tables (lower case)."""
        return self.column_name.lower()


def _ordered(lines: DataFrame) -> DataFrame:
    # Configuration tables are a few dozen lines; one ordering window is fine.
    return lines.withColumn("seq", F.row_number().over(Window.orderBy("line_no")).cast("int"))


def _clean(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", remove_final_cr(F.col("line")))


def parse_feature_spec(lines: DataFrame) -> DataFrame:
    """``(seq, position, column_name, parent_code, parent_name)`` in file order.

    Header lines (containing ``feature_col_index``) and blank lines are dropped.
    A line that does not split into exactly four ':' parts with readable
    numbers fails the query.
    """
    kept = _clean(lines).filter(~F.col("line").contains(SPEC_HEADER) & (java_trim(F.col("line")) != ""))
    parts = F.split(F.col("line"), ":", -1)
    position = parse_int(F.get(parts, 0))
    parent = parse_long(F.get(parts, 2))
    bad = (F.size(parts) != 4) | position.isNull() | parent.isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("malformed feature spec line: "), F.col("line"))))
    return _ordered(kept).select(
        "seq",
        F.coalesce(checked.cast("int"), position).alias("position"),
        F.upper(java_trim(F.get(parts, 1))).alias("column_name"),
        parent.alias("parent_code"),
        java_trim(F.get(parts, 3)).alias("parent_name"),
    )


def load_feature_spec(lines: DataFrame) -> list[SpecLine]:
    """Parse and collect the spec (a handful of lines) to shape the tagging plan."""
    rows = parse_feature_spec(lines).orderBy("seq").collect()
    spec = [SpecLine(r.seq, r.position, r.column_name, r.parent_code, r.parent_name) for r in rows]
    parents = [s.parent_code for s in spec]
    if len(set(parents)) != len(parents):
        raise ValueError(f"feature spec repeats a parent code: {parents}")
    return spec


def parse_fixed_tags(lines: DataFrame) -> DataFrame:
    """Hand-written tags: six ',' fields per non-blank line, no header filter.

    Codes are read as integers after trimming; text fields are kept as
    written, spaces included.  ``seq`` is the line's order by ``line_no``.
    """
    kept = _clean(lines).filter(java_trim(F.col("line")) != "")
    parts = F.split(F.col("line"), ",", -1)
    return _ordered(kept).select(
        "seq",
        parse_long(F.get(parts, 0)).alias("tag_code"),
        F.get(parts, 1).alias("tag_value"),
        F.get(parts, 2).alias("tag_name"),
        parse_long(F.get(parts, 3)).alias("parent_tag_code"),
        F.get(parts, 4).alias("parent_tag_name"),
        F.get(parts, 5).alias("tag_desc"),
    )


def parse_tag_dictionary(lines: DataFrame) -> DataFrame:
    """Stored dictionary lines ``[id,code,value,name,parent,parent name,desc]`` back to rows.

    Lines containing ``TAG_CODE`` are headers.  One outer '[' and ']' are
    removed, the rest splits on ',' into seven fields, each trimmed.
    """
    body = java_trim(remove_final_cr(F.col("line")))
    kept = lines.filter(~F.col("line").contains(DICTIONARY_HEADER) & (body != ""))
    inner = F.regexp_replace(F.regexp_replace(body, r"^\[", ""), r"\]$", "")
    parts = F.split(inner, ",", -1)
    f = [java_trim(F.get(parts, i)) for i in range(7)]
    return kept.select(
        parse_long(f[0]).alias("id"),
        parse_long(f[1]).alias("tag_code"),
        f[2].alias("tag_value"),
        f[3].alias("tag_name"),
        parse_long(f[4]).alias("parent_tag_code"),
        f[5].alias("parent_tag_name"),
        f[6].alias("tag_desc"),
    )


def parse_range_values(df: DataFrame, value_col: str = "tag_value") -> DataFrame:
    """Add integer ``lo`` and ``hi`` for ``lo-hi`` values (null when malformed)."""
    lo, hi = parse_range_bounds(F.col(value_col))
    return df.withColumn("lo", lo).withColumn("hi", hi)


def column_names_frame(lines: DataFrame) -> DataFrame:
    """One row holding the names: lines joined in ``line_no`` order, split on ',', trimmed, lower-cased."""
    joined = lines.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("line_no"), remove_final_cr(F.col("line")).alias("l")))),
                lambda s: s["l"],
            ),
            "",
        ).alias("all")
    )
    return joined.select(F.transform(F.split("all", ",", -1), lambda n: F.lower(java_trim(n))).alias("names"))


def load_column_names(lines: DataFrame) -> list[str]:
    """Collect the schema names (one row of a few dozen names) to shape a projection.

    A field without a name keeps its place as ``_c`` and its position, so the others keep theirs.
    """
    row = column_names_frame(lines).first()
    names = row.names if row and row.names else [""]
    return [n or f"_c{i}" for i, n in enumerate(names)] if any(names) else []
