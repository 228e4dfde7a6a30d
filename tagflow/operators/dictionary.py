"""Tag dictionary: distinct values, code blocks, ids, fixed tags and updates.

A dictionary has two levels.  Every tagged column of the feature spec is a
*parent* with a numeric code (for example 113000 for the home city); each
distinct value of that column becomes a *tag* whose code lies in the
parent's block ``parent+1 .. parent+capacity``.  Hand-written tags (the age
bands) are appended after the derived ones, and ``id`` numbers all rows.

The dictionary is small by construction: at most ``capacity`` tags per
parent, checked before any code is assigned.  That bound is what makes it
safe to broadcast in the tagging joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.text import java_trim
from tagflow.sources.config import SpecLine

# Codes per parent block.  The exact-age parent gets fewer because its block
# must stay below the age-band codes (111800 and up).
DEFAULT_CAPACITY = 999
EXACT_AGE_PARENT = 111000
BAND_PARENT = 111800
EXACT_AGE_CAPACITY = BAND_PARENT - EXACT_AGE_PARENT - 1

_FIXED_GROUP = 1 << 30  # ordering group for hand-written tags: after every spec line


def capacity_of(parent: int, capacities: Mapping[int, int] | None = None) -> int:
    if capacities and parent in capacities:
        return int(capacities[parent])
    return EXACT_AGE_CAPACITY if parent == EXACT_AGE_PARENT else DEFAULT_CAPACITY


def spec_frame(spark: SparkSession, spec: Sequence[SpecLine], capacities: Mapping[int, int] | None = None) -> DataFrame:
    """The loaded spec as a small DataFrame (one row per spec line)."""
    rows = [
        (s.seq, s.position, s.column_name, int(s.parent_code), s.parent_name, capacity_of(s.parent_code, capacities))
        for s in spec
    ]
    return spark.createDataFrame(
        rows, "seq int, position int, column_name string, parent_tag_code bigint, parent_tag_name string, capacity int"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)`` for every value of every column, in one scan.

    Values are compared exactly (case, spaces, tabs and CR matter); the empty
    string is a value and null is a value of its own.  Map-side partial
    aggregation keeps the shuffle to one row per value per partition, so a
    value held by a third of all rows costs no more than a rare one.
    """
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell")
    ).select("cell.column_name", "cell.value")
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def spec_values(df: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """``(seq, value)``: distinct trimmed non-empty values of each spec column."""
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(s.seq).alias("seq"), java_trim(F.col(s.column)).alias("value")) for s in spec])).alias("cell")
    ).select("cell.seq", "cell.value")
    return cells.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def dictionary_capacity_check(
    df: DataFrame,
    spec: Sequence[SpecLine],
    capacities: Mapping[int, int] | None = None,
    values: DataFrame | None = None,
) -> DataFrame:
    """``(parent_tag_code, column_name, value_count, fits)`` per spec line.

    ``values`` may pass :func:`spec_values` already computed for ``df``.
    """
    spark = df.sparkSession
    values = spec_values(df, spec) if values is None else values
    counts = values.groupBy("seq").agg(F.count(F.lit(1)).alias("value_count"))
    lines = spec_frame(spark, spec, capacities)
    return (
        lines.join(counts, "seq", "left")
        .select(
            "parent_tag_code",
            "column_name",
            F.coalesce("value_count", F.lit(0)).cast("bigint").alias("value_count"),
            (F.coalesce("value_count", F.lit(0)) <= F.col("capacity")).alias("fits"),
        )
    )


def require_capacity(check: DataFrame) -> None:
    """Fail when any parent has more values than its code block holds."""
    over = check.filter(~F.col("fits")).collect()
    if over:
        detail = ", ".join(f"{r.parent_tag_code} ({r.column_name}): {r.value_count}" for r in over)
        raise ValueError(f"tag code block overflow: {detail}")


def assign_tag_codes(
    df: DataFrame,
    spec: Sequence[SpecLine],
    capacities: Mapping[int, int] | None = None,
    check: bool = True,
) -> DataFrame:
    """``(seq, parent_tag_code, parent_tag_name, tag_value, tag_code, tag_name, tag_desc)``.

    Within a parent, values (trimmed, non-empty, case-sensitive) are ordered
    by code point and numbered ``parent+1 .. parent+k``, so codes are stable
    across reruns and partitionings.  With ``check`` the capacity of every
    block is verified first (one small aggregate), so the per-parent
    numbering window never sees more than ``capacity`` rows.
    """
    distinct = spec_values(df, spec)
    if check:
        # The distinct values are needed twice (capacity check, then codes);
        # they are kept so the attempts are scanned once.
        distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
        require_capacity(dictionary_capacity_check(df, spec, capacities, values=distinct))
    lines = F.broadcast(spec_frame(df.sparkSession, spec, capacities))
    values = distinct.join(lines, "seq")
    rank = F.row_number().over(Window.partitionBy("seq").orderBy("value"))
    return values.select(
        "seq",
        "parent_tag_code",
        "parent_tag_name",
        F.col("value").alias("tag_value"),
        (F.col("parent_tag_code") + rank).cast("bigint").alias("tag_code"),
        F.col("value").alias("tag_name"),
        F.col("value").alias("tag_desc"),
    )


def _combined(derived: DataFrame, fixed: DataFrame, after: int | None = None) -> DataFrame:
    """Derived and fixed tags, with ``grp``/``ord`` giving the combined order.

    Fixed tags follow all derived ones, or those of spec line ``after``.
    """
    d = derived.select(
        (2 * F.col("seq").cast("long")).alias("grp"),
        F.col("tag_code").cast("long").alias("ord"),
        F.lit("derived").alias("source"),
        "tag_code",
        "tag_value",
        "tag_name",
        "parent_tag_code",
        "parent_tag_name",
        "tag_desc",
    )
    f = fixed.select(
        F.lit(_FIXED_GROUP if after is None else 2 * after + 1).cast("long").alias("grp"),
        F.col("seq").cast("long").alias("ord"),
        F.lit("fixed").alias("source"),
        "tag_code",
        "tag_value",
        "tag_name",
        "parent_tag_code",
        "parent_tag_name",
        "tag_desc",
    )
    return d.unionByName(f)


def _number_rows(rows: DataFrame, start: F.Column | int = 0) -> DataFrame:
    """Add ``pos`` = 1.. in (grp, ord) order without a global sort of the rows.

    Group sizes are summed in a tiny table (one row per group) and each row
    gets its group's offset plus its rank inside the group.
    """
    sizes = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "grp",
        F.coalesce(F.sum("n").over(Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    rank = F.row_number().over(Window.partitionBy("grp").orderBy("ord", "tag_code"))
    return rows.join(F.broadcast(offsets), "grp").withColumn("pos", (F.col("offset") + rank + F.lit(start)).cast("bigint"))


def number_dictionary(derived: DataFrame, fixed: DataFrame, after: int | None = None) -> DataFrame:
    """Full dictionary rows with ``id`` 1..N: spec parents in spec order, by code, then fixed tags in line order.

    With ``after`` the fixed tags follow the tags of that spec line (its ``seq``) instead.
    """
    numbered = _number_rows(_combined(derived, fixed, after))
    return numbered.select(
        F.col("pos").alias("id"),
        F.col("tag_code").cast("bigint").alias("tag_code"),
        "tag_value",
        "tag_name",
        F.col("parent_tag_code").cast("bigint").alias("parent_tag_code"),
        "parent_tag_name",
        "tag_desc",
        "source",
    )


def append_fixed_tags(derived: DataFrame, fixed: DataFrame, after: int | None = None) -> DataFrame:
    """Union of derived and hand-written tags: ``(tag_code, source, tag_value, parent_tag_code, seq)``.

    ``seq`` is the 1-based position in the combined order.  Fixed rows keep
    their line order and follow every derived row or, with ``after``, the tags
    of that spec line (its ``seq`` in ``derived``).
    """
    numbered = _number_rows(_combined(derived, fixed, after))
    return numbered.select(
        F.col("tag_code").cast("bigint").alias("tag_code"),
        "source",
        "tag_value",
        F.col("parent_tag_code").cast("bigint").alias("parent_tag_code"),
        F.col("pos").cast("int").alias("seq"),
    )


def build_tag_dictionary(
    df: DataFrame,
    spec: Sequence[SpecLine],
    fixed: DataFrame,
    capacities: Mapping[int, int] | None = None,
    after: int | None = None,
) -> DataFrame:
    """The complete dictionary: ``(id, tag_code, tag_value, tag_name, parent_tag_code, parent_tag_name, tag_desc)``.

    ``after`` places the fixed tags (see :func:`number_dictionary`).
    """
    derived = assign_tag_codes(df, spec, capacities)
    return number_dictionary(derived, fixed, after).drop("source")


def update_tag_dictionary(
    existing: DataFrame,
    df: DataFrame,
    spec: Sequence[SpecLine],
    capacities: Mapping[int, int] | None = None,
) -> DataFrame:
    """Extend a stored dictionary with newly seen values, keeping every existing row unchanged.

    A candidate (spec parent, trimmed value) already present adds nothing.
    New values of a parent get codes ``max+1, max+2, ...`` in value order,
    where ``max`` is the parent's largest existing code (or the parent code
    for a new parent); new ids continue after the largest existing id in
    (spec order, value) order.  A code past the parent's block fails the
    query.
    """
    spark = df.sparkSession
    lines = F.broadcast(spec_frame(spark, spec, capacities))
    keep = existing.select(*[F.col(c) for c in ("id", "tag_code", "tag_value", "tag_name", "parent_tag_code", "parent_tag_name", "tag_desc")])
    present = keep.select("parent_tag_code", F.col("tag_value").alias("value")).distinct()
    candidates = spec_values(df, spec).persist(StorageLevel.MEMORY_AND_DISK).join(lines, "seq")
    # The stored dictionary is not size-checked here; Spark's size-based join
    # selection broadcasts it when small and joins by shuffle otherwise.
    new = candidates.join(present, ["parent_tag_code", "value"], "left_anti")
    base = keep.groupBy("parent_tag_code").agg(F.max("tag_code").alias("base"))
    # Check every block before numbering, so the numbering windows below
    # only ever see at most one block of new values per parent.
    room = (
        new.groupBy("parent_tag_code", "capacity")
        .agg(F.count(F.lit(1)).alias("added"))
        .join(base, "parent_tag_code", "left")
        .filter(F.coalesce("base", "parent_tag_code") + F.col("added") > F.col("parent_tag_code") + F.col("capacity"))
        .collect()
    )
    if room:
        detail = ", ".join(f"{r.parent_tag_code}: {r.added} new" for r in room)
        raise ValueError(f"tag code block overflow: {detail}")
    rank = F.row_number().over(Window.partitionBy("parent_tag_code").orderBy("value"))
    coded = (
        new.join(base, "parent_tag_code", "left")
        .withColumn("raw_code", F.coalesce("base", "parent_tag_code") + rank)
        .withColumn(
            "tag_code",
            F.when(
                F.col("raw_code") > F.col("parent_tag_code") + F.col("capacity"),
                F.raise_error(F.concat(F.lit("tag code block overflow for parent "), F.col("parent_tag_code").cast("string"))),
            ).otherwise(F.col("raw_code")).cast("bigint"),
        )
    )
    # The largest existing id, as a scalar subquery evaluated once.
    max_id = keep.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # New rows are bounded by (spec lines x block capacity), so one ordering
    # window over them is cheap.
    numbered = coded.withColumn("n", F.row_number().over(Window.orderBy("seq", "value")))
    added = numbered.select(
        (max_id + F.col("n")).cast("bigint").alias("id"),
        "tag_code",
        F.col("value").alias("tag_value"),
        F.col("value").alias("tag_name"),
        F.col("parent_tag_code").cast("bigint").alias("parent_tag_code"),
        "parent_tag_name",
        F.col("value").alias("tag_desc"),
    )
    return keep.unionByName(added)


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, idx, cardinality)`` over trimmed, non-blank values.

    ``idx`` runs 0..cardinality-1 per column in code-point order of the value,
    so it is the same on every rerun and partitioning.
    """
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), java_trim(F.col(c)).alias("value")) for c in columns])).alias("cell")
    ).select("cell.column_name", "cell.value")
    values = cells.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    w = Window.partitionBy("column_name")
    return values.select(
        "column_name",
        "value",
        (F.row_number().over(w.orderBy("value")) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(w).cast("int").alias("cardinality"),
    )
