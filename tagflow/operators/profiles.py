"""Customer master records: merging re-exports, identity joins and suffix groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.text import java_trim
from tagflow.sources.sinks import stored
from tagflow.sources.tables import drop_header_rows

PROFILE_KEY = "id"
# A customer with at least one in HOT_SHARE of all attempts is joined in HOT_PARTS parts.
HOT_SHARE = 1000
HOT_PARTS = 64


def card_key(col: str):
    """Identity number as compared across tables: trimmed and upper-cased."""
    return F.upper(java_trim(F.col(col)))


def latest_profile_per_card(profiles: DataFrame, columns: Sequence[str] = ("id", "marital")) -> DataFrame:
    """One row per identity number: the profile with the largest id (partial aggregation).

    ``columns`` must start with ``id``.  Rows sharing the largest id are
    resolved by the greatest remaining values, so the pick is the same on
    every run.
    """
    keyed = profiles.filter(F.col("card_no").isNotNull()).withColumn("card_key", card_key("card_no"))
    picked = keyed.groupBy("card_key").agg(F.max(F.struct(*columns)).alias("p"))
    return picked.select("card_key", *[F.col(f"p.{c}").alias(c) for c in columns])


def enrich_attempts_with_profiles(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each attempt with the matching customer's ``profile_id`` and ``profile_marital``.

    The profile side is reduced to one row per identity number first, so the
    join never multiplies attempts.
    """
    people = latest_profile_per_card(profiles).select(
        "card_key", F.col("id").alias("profile_id"), F.col("marital").alias("profile_marital")
    )
    rows = drop_header_rows(attempts).withColumn("card_key", card_key("bankacc_id_no"))
    return join_by_card(rows, people, ["trans_code", "mios_trans_code"]).select("mios_trans_code", "trans_code", "profile_id", "profile_marital")


def join_by_card(rows: DataFrame, people: DataFrame, deal_by: Sequence[str]) -> DataFrame:
    """``rows`` left-joined to ``people``, which has one row per ``card_key``.

    A customer with a large share of all rows (the group contract's) is dealt over ``HOT_PARTS`` parts by
    the columns ``deal_by``, with the customer repeated for each.  Rows without an identity number match
    nothing and are dealt out as well.
    """
    counts = rows.filter(F.col("card_key").isNotNull()).groupBy("card_key").agg(F.count("*").alias("n"))
    # At most HOT_SHARE customers can hold that share each, so this side is always small.
    hot = F.broadcast(counts.filter(F.col("n") * HOT_SHARE >= counts.agg(F.sum("n")).scalar()).select("card_key", F.lit(True).alias("hot")))
    part = F.pmod(F.hash(*deal_by), F.lit(HOT_PARTS))
    dealt = rows.join(hot, "card_key", "left").withColumn("part", F.when(F.col("hot") | F.col("card_key").isNull(), part).otherwise(0))
    parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = people.join(hot, "card_key", "left").withColumn("part", F.explode(parts)).drop("hot")
    return dealt.join(repeated, ["card_key", "part"], "left").drop("hot", "part")


def upsert_profiles(current: DataFrame, incoming: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Merge a re-export into the master table: one current record per ``key``.

    Incoming records replace current ones with the same key; keys only in
    the current table are kept.  Several incoming records for one key (a
    re-export without a version column) are resolved deterministically:
    exact repeats collapse, and among differing records the greatest by
    value wins, so reruns and repartitioning give the same master table.
    ``versions`` counts the distinct records seen for the key in the merge.
    """
    cols = [c for c in incoming.columns if c != key]

    def resolve(df: DataFrame, rank: int) -> DataFrame:
        return df.groupBy(key).agg(
            F.max(F.struct(*[F.col(c) for c in cols])).alias("r"),
            F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("versions"),
            F.lit(rank).alias("rank"),
        )

    merged = resolve(incoming, 1).unionByName(resolve(current.select(key, *cols), 0))
    best = merged.groupBy(key).agg(
        F.max_by(F.col("r"), F.col("rank")).alias("r"), F.sum("versions").cast("bigint").alias("versions")
    )
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols], "versions")


def number_within_groups(
    rows: DataFrame, group_col: str, order: str | Sequence[str | Column], ranges: int | None = None, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``member_no`` (1.. in the given order within ``group_col``) and ``group_size``.

    A group can hold a large share of all rows, so no task gets a whole group.  All rows are
    sorted into ranges by group and order (``ranges`` of them, by default as many as shuffles have partitions).
    A range may cut a group anywhere.  The row's place in its range and the size of the group's
    pieces in earlier ranges, at most one for each range, give its number.  Rows equal in the order take
    consecutive numbers by the ``tie_break`` columns (in any order without them).
    """
    keys = [group_col, *([order] if isinstance(order, str) else order), *tie_break]
    dealt = rows.repartitionByRange(*([] if ranges is None else [ranges]), *keys).sortWithinPartitions(*keys)
    # Stored, so that every later step sees the same ranges.  The id holds the range in its upper bits and counts the range's rows.
    placed = stored(dealt.withColumn("_at", F.monotonically_increasing_id()), "numbering").withColumn("_range", F.shiftright("_at", 33))
    pieces = placed.groupBy(group_col, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    by_group = Window.partitionBy(group_col)
    earlier = F.sum("_rows").over(by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col(group_col).alias("_group"),
        F.col("_range").alias("_piece"),
        (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_offset"),
        F.sum("_rows").over(by_group).alias("group_size"),
    )
    # Null is a group of its own, so the pieces are matched null-safely.
    on = F.col(group_col).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_piece"))
    return placed.join(pieces, on).select(*rows.columns, (F.col("_at") + F.col("_offset")).cast("int").alias("member_no"), "group_size")


def group_by_suffix(profiles: DataFrame, n: int = 2, ranges: int | None = None) -> DataFrame:
    """``(suffix, id, member_no, group_size)``: profiles grouped by the last ``n``
    characters of ``card_no`` and numbered by id within each group
    (see :func:`number_within_groups`)."""
    rows = profiles.filter(F.col("card_no").isNotNull() & (F.length("card_no") >= n)).select(
        F.right(F.col("card_no"), F.lit(n)).alias("suffix"), F.col("id")
    )
    return number_within_groups(rows, "suffix", "id", ranges).select("suffix", "id", "member_no", "group_size")
