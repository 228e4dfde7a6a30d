"""Tag records with a dictionary.

A *rule* says how one column is compared with the tags of one parent:

* ``trimmed``: the trimmed cell equals the tag value (case-sensitive);
* ``exact``:   the untrimmed cell equals the tag value;
* ``integer``: both sides read as integers are equal ('01' matches '1');
* ``range``:   the tag value is ``lo-hi`` and ``lo <= int(cell) < hi``.

The dictionary is read once (one small job, capped at
``MAX_BROADCAST_TAGS`` rows).  An equality rule over a parent with few values
becomes a constant map looked up in generated code; a larger parent becomes a
left broadcast hash join against one row per tag value; a dictionary past the
cap stays distributed and takes an ordinary join.  Range rules become one
CASE arm per band.  Up to the cap the fact table stays where it is: tagging
adds no shuffle however the rows are distributed, and a hot value costs one
lookup like any other.

Each rule yields an ``array<struct<id, tag_code, parent_tag_code>>`` sorted
by dictionary id; a row's tags are all rules' matches in id order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.numbers import parse_int, parse_range_bounds
from tagflow.functions.text import java_trim
from tagflow.operators.dictionary import BAND_PARENT, EXACT_AGE_PARENT
from tagflow.sources.config import SpecLine, parse_range_values

MATCH_TYPE = "array<struct<id:bigint,tag_code:bigint,parent_tag_code:bigint>>"
# Column holding the age matched against the age bands when the spec has no
# exact-age line.
DEFAULT_AGE_COLUMN = "user_age"

# Largest dictionary that is read to the driver and broadcast.  A stored
# dictionary holds at most one block of 999 codes per parent, so this only
# trips on a corrupt or foreign dictionary, which then takes the
# distributed (shuffle) join instead.
MAX_BROADCAST_TAGS = 100_000
# Up to so many range bands become one CASE arm each (generated code); more
# are a sorted constant array that each row searches.
MAX_UNROLLED_BANDS = 64
# Largest number of distinct values of one parent looked up in an inline map
# (a short generated scan); larger parents use a broadcast hash join.
MAX_INLINE_KEYS = 64


@dataclass(frozen=True)
class TagRule:
    """Compare ``column`` with the tags of ``parent_code`` using ``mode``."""

    parent_code: int
    column: str
    mode: str = "trimmed"


def spec_rules(
    spec: Sequence[SpecLine],
    exact_age_parent: int = EXACT_AGE_PARENT,
    band_parent: int = BAND_PARENT,
    age_column: str | None = None,
) -> list[TagRule]:
    """Rules for attempt records: every spec column by trimmed value, except the
    exact-age parent (never matched), then the age bands on the age column."""
    rules = [TagRule(s.parent_code, s.column, "trimmed") for s in spec if s.parent_code not in (exact_age_parent, band_parent)]
    if age_column is None:
        ages = [s.column for s in spec if s.parent_code == exact_age_parent]
        age_column = ages[0] if ages else DEFAULT_AGE_COLUMN
    rules.append(TagRule(band_parent, age_column, "range"))
    return rules


# Customer profiles: age range, sex, home city (compared untrimmed), marital
# status, education, profession and industry.
PROFILE_RULES = (
    TagRule(100101, "user_age", "range"),
    TagRule(100102, "user_sex", "integer"),
    TagRule(100103, "user_address", "exact"),
    TagRule(100104, "marital", "integer"),
    TagRule(100105, "education", "trimmed"),
    TagRule(100106, "profession", "trimmed"),
    TagRule(100107, "vocation", "trimmed"),
)


def _cell_key(col: Column, mode: str) -> Column:
    if mode == "trimmed":
        return java_trim(col)
    if mode == "exact":
        return col
    if mode == "integer":
        return parse_int(col)
    raise ValueError(f"unknown tag rule mode {mode!r}")


def _lookup(dictionary: DataFrame, rule: TagRule, key_name: str, matches_name: str) -> DataFrame:
    """One row per comparable tag value of the rule's parent, with all its matches (Spark side)."""
    tags = dictionary.filter(F.col("parent_tag_code") == F.lit(rule.parent_code))
    key = parse_int(F.col("tag_value")) if rule.mode == "integer" else F.col("tag_value")
    return (
        tags.select(key.alias(key_name), F.struct("id", "tag_code", "parent_tag_code").alias("m"))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.array_sort(F.collect_list("m")).alias(matches_name))
    )


@dataclass(frozen=True)
class DictionaryRows:
    """A dictionary read once: its rows with integer and range readings of each value."""

    rows: list

    @classmethod
    def read(cls, dictionary: DataFrame, limit: int = MAX_BROADCAST_TAGS) -> "DictionaryRows | None":
        """Collect at most ``limit`` rows in one job; ``None`` when the dictionary is larger."""
        lo, hi = parse_range_bounds(F.col("tag_value"))
        rows = (
            dictionary.select(
                "id", "tag_code", "parent_tag_code", "tag_value", parse_int(F.col("tag_value")).alias("int_value"), lo.alias("lo"), hi.alias("hi")
            )
            .limit(limit + 1)
            .collect()
        )
        return None if len(rows) > limit else cls(rows)

    def lookup(self, spark, rule: TagRule, key_name: str, matches_name: str) -> DataFrame:
        """The rule's lookup table as a small local relation (broadcast without a build job)."""
        key_of = (lambda r: r.int_value) if rule.mode == "integer" else (lambda r: r.tag_value)
        groups: dict = {}
        for r in self.rows:
            if r.parent_tag_code == rule.parent_code and key_of(r) is not None:
                groups.setdefault(key_of(r), []).append((r.id, r.tag_code, r.parent_tag_code))
        key_type = "int" if rule.mode == "integer" else "string"
        schema = f"{key_name} {key_type}, {matches_name} {MATCH_TYPE}"
        return spark.createDataFrame([(k, sorted(v, key=lambda m: (m[0] is None, m[0]))) for k, v in groups.items()], schema)

    def lookup_map(self, rule: TagRule) -> Column | None:
        """The rule's lookup as a constant map, or ``None`` past ``MAX_INLINE_KEYS`` keys.

        The map is written as one JSON literal read by ``from_json``, which
        the optimizer folds into a constant.  Keys are text: integer keys
        are their decimal form, and the probe casts the cell's key the same
        way.
        """
        key_of = (lambda r: r.int_value) if rule.mode == "integer" else (lambda r: r.tag_value)
        groups: dict = {}
        for r in sorted(self.rows, key=lambda r: (r.id is None, r.id)):
            if r.parent_tag_code == rule.parent_code and key_of(r) is not None:
                groups.setdefault(str(key_of(r)), []).append({"id": r.id, "tag_code": r.tag_code, "parent_tag_code": r.parent_tag_code})
        if not groups or len(groups) > MAX_INLINE_KEYS:
            return None
        return F.from_json(F.lit(json.dumps(groups)), f"map<string,{MATCH_TYPE}>")

    def bands(self, parent: int) -> list:
        picked = [r for r in self.rows if r.parent_tag_code == parent and r.lo is not None and r.hi is not None]
        return sorted(picked, key=lambda r: (r.id is None, r.id))


def _band_rows(dictionary: DataFrame, parent: int) -> list:
    rows = (
        parse_range_values(dictionary.filter(F.col("parent_tag_code") == F.lit(parent)))
        .filter(F.col("lo").isNotNull())
        .select("id", "tag_code", "parent_tag_code", "lo", "hi")
        .orderBy("id")
        .limit(MAX_BROADCAST_TAGS + 1)
        .collect()
    )
    if len(rows) > MAX_BROADCAST_TAGS:
        raise ValueError(f"parent {parent} has more than {MAX_BROADCAST_TAGS} range tags")
    return rows


def unrolled_band_matches(age_col: str, bands: list) -> Column:
    """Bands ``[lo, hi)`` containing the integer column ``age_col``, in id order.

    One CASE arm per band, written as a single SQL expression of integer
    constants, so the whole test is generated code with no per-element lambda.
    """
    if not bands:
        return F.array().cast(MATCH_TYPE)
    empty = f"CAST(array() AS {MATCH_TYPE})"
    arms = [
        f"CASE WHEN {int(b.lo)} <= `{age_col}` AND `{age_col}` < {int(b.hi)} "
        f"THEN array(named_struct('id', CAST({int(b.id)} AS BIGINT), 'tag_code', CAST({int(b.tag_code)} AS BIGINT), "
        f"'parent_tag_code', CAST({int(b.parent_tag_code)} AS BIGINT))) ELSE {empty} END"
        for b in bands
    ]
    return F.expr(f"flatten(array({', '.join(arms)}))")


def _first_beyond(edges: list[int], value: Column) -> Column:
    """How many of the ascending ``edges`` are at most ``value``, by binary search."""
    array = F.from_json(F.lit(json.dumps(edges)), "array<int>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(edges).bit_length()))])
    # Each step is taken if the edge it leads to is not beyond the value; past the end there is none.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(array, at + step - 1) <= value, at + step).otherwise(at))


def band_matches(value: Column, bands: list) -> Column:
    """Bands ``[lo, hi)`` containing ``value``, as match structs in id order; none for a null value.

    Bands are sorted by their lower edge.  Two binary searches find the last band that begins at or before the
    value and the first one after which a band can still reach it.  Only the bands between are
    compared, so the work of a row doesn't grow with the number of bands.
    """
    ordered = sorted(bands, key=lambda b: b.lo)
    reach = list(accumulate((b.hi for b in ordered), max))
    fields = ("id", "tag_code", "parent_tag_code", "hi")
    literal = F.from_json(F.lit(json.dumps([{f: getattr(b, f) for f in fields} for b in ordered])), "array<struct<id:bigint,tag_code:bigint,parent_tag_code:bigint,hi:int>>")
    begun, over = _first_beyond([b.lo for b in ordered], value), _first_beyond(reach, value)
    near = F.slice(literal, over + 1, F.greatest(begun - over, F.lit(0)))
    hits = F.transform(F.filter(near, lambda b: value < b["hi"]), lambda b: F.struct(b["id"].alias("id"), b["tag_code"].alias("tag_code"), b["parent_tag_code"].alias("parent_tag_code")))
    return F.coalesce(F.when(value.isNotNull(), F.array_sort(hits)), F.array().cast(MATCH_TYPE))


def with_tag_matches(
    df: DataFrame,
    dictionary: DataFrame,
    rules: Sequence[TagRule],
    prefix: str = "_tm",
    columns: dict[str, Column] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Add one match-array column per rule; returns the frame and the column names.

    ``columns`` optionally maps a rule's column name to an expression (used
    when fields come from positions of a split line rather than named
    columns).  Match arrays are never null: no match gives an empty array.

    The dictionary is read once, in one small job that stops after
    ``MAX_BROADCAST_TAGS`` rows.  Within that bound every lookup is a local
    relation broadcast to the tasks; past it the lookups stay distributed
    and Spark joins them without a broadcast.
    """
    columns = columns or {}
    local = DictionaryRows.read(dictionary)
    spark = df.sparkSession
    out = df
    names = []
    for i, rule in enumerate(rules):
        name = f"{prefix}{i}"
        cell = columns.get(rule.column, F.col(rule.column))
        if rule.mode == "range":
            bands = local.bands(rule.parent_code) if local is not None else _band_rows(dictionary, rule.parent_code)
            age = parse_int(cell)
            if len(bands) <= MAX_UNROLLED_BANDS:
                age_col = f"{name}_age"
                out = out.withColumn(age_col, age).withColumn(name, unrolled_band_matches(age_col, bands)).drop(age_col)
            else:
                out = out.withColumn(f"{name}_age", age).withColumn(name, band_matches(F.col(f"{name}_age"), bands)).drop(f"{name}_age")
        else:
            key_name = f"{name}_key"
            inline = local.lookup_map(rule) if local is not None else None
            if inline is not None:
                hit = F.try_element_at(inline, _cell_key(cell, rule.mode).cast("string"))
                out = out.withColumn(name, F.coalesce(hit, F.array().cast(MATCH_TYPE)))
                names.append(name)
                continue
            if local is not None:
                lookup = F.broadcast(local.lookup(spark, rule, key_name, f"{name}_raw"))
            else:
                lookup = _lookup(dictionary, rule, key_name, f"{name}_raw")
            probe = f"{name}_probe"
            out = (
                out.withColumn(probe, _cell_key(cell, rule.mode))
                .join(lookup, F.col(probe) == F.col(key_name), "left")
                .withColumn(name, F.coalesce(F.col(f"{name}_raw"), F.array().cast(MATCH_TYPE)))
                .drop(probe, key_name, f"{name}_raw")
            )
        names.append(name)
    return out, names


def all_matches(match_cols: Sequence[str]) -> Column:
    """Every rule's matches in one array, sorted by dictionary id.

    ``sort_array`` orders the structs by their first field (``id``) with
    generated code; no per-element lambda is evaluated.
    """
    return F.sort_array(F.concat(*[F.col(c) for c in match_cols]))


def match_codes(match_cols: Sequence[str]) -> Column:
    """Matched tag codes (bigint) in dictionary id order."""
    return all_matches(match_cols).getField("tag_code")


def tag_string(match_cols: Sequence[str], sep: str = "_") -> Column:
    """Matched codes joined with '_' in id order; '' when nothing matches."""
    return F.array_join(match_codes(match_cols).cast("array<string>"), sep)


def slot_code(match_col: str) -> Column:
    """The rule's match with the lowest id (its slot value), or null."""
    return F.get(F.col(match_col), 0)["tag_code"]


def tag_records(
    df: DataFrame,
    dictionary: DataFrame,
    spec: Sequence[SpecLine],
    keep: Sequence[str] | None = None,
    columns: dict[str, Column] | None = None,
    with_slots: bool = False,
) -> DataFrame:
    """Rows with ``tags``; ``keep`` selects the carried columns (all by default).

    With ``with_slots`` it also adds one ``slot_<parent>`` column per rule
    holding the lowest-id matched code as a string (null when unmatched),
    which is what the models consume.
    """
    rules = spec_rules(spec)
    tagged, names = with_tag_matches(df, dictionary, rules, columns=columns)
    carried = list(keep) if keep is not None else list(df.columns)
    cols = [F.col(c) for c in carried] + [tag_string(names).alias("tags")]
    if with_slots:
        cols += [slot_code(n).cast("string").alias(slot_name(r.parent_code)) for n, r in zip(names, rules)]
    return tagged.select(*cols)


def slot_name(parent: int) -> str:
    return f"slot_{parent}"


def slot_columns(spec: Sequence[SpecLine]) -> list[str]:
    """Slot column names in slot order (spec parents, then the age bands)."""
    return [slot_name(r.parent_code) for r in spec_rules(spec)]


def explode_matches(df: DataFrame, keep: Sequence[str], match_cols: Sequence[str]) -> DataFrame:
    """One row per (row, match); a row without matches gives one row of nulls."""
    return df.select(*keep, F.explode_outer(all_matches(match_cols)).alias("m")).select(
        *keep, F.col("m.parent_tag_code").alias("parent_tag_code"), F.col("m.tag_code").alias("tag_code")
    )


def tag_by_value(df: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], keep: Sequence[str]) -> DataFrame:
    """Equality matches of spec columns (age parents excluded): one row per (row, match)."""
    rules = [r for r in spec_rules(spec) if r.mode != "range"]
    tagged, names = with_tag_matches(df, dictionary, rules)
    return explode_matches(tagged, keep, names)


def tag_by_range(df: DataFrame, bands: DataFrame, age_column: str, keep: Sequence[str], parent: int = BAND_PARENT) -> DataFrame:
    """Every band ``[lo, hi)`` containing the trimmed integer age: one row per (row, band)."""
    rule = TagRule(parent, age_column, "range")
    tagged, names = with_tag_matches(df, bands, [rule])
    return tagged.select(*keep, F.explode_outer(F.col(names[0])).alias("m")).select(*keep, F.col("m.tag_code").alias("tag_code"))


def tag_by_number(df: DataFrame, dictionary: DataFrame, rules: Sequence[TagRule], keep: Sequence[str]) -> DataFrame:
    """Integer matches (``'01'`` matches ``'1'``): one row per (row, match)."""
    tagged, names = with_tag_matches(df, dictionary, rules)
    return explode_matches(tagged, keep, names)


def tag_profiles(profiles: DataFrame, dictionary: DataFrame, rules: Sequence[TagRule] = PROFILE_RULES) -> DataFrame:
    """Customer profiles to ``(id, name, card_no, tags)``."""
    tagged, names = with_tag_matches(profiles, dictionary, rules)
    return tagged.select("id", "name", "card_no", tag_string(names).alias("tags"))
