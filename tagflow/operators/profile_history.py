"""Versions of customer profiles over time, the tags they gain and lose, and the profile known on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.operators.profiles import card_key, join_by_card
from tagflow.operators.quality import DATE_PATTERN
from tagflow.operators.tagging import PROFILE_RULES, TagRule, match_codes, with_tag_matches
from tagflow.sources.tables import drop_header_rows

PROFILE_FIELDS = (
    "name", "user_age", "user_sex", "card_type", "card_no", "user_address", "marital", "education", "profession",
    "vocation", "insurance_type", "accord", "custom_level", "insurance_level", "insurance_channel",
)


def _versions(exports: DataFrame) -> DataFrame:
    """Runs of equal successive exports of an id; ``known`` is the version that the first row already has, if any."""
    by_id = Window.partitionBy("id")
    order = by_id.orderBy("exported_at", F.col("export_id").asc_nulls_first())
    profile = F.struct(*PROFILE_FIELDS)
    starts = exports.withColumn("changed", ~F.lag(profile).over(order).eqNullSafe(profile)).filter("changed")
    number = F.row_number().over(order) + F.coalesce(F.max("known").over(by_id), F.lit(1)) - 1
    valid_to = F.lead("exported_at").over(order)
    return starts.select(
        "id",
        number.cast("int").alias("version"),
        *PROFILE_FIELDS,
        F.col("exported_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.lead("id").over(order).isNull().alias("is_current"),
    )


def profile_history(exports: DataFrame) -> DataFrame:
    """Every version of each profile with its validity range.

    Exports are ordered by time, then by number; copies of an exported row count once.  A new version starts when any
    field differs from the export before, so a profile that returns to earlier values starts one too.
    """
    rows = exports.select("id", "exported_at", "export_id", *PROFILE_FIELDS).distinct()
    return _versions(rows.withColumn("known", F.lit(None).cast("int")))


def merge_profile_history(history: DataFrame, exports: DataFrame) -> DataFrame:
    """The history after later export runs.  Merging a run twice changes nothing.

    Only current versions are compared; closed ones stay as they are.  Exports that are not later than
    an id's current version are known already and are skipped, so runs must be merged in the order of their time.
    """
    current = history.filter("is_current").select(
        "id", F.col("valid_from").alias("exported_at"), F.lit(None).cast("bigint").alias("export_id"), *PROFILE_FIELDS, F.col("version").alias("known")
    )
    rows = exports.select("id", "exported_at", "export_id", *PROFILE_FIELDS).distinct()
    later = rows.join(current.select("id", F.col("exported_at").alias("since")), "id", "left").filter("since is null or exported_at > since")
    changed = _versions(current.unionByName(later.drop("since").withColumn("known", F.lit(None).cast("int"))))
    return history.filter("not is_current").unionByName(changed)


def profile_tag_changes(history: DataFrame, dictionary: DataFrame, rules: Sequence[TagRule] = PROFILE_RULES) -> DataFrame:
    """``(id, version, changed_at, tag_code, change)``: tags that a version has 'added' to or 'removed' from those before it."""
    tagged, names = with_tag_matches(history, dictionary, rules)
    codes = tagged.select("id", "version", "valid_from", F.array_distinct(match_codes(names)).alias("codes"))
    before = F.lag("codes").over(Window.partitionBy("id").orderBy("version"))
    steps = codes.withColumn("before", F.coalesce(before, F.array().cast("array<bigint>")))

    def changes(tags, change: str):
        return F.transform(tags, lambda t: F.struct(t.alias("tag_code"), F.lit(change).alias("change")))

    every = F.concat(changes(F.array_except("codes", "before"), "added"), changes(F.array_except("before", "codes"), "removed"))
    return steps.select("id", "version", F.col("valid_from").alias("changed_at"), F.explode(every).alias("c")).select(
        "id", "version", "changed_at", "c.tag_code", "c.change"
    )


def profile_at_debit(attempts: DataFrame, exports: DataFrame) -> DataFrame:
    """Each attempt with the last profile exported before its debit day, so that no later knowledge gets in.

    An identity number's exports are gathered first, a few for each run.  The join then adds one row to each attempt,
    however many attempts a customer has, and the attempt picks the export for its day.  Attempts without a real
    debit day or a matching export get nulls.
    """
    known = exports.withColumn("card_key", card_key("card_no")).filter("card_key <> ''")
    cards = known.groupBy("card_key").agg(F.collect_set(F.struct("exported_at", "export_id", "user_age", "marital")).alias("exports"))
    date = F.col("plnmio_date")
    day = F.when(date.rlike(DATE_PATTERN), F.try_to_date(date, "yyyy-MM-dd")).cast("timestamp_ntz")
    rows = drop_header_rows(attempts).select("mios_trans_code", "trans_code", day.alias("day"), card_key("bankacc_id_no").alias("card_key"))
    last = F.array_max(F.filter("exports", lambda e: e["exported_at"] <= F.col("day")))
    found = join_by_card(rows, cards, ["trans_code", "mios_trans_code"]).withColumn("last", last)
    return found.select("mios_trans_code", "trans_code", "last.export_id", "last.exported_at", "last.user_age", "last.marital")
