"""Aggregate reports over the attempt history, profiles and tags.

All reports are single-pass aggregations with map-side partial aggregation,
so a key that holds a large share of the rows (the group contract, the main
batch number, the main branch) is combined inside each task before the
shuffle.  Reports that count *attempts* first drop exact re-deliveries: re-delivered
rows are exact copies repeating the row counter ``mios_trans_code``, so a
distinct over the counter and the few columns a report needs removes them
with a hash aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.functions.labels import binary_label
from tagflow.functions.numbers import parse_double, parse_int, parse_long
from tagflow.functions.text import java_trim
from tagflow.operators.tagging import PROFILE_RULES, match_codes, spec_rules, with_tag_matches
from tagflow.sources.config import SpecLine
from tagflow.sources.tables import drop_header_rows

ROW_ID = "mios_trans_code"


def status(col: str = "trans_stat"):
    """Trimmed status read as an integer (' 2' and '02' give 2; junk gives null)."""
    return parse_int(col)


def valid_amount(col: str = "trans_amnt"):
    """Trimmed amount as a number; blank, junk and negative amounts are null (missing)."""
    x = parse_double(col)
    return F.when(x >= 0, x)


def debit_month(col: str = "trans_code"):
    """First six characters of the transaction code (yyyyMM)."""
    return F.substring(F.col(col), 1, 6)


def unique_attempts(attempts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Header rows dropped and exact re-deliveries collapsed, keeping ``columns``.

    Re-delivered rows are exact copies that repeat the row counter, so
    distinct (row counter, needed columns) collapses them; it runs as a hash
    aggregation with map-side combining, and the near-unique counter spreads
    the shuffle evenly.
    """
    return drop_header_rows(attempts).select(ROW_ID, *[c for c in columns if c != ROW_ID]).distinct()


def status_mix_by_branch(attempts: DataFrame) -> DataFrame:
    """Share of each outcome per (managing branch, bank); null status is its own group.

    The share's denominator is a window over the aggregated counts (a few
    rows per branch and bank), not over the attempts.
    """
    rows = unique_attempts(attempts, ["mgr_branch_no", "bank_code", "trans_stat"]).select("mgr_branch_no", "bank_code", status().alias("status"))
    counts = rows.groupBy("mgr_branch_no", "bank_code", "status").agg(F.count(F.lit(1)).alias("attempts"))
    total = F.sum("attempts").over(Window.partitionBy("mgr_branch_no", "bank_code"))
    return counts.select("mgr_branch_no", "bank_code", "status", "attempts", (F.col("attempts") / total).alias("share"))


def monthly_failure_reasons(attempts: DataFrame, statuses: Sequence[int] = (2, 3, 4, 5)) -> DataFrame:
    """Failed attempts, their amount total and missing amounts per (debit month, status)."""
    rows = unique_attempts(attempts, ["trans_code", "trans_stat", "trans_amnt"]).select(
        debit_month().alias("month"), status().alias("status"), valid_amount().alias("amount")
    ).filter(F.col("status").isin(*statuses))
    return rows.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("failures"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_total"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
    )


def customer_attempt_history(attempts: DataFrame) -> DataFrame:
    """Per customer: attempts, successes, first and last month, latest outcome."""
    rows = unique_attempts(attempts, ["cust_no", "trans_stat", "trans_code"]).select(
        "cust_no",
        status().alias("status"),
        debit_month().alias("month"),
        parse_long(ROW_ID).alias("counter"),
    )
    return rows.groupBy("cust_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 1).alias("successes"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.max_by(F.col("status"), F.col("counter")).alias("last_status"),
    )


def late_deliveries(attempts: DataFrame) -> DataFrame:
    """Rows generated after their debit month, with the number of months late."""
    rows = drop_header_rows(attempts)
    d = debit_month()
    d_ok = d.rlike(r"^[0-9]{6}$")
    d_year, d_mon = F.substring(d, 1, 4).cast("int"), F.substring(d, 5, 2).cast("int")
    g = F.try_to_date(F.col("generate_date"), "yyyy-MM-dd")
    g_ok = F.col("generate_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & g.isNotNull()
    valid = d_ok & (d_mon >= 1) & (d_mon <= 12) & g_ok
    months_late = (F.year(g) * 12 + F.month(g)) - (d_year * 12 + d_mon)
    out = rows.select(
        ROW_ID,
        "trans_code",
        F.when(valid, d).alias("debit_month"),
        F.when(valid, F.date_format(g, "yyyyMM")).alias("generate_month"),
        F.when(valid, months_late).cast("int").alias("months_late"),
    )
    return out.filter(F.col("months_late") > 0)


def contract_amount_totals(attempts: DataFrame) -> DataFrame:
    """Per contract: attempts, successes, collected amount and distinct customers."""
    rows = unique_attempts(attempts, ["cntr_no", "cust_no", "trans_stat", "trans_amnt"]).select(
        "cntr_no", "cust_no", status().alias("status"), valid_amount().alias("amount")
    )
    return rows.groupBy("cntr_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 1).alias("successes"),
        F.coalesce(F.sum(F.when(F.col("status") == 1, F.col("amount"))), F.lit(0.0)).alias("collected"),
        F.countDistinct("cust_no").alias("customers"),
    )


def monthly_success_rate_by_branch(attempts: DataFrame) -> DataFrame:
    """Success rate per (managing branch, debit month)."""
    rows = unique_attempts(attempts, ["mgr_branch_no", "trans_code", "trans_stat"]).select(
        "mgr_branch_no", debit_month().alias("month"), status().alias("status")
    )
    return rows.groupBy("mgr_branch_no", "month").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 1).alias("successes")
    ).withColumn("success_rate", F.col("successes") / F.col("attempts"))


def tag_success_rates(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """Per matched tag: rows carrying it, successes and success rate (repeats count each time).

    A success is a status that reads as the number 1 ('1', ' 1', '01', '1.0').
    """
    rows = drop_header_rows(attempts).select("trans_stat", "user_age", *[s.column for s in spec])
    tagged, names = with_tag_matches(rows, dictionary, spec_rules(spec))
    exploded = tagged.select(
        F.explode(F.array_distinct(match_codes(names))).alias("tag_code"),
        binary_label("trans_stat").cast("int").alias("ok"),
    )
    counts = exploded.groupBy("tag_code").agg(F.count(F.lit(1)).alias("rows"), F.sum("ok").cast("bigint").alias("successes"))
    tags = dictionary.groupBy("tag_code").agg(
        F.min_by("parent_tag_code", "id").alias("parent_tag_code"), F.min_by("tag_value", "id").alias("tag_value")
    )
    # The dictionary side is small in practice, but its size is not checked
    # here, so Spark's size-based join selection decides on broadcasting.
    return counts.join(tags, "tag_code").select(
        "tag_code", "parent_tag_code", "tag_value", "rows", "successes", (F.col("successes") / F.col("rows")).alias("success_rate")
    )


def profile_tag_counts(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Profiles per profile tag, every dictionary tag listed (0 when none)."""
    tagged, names = with_tag_matches(profiles, dictionary, PROFILE_RULES)
    exploded = tagged.select(F.explode(F.array_distinct(match_codes(names))).alias("tag_code"))
    counts = exploded.groupBy("tag_code").agg(F.count(F.lit(1)).alias("profiles"))
    tags = dictionary.groupBy("tag_code").agg(
        F.min_by("parent_tag_code", "id").alias("parent_tag_code"), F.min_by("tag_value", "id").alias("tag_value")
    )
    return tags.join(counts, "tag_code", "left").select(
        "tag_code", "parent_tag_code", "tag_value", F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles")
    )


def tag_cooccurrence(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """Rows carrying each unordered pair of distinct tags.

    A row carries at most one tag per rule, so it yields at most
    ``r*(r-1)/2`` pairs (21 for seven rules); pairs are generated inside the
    row and counted with partial aggregation.
    """
    rows = drop_header_rows(attempts).select("user_age", *[s.column for s in spec])
    tagged, names = with_tag_matches(rows, dictionary, spec_rules(spec))
    codes = F.array_sort(F.array_distinct(match_codes(names)))
    with_codes = tagged.select(codes.alias("c"))
    pairs = F.flatten(
        F.transform(
            F.col("c"),
            lambda a, i: F.transform(F.slice(F.col("c"), i + 2, F.greatest(F.size("c") - i - 1, F.lit(0))), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    return (
        with_codes.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def feature_label_counts(attempts: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine]) -> DataFrame:
    """Rows per (slot parent, slot code, status): the counts behind a Naive Bayes model."""
    rules = spec_rules(spec)
    rows = drop_header_rows(attempts).select("trans_stat", "user_age", *[s.column for s in spec])
    tagged, names = with_tag_matches(rows, dictionary, rules)
    slots = F.array(
        *[F.struct(F.lit(r.parent_code).cast("bigint").alias("parent_tag_code"), F.get(F.col(n), 0)["tag_code"].alias("tag_code")) for r, n in zip(rules, names)]
    )
    exploded = tagged.select(status().alias("status"), F.explode(slots).alias("s"))
    return exploded.groupBy(F.col("s.parent_tag_code").alias("parent_tag_code"), F.col("s.tag_code").alias("tag_code"), "status").agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_value_cardinality(attempts: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per column, one scan for all columns.

    The columns are unpivoted and one estimator runs per column group: a
    single aggregate with one register set, instead of one wide aggregation
    buffer holding every column's registers.
    """
    rows = drop_header_rows(attempts)
    cells = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell")
    ).select("cell.column_name", "cell.value")
    return cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("estimate"))


def approx_amount_quantiles(attempts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles per outcome (rank error about ``1/accuracy`` of n)."""
    rows = drop_header_rows(attempts).select(status().alias("status"), valid_amount().alias("amount"))
    rows = rows.filter(F.col("status").between(1, 5) & F.col("amount").isNotNull())
    agg = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("status", "n", F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z")).select(
        "status", F.explode("z").alias("e"), "n"
    ).select("status", F.col("e.q").alias("q"), "n", F.col("e.value").alias("value"))


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(name, rows)`` for each named table; each count is one aggregation."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Bank reply code expected for each debit outcome: 0 awaiting reply, 1 success,
# 2 insufficient funds, 3 holder name mismatch, 4 bad account state; a failed
# last attempt (5) carries no reply code.
EXPECTED_REPLY = {0: "9999", 1: "0000", 2: "3008", 3: "3031", 4: "3057", 5: None}


def reply_code_consistency(attempts: DataFrame) -> DataFrame:
    """Rows per (status, bank reply code) and whether the pair is the expected one.

    ``status`` is the trimmed integer status; ``bank_trans_stat`` is the
    trimmed reply code.  ``consistent`` is null for a status with no
    expected reply (unreadable or unknown).  Exact re-deliveries count once.
    """
    rows = unique_attempts(attempts, ["trans_stat", "bank_trans_stat"]).select(
        status().alias("status"), java_trim(F.col("bank_trans_stat")).alias("bank_trans_stat")
    )
    counts = rows.groupBy("status", "bank_trans_stat").agg(F.count(F.lit(1)).alias("rows"))
    known = F.col("status").isin(*EXPECTED_REPLY)
    expected = F.try_element_at(
        F.create_map(*[x for k, v in EXPECTED_REPLY.items() if v is not None for x in (F.lit(k), F.lit(v))]), F.col("status")
    )
    return counts.select(
        "status",
        "bank_trans_stat",
        "rows",
        F.when(known, expected).alias("expected_reply"),
        F.when(known, F.col("bank_trans_stat").eqNullSafe(expected)).alias("consistent"),
    )


def success_by_attempt_order(attempts: DataFrame) -> DataFrame:
    """Success rate by the order of an attempt among its customer's attempts.

    Unique attempts with an integer row counter are numbered per customer
    in counter order (``attempt_no`` 1, 2, ...); the report gives attempts,
    successes and success rate per attempt number.  The numbering is
    skew-safe (:func:`tagflow.operators.profiles.number_within_groups`): the
    group contract's customer, with a tenth of all rows, is split across
    tasks.
    """
    from tagflow.operators.profiles import number_within_groups

    rows = unique_attempts(attempts, ["cust_no", "trans_stat"]).select(
        "cust_no", ROW_ID, parse_long(ROW_ID).alias("counter"), status().alias("status")
    ).filter(F.col("counter").isNotNull())
    # Counters such as '0001' and '1' read equal; their text, then the status, orders them.
    numbered = number_within_groups(rows, "cust_no", "counter", tie_break=[ROW_ID, "status"])
    return numbered.groupBy(F.col("member_no").alias("attempt_no")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 1).alias("successes")
    ).withColumn("success_rate", F.col("successes") / F.col("attempts"))
