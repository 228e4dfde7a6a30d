"""Reports for collecting premiums: arrears, customers at risk, drift of the predictions, faults of deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.functions.labels import binary_label
from tagflow.functions.numbers import parse_long
from tagflow.functions.text import java_trim
from tagflow.operators.quality import ATTEMPT_KEY, ROW_ID, dedupe_attempts
from tagflow.operators.reports import customer_attempt_history, debit_month, status, valid_amount
from tagflow.operators.tagging import TagRule, spec_rules, with_tag_matches
from tagflow.sources.config import SpecLine
from tagflow.sources.lines import data_lines
from tagflow.sources.tables import drop_header_rows

WIDTH = 53
# Positions of fields in a delivery line.
TRANS_CODE, SEQUENCE, BRANCH, AMOUNT, CUSTOMER, REPLY, TX_NO, EDUCATION = 2, 5, 18, 26, 27, 35, 40, 45
PAYOUT = "42"


def contracts_in_arrears(attempts: DataFrame) -> DataFrame:
    """Contracts whose latest month is unpaid, with the open months and amount.

    Corrections replace what they correct, and payouts don't count.  Attempts are first summed up by contract and month, so
    a contract with a large share of all attempts comes down to a few rows inside each task.  A month is paid if any
    of its attempts succeeded; what is open are the months after the last paid one.
    """
    # The rows to pick from are shuffled whole, so they bring only what is read below.
    needed = attempts.select(*ATTEMPT_KEY, ROW_ID, "trans_bat_seq", "cntr_no", "trans_stat", "trans_amnt")
    rows = dedupe_attempts(needed).filter(~java_trim(F.col("trans_bat_seq")).eqNullSafe(PAYOUT) & F.col("cntr_no").isNotNull())
    last = F.struct(parse_long(ROW_ID).alias("counter"), F.coalesce(valid_amount(), F.lit(0.0)).alias("amount"), status().alias("status"))
    months = rows.groupBy("cntr_no", debit_month().alias("month")).agg(
        F.count("*").alias("attempts"), F.coalesce(F.bool_or(status() == 1), F.lit(False)).alias("paid"), F.max(last).alias("last")
    )
    contracts = months.groupBy("cntr_no").agg(
        F.max(F.when(F.col("paid"), F.col("month"))).alias("paid_month"),
        F.collect_list(F.struct("month", "attempts", "last")).alias("months"),
    )
    open_months = F.filter("months", lambda m: F.col("paid_month").isNull() | (m["month"] > F.col("paid_month")))
    due = contracts.withColumn("open", F.array_sort(open_months)).filter(F.size("open") > 0)
    return due.select(
        "cntr_no",
        F.get("open", F.lit(0))["month"].alias("unpaid_since"),
        F.size("open").alias("unpaid_months"),
        F.aggregate("open", F.lit(0).cast("bigint"), lambda total, m: total + m["attempts"]).alias("attempts"),
        F.aggregate("open", F.lit(0.0), lambda total, m: total + m["last"]["amount"]).alias("open_amount"),
        F.element_at("open", -1)["last"]["status"].alias("last_status"),
    )


def customers_at_risk(scored: DataFrame, attempts: DataFrame) -> DataFrame:
    """Customers with a predicted failure among their new debits, the amount at risk and their record so far.

    ``scored`` has ``line``, ``fields`` and ``predict_label``; lines with equal text count once.
    """
    lines = scored.select("line", "fields", "predict_label").distinct()
    failed = F.col("predict_label") == 0.0
    amount = F.coalesce(valid_amount(F.get("fields", F.lit(AMOUNT))), F.lit(0.0))
    risks = lines.groupBy(F.get("fields", F.lit(CUSTOMER)).alias("cust_no")).agg(
        F.count("*").alias("lines"), F.count_if(failed).alias("predicted_failures"), F.sum(F.when(failed, amount)).alias("amount_at_risk")
    )
    past = customer_attempt_history(attempts).select("cust_no", F.col("attempts").alias("past_attempts"), F.col("successes").alias("past_successes"), "last_status")
    joined = risks.filter("predicted_failures > 0").join(past, "cust_no", "left")
    return joined.fillna(0, ["past_attempts", "past_successes"])


def expected_collections(lines: DataFrame) -> DataFrame:
    """Amount due and expected per branch and debit month, from lines with ``fields`` and their ``chance`` of success."""
    amount = F.coalesce(valid_amount(F.get("fields", F.lit(AMOUNT))), F.lit(0.0))
    return lines.groupBy(
        F.get("fields", F.lit(BRANCH)).alias("mgr_branch_no"), F.substring(F.get("fields", F.lit(TRANS_CODE)), 1, 6).alias("month")
    ).agg(F.count("*").alias("lines"), F.sum(amount).alias("amount_due"), F.sum(amount * F.col("chance")).alias("expected_amount"))


def score_drift_by_month(scored: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per debit month of the scored lines: the share of predicted failures against the share of real ones in the history."""
    new = scored.groupBy(F.substring(F.get("fields", F.lit(TRANS_CODE)), 1, 6).alias("month")).agg(
        F.count("*").alias("scored_lines"), F.count_if(F.col("predict_label") == 0.0).alias("predicted_failures")
    )
    past = drop_header_rows(attempts).groupBy(debit_month().alias("month")).agg(
        F.count("*").alias("history_rows"), F.count_if(binary_label("trans_stat") == 0).alias("history_failures")
    )
    joined = new.join(past, "month", "left").fillna(0, ["history_rows", "history_failures"])
    shares = joined.withColumns(
        {
            "predicted_share": F.col("predicted_failures") / F.col("scored_lines"),
            "history_share": F.when(F.col("history_rows") > 0, F.col("history_failures") / F.col("history_rows")),
        }
    )
    return shares.select(
        "month", "scored_lines", "predicted_failures", "predicted_share", "history_rows", "history_failures", "history_share",
        (F.col("predicted_share") - F.col("history_share")).alias("drift"),
    )


def untagged_values(lines: DataFrame, dictionary: DataFrame, spec: Sequence[SpecLine], width: int = WIDTH) -> DataFrame:
    """Values in delivery lines that the dictionary has no tag for, with the lines that hold them.

    Each spec column is looked up under its parent, the age column among the age bands.
    """
    rules = spec_rules(spec)
    column = {s.column: s for s in spec}
    whole = data_lines(lines).filter(F.col("field_count") == width)
    cells = {r.column: F.get("fields", F.lit(column[r.column].position)) for r in rules if r.column in column}
    rules = [r for r in rules if r.column in cells]
    tagged, names = with_tag_matches(whole.select("line_id", "fields"), dictionary, rules, columns=cells)

    def missing(rule: TagRule, name: str):
        cell = F.struct(
            F.lit(rule.parent_code).cast("bigint").alias("parent_tag_code"),
            F.lit(column[rule.column].column_name).alias("column_name"),
            java_trim(cells[rule.column]).alias("tag_value"),
        )
        return F.when(F.size(name) == 0, cell)

    found = tagged.select(F.explode(F.array_compact(F.array(*[missing(r, n) for r, n in zip(rules, names)]))).alias("v"))
    counts = found.groupBy("v").agg(F.count("*").alias("lines"))
    return counts.select("v.*", "lines", (F.col("lines") / whole.agg(F.count("*")).scalar()).alias("share"))


def repair_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``field_count``, ``repair`` (what was mended) and ``fixed_line`` (null where nothing helps).

    Two faults are known: the two bank reply fields are missing, and a stray tab behind the education adds an empty field.
    A repair holds only if the field taken out is empty and the transaction number then stands in its place.
    """
    data = data_lines(lines)
    fields, count = F.col("fields"), F.col("field_count")
    short, long = count.isin(WIDTH - 2, WIDTH - 1), count.isin(WIDTH + 1, WIDTH - 1)
    replied = F.when(short, F.concat(F.slice(fields, 1, REPLY), F.array(F.lit(""), F.lit("")), F.slice(fields, REPLY + 1, WIDTH))).otherwise(fields)
    stray = EDUCATION + 1
    data = data.withColumn("replied", replied)
    fixed = F.when(long, F.concat(F.slice("replied", 1, stray), F.slice("replied", stray + 2, WIDTH))).otherwise(F.col("replied"))
    sound = (~long | (F.get("replied", F.lit(stray)) == "")) & F.get("fixed", F.lit(TX_NO)).rlike(r"\A[0-9]+\z")
    kind = F.when(count == WIDTH, "none").when(~(short | long) | ~sound, "failed").when(short & long, "both").when(short, "reply").otherwise("tab")
    done = data.withColumn("fixed", fixed).withColumn("repair", kind)
    return done.select(*lines.columns, "field_count", "repair", F.when(F.col("repair") != "failed", F.array_join("fixed", "\t")).alias("fixed_line"))
