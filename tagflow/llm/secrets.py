"""Secret scans: find credentials in text and tell live ones from copied examples.

Three patterns always count: assignments to a secret's name, cloud access keys
and long hexadecimal strings.  A wider pattern proposes further candidates
(long strings that mix digits and letters).  Whether such a candidate is
a credential shows in who holds it: a value seen with one or two owners is
specific to them, while one copied across many owners is an example from some
manual.  Owners are counted over the whole corpus by the candidate's hash.

The patterns run inside Spark's regular expression functions.  Those return
matches but no positions, so each text is also split at the same pattern: the
pieces between the matches give every match its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, capture group of the secret's value, least length of the value.
BASE_PATTERNS = (
    ("assign", ASSIGN, 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
# Long strings that mix digits and letters, as most issued tokens do.
CANDIDATE = ("owned", r"(?<![A-Za-z0-9_-])((?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,})", 1, 20)
MAX_OWNERS = 2
SPAN = "array<struct<start:int,kind_no:int,kind:string,end:int,value_hash:bigint>>"


def find_spans(text: Column, kind_no: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, as spans.

    ``start`` and ``end`` count code points, the end exclusive.  Matches whose
    value is shorter than ``least`` are dropped after matching.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), 0), F.regexp_extract_all(text, F.lit(pattern), group)
    matches = F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("size"), v.alias("value")))
    # The piece after the last match has no match of its own and is left out.
    steps = F.filter(
        F.zip_with(F.split(text, pattern, -1), matches, lambda piece, m: F.struct(F.length(piece).alias("gap"), m["size"].alias("size"), m["value"].alias("value"))),
        lambda step: step["size"].isNotNull(),
    )

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(step["value"]).alias("value_hash"))
        found = F.when(F.length(step["value"]) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, place, lambda done: done["found"])).otherwise(F.array().cast(SPAN))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per document with the spans of its credentials.

    ``base`` holds the spans of the three fixed patterns, ``added`` further
    long tokens that at most ``max_owners`` values of the ``owner`` column
    hold anywhere in the corpus.  ``n_live`` and ``n_examples`` divide all
    distinct values of a document by the same limit.

    A null or empty text has no spans.  A null owner counts as one owner.
    Repeated rows each get their own result.  Other columns are ignored.
    """
    text = F.col("text")
    kinds = [find_spans(text, i, *spec) for i, spec in enumerate(BASE_PATTERNS)]
    scanned = docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce("text", F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "owner", F.concat(*kinds).alias("base"), find_spans(text, len(BASE_PATTERNS), *CANDIDATE).alias("candidates")
    )
    rows = stage_table(scanned, "secrets")
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    found = rows.select("row", "owner", F.explode(F.concat("base", apart)).alias("span")).withColumn("value_hash", F.col("span.value_hash"))
    owners = found.select("value_hash", "owner").distinct().groupBy("value_hash").agg(F.count("*").alias("n_owners"))
    specific = F.col("n_owners") <= max_owners
    judged = (
        found.join(owners, "value_hash")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(specific & (F.col("span.kind_no") == len(BASE_PATTERNS)), F.col("span"))).alias("added"),
            F.size(F.collect_set(F.when(specific, F.col("value_hash")))).cast("long").alias("n_live"),
            F.size(F.collect_set(F.when(~specific, F.col("value_hash")))).cast("long").alias("n_examples"),
        )
    )
    none = F.array().cast(SPAN)
    return rows.join(judged, "row", "left").select(
        "doc_id", "base", F.coalesce("added", none).alias("added"), F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples")
    )


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in BASE_PATTERNS],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.concat("base", "added")).alias("spans"),
        "n_live",
        "n_examples",
    )
