"""URL filtering: explicit rules first, a model on the look of the URL for the rest.

Rules name a host and a path prefix and decide every URL they fit.  Other URLs
are judged by gradient-boosted trees on lexical features (length, depth, digit
ratio, entropy, parameter counts and the block rate of the host's suffix),
trained on URLs whose verdict is known.  Features and predictions stay inside
Spark's own expressions and ML library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import lower_ascii, stage_table

FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio",
    "hyphens", "entropy", "n_params", "suffix_block_rate",
)
SMOOTHING = 10.0  # labelled URLs a suffix needs before its own rate outweighs the overall one
TRAINING_ROWS = 50_000  # per verdict; the model is small, so more rows change nothing

# Words that, as a whole part of a host name, mark an unwanted site.
UNWANTED_HOST_WORDS = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "porn", "spam", "warez", "xxx")


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of ``(verdict, host, path prefix)`` that fits, and its verdict (both null if none)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, prefix in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(rule_host + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Bits per character of a text's own character frequencies (0 for an empty one)."""
    n = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    bits = F.aggregate(F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return F.when(n > 0, bits).otherwise(0.0)


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that one URL gives by itself; needs ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    counted = {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": entropy(url),
        "n_params": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
    }
    return urls.withColumns({name: value.cast("double") for name, value in counted.items()} | {"suffix": F.substring_index("host", ".", -2)})


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], unwanted_words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Verdict ``allow`` or ``block`` for the ``url`` of each ``page_id``.

    Rules decide where they fit (the longest wins).  The model learns from
    URLs with a known verdict: those whose host carries an unwanted word
    (block) and the others that a rule allows.  URLs that a rule blocks are
    left out, since such rules follow policy and not the look of a URL.

    A null URL, or one without ``://``, has an empty host and path, fits no
    rule and is judged by the model.  When one of the two verdicts has no
    example at all, the model's verdict is ``allow``.  Repeated rows are judged
    alike; other columns are ignored.
    """
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    unwanted = F.col("host").rlike(r"(^|[.-])(" + "|".join(unwanted_words) + r")([.-]|$)")
    label = F.when(unwanted, 1.0).when(ruled == "allow", 0.0)
    rows = stage_table(with_lexical_features(parsed.withColumns({"rule": rule, "ruled": ruled, "label": label})), "urls")

    known = rows.filter("label is not null")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    result = ["page_id", "host", "path", "rule"]
    if len(totals) < 2:
        return rows.select(*result, F.coalesce("ruled", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("block_score"))

    overall = totals[1.0] / sum(totals.values())
    rates = known.groupBy("suffix").agg(((F.sum("label") + SMOOTHING * overall) / (F.count("*") + SMOOTHING)).alias("suffix_block_rate"))
    rated = rows.join(rates, "suffix", "left").fillna(overall, ["suffix_block_rate"])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated)
    # A row's share of the bounded sample depends on its URL alone, so reruns train the same model.
    share = F.when(F.col("label") == 1, min(1.0, TRAINING_ROWS / totals[1.0])).otherwise(min(1.0, TRAINING_ROWS / totals[0.0]))
    sample = vectors.filter(F.col("label").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000))
    weight = F.when(F.col("label") == 1, 0.5 / totals[1.0]).otherwise(0.5 / totals[0.0]) * sum(totals.values())
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxDepth=4, maxIter=12, seed=7)
    model = trees.fit(sample.select("features", "label", weight.alias("weight")))
    score = vector_to_array("probability")[1]
    return model.transform(vectors).select(
        *result, F.coalesce("ruled", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score")
    )
