"""Corpus-wide line de-duplication over levelled, sorted runs of line hashes.

Lines are remembered as sorted runs: tables of line hashes, each with the
number of documents that hold the line and the document that owns it.  Each
batch of documents is merged against the runs by an anti-join.  Lines that the
runs lack get their owner from the batch; known lines only add to the
count.  The batch's own run then joins the first level.  When a level is full,
its runs are compacted into one run of the next level, so the number of runs
stays logarithmic in the number of batches.

Batches go from the largest document ids down.  The first document to bring a
line is then the one that keeps it.  A common line (held by enough documents)
is removed everywhere else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import SPACE_CHARS, lower_ascii, stage_table

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3
KEY = ["h1", "h2"]


class LineRuns:
    """Levels of sorted runs with the columns ``h1, h2, n_docs, owner``."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Merge a batch of ``doc_id, h1, h2`` whose ids lie below those of earlier batches."""
        own = lines.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("owner"))
        if self.levels:
            known = _merge(self.runs()).select(*KEY).hint("merge")
            fresh = own.join(known, KEY, "left_anti")
            seen = own.join(known, KEY, "left_semi").withColumn("owner", F.lit(None).cast("bigint"))
            own = fresh.unionByName(seen)
        self._store(own, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stage_table(run.repartitionByRange(*KEY).sortWithinPartitions(*KEY), f"line_run_{level}"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._store(_merge(full), level + 1)

    def common(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with their owner."""
        return _merge(self.runs()).filter(F.col("n_docs") >= min_docs)


def _merge(runs: list[DataFrame]) -> DataFrame:
    """Runs combined into one row per line: counts add up, the owner stays."""
    return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text without outer white space, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACE_CHARS)))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Documents without their common lines, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents stays only in the largest ``doc_id`` that holds
    it (there as often as it occurs).  Other lines stay in order.  All columns
    are kept; ``text`` and columns with the names of the counts are replaced.

    A null or empty text is one empty line.  Rows that share an id count as one
    document.  Rows with a null id count for no line and lose none.
    """
    text = F.coalesce("text", F.lit(""))
    exploded = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    keyed = exploded.withColumn("key", line_key(F.col("line"))).filter(F.length("key") >= min_chars)
    # Two hashes with different seeds identify a line.
    hashed = keyed.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = stage_table(hashed, "line_hashes")

    span = lines.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).first()
    runs = LineRuns()
    if span["most"] is not None:
        width = (span["most"] - span["least"]) // batches + 1
        for top in range(span["most"], span["least"] - 1, -width):
            runs.add(lines.filter((F.col("doc_id") <= top) & (F.col("doc_id") > top - width)))
        common = runs.common(min_docs).select(*KEY, "owner")
        drops = lines.join(common, KEY).filter("doc_id <> owner").groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("drops"))
    else:
        drops = lines.groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("drops")).limit(0)

    # Working columns carry a leading underscore, so that columns of the documents stay apart.
    drops = drops.select(F.col("doc_id"), F.col("text_hash").alias("_hash"), F.col("drops").alias("_drops"))
    marked = docs.withColumn("_hash", F.xxhash64(text)).join(drops, ["doc_id", "_hash"], "left")
    split = marked.withColumns({"_lines": F.split(text, "\n", -1), "_drops": F.coalesce("_drops", F.array().cast("array<int>"))})
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    kept = F.when(F.size("_drops") > 0, F.transform(stay, lambda i: F.get("_lines", i))).otherwise(F.col("_lines"))
    return split.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_drops").cast("long").alias("n_dropped"),
    )
