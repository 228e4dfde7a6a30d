"""Near-duplicate detection with min-max hashing.

A document is the set of its word shingles.  Each hash function contributes two
values to the document's signature, the smallest and the largest hash of the
set.  Both agree between two sets with a chance equal to their Jaccard
similarity, so half as many hash functions are evaluated for a signature of
the same length.  Bands of the signature put similar documents into common
buckets.

Within a bucket documents are not paired with each other.  All are compared
with the smallest one, and links found so far merge into components.  Buckets
that still hold several components are put together around common central
members.  Such a group is described by the shingles that most of its members
hold, and each member by its differences from these.  Members close to the
centre are all linked with the closest one.  Any other link needs differences that
both members share, so the group is split by shared differences.  Each part has at
most half of the members and is treated in the same way, until parts are small
enough to be compared in pairs.  Two bits of every signature value travel with a
member, and a pair whose bits differ too often for the similarity is dropped
before its sets are read.  Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import KEY_PARTS, stage_table, with_group_values
from tagflow.llm.components import connected_components
from tagflow.llm.shingles import U64, mix, shingle_sets, text_slices

WORDS = 5
PERCENT = 80
# 70 bands of 8 values from 280 hash functions.  Two sets with a similarity of 0.8
# share no band with a chance of 3 in a million, at 0.3 they share one with 0.5 %.
BANDS, ROWS = 70, 8
# Groups of up to this many members are compared in pairs, larger ones are split first.
FEW = 8
# Members of a bucket that share one copy of its values; the copies then add one row in a hundred.
SHARE = 100
# Words that hold one bit of every signature value; a sketch has two such rows of words.
SKETCH_WORDS = -(-BANDS * ROWS // 64)

SIGNATURE = "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, bands array<bigint>, sketch array<bigint>"


def signature_values(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Smallest and largest hashes (texts x values) of successive non-empty shingle sets."""
    functions = BANDS * ROWS // 2
    factors = mix(np.arange(1, functions + 1, dtype=U64)) | U64(1)
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
    values = np.empty((len(counts), 2 * functions), U64)
    for i, factor in enumerate(factors):
        hashed = (shingles * factor) >> U64(32)
        values[:, i] = np.minimum.reduceat(hashed, begins)
        values[:, functions + i] = np.maximum.reduceat(hashed, begins)
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """Band keys (texts x bands) of signatures."""
    keys = np.repeat(mix(np.arange(BANDS, dtype=U64) + U64(1 << 40))[None, :], len(values), 0)
    rows = values.reshape(len(values), BANDS, ROWS)
    for r in range(ROWS):
        keys = mix(keys ^ rows[:, :, r])
    return keys


def sketches(values: np.ndarray) -> np.ndarray:
    """Two bits of every signature value, packed into one row of words for each bit."""
    mixed = mix(values)
    bits = np.zeros((len(values), 2, 64 * SKETCH_WORDS), np.uint8)
    for b in range(2):
        bits[:, b, : values.shape[1]] = (mixed >> U64(b)) & U64(1)
    return np.packbits(bits.reshape(len(values), -1), axis=1).view(np.int64)


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches leave the similarity possible.

    A value differs with chance 1 - similarity, and then its two bits do in three
    of four cases.  Pairs up to five standard deviations above that count pass.
    """
    values, chance = BANDS * ROWS, 0.75 * (100 - percent) / 100
    limit = values * chance + 5 * math.sqrt(values * chance * (1 - chance))
    differing = [
        F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[SKETCH_WORDS + i].bitwiseXOR(b[SKETCH_WORDS + i]))) for i in range(SKETCH_WORDS)
    ]
    return sum(differing[1:], differing[0]) <= math.ceil(limit)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                counts = np.array([len(s) for s in sets])
                values = np.zeros((len(sets), BANDS * ROWS), U64)
                prints = np.zeros((2, len(sets)), U64)
                filled = np.flatnonzero(counts)
                if len(filled):
                    flat = np.concatenate(sets)
                    values[filled] = signature_values(flat, counts[filled])
                    begins = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
                    # Sums of mixed hashes identify a set whatever its order.
                    prints[0, filled] = np.add.reduceat(mix(flat), begins)
                    prints[1, filled] = np.add.reduceat(mix(flat ^ U64(0xA5A5A5A5A5A5A5A5)), begins)
                lengths = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
                words = np.arange(len(sets) + 1, dtype=np.int32) * 2 * SKETCH_WORDS
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, end - row).cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(lengths), pa.array(band_keys(values[filled]).view(np.int64).ravel())),
                        pa.ListArray.from_arrays(pa.array(words), pa.array(sketches(values).ravel())),
                    ],
                    names=["doc_id", "n_shingles", "f1", "f2", "bands", "sketch"],
                )

    return sign


def _shingle(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                lengths = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(lengths), flat)], names=["node", "shingles"])

    return shingle


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    """Sets whose sizes differ too much cannot reach the similarity."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    return both.filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b").distinct()


def _unsettled(crowd: DataFrame, components: DataFrame) -> DataFrame:
    """Rows ``bucket, node, component, members`` of the buckets that still hold several components."""
    placed = crowd.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stage_table(placed.join(mixed.select("bucket", "members"), "bucket"), "unsettled")


def _with_bucket_values(crowd: DataFrame, values: DataFrame) -> DataFrame:
    """Rows of ``crowd`` with the ``values`` of their bucket; both have ``bucket`` and its number of ``members``.

    A large bucket is cut into parts of about ``SHARE`` members with a copy of the values each, so no task needs all members of a common one.
    """
    more = F.expr(f"members div {SHARE}")
    copies = values.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), more)))
    return crowd.withColumn("part", F.pmod(F.xxhash64("node"), more + 1)).join(copies, ["bucket", "members", "part"]).drop("part")


def _around_centres(crowd: DataFrame) -> DataFrame:
    """Buckets put together under the central member that most of their members know.

    The more bucket mates a node has, the more central it is.  Large groups of
    similar texts fall into many buckets that overlap; most of these get the same name.
    """
    weights = crowd.groupBy("node").agg(F.sum("members").alias("weight"))
    tops = crowd.join(weights, "node").groupBy("bucket", "members").agg(F.max(F.struct("weight", "node")).alias("top"))
    known = _with_bucket_values(crowd, tops).groupBy("node").agg(F.max("top").alias("top"))
    votes = crowd.join(known, "node").groupBy("bucket", "members", "top").agg(F.count("*").alias("votes"))
    centres = votes.groupBy("bucket", "members").agg(F.max(F.struct("votes", "top")).alias("most")).select("bucket", "members", F.col("most.top.node").alias("centre"))
    return _with_bucket_values(crowd, centres).select(F.col("centre").alias("bucket"), "node").distinct()


def _by_differences(crowd: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Split groups by what their members do not share with the majority: links ``a, b`` and new buckets.

    Let d be the number of differences between a set of n shingles and those that most
    members hold, and c = (100 - percent) / (100 + percent).  Two sets are linked when they
    differ in at most c * (n1 + n2) shingles, so they must share at least half of
    (d1 - c * n1) + (d2 - c * n2) differences.  The member with the least d - c * n is linked with
    all members for which that is not positive.  Every other member is outside: it shares differences
    with whatever it is linked with.

    Two members that share more than q differences share one even without the q most common ones
    of each.  So a member is dealt by its rarest differences only: by ``short`` of them to meet
    members outside, and if it is outside itself, by ``long`` of them to meet the others.
    """
    members = crowd.select("bucket", "node", "members", F.pmod(F.hash("node"), F.lit(KEY_PARTS)).alias("part")).join(sets, "node")
    members = stage_table(members, "group_sets")
    held = members.select("bucket", "members", F.explode("shingles").alias("shingle")).groupBy("bucket", "members", "shingle").count()
    centres = held.filter("2 * count > members").groupBy("bucket").agg(F.collect_list("shingle").alias("centre"))
    dealt = members.select("bucket", "part").distinct().join(centres, "bucket", "left")
    apart = members.join(dealt, ["bucket", "part"]).withColumn("centre", F.coalesce("centre", F.array().cast("array<bigint>")))
    apart = apart.select(
        "bucket",
        "node",
        F.xxhash64("shingles").alias("version"),  # rows may repeat an id with another text
        F.size("shingles").cast("bigint").alias("n"),
        F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles")).alias("differences"),
    ).withColumn("d", F.size("differences").cast("bigint"))
    apart = apart.withColumn("rank", F.struct(((100 + percent) * F.col("d") - (100 - percent) * F.col("n")).alias("away"), "node"))
    apart = with_group_values(stage_table(apart, "differences"), ["bucket"], "node", {"nearest": (F.min, "rank")})
    apart = apart.withColumn("outside", F.expr("rank.away + nearest.away > 0"))
    links = apart.filter("not outside and node <> nearest.node").select(F.col("nearest.node").alias("a"), F.col("node").alias("b"))

    # A linked set lacks at most this many shingles of a set, or has as many more.
    most = f"n * {100 - percent} div {percent} + 1"
    # Members outside exceed -nearest.away, or reach nearest.away where that is positive.
    short = f"d - (rank.away + abs(nearest.away) - if(nearest.away < 0, 0, 1)) div {2 * (100 + percent)}"
    long = f"d - (rank.away + nearest.away - 1) div {2 * (100 + percent)}"
    apart = apart.withColumn("short", F.expr(f"least({most}, {short})")).withColumn("long", F.expr(f"if(outside, least({most}, {long}), short)"))
    spread = apart.select("bucket", "node", "version", "outside", "d", "short", "long", F.explode("differences").alias("shingle"))
    common = spread.groupBy("bucket", "shingle").count().filter("count > 1")
    shared = spread.join(common, ["bucket", "shingle"]).groupBy("bucket", "node", "version", "outside", "d", "short", "long")
    shared = shared.agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("shared")).withColumn("alone", F.col("d") - F.size("shared"))
    split = shared.select("bucket", "node", "outside", "short", "alone", F.posexplode(F.expr("slice(shared, 1, int(greatest(long - alone, 0)))")).alias("place", "difference"))
    split = split.groupBy(F.xxhash64("bucket", "difference.shingle").alias("bucket"), "node").agg(
        F.max("outside").alias("outside"), F.max(F.col("alone") + F.col("place") < F.col("short")).alias("rare")
    )
    split = stage_table(split, "split")
    # Members outside meet by their short lists; the long ones only serve to meet the others.
    parts = split.groupBy("bucket").agg(F.max("outside").alias("outside"), F.max(~F.col("outside")).alias("inside")).filter("outside")
    split = split.join(parts.select("bucket", "inside"), "bucket").filter("rare or inside").select("bucket", "node")
    # Neighbouring shingles often part the same members; one such bucket is enough.
    parts = split.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("print"))
    parts = parts.filter("members > 1").groupBy("members", "print").agg(F.min("bucket").alias("bucket"))
    return links, split.join(parts.select("bucket"), "bucket")


def _pairs_within(crowd: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of bucket members from different components that may be similar."""
    left = crowd.join(sketched, "node").select("bucket", F.struct("node", "component", "n", "sketch").alias("x"))
    both = left.join(left.withColumnRenamed("x", "y"), "bucket").filter(
        (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & _similar_size(F.col("x.n"), F.col("y.n"), percent)
        & _alike(F.col("x.sketch"), F.col("y.sketch"), percent)
    )
    return both.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` percent.  ``component_id`` is
    the smallest id reachable over links and ``kept`` marks that document.

    A null or empty text has no shingles and is linked with nothing.  Repeated
    rows get the same result.  A row with a null id joins the group of its text
    without naming it.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stage_table(texts.mapInArrow(_sign(words), SIGNATURE), "signatures")
    # Equal sets are one node, named by the smallest id.
    nodes = (
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("f1", "f2")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    nodes = stage_table(nodes, "distinct_sets")

    banded = nodes.select(F.explode("bands").alias("bucket"), "node", "n")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct("node", "n")).alias("first")).filter("members > 1")
    crowd = stage_table(banded.join(shared.select("bucket", "first"), "bucket"), "buckets")
    candidates = crowd.select("node").distinct()
    sets = stage_table(texts.withColumnRenamed("doc_id", "node").join(candidates, "node", "left_semi").mapInArrow(_shingle(words), "node bigint, shingles array<bigint>"), "shingle_sets")

    pairs = crowd.filter((F.col("node") != F.col("first.node")) & _similar_size(F.col("n"), F.col("first.n"), percent))
    tested = stage_table(pairs.select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct(), "compared")
    links = stage_table(_confirm(tested, sets, percent), "links")
    components = connected_components(links)
    sketched = nodes.select("node", "n", "sketch")
    crowd = _unsettled(crowd, components)
    if not crowd.isEmpty():
        crowd = _unsettled(_around_centres(crowd), components)
        # All further steps read members of these groups only.
        members = crowd.select("node").distinct()
        sets = stage_table(sets.join(members, "node", "left_semi"), "group_shingles")
        sketched = stage_table(sketched.join(members, "node", "left_semi"), "group_sketches")
    while not crowd.isEmpty():
        pairs = _pairs_within(crowd.filter(F.col("members") <= FEW), sketched, percent)
        pairs = stage_table(pairs.join(tested, ["a", "b"], "left_anti"), "compared")
        tested = tested.union(pairs)
        found = _confirm(pairs, sets, percent)
        large = crowd.filter(F.col("members") > FEW)
        split = not large.isEmpty()
        if split:
            close, parts = _by_differences(large, sets, percent)
            found = found.union(close)
        found = stage_table(found, "links")
        if not found.isEmpty():
            components = connected_components(components.union(found))
        if not split:
            break
        crowd = _unsettled(parts, components)

    named = nodes.join(components, "node", "left").select("f1", "f2", F.coalesce("component", "node").alias("component"))
    return (
        signed.join(named, ["f1", "f2"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Of rows that repeat an id one stays.  Rows with a null id all stay.
    """
    copies = near_duplicates(docs, words, percent).filter("not kept and doc_id is not null").select("doc_id").distinct()
    lone = "_row_without_id"
    left = docs.join(copies, "doc_id", "left_anti").withColumn(lone, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    return left.dropDuplicates(["doc_id", lone]).select(docs.columns)
