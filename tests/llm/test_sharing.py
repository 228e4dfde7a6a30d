"""Repeated passages, vector codes and the conversation trie against plain computations.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.llm import near_duplicates
from tagflow.llm.common import with_group_values
from tagflow.llm.prefix_trie import member_digests, shared_prefixes
from tagflow.llm.repeated_spans import remove_repeated_spans
from tagflow.llm.vector_codes import EntryTree, compress_vectors

def without_repeats(rows, width):
    """Every window of every text, looked up in a dictionary."""
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - width + 1 if doc is not None else 0):
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - width + 1 if doc is not None else 0):
            if first[tuple(words[i : i + width])] < doc:
                gone.update(range(i, i + width))
        out.append((doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=repr)


def mosaic(seed, documents=50):
    """Texts put together from pieces of one source, so that their passages overlap in many ways."""
    rng = random.Random(seed)
    source = [rng.choice("abcdef") for _ in range(400)]
    rows = []
    for doc in range(documents):
        words = []
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(300)
            words += source[at : at + rng.randint(1, 90)] + [rng.choice("abcdef") for _ in range(rng.randint(0, 9))]
        rows.append((doc, " ".join(words)))
    return rows


@pytest.mark.parametrize("width", [1, 3, 12, 50])
def test_repeated_passages_equal_a_search_of_all_windows(spark, width):
    rows = mosaic(width)
    rows += [(7, rows[7][1]), (8, rows[3][1]), (None, rows[3][1]), (70, None), (71, " \n"), (72, "a"), (73, "b B " * 300), (74, "b\nB\x0b" * 200), (75, " é " * 60)]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string"), width)
    assert sorted([tuple(r) for r in got.collect()], key=repr) == without_repeats(rows, width)


def test_repeated_passages_keep_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "x", 5), (2, "new " + text, None, 6)], "doc_id bigint, text string, _hash string, n_words int")
    got = remove_repeated_spans(docs).orderBy("doc_id")
    assert got.columns == ["doc_id", "text", "_hash", "n_words", "n_removed"]
    assert [tuple(r) for r in got.collect()] == [(1, text, "x", 60, 0), (2, "new", None, 61, 60)]
    assert remove_repeated_spans(docs.filter("doc_id > 5")).collect() == []


def test_entry_tree_finds_the_nearest_entry_with_ties_to_the_smaller_number():
    rng = np.random.default_rng(3)
    for entries in (1, 2, 5, 16, 60):
        points = rng.integers(-3, 4, (entries, 3))  # many equal distances and equal entries
        queries = rng.integers(-5, 6, (400, 3))
        number, squared = EntryTree(points).nearest(queries)
        every = ((queries[:, None] - points[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([v for _, v in kept])
    width = vectors.shape[1] // parts
    codes, errors = [], 0
    for k in range(parts):
        part = vectors[:, k * width : (k + 1) * width]
        book = part[:entries].copy()
        for step in range(rounds + 1):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            for e in set(nearest.tolist()) if step < rounds else ():
                members = part[nearest == e]
                book[e] = members.sum(axis=0) // len(members)
        codes.append(nearest)
        errors = errors + away.min(axis=1)
    return {i: (bytes(int(c[n]) for c in codes), int(errors[n])) for n, (i, _) in enumerate(kept)}


def test_vector_codes_equal_a_search_of_all_entries(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(8)]) for i in range(200)]
    rows += [(201, None), (202, [None] + [0.0] * 7), (203, [math.nan] * 8), (204, [math.inf] + [0.0] * 7), (205, [])]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], "id bigint, v array<double>, label string")
    codes, books = compress_vectors(table, "id", "v", "label", parts=4, entries=6, rounds=3)
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == plain_codes(rows, 4, 6, 3)
    assert [b.shape for b in books.books] == [(6, 2)] * 4


def test_vector_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300], 1), (2, [0.0, 0.0], 1), (3, [1.0], 2)], "id bigint, v array<double>, label int")
    codes, _ = compress_vectors(table, "id", "v", "label", parts=2)
    got = {r["id"]: r["code"] and bytes(r["code"]) for r in codes.collect()}
    assert got == {1: b"\x00\x00", 2: b"\x01\x01", 3: None}
    codes, books = compress_vectors(table.filter("id > 5"), "id", "v", "label")
    assert codes.collect() == [] and books.books == []


def plain_trie(turns, ids):
    talks = {c: [] for c in ids if c is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n)) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def test_conversation_trie_equals_a_trie_of_dictionaries(spark):
    rng = random.Random(6)
    turns = []
    for conv in range(120):
        opening = ["hi"] * rng.randint(0, 12) + [rng.choice("xy") for _ in range(rng.randint(0, 5))]
        turns += [(conv, t, ("user", "assistant", None)[t % 3], text) for t, text in enumerate(opening)]
    turns += [(500, None, "user", "é"), (500, 0, None, None), (500, 0, None, None), (None, 1, "user", "lost")]
    turns += [(600, t, "user", f"step {t}") for t in range(300)] + [(601, t, "user", f"step {t}") for t in range(257)]
    ids = [*range(120), 500, 600, 601, 700, None]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = shared_prefixes(table, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == plain_trie(turns, ids)
    assert shared_prefixes(table.filter("conv_id > 900")).collect() == []


def test_member_digests_join_blocks_in_order(spark):
    members = spark.range(10_000).select(F.col("id").alias("conv_id"), F.struct(F.lit(1).cast("bigint").alias("a"), (F.col("id") % 2).alias("b")).alias("end"))
    got = {r["end"]["b"]: r["ends_sha256"] for r in member_digests(members).collect()}
    assert got == {b: hashlib.sha256(",".join(map(str, range(b, 10_000, 2))).encode()).hexdigest() for b in (0, 1)}


def test_rows_of_a_common_key_are_dealt_over_many_parts(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("key"))
    got = with_group_values(rows, ["key"], "id", {"least": (F.min, "id"), "total": (F.sum, "id")}, "total > 950")
    assert {(r["key"], r["least"], r["total"]) for r in got.collect()} == {(0, 0, 899 * 450)} | {(i, i, i) for i in range(951, 1000)}
    assert got.count() == 949


def test_common_buckets_are_dealt_over_tasks(spark):
    # Made-up buckets: one has 3,000 members, others have two.
    crowd = spark.range(4000).selectExpr("if(id < 3000, -1, id div 2) as bucket", "id as node", "id as component", "if(id < 3000, 3000L, 2L) as members")
    centres = {tuple(r) for r in near_duplicates._around_centres(crowd).collect()}
    assert centres == {(2999 if i < 3000 else i | 1, i) for i in range(4000)}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        values = crowd.groupBy("bucket", "members").agg(F.max("node").alias("top"))
        got = near_duplicates._with_bucket_values(crowd, values).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.node, r.top) for r in got) == [(i, 2999 if i < 3000 else i | 1) for i in range(4000)]
    assert len({r.task for r in got if r.bucket == -1}) > 4
