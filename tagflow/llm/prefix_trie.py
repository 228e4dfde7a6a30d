"""A trie of all conversations: which opening turns are shared, by how many, and what sharing them saves.

The trie is kept compacted: a node stands where conversations part or end, and an edge covers all
turns between two nodes.  Every prefix of a conversation has a 128-bit fingerprint, its *place*.  An edge
that covers the depths ``lo + 1 .. hi`` is stored in a hash table under the place at its *handle*, the one of these depths
that the highest power of two divides.  A conversation then finds the edge where it leaves the trie by binary
search over depths: each step looks up one place, so a conversation of a thousand turns takes ten
joins, not a thousand.

Conversations enter in batches.  In each batch, all conversations that are not in the trie yet are located.
Of those that leave it at the same point by the same turn, one is inserted; the others follow
its edge in the next batch.  As the one is drawn at random, the number of batches grows with the logarithm of
the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table

ID_BLOCK = 4096  # conversation ids that are joined to one text before hashing
_PLACE = "struct<a:bigint,b:bigint>"
_NODE = f"owner bigint, lo int, hi int, above {_PLACE}, edge array<{_PLACE}>"


def _root() -> Column:
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path, bytes``: the place and the bytes of text up to each turn of every conversation."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # A turn's hash covers its depth, so the exclusive or of the hashes depends on their order.
    numbered = clean.withColumn("depth", F.row_number().over(order))
    steps = numbered.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), "depth", "role", "text")).over(so_far).alias("b"),
        F.sum(F.octet_length("text").cast("bigint")).over(so_far).alias("bytes"),
    )
    rows = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "a", "b", "bytes"))).alias("steps"))
    every = conversations.select("conv_id").filter("conv_id is not null").distinct().join(rows, "conv_id", "left")
    steps = F.coalesce("steps", F.array().cast("array<struct<depth:int,a:bigint,b:bigint,bytes:bigint>>"))
    return every.select(
        "conv_id",
        F.transform(steps, lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"))).alias("path"),
        F.transform(steps, lambda s: s["bytes"]).alias("bytes"),
    )


def _handle(lo: Column, hi: Column) -> Column:
    """The depth in ``lo + 1 .. hi`` that the highest power of two divides."""
    bits = F.length(F.bin(lo.bitwiseXOR(hi).cast("bigint"))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", hi, bits), bits)


def _place(path: Column, depth: Column) -> Column:
    return F.when(depth == 0, _root()).otherwise(F.get(path, depth - 1))


def _locate(pending: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where each conversation leaves the trie: ``leave``, and the edge (``first, lo, hi``) that it leaves, if any."""
    length = F.size("path")
    table = nodes.select(
        F.get("edge", _handle(F.col("lo"), F.col("hi")) - F.col("lo") - 1).alias("handle"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.element_at("edge", -1).alias("_end"),
    )
    # Each step leaves depths that only a lower power of two divides.
    found = pending.withColumns({"low": F.lit(0), "high": length})
    for _ in range(longest.bit_length()):
        searching = F.col("low") < F.col("high")
        found = found.withColumn("ask", F.when(searching, _handle(F.col("low"), F.col("high"))))
        found = found.join(table, F.get("path", F.col("ask") - 1) == F.col("handle"), "left")
        hit = F.col("handle").isNotNull()
        through = hit & (F.col("_hi") <= length) & (F.get("path", F.col("_hi") - 1) == F.col("_end"))
        low = F.when(through, F.col("_hi")).when(hit, F.col("_lo")).otherwise(F.col("low"))
        high = F.when(through, F.col("high")).when(hit, F.col("_lo")).when(searching, F.col("ask") - 1).otherwise(F.col("high"))
        found = found.select("id", "path", low.alias("low"), high.alias("high"))
    edges = nodes.select(F.get("edge", F.lit(0)).alias("first"), "lo", "hi", "edge")
    found = found.join(edges, F.get("path", F.col("low")) == F.col("first"), "left")
    same = F.zip_with("edge", F.slice("path", F.col("lo") + 1, F.col("hi") - F.col("lo")), lambda x, y: F.coalesce(x == y, F.lit(False)))
    parted = F.array_position(same, F.lit(False)).cast("int")
    leave = F.when(F.col("first").isNull(), F.col("low")).when(parted == 0, F.col("hi")).otherwise(F.col("lo") + parted - 1)
    return found.select("id", "path", "first", "lo", "hi", leave.alias("leave"))


def _divided(nodes: DataFrame, located: DataFrame) -> DataFrame:
    """Nodes with a new one wherever a conversation parts from an edge or ends inside it."""
    cuts = located.filter("lo < leave and leave < hi").groupBy("first").agg(F.collect_set("leave").alias("cuts"))
    marked = nodes.withColumn("first", F.get("edge", F.lit(0))).join(cuts, "first", "left")
    bounds = F.array_sort(F.concat(F.array("lo", "hi"), F.coalesce("cuts", F.array().cast("array<int>"))))
    pieces = marked.withColumn("bounds", bounds).select(
        "owner", "above", "edge", F.col("lo").alias("top"), F.explode(F.arrays_zip(F.slice("bounds", 1, F.size("bounds") - 1).alias("lo"), F.slice("bounds", 2, F.size("bounds") - 1).alias("hi"))).alias("piece")
    )
    lo, hi = F.col("piece.lo"), F.col("piece.hi")
    return pieces.select(
        "owner",
        lo.alias("lo"),
        hi.alias("hi"),
        F.when(lo == F.col("top"), F.col("above")).otherwise(F.get("edge", lo - F.col("top") - 1)).alias("above"),
        F.slice("edge", lo - F.col("top") + 1, hi - lo).alias("edge"),
    )


def build_trie(sequences: DataFrame) -> DataFrame:
    """Edges of the compacted trie of ``id, path``: ``owner`` (a sequence that runs along it), ``lo``, ``hi``, ``above``, ``edge``."""
    nodes = sequences.sparkSession.createDataFrame([], _NODE)
    pending = sequences.filter(F.size("path") > 0).select("id", "path")
    longest = pending.agg(F.max(F.size("path"))).first()[0]
    while longest:
        located = stage_table(_locate(pending, nodes, longest), "located")
        ahead = located.filter(F.col("leave") < F.size("path")).withColumn("next", F.get("path", F.col("leave")))
        drawn = ahead.groupBy("next").agg(F.min(F.struct(F.xxhash64("id"), "id")).alias("least")).select(F.col("least.id").alias("id"))
        leaves = ahead.join(drawn, "id").select(
            F.col("id").alias("owner"),
            F.col("leave").alias("lo"),
            F.size("path").alias("hi"),
            _place(F.col("path"), F.col("leave")).alias("above"),
            F.slice("path", F.col("leave") + 1, F.size("path") - F.col("leave")).alias("edge"),
        )
        nodes = stage_table(_divided(nodes, located).unionByName(leaves), "trie")
        pending = stage_table(ahead.join(drawn, "id", "left_anti").select("id", "path"), "pending")
        longest = pending.agg(F.max(F.size("path"))).first()[0]
    return nodes


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each place: ``end, ends_sha256``.

    Ids are joined in blocks first.  Only the blocks of a place are hashed in order, one after the other.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = members.groupBy("end", block.alias("block")).agg(joined.alias("ids"))
    dealt = blocks.select("end.a", "end.b", "block", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "block")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"].to_pylist()):
                if (a, b) != place:
                    if state:
                        done.append((*place, state.hexdigest()))
                    place, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(*place, state.hexdigest())])

    return dealt.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("end"), "ends_sha256")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, as a node of their trie.

    ``turns`` has ``conv_id, turn, role, text``.  ``conversations`` lists the ids in ``conv_id``, those without turns
    included (default: the ids of ``turns``).  A node stands for the first ``depth`` turns, equal in role
    and text; its members are the conversations that begin with them.  The columns:

    * ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``: the parent's ``conv_id`` (null for the root)
    * ``n_convs``: members; ``n_children``; ``n_leaves``: childless nodes from here down
    * ``saved_tokens``: bytes of text that need not be processed again if each node from here down is processed once
    * ``ends_sha256``: digest of the ids of the members that end here

    Turns go by ``turn`` (null first), equal ones by role and text; repeated rows are turns of their own.  A null role or text is
    empty.  Rows without a ``conv_id`` are left out.  Other columns are ignored.  An empty table has no nodes, not even a root.
    A conversation is one row with 24 bytes for each turn.
    """
    paths = stage_table(conversation_paths(turns, turns if conversations is None else conversations), "paths")
    end = _place(F.col("path"), F.size("path"))
    members = paths.select("conv_id", end.alias("end"), "path", "bytes")
    # Copies of a conversation count as one sequence with a weight.
    sequences = stage_table(
        members.groupBy("end").agg(F.min("conv_id").alias("id"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("bytes").alias("bytes")),
        "sequences",
    )
    edges = build_trie(sequences)
    root = sequences.agg(F.min("id").alias("owner")).filter("owner is not null").select(
        "owner", F.lit(0).alias("lo"), F.lit(0).alias("hi"), F.lit(None).cast(_PLACE).alias("above"), F.array().cast(f"array<{_PLACE}>").alias("edge")
    )
    ends = sequences.select("end", F.col("id").alias("first_conv"), "n")
    children = edges.groupBy(F.col("above").alias("end")).agg(F.count("*").alias("n_children"))
    owners = sequences.select(F.col("id").alias("owner"), "path", "bytes")
    nodes = edges.unionByName(root).join(owners, "owner").withColumn("end", _place(F.col("path"), F.col("hi")))
    nodes = stage_table(nodes.join(ends, "end", "left").join(children, "end", "left").fillna(0, ["n", "n_children"]).drop("edge"), "nodes")

    # Each node adds its own figures to all places above it; only those of nodes are of use.
    total = F.when(F.col("hi") == 0, F.lit(0)).otherwise(F.get("bytes", F.col("hi") - 1))
    before = F.when(F.col("lo") == 0, F.lit(0)).otherwise(F.get("bytes", F.col("lo") - 1))
    over = nodes.select(
        F.explode(F.concat(F.array(_root()), F.slice("path", F.lit(1), F.col("hi")))).alias("end"),
        "first_conv",
        "n",
        (F.col("n") * total).alias("read"),
        (total - before).alias("kept"),
        (F.col("n_children") == 0).cast("bigint").alias("leaf"),
    )
    sums = over.groupBy("end").agg(
        F.min("first_conv").alias("conv_id"),
        F.sum("n").alias("n_convs"),
        F.sum("read").alias("read"),
        F.sum("kept").alias("kept"),
        F.sum("leaf").alias("n_leaves"),
    )
    known = stage_table(nodes.join(sums, "end"), "node_sums")
    parents = known.select(F.col("end").alias("above"), F.col("conv_id").alias("above_conv"))
    below = F.col("read") - F.col("n_convs") * total - (F.col("kept") - (total - before))

    # An edge has the same members at all its depths.
    depths = F.when(F.col("hi") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.col("lo") + 1, F.col("hi")))
    start = F.transform(depths, lambda d: F.struct(d.alias("depth"), (total - F.when(d < 2, F.lit(0)).otherwise(F.get("bytes", d - 2))).alias("rest")))
    rows = known.join(parents, "above", "left").join(member_digests(members.select("conv_id", "end")), "end", "left").select(
        "conv_id", "above_conv", "n_convs", "n_children", "n_leaves", "ends_sha256", "lo", "hi", below.alias("below"), F.explode(start).alias("at")
    )
    last = F.col("at.depth") == F.col("hi")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return rows.select(
        "conv_id",
        F.col("at.depth").cast("bigint").alias("depth"),
        F.when(F.col("at.depth") == F.col("lo") + 1, F.col("above_conv")).when(F.col("at.depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(F.lit(1)).cast("bigint").alias("n_children"),
        "n_leaves",
        ((F.col("n_convs") - 1) * F.col("at.rest") + F.col("below")).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", nothing)).otherwise(nothing).alias("ends_sha256"),
    )
