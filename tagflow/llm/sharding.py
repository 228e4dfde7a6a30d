"""Balanced sharding by label propagation.

Documents with equal texts form a group, and groups that share a long line are
linked.  A shard should hold whole groups and few cut links.

Quotas come first.  Only the number of groups of each size matters for them, so
they are planned from that histogram, whatever the size of the corpus.  Row
quotas of the shards differ by one at most.  Groups are placed whole, largest first, where
there is room, and documents without copies fill what is left.  A group is
divided only when no shard has room for it: always when it is larger than a
shard, else when the groups placed before leave no gap of its size.

Label propagation then decides which group takes which place.  In every round a
line votes for the shard where most of its groups are, and a group wishes to go
where most of its lines vote.  Groups of equal size that wish to move in opposite
directions exchange their places, so every quota holds after every round.  Groups
without links go anywhere and make room for the others.

Row numbers come from sorted ranges that split inside a group, so no task needs a
whole group or shard.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm.common import stage_table, with_group_values
from tagflow.llm.line_dedup import MIN_CHARS, line_key

ROUNDS = 4
# A line's vote is divided by the number of its groups, in whole units.
VOTE = 1 << 30


def _evenly(room: list[int], copies: int, many: int) -> list[int]:
    """How many of ``many`` groups each shard takes if the room left is to be about even."""
    takes = lambda level: [max(0, r - level) // copies for r in room]
    if sum(takes(0)) <= many:
        return takes(0)
    level = bisect_left(range(max(room) + 1), -many, key=lambda x: -sum(takes(x)))
    found = takes(level)
    missing = many - sum(found)
    for shard, more in enumerate(takes(level - 1)):
        if missing and more > found[shard]:
            found[shard] += 1
            missing -= 1
    return found


def _tightly(room: list[int], copies: int, many: int) -> list[int]:
    """The same, but the fullest shards take what they can, so that large gaps stay."""
    found = [0] * len(room)
    for shard in sorted(range(len(room)), key=room.__getitem__):
        found[shard] = min(many, room[shard] // copies)
        many -= found[shard]
    return found


class ShardPlan:
    """Which rows go where, given the number of groups of each size.

    ``runs`` has for each size the runs of its rows in order: number of rows,
    shard and first slot there.  ``n_divided`` counts the groups in several shards.
    """

    def __init__(self, groups: dict[int, int], quotas: list[int], share=_evenly):
        self.quotas, self.room = quotas, list(quotas)
        self.runs: dict[int, list[tuple[int, int, int]]] = {copies: [] for copies in groups}
        self.n_divided = 0
        waiting = []
        for copies in sorted(groups.keys() - {1}, reverse=True):
            taken = share(self.room, copies, groups[copies])
            for shard, many in enumerate(taken):
                self._put(copies, shard, many * copies)
            left = [copies] * (groups[copies] - sum(taken))
            if copies > max(quotas):
                self._divide(left)
            else:
                waiting += left  # smaller groups may still fit whole
        self._divide(waiting)
        for shard in range(len(quotas) if 1 in groups else 0):
            self._put(1, shard, self.room[shard])

    def _put(self, copies: int, shard: int, rows: int) -> None:
        if rows:
            self.runs[copies].append((rows, shard, self.quotas[shard] - self.room[shard]))
            self.room[shard] -= rows

    def _divide(self, groups: list[int]) -> None:
        """Deal each group over as few shards as hold it."""
        self.n_divided += len(groups)
        for copies in groups:
            left = copies
            while left:
                shard = max(range(len(self.room)), key=self.room.__getitem__)
                rows = min(left, self.room[shard])
                self._put(copies, shard, rows)
                left -= rows


def plan_shards(groups: dict[int, int], shards: int) -> ShardPlan:
    """An even mix of large and small groups in all shards, or a tighter plan if that divides fewer."""
    small, larger = divmod(sum(copies * many for copies, many in groups.items()), shards)
    quotas = [small + (shard < larger) for shard in range(shards)]
    return min((ShardPlan(groups, quotas, share) for share in (_evenly, _tightly)), key=lambda plan: plan.n_divided)


def _run_table(plan: ShardPlan) -> pa.Table:
    """One row per group size with its first place and the first row number, shard and first slot of each run."""
    table, row, place = [], 0, 0
    for copies, runs in sorted(plan.runs.items()):
        firsts, first_place = [], place
        place += sum(rows for rows, *_ in runs) // copies
        for rows, _, _ in runs:
            firsts.append(row)
            row += rows
        table.append((copies, first_place, firsts, [shard for _, shard, _ in runs], [slot for _, _, slot in runs]))
    types = [*[pa.int64()] * 2, *[pa.list_(pa.int64())] * 3]
    columns = zip(*table) if table else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["copies", "first_place", "firsts", "shards", "slots"])


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``rank``, the gapless position (from 0) of each row in the given order."""
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    placed = stage_table(parts, name).withColumn("part", F.shiftright("_row", 33)).withColumn("at", F.col("_row").bitwiseAND((1 << 33) - 1))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(F.broadcast(starts), "part").withColumn("rank", F.col("first") + F.col("at")).drop("part", "at", "_row", "first")


def _run_of(row: Column) -> Column:
    """Which run of its group size a row number lies in."""
    return F.size(F.filter("firsts", lambda first: first <= row)) - 1


def _with_shard(groups: DataFrame, runs: DataFrame) -> DataFrame:
    """The shard where the first document of each group lies, by the group's place."""
    row = F.get("firsts", F.lit(0)) + (F.col("place") - F.col("first_place")) * F.col("copies")
    return groups.join(F.broadcast(runs), "copies").select("group", "copies", "place", F.get("shards", _run_of(row)).alias("shard"))


def shared_lines(docs: DataFrame) -> DataFrame:
    """Long lines that several groups hold: ``group, line`` and the line's ``vote`` for each."""
    lines = docs.select("group", F.explode(F.split("text", "\n", -1)).alias("line")).withColumn("line", line_key(F.col("line")))
    held = lines.filter(F.length("line") >= MIN_CHARS).select("group", F.xxhash64("line").alias("line")).distinct().withColumn("one", F.lit(1))
    shared = with_group_values(stage_table(held, "shard_lines"), ["line"], "group", {"holders": (F.sum, "one")}, "holders > 1")
    return shared.select("group", "line", F.floor(VOTE / F.col("holders")).alias("vote"))


def _wishes(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The shard that the lines of each linked group vote for."""
    counts = links.join(groups.select("group", "shard"), "group").groupBy("line", "shard").agg(F.count("*").alias("n"))
    leading = stage_table(counts.groupBy("line").agg(F.max(F.struct("n", "shard")).shard.alias("wish")), "shard_votes")
    votes = links.join(leading, "line").groupBy("group", "wish").agg(F.sum("vote").alias("votes"))
    return votes.groupBy("group").agg(F.max(F.struct("votes", "wish")).wish.alias("wish"))


def _exchange(groups: DataFrame, links: DataFrame, shards: int, turn: int) -> DataFrame:
    """One round: ``group, place`` of all groups after exchanges between groups of equal size."""
    anywhere = F.when(F.pmod(F.xxhash64("group"), F.lit(ROUNDS)) == turn % ROUNDS, F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(shards)))
    wishing = groups.join(_wishes(groups, links), "group", "left").withColumns({"free": F.col("wish").isNull(), "wish": F.coalesce("wish", anywhere)})
    way = {"low": F.least("shard", "wish"), "high": F.greatest("shard", "wish"), "up": F.col("shard") < F.col("wish")}
    cell = ["copies", *way]
    movers = number_rows(wishing.filter("wish <> shard").withColumns(way).select(*cell, "free", "group", "place"), [*cell, "free", "group"], "shard_movers")
    begins = movers.groupBy(*cell).agg(F.min("rank").alias("begin"))
    # The first to go up exchanges with the first to go down, and so on.
    paired = movers.join(begins, cell).withColumn("nth", F.col("rank") - F.col("begin"))
    up = paired.filter("up").select("copies", "low", "high", "nth", *[F.col(c).alias(f"up_{c}") for c in ("free", "group", "place")])
    pairs = up.join(paired.filter("not up"), ["copies", "low", "high", "nth"]).filter("not (free and up_free)")
    both = F.array(F.struct(F.col("group"), F.col("up_place").alias("to")), F.struct(F.col("up_group").alias("group"), F.col("place").alias("to")))
    return groups.join(pairs.select(F.inline(both)), "group", "left").select("group", "copies", F.coalesce("to", "place").alias("place"))


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """Give every document a ``shard`` and a gapless ``slot`` in it.

    Row counts of the shards differ by one at most.  Documents with equal
    texts form a group and share a shard, unless no shard has room for the group.
    In ``rounds`` rounds groups move towards the shards of groups with the same long lines.

    ``size`` is the text's UTF-8 length plus 8, ``text_crc32`` its checksum; a
    null text counts as an empty one.  Repeated rows each take a slot.  With
    fewer documents than shards some shards stay empty.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    state = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    state = stage_table(state, "shard_state")
    counted = stage_table(state.groupBy("group").agg(F.count("*").alias("copies")), "shard_groups")
    histogram = {r["copies"]: r["n"] for r in counted.groupBy("copies").agg(F.count("*").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(_run_table(plan_shards(histogram, shards)))

    groups = number_rows(counted, ["copies", "group"], "shard_places").withColumnRenamed("rank", "place")
    if rounds:
        links = stage_table(shared_lines(docs.select(F.xxhash64(text).alias("group"), text.alias("text"))), "shard_links")
    for turn in range(rounds):
        groups = stage_table(_exchange(_with_shard(groups, runs), links, shards, turn), "shard_places")

    ranked = number_rows(state.join(groups, "group"), ["copies", "place", "doc_id"], "shard_order").join(F.broadcast(runs), "copies")
    return ranked.withColumn("run", _run_of(F.col("rank"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.get("shards", F.col("run")).cast("int").alias("shard"),
        (F.get("slots", F.col("run")) + F.col("rank") - F.get("firsts", F.col("run"))).alias("slot"),
    )
