"""Packing of tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are
no more lengths than tokens in a sequence.  The plan is therefore made from
that histogram, whatever the size of the corpus, in two steps.

Dominance reduction fixes small sets of lengths for which no other choice can
be better: a pair that fills a sequence exactly, a piece with nothing that fits
beside it, or a piece whose largest partner is worth more than any two smaller
ones.  Such sets leave the instance for good.  What remains is packed by
best fit, longest pieces first.

The plan says which ranks of each length go to which sequences.  Pieces are
ranked by counts per task and length, so numbering needs no sort and a length
that a third of all pieces share is no special case.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm.common import stage_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0  # token id that ends every document

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"

# The split that byte-level BPE vocabularies of this kind apply before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class IdEncoder:
    """Token ids of a text as little-endian 32-bit numbers, for a ``tokenizers`` definition.

    A plain byte-level BPE vocabulary whose ids follow its merge order is
    encoded by tiktoken, which gives the same ids about four times as fast.
    Any other definition is run as it is, and so is any text that tiktoken
    refuses: its pattern search gives up on a million white-space characters
    in a row.
    """

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model.get("merges", ()))
        merged = [model["vocab"].get("".join(pair)) for pair in pairs]
        kind = (split.get("type"), split.get("use_regex"), split.get("add_prefix_space"), parts.get("normalizer"))
        special = {t["content"]: t["id"] for t in parts.get("added_tokens", ())}
        if kind == ("ByteLevel", True, False, None) and merged and merged == list(range(256, 256 + len(merged))):
            import tiktoken

            names = _byte_names()
            ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
            encoding = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

            def ids(text: str) -> bytes:
                try:
                    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
                except ValueError:
                    return self._as_defined(text)

            self.ids = ids
        else:
            self.ids = self._as_defined

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def _as_defined(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _cut(definition: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(definition)
        part, places = TaskContext.get().partitionId(), defaultdict(int)
        end = SEPARATOR.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                total = len(ids) // 4
                # A remainder comes first, so all later pieces are full.
                start, length = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, places[length]))
                    places[length] += 1
                    start, length, piece = start + length, capacity, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)

    return cut


class PackingPlan:
    """Which ranks of each length go where, as runs of equally built sequences.

    A run says: the next ``count`` pieces of ``length`` go to successive
    sequences from ``sequence`` on, each at ``offset``.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in histogram.items():
            self.left[length] = count
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, sequence, offset
        self._reduce()
        self.n_fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _smallest(self, without: int, n: int) -> list[int]:
        """The ``n`` smallest lengths left besides one piece of length ``without``."""
        found: list[int] = []
        for length in np.flatnonzero(self.left):
            found += [int(length)] * min(n, int(self.left[length]) - (length == without))
            if len(found) >= n:
                break
        return found[:n]

    def _best_two(self, room: int, without: int) -> int:
        """The largest sum of two lengths left that fits into ``room`` (0 if none does)."""
        lengths = [int(x) for x in np.flatnonzero(self.left) if self.left[x] > (x == without)]
        best, low, high = 0, 0, len(lengths) - 1
        while low <= high:
            total = lengths[low] + lengths[high]
            if total > room or (low == high and self.left[lengths[low]] - (lengths[low] == without) < 2):
                high -= 1
            else:
                best, low = max(best, total), low + 1
        return best

    def _dominating_partner(self, length: int) -> int | None:
        """The partner that no other filling of the sequence beats: 0 for none, None if unknown."""
        room = self.capacity - length
        fitting = np.flatnonzero(self.left[: room + 1])
        if len(fitting) and fitting[-1] == length and self.left[length] == 1:
            fitting = fitting[:-1]
        if not len(fitting):
            return 0
        partner = int(fitting[-1])
        three = self._smallest(length, 3)
        if partner == room or len(three) < 2 or three[0] + three[1] > room:
            return partner
        if (len(three) < 3 or sum(three) > room) and self._best_two(room, length) <= partner:
            return partner
        return None

    def _reduce(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                partner = self._dominating_partner(length)
                if partner is None:
                    break
                count = int(self.left[length])
                if partner:
                    count = count // 2 if partner == length else min(count, int(self.left[partner]))
                self._place(length, count, self.sequences, 0)
                if partner:
                    self._place(partner, count, self.sequences, length)
                self.sequences += count

    def _best_fit(self) -> None:
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, count)
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                free = min((f for f, runs in open_runs.items() if runs and f >= length), default=None)
                if free is None:
                    self._open(length, open_runs)
                    continue
                sequence, many = open_runs[free].pop()
                count = min(many, int(self.left[length]))
                self._place(length, count, sequence, self.capacity - free)
                open_runs[free - length].append((sequence, count))
                if many > count:
                    open_runs[free].append((sequence + count, many - count))

    def _open(self, length: int, open_runs: dict[int, list[tuple[int, int]]]) -> None:
        """New sequences for all pieces left of one length, filled one after the other."""
        each = self.capacity // length
        full, rest = divmod(int(self.left[length]), each)
        for count, layers in ((full, each), (1, rest)):
            if count and layers:
                for layer in range(layers):
                    self._place(length, count, self.sequences, layer * length)
                open_runs[self.capacity - layers * length].append((self.sequences, count))
                self.sequences += count


def _assign(runs: list[tuple[int, int, int, int]]):
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            run = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return assign


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents with their place in sequences of ``capacity`` tokens.

    A document is its token ids followed by the separator.  Longer ones are cut
    into full pieces, a shorter remainder coming first.  Every piece gets a
    ``sequence_id`` and an ``offset``; sequences are filled without gaps from 0.

    A null or empty text is a separator alone.  Repeated rows and null ids are
    packed like any other row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    pieces = stage_table(texts.mapInArrow(_cut(definition, capacity), PIECES), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(_assign(plan.runs), PLACED)
