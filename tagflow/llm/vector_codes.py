"""Compression of vectors to short codes: one byte for each part of a vector.

A vector is cut into equal parts.  Each part is replaced by the number of the nearest entry
in that part's codebook.  The codebooks are trained on all vectors by rounds of assignment and
averaging.  All arithmetic is on integers, so every run and every cluster gives the same codes.

The nearest entry is searched in a geometric near-neighbour access tree over the
entries.  Some entries are split points; the others hang on their nearest one.
Each split point knows how near and how far the entries of every branch lie from it.  The
distance of a query to one split point then rules out whole branches: no
entry can be nearer than the gap between that distance and the branch's range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
SPLITS = 4
# Scaled components are held within this bound, so that squared distances fit 64 bits.
MOST = 1 << 24
SLACK = 1e-9  # relative; far above the rounding of a square root


class EntryTree:
    """Nearest entries by whole arrays of queries."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.entries = entries
        chosen = [0]
        away = _distances(entries, entries[0])
        while len(chosen) < min(SPLITS, len(entries)):  # the entry farthest from all split points is the next one
            chosen.append(int(np.argmax(np.where(np.isin(np.arange(len(entries)), chosen), -1, away))))
            away = np.minimum(away, _distances(entries, entries[chosen[-1]]))
        self.splits = chosen
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        to_split = np.array([_distances(entries, entries[s]) for s in chosen])
        home = np.argmin(to_split[:, rest], axis=0)
        self.branches, self.ranges = [], np.zeros((len(chosen), len(chosen), 2))
        for j, split in enumerate(chosen):
            members = rest[home == j]
            self.branches.append(EntryTree(entries[members], self.numbers[members]) if len(members) else None)
            reach = np.sqrt(to_split[:, [split, *members]].astype(float))
            self.ranges[:, j, 0], self.ranges[:, j, 1] = reach.min(axis=1), reach.max(axis=1)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and the squared distance; equal distances go to the smaller number."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.zeros(len(queries), np.int64)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        open_ = np.ones((len(self.splits), len(rows)), bool)
        for i, split in enumerate(self.splits):
            asked = np.flatnonzero(open_[i])
            at = rows[asked]
            squared = _distances(queries[at], self.entries[split])
            own = self.numbers[split]
            better = (squared < best[at]) | ((squared == best[at]) & (own < number[at]))
            best[at[better]], number[at[better]] = squared[better], own
            away, radius = np.sqrt(squared.astype(float)), np.sqrt(best[at].astype(float))
            slack = SLACK * (away + radius + self.ranges[i, :, 1].max())
            for j in range(len(self.splits)):
                # Strictly farther than the best so far: entries at an equal distance stay in the search.
                near, far = self.ranges[i, j]
                open_[j, asked[(away - radius > far + slack) | (away + radius < near - slack)]] = False
        for j, branch in enumerate(self.branches):
            if branch is not None and open_[j].any():
                branch._search(queries, rows[open_[j]], best, number)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((points - point) ** 2).sum(axis=1)


@dataclass
class Codebooks:
    """The entries of each part's codebook, as arrays of (entry, position)."""

    books: list[np.ndarray]

    @property
    def bounds(self) -> np.ndarray:
        return np.cumsum([0, *[b.shape[1] for b in self.books]])


def _cut(vectors: pa.Array, bounds: np.ndarray) -> list[np.ndarray]:
    whole = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), bounds[-1])
    return [whole[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _sums(books: Codebooks) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each entry and position: number and sum of the parts nearest to the entry, one set of rows per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(b) for b in books.books]
        counts = [np.zeros(len(b), np.int64) for b in books.books]
        totals = [np.zeros(b.shape, np.int64) for b in books.books]
        for batch in batches:
            for k, part in enumerate(_cut(batch["vector"], books.bounds)):
                number, _ = trees[k].nearest(part)
                counts[k] += np.bincount(number, minlength=len(counts[k]))
                np.add.at(totals[k], number, part)
        for k, total in enumerate(totals):
            entry, position = np.indices(total.shape).reshape(2, -1)
            columns = [np.full(total.size, k), entry, position, np.repeat(counts[k], total.shape[1]), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "position", "n", "total"])

    return run


def _codes(books: Codebooks) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(b) for b in books.books]
        for batch in batches:
            found = [tree.nearest(part) for tree, part in zip(trees, _cut(batch["vector"], books.bounds))]
            code = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            error = np.sum([squared for _, squared in found], axis=0, dtype=np.int64)
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], codes, pa.array(error)], ["id", "label", "code", "error"])

    return run


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` with integer components; vectors with missing or non-finite components go."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    # Held within the bound before the cast: larger numbers don't fit an integer.
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e9)), F.lit(-1e9)) * SCALE), F.lit(MOST)), F.lit(-MOST)))
    kept = rows.filter(whole & (F.size(vector_col) > 0))
    return kept.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))


def compress_vectors(
    rows: DataFrame,
    id_col: str,
    vector_col: str,
    label_col: str,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """Code of every vector (``id, label, code, error``) and the codebooks behind the codes.

    ``code`` has one byte for each part.  ``error`` is the squared distance between the scaled vector and what its code
    stands for.  A codebook starts with the parts of the vectors with the smallest ids and holds at most 256 entries.

    Vectors that are null, empty or hold a null, infinite or undefined component are left out.
    A vector of another length than that of the smallest id can't be compared with the
    entries: its code and error are null.  Copies of a row count as often as they occur.  Components
    beyond 4096 count as 4096.  An empty table gives no codes and no codebooks.
    """
    vectors = stage_table(scaled_vectors(rows, id_col, vector_col, label_col), "scaled_vectors")
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    nothing = [F.lit(None).cast("binary").alias("code"), F.lit(None).cast("bigint").alias("error")]
    if not first:
        return vectors.select("id", "label", *nothing), Codebooks([])
    length = len(first[0]["vector"])
    alike = vectors.filter(F.size("vector") == length)
    seeds = np.array([r["vector"] for r in alike.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    bounds = [length * k // parts for k in range(parts + 1)]
    books = Codebooks([seeds[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])])
    for _ in range(rounds):
        sums = alike.select("vector").mapInArrow(_sums(books), "part bigint, entry bigint, position bigint, n bigint, total bigint")
        # One number for each position of each entry comes back, whatever the number of vectors.
        means = sums.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0").collect()
        books = Codebooks([b.copy() for b in books.books])
        for r in means:
            books.books[r["part"]][r["entry"], r["position"]] = r["total"] // r["n"]
    label = vectors.schema["label"].dataType.simpleString()
    id_type = vectors.schema["id"].dataType.simpleString()
    codes = alike.mapInArrow(_codes(books), f"id {id_type}, label {label}, code binary, error bigint")
    others = vectors.filter(F.size("vector") != length).select("id", "label", *nothing)
    return codes.unionByName(others), books
