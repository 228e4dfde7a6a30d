"""Search for benchmark passages in a corpus, tolerating small edits.

Texts are compared by their letters and digits alone (A-Z in lower case, as
UTF-8 bytes), so spacing and punctuation do not hide a passage.

By the q-gram lemma, a passage of ``m`` characters with at most ``k`` edits
still shares ``m + 1 - q * (k + 1)`` of its q-grams with the original, all of
them near one diagonal (position in the document minus position in the
passage).  Shared q-grams are counted in overlapping bands of diagonals.  Only
bands that reach the bound are kept, and a banded alignment then decides.

The passages are the query set.  They are handled in blocks of bounded size,
and each block is sent to all tasks and run against every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.shingles import U64, text_slices

Q = 8  # characters per q-gram: they fill one 64-bit number
# Below this length, the allowed edits can touch every q-gram of eight; shorter ones are compared there.
SHORT, SHORT_Q = 40, 5
MAX_EDIT_PERCENT = 10
BLOCK_CHARS = 1_000_000  # passage characters per pass over the documents
ALIGNED = 4096  # regions aligned at once
MATCHES = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"

_KEEP = np.zeros(256, bool)
_KEEP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FILTER_BITS = 22


def letters(data: np.ndarray) -> np.ndarray:
    """The letters and digits of UTF-8 bytes, A-Z in lower case."""
    return _LOWER[data[_KEEP[data]]]


def grams(text: np.ndarray, q: int) -> np.ndarray:
    """Every run of ``q`` bytes, eight at most, as one number."""
    if len(text) < q:
        return np.zeros(0, U64)
    packed = np.concatenate([text, np.zeros(Q - q, np.uint8)]).astype(U64)
    for step in (1, 2, 4):
        packed = packed[:-step] | (packed[step:] << U64(8 * step))
    return packed & U64((1 << 8 * q) - 1)


def _slot(packed: np.ndarray) -> np.ndarray:
    return (packed * U64(0x9E3779B97F4A7C15)) >> U64(64 - _FILTER_BITS)


class PassageIndex:
    """The q-grams of a block of passages, with the edits allowed for each."""

    def __init__(self, passages: list[tuple[int, np.ndarray]], max_edit_percent: int, q: int = Q):
        self.q = q
        self.ids = np.array([i for i, _ in passages], np.int64)
        self.texts = [t for _, t in passages]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        # No more edits than leave one q-gram untouched.
        self.edits = np.minimum(self.lengths * max_edit_percent // 100, (self.lengths - q) // q)
        self.bounds = self.lengths + 1 - q * (self.edits + 1)
        packed = [grams(t, q) for t in self.texts]
        flat = np.concatenate(packed)
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(passages)), [len(p) for p in packed])[order]
        self.at = np.concatenate([np.arange(len(p)) for p in packed])[order]
        self.keys, self.first, self.many = np.unique(flat[order], return_index=True, return_counts=True)

    def present(self) -> np.ndarray:
        """A filter that tells most absent q-grams by one look-up."""
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[_slot(self.keys)] = True
        return table

    def regions(self, text: np.ndarray, bounds: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, documents and first diagonals of the bands that share enough q-grams.

        ``text`` holds the documents end to end, ``bounds`` where each begins and the last one ends.
        """
        packed = grams(text, self.q)
        hits = np.flatnonzero(present[_slot(packed)])
        key = np.minimum(np.searchsorted(self.keys, packed[hits]), len(self.keys) - 1)
        same = self.keys[key] == packed[hits]
        hits, key = hits[same], key[same]
        doc = np.searchsorted(bounds, hits, "right") - 1
        within = hits + self.q <= bounds[doc + 1]
        hits, key, doc = hits[within], key[within], doc[within]
        # One row per place of the q-gram in the passages.
        many = self.many[key]
        row = np.repeat(self.first[key] - np.concatenate([[0], np.cumsum(many)[:-1]]) if len(many) else many, many) + np.arange(many.sum())
        item = self.item[row]
        width = self.edits[item] + 1
        band = (np.repeat(hits - bounds[doc], many) - self.at[row] + self.lengths[item]) // width
        # Each passage and document has its own range of bands, with one unused between ranges.
        span = len(text) + int(self.lengths.max()) + 2
        # Two neighbouring bands together hold any drift of the allowed edits.
        bands, counts = np.unique((np.repeat(doc, many) * len(self.ids) + item) * span + band, return_counts=True)
        following = np.zeros(len(bands), np.int64)
        if len(bands):
            next_to = np.flatnonzero(bands[1:] == bands[:-1] + 1)
            following[next_to] = counts[next_to + 1]
        pair, band = np.divmod(bands, span)
        doc, item = np.divmod(pair, len(self.ids))
        enough = counts + following >= self.bounds[item]
        doc, item, band = doc[enough], item[enough], band[enough]
        return item, doc, bounds[doc] + band * (self.edits[item] + 1) - self.lengths[item]


def align(passages: list[np.ndarray], text: np.ndarray, low: np.ndarray, high: np.ndarray, diagonals: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits of each passage within its band of diagonals, and where the match ends.

    The passage is matched whole; the match may start and end anywhere in the
    band.  Letters of ``text`` outside ``low`` to ``high`` belong to other
    documents and match nothing.
    """
    lengths = np.array([len(p) for p in passages])
    m, b = int(lengths.max()), int(widths.max())
    padded = np.zeros((len(passages), m), np.uint8)
    for i, p in enumerate(passages):
        padded[i, : len(p)] = p
    step = np.arange(b, dtype=np.int32)
    outside = np.where(step[None, :] < widths[:, None], 0, 1 << 20).astype(np.int32)
    cost, final = outside.copy(), np.zeros((len(passages), b), np.int32)
    columns = diagonals[:, None] + step[None, :]
    for j in range(m):
        at = columns + j
        inside = (at >= low[:, None]) & (at < high[:, None])
        differs = ~inside | (text[np.where(inside, at, 0)] != padded[:, j : j + 1])
        moved = cost + differs
        moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(moved - step, axis=1) + step + outside
        ended = lengths == j + 1
        final[ended] = cost[ended]
    best = final.argmin(axis=1)
    return final[np.arange(len(passages)), best], diagonals + best + lengths


def _matches(index: PassageIndex, present: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, passage, edits, start and end of the best match of each passage in each text."""
    for row, _, data, offsets in text_slices(texts):
        places = np.flatnonzero(_KEEP[data])  # where each letter stands in the bytes
        text = _LOWER[data[places]]
        bounds = np.searchsorted(places, offsets)
        item, docs, diagonal = index.regions(text, bounds, present)
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for a in range(0, len(item), ALIGNED):
            for i, doc, edits, start, end in _verify(index, text, bounds, item[a : a + ALIGNED], docs[a : a + ALIGNED], diagonal[a : a + ALIGNED]):
                first, last = int(places[start]), int(places[end - 1])
                found[doc, i] = min(found.get((doc, i), (1 << 20, 0, 0)), (edits, first, last + 1))
        for (doc, i), (edits, first, end) in found.items():
            points = lambda upto: len(data[offsets[doc] : upto].tobytes().decode("utf-8", "ignore"))
            yield row + doc, i, edits, points(first), points(end)


def _search(index: PassageIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = index.present()
        for batch in batches:
            ids = batch.column(0)
            rows = [(ids[row].as_py(), int(index.ids[i]), *match) for row, i, *match in _matches(index, present, batch.column(1))]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=["doc_id", "item_id", "edits", "start", "end"])

    return search


def _holds(index: PassageIndex):
    def holds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        present = index.present()
        for texts in columns:
            found = np.zeros(len(texts), bool)
            found[[row for row, *_ in _matches(index, present, texts)]] = True
            yield pa.array(found)

    return holds


def _verify(index: PassageIndex, text: np.ndarray, bounds: np.ndarray, item: np.ndarray, doc: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Regions within the edit budget: passage, document, edits, first and end letter."""
    allowed = index.edits[item]
    # The match may drift by its edits to either side of the band.
    widths = 2 * (allowed + 1) + 2 * allowed
    passages = [index.texts[i] for i in item]
    low, high = bounds[doc], bounds[doc + 1]
    edits, end = align(passages, text, low, high, diagonal - allowed, widths)
    good = np.flatnonzero(edits <= allowed)
    if not len(good):
        return
    # The same alignment from the right finds the start.
    room = 2 * allowed[good] + 1
    back = len(text) - end[good] - allowed[good]
    _, start = align([passages[g][::-1] for g in good], text[::-1], len(text) - high[good], len(text) - low[good], back, room)
    for g, s in zip(good, len(text) - start):
        first, last = max(int(s), int(low[g])), min(int(end[g]), int(high[g]))
        if first < last:
            yield int(item[g]), int(doc[g]), int(edits[g]), first, last


def _blocks(passages: DataFrame, max_edit_percent: int) -> Iterator[PassageIndex]:
    blocks: dict[int, list[tuple[int, np.ndarray]]] = {Q: [], SHORT_Q: []}
    sizes = dict.fromkeys(blocks, 0)
    for r in passages.filter("item_id is not null and text is not null").toLocalIterator():
        text = letters(np.frombuffer(r["text"].encode(), np.uint8))
        if len(text) < Q:
            continue
        q = SHORT_Q if len(text) < SHORT else Q
        if blocks[q] and sizes[q] + len(text) > BLOCK_CHARS:
            yield PassageIndex(blocks[q], max_edit_percent, q)
            blocks[q], sizes[q] = [], 0
        blocks[q].append((r["item_id"], text))
        sizes[q] += len(text)
    for q, block in blocks.items():
        if block:
            yield PassageIndex(block, max_edit_percent, q)


def find_passages(docs: DataFrame, passages: DataFrame, max_edit_percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, edits, start, end``.

    A passage counts as found when some part of the text matches all of it
    with edits to at most ``max_edit_percent`` percent of its letters.  One row
    per document and passage gives its best match, as code point positions.

    Null and empty texts match nothing, nor do passages of fewer than eight
    letters or with a null id.  Repeated documents each get their rows.  Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = [texts.mapInArrow(_search(index), MATCHES) for index in _blocks(passages.select("item_id", "text"), max_edit_percent)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def decontaminate(docs: DataFrame, passages: DataFrame, max_edit_percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """The rows whose ``text`` holds none of the passages, with all their columns."""
    for index in _blocks(passages.select("item_id", "text"), max_edit_percent):
        docs = docs.filter(~F.arrow_udf(_holds(index), "boolean")("text"))
    return docs
