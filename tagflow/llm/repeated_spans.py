"""Removal of long passages that other documents hold too, over a compacted De Bruijn graph.

Every run of ``width`` words of a document is an edge of a De Bruijn graph.
The graph is far too large to keep edge by edge, so it is built compacted:

1. Neighbouring edges that share their *anchor* (the smallest hash among the
   short word groups inside an edge) form a path.  Equal edges have equal
   anchors, so all copies of an edge lie on paths with one anchor.
2. Paths meet in a join on the anchor.  Where all paths of an anchor are equal,
   the graph does not branch there: the first document to hold the path is the
   first for each of its edges, and the whole path is decided at once.
3. Where paths differ, the graph branches.  Only there, the edges of each different path are read one
   by one from a text that holds it, at the coordinates that the path carries, and joined.

An edge is known by its anchor and its own hash, 128 bits together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.common import stage_table, with_group_values
from tagflow.llm.shingles import U64, hash_words, mix, text_slices, word_spans

WIDTH = 50
GROUP = 8  # words whose hash may serve as an anchor

_HOLDERS = {"owner": (F.min, "doc_id"), "last": (F.max, "doc_id")}
_PATHS = "doc_id bigint, text_hash bigint, start int, edges int, anchor bigint, content bigint"
_EDGES = "doc_id bigint, text_hash bigint, start int, anchor bigint, edge bigint"


def _joined(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on, pieced together from powers of two.

    There are ``width - 1`` fewer results than words.
    """
    total = max(len(words) - width + 1, 0)
    piece, size, done, out = words, 1, 0, np.zeros(total, U64)
    while done < width:
        if width & size:
            out = mix(out * U64(0x9E3779B97F4A7C15) + piece[done : done + total])
            done += size
        if done < width:
            piece = mix(piece[:-size] * U64(0xD6E8FEB86659FD93) + piece[size:])
            size *= 2
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of the ``width`` values from each place on."""
    size = 1
    total = len(values) - width + 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:total], values[width - size : width - size + total])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and the word bounds of each text, for parts of a batch."""
    for row, _, data, offsets in text_slices(batch["text"]):
        starts, ends = word_spans(data, offsets)
        yield row, hash_words(data, starts, ends, fold_case=False), np.searchsorted(starts, offsets)


def _table(doc_ids: pa.Array, hashes: pa.Array, rows: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    rows = pa.array(rows)
    return pa.RecordBatch.from_pydict({"doc_id": doc_ids.take(rows), "text_hash": hashes.take(rows)} | {k: pa.array(v) for k, v in columns.items()})


def graph_paths(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The paths of ``doc_id, text_hash, text``: first word, number of edges, anchor and a hash of the content."""
    group = max(1, min(GROUP, width // 2))
    reach = width - group + 1  # word groups in an edge; also the most edges that share one group

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in _slices(batch):
                if len(words) < width:
                    continue
                edge = _joined(words, width)
                anchor = _least(_joined(words, group), reach)
                text = np.searchsorted(bounds, np.arange(len(edge)), "right") - 1
                inside = np.arange(len(edge)) + width <= bounds[text + 1]
                new = np.ones(len(edge), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                first = np.maximum.accumulate(np.where(new, np.arange(len(edge)), 0))
                # A path is cut where no edge could reach its first anchor any more, so its outer edges hold all its words.
                new |= (np.arange(len(edge)) - first) % reach == 0
                place = np.flatnonzero(inside)
                heads = np.flatnonzero(new[place])
                start, count = place[heads], np.diff(np.append(heads, len(place)))
                content = mix(edge[start] * U64(0x9E3779B97F4A7C15) + edge[start + count - 1] + count.astype(U64))
                yield _table(
                    batch["doc_id"],
                    batch["text_hash"],
                    text[start] + row,
                    {
                        "start": (start - bounds[text[start]]).astype(np.int32),
                        "edges": count.astype(np.int32),
                        "anchor": anchor[start].view(np.int64),
                        "content": content.view(np.int64),
                    },
                )

    return docs.select("doc_id", "text_hash", "text").mapInArrow(paths, _PATHS)


def _edges(docs: DataFrame, width: int) -> DataFrame:
    """Every edge of the paths that a document names in ``paths`` (start, edges, anchor)."""

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["paths"]
            for row, words, bounds in _slices(batch):
                hashes = _joined(words, width)
                part = lists.slice(row, len(bounds) - 1)
                fields, sizes = part.flatten(), np.diff(part.offsets.to_numpy())
                start, count, anchor = (fields.field(k).to_numpy() for k in ("start", "edges", "anchor"))
                text = np.repeat(np.repeat(np.arange(len(sizes)), sizes), count)
                place = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield _table(
                    batch["doc_id"],
                    batch["text_hash"],
                    text + row,
                    {
                        "start": place.astype(np.int32),
                        "anchor": np.repeat(anchor, count),
                        "edge": hashes[place + bounds[text]].view(np.int64),
                    },
                )

    return docs.mapInArrow(edges, _EDGES)


def _cutter(width: int) -> Callable[..., Column]:
    """A function of texts and their spans (first word and number of edges, in turn) that removes the spans' words."""

    @F.pandas_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, span in zip(texts, spans):
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            kept = words
            if span is not None and len(span):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, span[::2], 1)
                np.add.at(change, span[::2] + span[1::2] + width - 1, -1)
                kept = list(compress(words, np.cumsum(change[:-1]) == 0))
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return cut


def remove_repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Documents without the passages that a document with a smaller ``doc_id`` holds.

    Each word goes that lies in ``width`` consecutive words which also occur in a
    document with a smaller id.  Passages are judged on the texts as given.  Words are
    what stands between ASCII white space, upper and lower case apart.  The
    words that stay are joined by one blank in ``text``; ``n_words`` (before) and
    ``n_removed`` are added.  All other columns are kept.

    A null or empty text has no words and gives an empty text.  Copies of a row lose the
    same words.  Rows without an id neither lose words nor make others lose any.
    An empty table gives an empty table.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").filter("doc_id is not null and text is not null")
    paths = stage_table(graph_paths(keyed, width), "graph_paths")
    variants = {"least_content": (F.min, "content"), "most_content": (F.max, "content")}
    shared = with_group_values(paths, ["anchor"], "doc_id", _HOLDERS | variants, "owner < last")
    branches = (F.col("least_content") < F.col("most_content")).alias("branches")
    shared = stage_table(shared.select("doc_id", "text_hash", "start", "edges", "anchor", "content", "owner", branches), "shared_paths")
    # Where the graph branches, copies of a path still go whole: the first document with this very path holds all its edges.
    alike = with_group_values(shared.filter("branches").drop("owner"), ["anchor", "content"], "doc_id", {"owner": (F.min, "doc_id")})
    alike = stage_table(alike, "branching_paths")
    whole = shared.filter("not branches").unionByName(alike).filter("doc_id > owner").select("doc_id", "text_hash", "start", "edges")

    key = ["doc_id", "text_hash"]
    branching = alike.filter("doc_id = owner").groupBy(*key).agg(F.collect_set(F.struct("start", "edges", "anchor")).alias("paths"))
    edges = stage_table(_edges(keyed.join(branching, key), width), "branching_edges")
    single = with_group_values(edges, ["anchor", "edge"], "doc_id", _HOLDERS, "owner < last").filter("doc_id > owner").select(*key, "start", F.lit(1).alias("edges"))

    spans = whole.unionByName(single).groupBy(*key).agg(F.flatten(F.collect_list(F.array("start", "edges"))).alias("spans"))
    # The row travels as one column, so that no name of the documents can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = rows.join(spans, key, "left").withColumn("cut", _cutter(width)("text", "spans"))
    return marked.select(
        *[F.col("cut.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")],
        "cut.n_words",
        "cut.n_removed",
    )
