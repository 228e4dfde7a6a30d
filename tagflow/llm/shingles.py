"""Word shingles of whole Arrow batches, hashed with numpy.

Texts are handled as the bytes of an Arrow column: word ends, word hashes and
shingle hashes are array operations over many documents at once.  Words are
what stands between ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 21  # text handled at once; bounds a task's memory (a longer text goes alone)

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice so far."""

    up = down = np.ones(1, U64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, SLICE_BYTES)
            cls.up = np.concatenate([[U64(1)], np.cumprod(np.full(size - 1, _BASE, U64))])
            cls.down = np.concatenate([[U64(1)], np.cumprod(np.full(size - 1, _INVERSE, U64))])
        return cls.up[:n], cls.down[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses from one text into the next."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each word, A-Z counting as lower case unless ``fold_case`` is off."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(((_LOWER[data] if fold_case else data).astype(U64) + U64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin in them."""
    starts, ends = word_spans(data, offsets)
    return hash_words(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes.

    A text with fewer words than ``width`` has one shingle of all its words;
    one without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    odd = mix(np.arange(1, width + 1, dtype=U64)) | U64(1)
    joined = np.zeros(len(words), U64)
    for k in range(min(width, len(words))):
        joined[: len(words) - k] += words[k:] * odd[k]
    joined = mix(joined)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * odd[: b - a]).sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, U64))
    return sets


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, end row, bytes, offsets.

    A null text counts as an empty one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
