"""Vectorised words, word hashes and shingles of Arrow text columns.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
All functions work on a whole Arrow array at once, so the cost of a text is a
few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are handled at a time; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``size`` bytes of text at most."""
    for batch in batches:
        ends = _offsets(batch.column(column))[1:].astype(np.int64)
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else ends[0] - size
            upto = max(at + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(len(texts) + 1, kind)
    return np.frombuffer(buffer, kind)[texts.offset : texts.offset + len(texts) + 1]


@dataclass
class Words:
    """The words of an array of texts."""

    data: np.ndarray  # lower-cased bytes, with 8 more behind them
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # for each text the index of its first word; one more entry at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array, apart: np.ndarray | None = None) -> Words:
    """Find the words of texts; nulls have none.

    ``apart`` tells for each byte whether it stands between words, if these aren't the usual blanks.
    """
    offsets = _offsets(texts).astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data[:size] += ((data[:size] - np.uint8(65)) < 26).view(np.uint8) << 5
    inside = np.zeros(size + 1, bool)
    inside[:size] = (data[:size] != 32) & ((data[:size] - np.uint8(9)) > 4) if apart is None else ~apart[data[:size]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    closes = np.zeros(size + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[offsets > 0]
    closes[cuts] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes)
    return Words(data, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time."""
    eight = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    left = words.end - words.start
    h = left.astype(np.uint64) * _M1
    rows, at = slice(None), words.start
    while len(at):
        h[rows] = mix(h[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)]) * _M1)
        more = left > 8
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return h


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, as sorted 48-bit hashes.

    A text of fewer words has one run, all its words; a text without words has
    none.  Returns the hashes, and for each text the index of its first hash,
    with one more entry at the end.  Takes at most 65,536 texts at a time.
    """
    h, first, counts = word_hashes(words), words.first, words.counts
    n_texts = len(counts)
    if n_texts > 1 << 16:
        raise ValueError("too many texts at a time")
    owner = np.repeat(np.arange(n_texts), counts)
    at = np.flatnonzero(np.arange(len(h)) + size <= first[1:][owner])
    found, owners = [_fold(h, at, size)], [owner[at]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        found.append(_fold(h, first[:-1][short], n))
        owners.append(short)
    keys = np.concatenate(found) >> np.uint64(16) | np.concatenate(owners).astype(np.uint64) << np.uint64(48)
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    bounds = np.searchsorted(keys, np.arange(n_texts, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), np.append(bounds, len(keys))


def _fold(h: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total = mix(total * _M1 + h[at + k])
    return total
