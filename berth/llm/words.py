"""Split Arrow text columns into words and hash them, whole batches at a time.

Texts stay in the UTF-8 buffers that Arrow delivers; a word is named by a 64-bit hash of its bytes. All separators
are ASCII, so byte-wise splitting never cuts a character. Two different words share a hash with a chance of about
2**-54, and the hash is the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes and rows of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 512 << 10
BLOCK_ROWS = 1_000
#: Bytes that are looked at together inside a text, so that working memory does not grow with its length.
_SLICE = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _bytes_kept(separators: set[int], lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # a byte that UTF-8 never uses
    if lower:
        table[65:91] += 32
    table[sorted(separators)] = 0
    return table


#: Words end at a space or one of the control characters 9 to 13. A byte's entry is 0 if it separates words.
SPACED = _bytes_kept({0x20, *range(0x09, 0x0E)}, lower=False)
SPACED_LOWER = _bytes_kept({0x20, *range(0x09, 0x0E)}, lower=True)
#: Words are runs of digits, letters and characters beyond ASCII.
ALPHANUMERIC_LOWER = _bytes_kept({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, lower=True)
#: Whole lines.
LINES = _bytes_kept({0x0A}, lower=False)


class Texts(NamedTuple):
    """Some rows of a text column: their bytes, and where each row begins (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some rows in order; `rows[i]:rows[i + 1]` are those of row i, `starts:ends` their bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of at most `BLOCK_ROWS` rows (first, end, texts) of about `block_bytes`; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        end = min(end, first + BLOCK_ROWS)
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def _powers_of(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSES = _powers_of(_BASE, _SLICE), _powers_of(_BASE_INVERSE, _SLICE)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray | None = None) -> np.ndarray:
    """Hash many spans of bytes at once; equal bytes give equal hashes wherever they stand.

    Spans come in order and do not overlap. With `kept`, one of the byte tables above, its entries are hashed in place of
    the bytes. A hash is a polynomial in the span's bytes, taken from running sums over all data; the sums are made slice by
    slice and kept only where spans begin and end.
    """
    keys = _BYTE_KEYS if kept is None else _BYTE_KEYS[kept]
    slices = len(data) // _SLICE + 1
    scales = _powers_of(pow(_BASE, _SLICE, 1 << 64), slices)
    back = _powers_of(pow(_BASE_INVERSE, _SLICE, 1 << 64), slices)
    hashes, shifts = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    sums = np.zeros(_SLICE + 1, np.uint64)
    total = np.zeros(1, np.uint64)
    opened = closed = 0
    for i in range(slices):
        begin = i * _SLICE
        part = keys[data[begin : begin + _SLICE]]
        np.cumsum(part * _POWERS[: len(part)], out=sums[1 : len(part) + 1])
        new, done = slice(opened, np.searchsorted(starts, begin + _SLICE)), slice(closed, np.searchsorted(ends, begin + _SLICE))
        at = starts[new] - begin
        shifts[new] = back[i] * _INVERSES[at]
        hashes[new] = (total + scales[i] * sums[at]) * shifts[new]
        hashes[done] = (total + scales[i] * sums[ends[done] - begin]) * shifts[done] - hashes[done]
        total += scales[i] * sums[len(part) : len(part) + 1]
        opened, closed = new.stop, done.stop
    return mix(hashes)


def word_spans(inside: Callable[[int, int], np.ndarray], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of bytes that belong to words start and end; a run also ends with its row.

    `inside(a, b)` tells for bytes a to b which of them belong to words. It is asked slice by slice.
    """
    n = int(offsets[-1])
    edges = np.unique(offsets)
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    last = False
    for begin in range(0, n, _SLICE):
        own = inside(begin, min(n, begin + _SLICE))
        before = np.concatenate([[last], own[:-1]])
        last = own[-1]
        here = edges[np.searchsorted(edges, begin) : np.searchsorted(edges, begin + len(own))] - begin
        cut = here[own[here] & before[here]] + begin
        starts.append(np.sort(np.concatenate([np.flatnonzero(own & ~before) + begin, cut])))
        ends.append(np.sort(np.concatenate([np.flatnonzero(before & ~own) + begin, cut])))
    return np.concatenate(starts), np.concatenate([*ends, [n] if last else []]).astype(np.int64)


def split_words(texts: Texts, kept: np.ndarray) -> Words:
    """Find and hash the words of some rows; `kept` is one of the byte tables above."""
    data, offsets = texts
    starts, ends = word_spans(lambda a, b: kept[data[a:b]] != 0, offsets)
    return Words(hash_spans(data, starts, ends, kept), np.searchsorted(starts, offsets), starts, ends)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words within a row; returns the hashes and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words.hashes[i : i + n]
    row_end = np.repeat(words.rows[1:], np.diff(words.rows))[:n]
    at = np.flatnonzero(np.arange(n) + size <= row_end)
    return mix(total[at]), at
