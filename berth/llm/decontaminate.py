"""Find benchmark passages inside training documents with suffix arrays.

The corpus is cut into shards. A shard's suffix array lists the positions of its words in the order of the words that
follow them; every suffix of the benchmark is then found by binary search, which gives all places where its first
words occur verbatim. Positions whose next words do not all occur in the benchmark can match no suffix and stay out of
the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.words import ALPHANUMERIC_LOWER, Texts, split_words, text_blocks

WINDOW = 10


class Suffixes(NamedTuple):
    """The benchmark's words as numbers from 1 (0: none), its items one after the other, and its distinct windows."""

    vocabulary: np.ndarray
    first_bits: np.ndarray
    words: np.ndarray
    items: list[str]
    windows: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    window_items: list[list[int]]


def _shifted(words: np.ndarray, at: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The `width` words from each position on, 0 after its end."""
    places = at[:, None] + np.arange(width)
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], 0)


def benchmark_suffixes(items: list[tuple[object, str | None]], window: int = WINDOW) -> Suffixes:
    """Prepare `(item_id, text)` rows for the search. Items without words are left out."""
    column = pa.array([text for _, text in items], pa.string())
    hashes, rows = [], [0]
    for _, _, texts in text_blocks(column):
        words = split_words(texts, ALPHANUMERIC_LOWER)
        hashes.append(words.hashes)
        rows += (rows[-1] + words.rows[1:]).tolist()
    vocabulary, numbers = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
    numbers = numbers.astype(np.int32) + 1
    first_bits = np.zeros(1 << 16, bool)
    first_bits[(vocabulary >> np.uint64(48)).astype(np.int64)] = True

    at, ends, lengths, owners = [], [], [], []
    for item, (begin, end) in enumerate(zip(rows[:-1], rows[1:])):
        length = min(window, end - begin)
        if length:
            own = np.arange(begin, end - length + 1)
            at.append(own)
            ends.append(own + length)
            lengths.append(np.full(len(own), length))
            owners.append(np.full(len(own), item))
    if not at:
        none = np.zeros(0, np.int64)
        return Suffixes(vocabulary, first_bits, numbers, [], np.zeros((0, window), np.int32), none, none, [])
    at, owners = np.concatenate(at), np.concatenate(owners)
    table = _shifted(numbers, at, np.concatenate(ends), window)
    distinct, first, inverse = np.unique(table, axis=0, return_index=True, return_inverse=True)
    window_items: list[list[int]] = [[] for _ in distinct]
    for place, item in sorted(set(zip(inverse.ravel().tolist(), owners.tolist()))):
        window_items[place].append(item)
    return Suffixes(vocabulary, first_bits, numbers, [str(i) for i, _ in items], distinct, np.concatenate(lengths)[first], at[first], window_items)


def _bounds(array: np.ndarray, queries: np.ndarray, lengths: np.ndarray, upper: bool) -> np.ndarray:
    """Binary search of all queries at once: the first row whose leading words are not below (upper: are above) the query."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(array))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        rows = array[np.minimum(middle, len(array) - 1)]
        unlike = (rows != queries) & (np.arange(array.shape[1]) < lengths[:, None])
        column = unlike.argmax(axis=1)
        some = unlike.any(axis=1)
        pick = np.arange(len(queries))
        below = np.where(some, rows[pick, column] < queries[pick, column], upper)
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def search_shard(texts: Texts, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Search one shard: the words before each text, and per match the word's place in the shard, the window and its length."""
    words = split_words(texts, ALPHANUMERIC_LOWER)
    none = np.zeros(0, np.int64)
    numbers = np.zeros(len(words.hashes), np.int32)
    maybe = np.flatnonzero(suffixes.first_bits[(words.hashes >> np.uint64(48)).astype(np.int64)])
    place = np.searchsorted(suffixes.vocabulary, words.hashes[maybe])
    found = np.flatnonzero(suffixes.vocabulary[np.minimum(place, len(suffixes.vocabulary) - 1)] == words.hashes[maybe]) if len(suffixes.vocabulary) else none
    numbers[maybe[found]] = place[found] + 1

    row_ends = np.repeat(words.rows[1:], np.diff(words.rows))
    unknown = np.append(np.flatnonzero(numbers == 0), len(numbers))
    known_until = np.minimum(unknown[np.searchsorted(unknown, np.arange(len(numbers)))], row_ends)
    least = int(suffixes.lengths.min()) if len(suffixes.lengths) else len(numbers) + 1
    at = np.flatnonzero(known_until - np.arange(len(numbers)) >= least)
    if not len(at):
        return words.rows, none, none, none
    following = _shifted(numbers, at, known_until[at], suffixes.windows.shape[1])
    order = np.lexsort(following.T[::-1])
    array, at = following[order], at[order]

    first = _bounds(array, suffixes.windows, suffixes.lengths, upper=False)
    last = _bounds(array, suffixes.windows, suffixes.lengths, upper=True)
    times = last - first
    which = np.repeat(np.arange(len(times)), times)
    places = at[np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    return words.rows, places, which, _match_lengths(numbers, row_ends, places, which, suffixes)


def _match_lengths(numbers: np.ndarray, row_ends: np.ndarray, places: np.ndarray, which: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """How far each match runs on beyond its window."""
    lengths = suffixes.lengths[which].copy()
    full = lengths == suffixes.windows.shape[1]
    open_ = np.flatnonzero(full)
    while len(open_):
        here, there = places[open_] + lengths[open_], suffixes.starts[which[open_]] + lengths[open_]
        inside = (here < row_ends[places[open_]]) & (there < len(suffixes.words))
        same = inside & (numbers[np.minimum(here, len(numbers) - 1)] == suffixes.words[np.minimum(there, len(suffixes.words) - 1)])
        open_ = open_[same]
        lengths[open_] += 1
    return lengths


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of `doc_id, text`, what it shares with the benchmark (`item_id, text`).

    Words are runs of digits, letters (A-Z lower-cased) and characters beyond ASCII. A window is `window` consecutive
    words of an item; an item with fewer is one window. Returns `doc_id, n_words, n_hit` (words inside any occurrence
    of a window), `n_items, items` (ids of the items with such windows, sorted as strings), `longest_match` (words) and
    `longest_at` (its first word, from 0; null without one). Null and empty texts have no words. Repeated rows are searched
    each by itself, and other columns are ignored. The benchmark is a fixed set of test questions: it passes through
    the driver and goes to every task.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct().collect()
    suffixes = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes([(r.item_id, r.text) for r in items], window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = suffixes.value
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"], 4 << 20):
                word_rows, places, which, lengths = search_shard(texts, known)
                n = end - first
                rows = np.searchsorted(word_rows, places, side="right") - 1
                edges = np.zeros(word_rows[-1] + 1, np.int64)
                np.add.at(edges, places, 1)
                np.add.at(edges, places + known.lengths[which], -1)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
                owners: list[set[str]] = [set() for _ in range(n)]
                for row, place in set(zip(rows.tolist(), which.tolist())):
                    owners[row].update(known.items[i] for i in known.window_items[place])
                longest, longest_at = np.zeros(n, np.int64), np.full(n, -1)
                order = np.lexsort((-places, lengths))
                longest[rows[order]], longest_at[rows[order]] = lengths[order], (places - word_rows[rows])[order]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, n),
                        pa.array(np.diff(word_rows)),
                        pa.array(np.diff(hit[word_rows])),
                        pa.array([len(x) for x in owners], pa.int64()),
                        pa.array([sorted(x) for x in owners], pa.list_(pa.string())),
                        pa.array(longest),
                        pa.array(longest_at, mask=longest_at < 0),
                    ],
                    ["doc_id", "n_words", "n_hit", "n_items", "items", "longest_match", "longest_at"],
                )

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {id_type}, n_words long, n_hit long, n_items long, items array<string>, longest_match long, longest_at long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of `docs` that share no window with the benchmark, all columns kept.

    Rows with a null `doc_id` are searched like any other; they go together if one of them is affected.
    """
    hits = find_benchmark_passages(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]), "left_anti")
