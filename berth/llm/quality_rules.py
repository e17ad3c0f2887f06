"""Keep documents that read more like trusted text than like the raw corpus.

Plain rules on length and repetition come first. The verdict on the rest is a log-likelihood ratio: words and word pairs
are hashed into buckets, a multinomial over the buckets is counted for trusted documents and one for the whole corpus,
and a document's score is the mean of log(trusted / corpus) over its own words and pairs. The threshold is fixed, so a
document's verdict does not depend on chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.words import LINES, SPACED, Texts, Words, mix, split_words, text_blocks, windows

BUCKET_BITS = 16
PRIOR = 10
#: A document is kept from this mean log ratio on (nats per word or pair).
MIN_RATIO = -0.07
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, and the row of each."""
    pairs, at = windows(words, 2)
    shift = np.uint64(64 - BUCKET_BITS)
    rows = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    return (np.concatenate([words.hashes, pairs]) >> shift).astype(np.int64), np.concatenate([rows, rows[at]])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, texts in text_blocks(batch["text"]):
                total += np.bincount(_grams(split_words(texts, SPACED))[0], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    sums = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket log(trusted share / corpus share).

    The trusted counts are smoothed towards the corpus with PRIOR grams a bucket, so that rare words say little.
    """
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    prior = PRIOR * len(corpus)
    return np.log((trusted + prior * share) / (trusted.sum() + prior)) - np.log(share)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `flags` in each span between two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Make equal hashes of different rows differ."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def measure(texts: Texts, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and the score of each text; see `apply_quality_rules`."""
    data, offsets = texts
    n = len(offsets) - 1
    words = split_words(texts, SPACED)
    n_words = np.diff(words.rows)

    lines = split_words(texts, LINES)
    solid = np.concatenate([[0], np.cumsum(~_SPACE[data], dtype=np.int64)])
    full = solid[lines.ends] > solid[lines.starts]
    line_rows = np.repeat(np.arange(n), np.diff(lines.rows))[full]
    _, first = np.unique(_keys(lines.hashes[full], line_rows), return_index=True)
    dup_lines = np.bincount(line_rows, minlength=n) - np.bincount(line_rows[first], minlength=n)

    triples, at = windows(words, 3)
    word_rows = np.repeat(np.arange(n), n_words)
    _, which, uses = np.unique(_keys(triples, word_rows[at]), return_inverse=True, return_counts=True)
    repeated = at[uses[which] > 1]
    covered = np.zeros(len(words.hashes), bool)
    for i in range(3):
        covered[repeated + i] = True

    buckets, rows = _grams(words)
    n_grams = np.bincount(rows, minlength=n)
    return {
        "n_words": n_words,
        "word_chars": _sums(~_SPACE[data] & ~_CONTINUATION[data], offsets),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _sums(covered, words.rows),
        "log_ratio": np.bincount(rows, ratios[buckets], minlength=n) / np.maximum(n_grams, 1),
    }


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Judge every row of `doc_id, text`; `trusted` holds the texts (`text`) that good documents should resemble.

    Words are runs of characters other than space and the control characters 9 to 13. Returns `doc_id, n_words,
    word_chars` (characters in words), `n_symbols` (of `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an
    earlier line), `n_repeat_words` (words in runs of three that occur twice or more), `log_ratio`, `base_failed`
    (under 50 words, or over half of them repeated) and `kept`. Rows that repeat are judged each by itself, null and
    empty texts fail the rules, other columns are ignored, and an empty table gives an empty result. Without trusted
    texts every ratio is 0.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(bucket_counts(trusted), bucket_counts(texts)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in text_blocks(batch["text"]):
                found = measure(block, ratios.value)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *map(pa.array, found.values())], ["doc_id", *found])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        texts.mapInArrow(judge, f"doc_id {id_type}, {counts}")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio))
    )
