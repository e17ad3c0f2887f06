"""Score document quality by the labels of similar documents.

A document becomes a vector of hashed features: its words, how its words end, and how they repeat. A singular value
decomposition of labelled documents projects these vectors to a latent space of a few dimensions. The labelled vectors, a
bounded number, go to every task, which computes the exact cosine similarity of each of its documents to all of them in
blocks. The nearest ones vote, weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.words import SPACED, Texts, mix, split_words, text_blocks

WORD_BUCKETS = 1024
END_BUCKETS = 768
FEATURES = WORD_BUCKETS + END_BUCKETS + 4
DIMENSIONS = 48
#: Labelled documents that vote, at most; half of each label where there are enough.
MOST_LABELLED = 4_000
NEIGHBOURS = 15


class Neighbours(NamedTuple):
    """The projection to latent space, and the unit vectors and labels of the documents that vote."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def features(texts: Texts) -> np.ndarray:
    """One row per text: the square roots of the shares of its hashed features, which have length 1 in each group."""
    words = split_words(texts, SPACED)
    n = len(texts.offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(words.rows))
    last = texts.data[words.ends - 1].astype(np.uint64)
    second = np.where(words.ends - words.starts > 1, texts.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    same = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])])[: len(rows)]
    upper = (texts.data[words.starts] >= 65) & (texts.data[words.starts] <= 90) & (second >= 65) & (second <= 90)
    columns = [
        (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
        WORD_BUCKETS + (mix(last * np.uint64(256) + second) % np.uint64(END_BUCKETS)).astype(np.int64),
        WORD_BUCKETS + END_BUCKETS + same + 2 * upper,
    ]
    counts = np.bincount(np.concatenate([rows * FEATURES + c for c in columns]), minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(np.diff(words.rows), 1)[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_neighbours(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Learn from `doc_id, text` and `doc_id, quality` (0 or 1; null is left out).

    At most MOST_LABELLED documents are used, picked by a hash of the id, so the driver holds a bounded table. Raises
    ValueError without labelled documents.
    """
    known = labels.where("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    each = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED // 2) for q in (0, 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                rows = [row.astype(np.float16).tobytes() for row in features(texts)]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, end - first) for c in ("doc_id", "quality")), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    picked = docs.select("doc_id", "text").join(F.broadcast(each[0].union(each[1])), "doc_id").select("doc_id", "text", "quality")
    id_type = picked.schema["doc_id"].dataType.simpleString()
    table = picked.mapInArrow(describe, f"doc_id {id_type}, quality int, features binary").toArrow().sort_by("doc_id")
    if not len(table):
        raise ValueError("no labelled documents")
    rows = np.stack([np.frombuffer(x.as_py(), np.float16) for x in table["features"]]).astype(np.float32)
    values, vectors = np.linalg.eigh(rows.T @ rows)
    projection = vectors[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return Neighbours(projection, _unit(rows @ projection), table["quality"].to_numpy().astype(np.float32))


def vote(texts: Texts, known: Neighbours, block: int = 256) -> np.ndarray:
    """The share of label 1 among each text's nearest neighbours, weighted by similarity."""
    latent = _unit(features(texts) @ known.projection)
    k = min(NEIGHBOURS, len(known.labels))
    scores = np.empty(len(latent))
    for first in range(0, len(latent), block):
        similar = latent[first : first + block] @ known.vectors.T
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6)
        scores[first : first + block] = (weights * known.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
    # Texts without features are near to nothing: they take the share of label 1 among labelled texts like them, or among all.
    blank = ~known.vectors.any(axis=1)
    scores[~latent.any(axis=1)] = known.labels[blank].mean() if blank.any() else known.labels.mean()
    return np.clip(scores, 0, 1)


def score_quality(docs: DataFrame, known: Neighbours, good_from: float = 0.3) -> DataFrame:
    """`doc_id, score, predicted` of every row of `doc_id, text`: score 0 to 1, predicted 1 from `good_from` on.

    Null, empty and blank texts have no features; their score is the share of label 1 among the labelled texts without any,
    or among all labelled texts if there are none. Equally near neighbours count alike, in a fixed order. Repeated rows are scored
    each by itself, other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), pa.array(vote(texts, shared.value))], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
