"""Count the tokens of every document without making its token ids.

Texts are cut into pieces that the tokenizer encodes independently. Every distinct piece of the corpus is encoded once.
The counts of the most frequent pieces, a table of fixed size, go to all tasks, which sum them while reading the
texts; all rarer pieces are counted per document and joined to the full table of distinct pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from berth.llm.pretokens import load_tokenizer, piece_texts, pieces, special_rows
from berth.llm.words import text_blocks
from berth.sources.store import shared_folder

#: Pieces encoded at once.
_ENCODED_AT_ONCE = 2_000
#: Pieces whose counts every task holds (12 bytes each).
FREQUENT_PIECES = 200_000


@cache
def _shared_tokenizer(path: str) -> Tokenizer:
    """A worker's one tokenizer: opening it takes more memory than a block of text."""
    return load_tokenizer(path)[0]


def _distinct_pieces(docs: DataFrame, specials: list[str]) -> DataFrame:
    """`hash, piece, uses` of the corpus, each piece once; texts with a special string are one piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = special_rows(batch["text"], specials)
            for first, end, texts in text_blocks(batch["text"]):
                words = pieces(texts, whole[first:end])
                hashes, at, uses = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(piece_texts(texts, words, at), pa.string()), pa.array(uses)],
                    ["hash", "piece", "uses"],
                )

    found = docs.select("text").mapInArrow(cut, "hash long, piece string, uses long")
    return found.groupBy("hash").agg(F.first("piece").alias("piece"), F.sum("uses").alias("uses"))


def count_piece_tokens(distinct: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every distinct piece once: `hash, uses, tokens`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared_tokenizer(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), _ENCODED_AT_ONCE):
                part = batch.slice(first, _ENCODED_AT_ONCE)
                encoded = tokenizer.encode_batch_fast(part["piece"].to_pylist(), add_special_tokens=False)
                tokens = pa.array([len(e) for e in encoded], pa.int64())
                yield pa.RecordBatch.from_arrays([part["hash"], part["uses"], tokens], ["hash", "uses", "tokens"])

    return distinct.select("hash", "piece", "uses").mapInArrow(encode, "hash long, uses long, tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, frequent_pieces: int = FREQUENT_PIECES) -> DataFrame:
    """Per row of `doc_id, text`: `doc_id, n_bytes, n_tokens, over_limit` (more than `limit` tokens).

    A null text counts as empty and has no tokens. Rows that repeat an id are counted each by itself. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    _, specials = load_tokenizer(tokenizer_path)
    folder = shared_folder(spark, "pieces")
    count_piece_tokens(_distinct_pieces(docs, specials), tokenizer_path).write.parquet(folder)
    counts = spark.read.parquet(folder)
    frequent = counts.orderBy(F.desc("uses"), "hash").limit(frequent_pieces).select("hash", "tokens").toArrow()
    order = np.argsort(frequent["hash"].to_numpy())
    table = spark.sparkContext.broadcast((frequent["hash"].to_numpy()[order], frequent["tokens"].to_numpy()[order]))

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, tokens = table.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            whole = special_rows(batch["text"], specials)
            for first, end, texts in text_blocks(batch["text"]):
                words = pieces(texts, whole[first:end])
                n = end - first
                hashes = words.hashes.view(np.int64)
                distinct, inverse = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
                known = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                own = np.where(known, tokens[at] if len(keys) else 0, 0)[inverse]
                sums = np.concatenate([[0], np.cumsum(own)])
                rows = row + np.arange(n)
                rare = np.flatnonzero(~known[inverse])
                rare_rows = np.searchsorted(words.rows, rare, side="right") - 1
                order = np.lexsort((hashes[rare], rare_rows))
                rare, rare_rows = rare[order], rare_rows[order]
                new = np.ones(len(rare), bool)
                new[1:] = (hashes[rare[1:]] != hashes[rare[:-1]]) | (rare_rows[1:] != rare_rows[:-1])
                uses = np.diff(np.append(np.flatnonzero(new), len(rare)))
                rare, rare_rows = rare[new], rare_rows[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows, row + rare_rows])),
                        pa.concat_arrays([batch["doc_id"].slice(first, n), pa.nulls(len(rare), batch["doc_id"].type)]),
                        pa.array(np.concatenate([np.diff(texts.offsets), np.zeros(len(rare), np.int64)])),
                        pa.array(np.concatenate([np.diff(sums[words.rows]), np.zeros(len(rare), np.int64)])),
                        pa.array(np.concatenate([rows, hashes[rare]])),
                        pa.array(np.concatenate([np.zeros(n, np.int64), uses])),
                    ],
                    ["row", "doc_id", "n_bytes", "tokens", "hash", "uses"],
                )
                row += n

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(per_document, f"row long, doc_id {doc_type}, n_bytes long, tokens long, hash long, uses long")
    pieces_of_rows = parts.join(counts.select("hash", F.col("tokens").alias("each")), "hash", "left")
    return (
        pieces_of_rows.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("tokens") + F.col("uses") * F.coalesce("each", F.lit(0))).alias("n_tokens"),
        )
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
