"""Align the tokens of a byte-level BPE tokenizer (A) with those of a sentencepiece model (B) over the same texts.

Both libraries say which span of the text a token covers, but only roughly: A counts characters, so tokens that share a
character have one span, and B gives the bytes of a character that it spells out byte by byte to the last of them. The spans
are taken as coarse cuts, and the tokens between two cuts are told apart by the bytes that they stand for.

Neither tokenizer lets a token run on over a space that follows other text. Texts are cut there, and every distinct piece of
a block is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from berth.llm.pretokens import load_tokenizer, solid_bytes
from berth.llm.words import Texts, Words, hash_spans, text_blocks
from berth.sources.store import shared_folder

#: Pairs of ids whose counts every task holds (17 bytes each); rarer ones are joined.
FREQUENT_PAIRS = 500_000
#: Bytes of text cut into pieces at once; more of them share more pieces. Pieces are encoded in smaller lots.
_BLOCK_BYTES = 2 << 20
_PIECES_AT_ONCE = 5_000
_SPACE = 0x20


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """The aligned tokens of some pieces; entries of piece i begin at its place in `sizes`' running sums."""

    aligned: np.ndarray  # whether both tokenizers give the piece's own bytes back
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # of all pieces in order, A's id in the high half
    groups: list[str]


def _refined(coarse: np.ndarray, cut: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end: at their coarse cut, or where there is none, as many bytes after the last cut as they stand for."""
    last = np.maximum.accumulate(np.where(cut, np.arange(1, len(cut) + 1), 0))
    spelled, coarse = np.concatenate([[0], np.cumsum(lengths)]), np.concatenate([[0], coarse])
    return coarse[last] + spelled[1:] - spelled[last]


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self._a, _ = load_tokenizer(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        alphabet = _byte_alphabet()
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        self._bytes_a = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(alphabet[c] for c in token)
        self._spelled_b = np.array([self._b.is_byte(i) for i in range(len(self._b))])
        names = [self._b.id_to_piece(i) for i in range(len(self._b))]
        self._bytes_b = [bytes([int(n[3:5], 16)]) if spelled else n.replace("▁", " ").encode() for n, spelled in zip(names, self._spelled_b)]
        self._lengths_a, self._lengths_b = (np.array([len(x) for x in table]) for table in (self._bytes_a, self._bytes_b))
        self._numbers = np.array([str(i) for i in range(max(len(self._bytes_a), len(self._bytes_b)))], object)

    def align(self, texts: list[str]) -> Alignment:
        """Align some pieces, all of which begin with a space and have text after it."""
        parts = [self._align(texts[i : i + _PIECES_AT_ONCE]) for i in range(0, len(texts), _PIECES_AT_ONCE)]
        joined = [np.concatenate(values) for values in zip(*(part[:-1] for part in parts))]
        return Alignment(*joined, [text for part in parts for text in part.groups])

    def _align(self, texts: list[str]) -> Alignment:
        encoded_a = self._a.encode_batch(texts, add_special_tokens=False)
        encoded_b = [[(piece.id, piece.end) for piece in b.pieces] for b in self._b.encode([text[1:] for text in texts], return_type="proto", num_threads=1)]
        ids_a = [a.ids for a in encoded_a]
        own = [text.encode() for text in texts]
        aligned = np.array([
            b"".join(map(self._bytes_a.__getitem__, a)) == data == b"".join([self._bytes_b[i] for i, _ in b])
            for data, a, b in zip(own, ids_a, encoded_b)
        ], bool)
        if not aligned.all():
            own, encoded_a, ids_a, encoded_b = ([x for x, ok in zip(values, aligned) if ok] for values in (own, encoded_a, ids_a, encoded_b))
        data = np.frombuffer(b"".join(own), np.uint8)
        begins = np.cumsum([0, *map(len, own)])

        def flat(values: Iterator) -> np.ndarray:
            return np.fromiter(chain.from_iterable(values), np.int64)

        # A's spans count characters. Tokens that end inside a character are followed by one that begins before their end.
        n_a, ids_a = np.array([len(a) for a in ids_a], np.int64), flat(ids_a)
        spans = flat(chain.from_iterable(a.offsets for a in encoded_a)).reshape(-1, 2)
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        spans += np.repeat(np.searchsorted(characters, begins[:-1]), n_a)[:, None]
        ends_a = _refined(characters[spans[:, 1]], np.append(spans[1:, 0], len(characters)) >= spans[:, 1], self._lengths_a[ids_a])

        # B's spans count bytes, without the space that it puts before the text.
        n_b, spans = np.array([len(b) for b in encoded_b], np.int64), flat(chain.from_iterable(encoded_b)).reshape(-1, 2)
        ids_b = spans[:, 0]
        ends_b = _refined(spans[:, 1] + 1 + np.repeat(begins[:-1], n_b), ~self._spelled_b[ids_b], self._lengths_b[ids_b])

        # Between two neighbouring ends lies one token of each side, and these two are linked.
        ends = np.union1d(ends_a, ends_b)
        links = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)

        def sizes(values: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(texts), np.int64)
            counts[aligned] = np.diff(np.searchsorted(values, begins, side="right"))
            return counts

        return Alignment(aligned, sizes(ends_a), sizes(ends_b), sizes(common), sizes(ends), links, self._groups(ids_a, ends_a, ids_b, ends_b, common, sizes(common)))

    def _groups(self, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, common: np.ndarray, n_groups: np.ndarray) -> list[str]:
        """Each piece's groups as text, every one followed by a semicolon."""
        group = np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        group = group[order]
        last = np.append(group[1:] != group[:-1], True)
        signs = np.array([",", "|", ";"], object)[np.where(last, 1 + group % 2, 0)]
        written = (self._numbers[np.concatenate([ids_a, ids_b])[order]] + signs).tolist()
        tokens = np.searchsorted(group, 2 * np.concatenate([[0], np.cumsum(n_groups)]))
        return ["".join(written[a:b]) for a, b in zip(tokens[:-1].tolist(), tokens[1:].tolist())]


def spaced_blocks(column: pa.Array) -> Iterator[tuple[int, int, Texts, Words]]:
    """Blocks of rows with a space before each text, and the pieces that both tokenizers treat apart.

    A last space stays with the piece before it, since a piece needs some text after its space.
    """
    spaced = pc.binary_join_element_wise("", column.fill_null(""), " ")
    for first, end, texts in text_blocks(spaced, _BLOCK_BYTES):
        data, offsets = texts
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == _SPACE) & solid_bytes(data)[:-1]
        cut[offsets[1:] - 1] = False
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        yield first, end, texts, Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


@cache
def _shared_aligner(path_a: str, path_b: str) -> Aligner:
    """A worker's one aligner, as opening tokenizers takes time and memory."""
    return Aligner(path_a, path_b)


def _members(sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The places of the named groups' members in a list that holds groups of these sizes one after the other."""
    each = sizes[groups]
    return np.arange(each.sum()) + np.repeat((np.cumsum(sizes) - sizes)[groups] - np.cumsum(each) + each, each)


def _aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """`doc_id, row, n_a, n_b, n_groups, n_links, groups_sha256` of every text, and its distinct links with their uses."""
    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "uses"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(path_a, path_b)
        for batch in batches:
            for first, end, texts, words in spaced_blocks(batch["text"]):
                _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                data = texts.data.tobytes()
                found = aligner.align([(data[a:b] + b"?" * (b - a < 2)).decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
                broken = np.concatenate([[0], np.cumsum(~found.aligned[which])])[words.rows]
                whole = (np.diff(texts.offsets) > 1) & (np.diff(broken) == 0)

                def per_row(values: np.ndarray) -> pa.Array:
                    return pa.array(np.where(whole, np.diff(np.concatenate([[0], np.cumsum(values[which])])[words.rows]), 0))

                hashes = [
                    hashlib.sha256("".join([found.groups[k] for k in which[a:b].tolist()])[:-1].encode()).hexdigest() if ok else ""
                    for a, b, ok in zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), whole.tolist())
                ]
                rows = np.repeat(np.arange(end - first), np.diff(words.rows))
                own = whole[rows]
                pairs, of_link = np.unique(found.links, return_inverse=True)
                used = np.repeat(rows[own], found.n_links[which[own]]) * len(pairs) + of_link[_members(found.n_links, which[own])]
                used, uses = np.unique(used, return_counts=True)
                ends = np.searchsorted(used, np.arange(end - first + 1) * len(pairs)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (pairs[used % max(1, len(pairs))], uses.astype(np.int32))]
                counts = [per_row(values) for values in (found.n_a, found.n_b, found.n_groups, found.n_links)]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, end - first) for c in ("doc_id", "row")), *counts, pa.array(hashes, pa.string()), *lists], names)

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(align, "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, uses array<int>")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align both tokenizers' tokens of every `text`: `doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`.

    `path_a` names a byte-level BPE file of the tokenizers library and `path_b` a sentencepiece model that puts a space before
    each text; A reads the text with the same space. Special tokens' strings are plain text. `n_a` and `n_b` count tokens.
    Places where tokens of both end cut them into groups; `groups_sha256` is the hash of `a1,a2|b1;a3|b2,b3`, their ids in
    order. Two tokens that share bytes are linked. A pair of ids counts the documents of the table that link it; `count_sum`
    adds this count over the document's links, and `n_best` counts links whose count no other pair of the same A id exceeds.

    Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    string. Rows that repeat an id are aligned each by itself and counted each. Very long texts are read whole. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = shared_folder(spark, "alignment")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(_aligned(docs, path_a, path_b), "rows")
    id_a = F.shiftright("pair", 32).alias("id_a")
    counts = stored(rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")), "counts")
    highest = counts.groupBy(id_a).agg(F.max("count").alias("highest"))
    pairs = stored(counts.select("*", id_a).join(highest, "id_a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    frequent = pairs.orderBy(F.desc("count"), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "count", "best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's sums over frequent pairs, and its rare pairs to be joined."""
        keys, key_counts, key_best = table.value
        for batch in batches:
            links, uses = batch["links"].flatten().to_numpy(), batch["uses"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(keys, links), max(0, len(keys) - 1))
            known = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
            sums = []
            for values in (key_best, key_counts):
                each = np.zeros(len(links), np.int64)
                each[known] = values[at[known]] * uses[known]
                sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[ends])))
            owner = pa.array(np.repeat(np.arange(len(batch)), np.diff(ends))[~known])
            rare = pa.StructArray.from_arrays([pa.array(links[~known]), pa.array(uses[~known])], ["pair", "uses"])
            in_row = np.searchsorted(owner.to_numpy(), np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["row"], *sums, pa.ListArray.from_arrays(in_row, rare)], ["row", "n_best", "count_sum", "rare"])

    sums = stored(rows.select("row", "links", "uses").mapInArrow(add_up, "row long, n_best long, count_sum long, rare array<struct<pair: long, uses: long>>"), "sums")
    rare = sums.select("row", F.explode("rare").alias("link")).select("row", "link.*").join(pairs, "pair")
    added = rare.select("row", (F.col("uses") * F.col("best").cast("long")).alias("n_best"), (F.col("uses") * F.col("count")).alias("count_sum"))
    total = sums.select("row", "n_best", "count_sum").union(added).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(total, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
