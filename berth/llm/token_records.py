"""Write tokenized documents as length-delimited binary records, and read them back.

A folder holds numbered data files and, beside each, an offset index for shuffled reads:

* `<name>.records`: one record per document in ascending document id. A record is its payload's length (8 bytes), a
  masked checksum of those 8 bytes (4), the payload, and a masked checksum of the payload (4). All numbers are
  little-endian; a checksum is CRC-32, rotated right by 15 bits, plus 0xA282EAD8.
* `<name>.index`: the byte offset of every record (8 bytes each), then the file's length.

A payload is one byte for the width of an id (2 or 4; plus 128 if the document id is null), the document id (8 bytes),
and the token ids. Every task writes under a name of its own, and only the names that Spark's commit of the manifest
kept are read, so a lost or repeated task leaves no trace in the result. The folder must be one that all executors
reach through `pyarrow.fs` (a shared mount, HDFS or an object store).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from berth.llm.pretokens import load_tokenizer, piece_texts, pieces, special_rows
from berth.llm.words import Texts, Words, text_blocks

_MASK = 0xA282EAD8
#: Encoded pieces whose ids a worker keeps; beyond that it starts anew.
CACHED_PIECES = 2_000_000
#: Slots of the table that finds them, a power of two. A piece replaces what its slot held before.
_SLOTS = 1 << 22


class CorruptRecord(ValueError):
    """A record's length or payload does not match its checksum."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def unframe(data: bytes | memoryview, at: int = 0) -> tuple[bytes, int]:
    """The payload of the record at an offset, and the offset after it."""
    length = bytes(data[at : at + 8])
    if len(length) < 8 or masked_checksum(length) != struct.unpack_from("<I", data, at + 8)[0]:
        raise CorruptRecord(f"bad length at byte {at}")
    end = at + 12 + struct.unpack("<Q", length)[0]
    payload = bytes(data[at + 12 : end])
    if len(data) < end + 4 or masked_checksum(payload) != struct.unpack_from("<I", data, end)[0]:
        raise CorruptRecord(f"bad payload at byte {at}")
    return payload, end + 4


def pack_ids(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    return struct.pack("<Bq", width | (128 if doc_id is None else 0), doc_id or 0) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> tuple[int | None, np.ndarray]:
    kind, doc_id = struct.unpack_from("<Bq", payload)
    return (None if kind & 128 else doc_id), np.frombuffer(payload, f"<u{kind & 127}", offset=9).astype("<u4")


class PieceEncoder:
    """Encodes texts piece by piece, and remembers the ids of the pieces it has seen."""

    def __init__(self, path: str):
        self.tokenizer, self.specials = load_tokenizer(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.count = 0
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.numbers = np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, f"<u{self.width}")
        self.bounds = np.zeros(1 << 18, np.int64)

    def _learn(self, texts: list[str]) -> None:
        """Encode new pieces and append their ids."""
        for at in range(0, len(texts), 10_000):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)]
            first, self.count = self.count, self.count + len(encoded)
            ends = self.bounds[first] + np.cumsum([len(x) for x in encoded])
            while len(self.bounds) <= self.count:
                self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.bounds[first] : ends[-1]] = np.fromiter((i for x in encoded for i in x), self.ids.dtype, int(ends[-1] - self.bounds[first]))
            self.bounds[first + 1 : self.count + 1] = ends

    def _number(self, texts: Texts, words: Words) -> np.ndarray:
        """The number of each piece; pieces not seen lately are encoded."""
        if self.count > CACHED_PIECES:
            self._forget()
        slots = (words.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        own = self.numbers[slots]
        new = np.flatnonzero(self.keys[slots] != words.hashes)
        if len(new):
            distinct, at, inverse = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            first = self.count
            self._learn(piece_texts(texts, words, new[at]))
            own[new] = first + inverse
            slots = (distinct & np.uint64(_SLOTS - 1)).astype(np.int64)
            self.keys[slots], self.numbers[slots] = distinct, first + np.arange(len(distinct))
        return own

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty."""
        whole = special_rows(column, self.specials)
        for first, end, texts in text_blocks(column):
            words = pieces(texts, whole[first:end])
            own = self._number(texts, words)
            begins, sizes = self.bounds[own], self.bounds[own + 1] - self.bounds[own]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(total)]
            cuts = np.concatenate([[0], ends])[words.rows]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield ids[a:b]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find the pieces of earlier ones."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> list[Row]:
    """Tokenize `doc_id, text` and write them as records; returns the files' manifest in reading order.

    Documents stand in ascending `doc_id` over all files, null first; equal ids stand together in any order. A null
    text counts as empty, and every document ends with `end_id`. Other columns are ignored. An empty table gives an
    empty manifest. The manifest has one row per file, so it is small; it is also stored in `<folder>/manifest`.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(tokenizer_path), uuid.uuid4().hex
        store, base = fs.FileSystem.from_uri(folder)
        offsets, tokens, first_id, last_id, out = [0], 0, None, None, None
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["doc_id"].to_pylist()
            if out is None:
                store.create_dir(base, recursive=True)
                out, first_id = store.open_output_stream(f"{base}/{name}.records"), ids[0]
            last_id = ids[-1]
            for doc_id, own in zip(ids, encoder.encode(batch["text"])):
                record = frame(pack_ids(doc_id, np.append(own, end_id), encoder.width))
                out.write(record)
                offsets.append(offsets[-1] + len(record))
                tokens += len(own) + 1
        if out is None:
            return
        out.close()
        with store.open_output_stream(f"{base}/{name}.index") as index:
            index.write(np.asarray(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "first_id": first_id, "last_id": last_id, "records": len(offsets) - 1, "tokens": tokens}],
            pa.schema([("name", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("records", pa.int64()), ("tokens", pa.int64())]),
        )

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, "name string, first_id long, last_id long, records long, tokens long").write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> list[Row]:
    files = spark.read.parquet(f"{folder}/manifest").collect()
    return sorted(files, key=lambda f: (f.first_id is not None, f.first_id, f.last_id))


def _read_records(store: fs.FileSystem, path: str, chunk: int = 8 << 20) -> Iterator[bytes]:
    """The payloads of one data file, a few megabytes at a time."""
    with store.open_input_stream(f"{path}.index") as file:
        offsets = np.frombuffer(file.read(), "<u8").astype(np.int64)
    with store.open_input_file(f"{path}.records") as file:
        first = 0
        while first < len(offsets) - 1:
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk, side="right")) - 1)
            data = memoryview(file.read_at(int(offsets[end] - offsets[first]), int(offsets[first])))
            for at in offsets[first:end] - offsets[first]:
                yield unframe(data, int(at))[0]
            first = end


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read a folder of records: `doc_id, start, n_tokens, ids_crc32` and, if asked for, `ids`.

    `start` counts the ids of all documents before; `ids_crc32` is the CRC-32 of the ids as 4-byte numbers. Each file
    is read by a task of its own. Raises CorruptRecord where a checksum does not match.
    """
    files = read_manifest(spark, folder)
    starts = [0, *accumulate(f.tokens for f in files)]
    names = [f.name for f in files]
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for number in (n for batch in batches for n in batch["id"].to_pylist()):
            start, rows, held = starts[number], [], 0
            for payload in _read_records(store, f"{base}/{names[number]}"):
                doc_id, ids = unpack_ids(payload)
                row = {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
                rows.append(row | ({"ids": ids} if with_ids else {}))
                start += len(ids)
                held += len(ids) if with_ids else 1
                if held > 1 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, columns)
