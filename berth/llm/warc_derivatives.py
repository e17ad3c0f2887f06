"""Derive metadata and plain-text records from WARC responses.

For every response record two new records are built: a metadata record with the source's headers and digests, and a
conversion record with the page's text. Both name the response they come from (`WARC-Refers-To`) and keep its target and
date. Their ids depend on the response's id alone, so a repeated run builds the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

VERSION = "WARC/1.1"
_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|title|blockquote|pre)\b[^>]*>")
_TAG = re.compile(r"<[^<>]*>")
_CHARSET = re.compile(rb"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The first line, the named fields and the body of a WARC record or an HTTP message. Folded lines are joined."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("no end of headers")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon], body


def header(fields: Sequence[tuple[str, str]], name: str) -> str | None:
    return next((value for own, value in fields if own.lower() == name.lower()), None)


def build_record(kind: str, fields: Sequence[tuple[str, str]], block: bytes) -> bytes:
    """A whole WARC record; its length and block digest are added to the fields."""
    own = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    lines = [VERSION, *(f"{name}: {value}" for name, value in own)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def payload(fields: Sequence[tuple[str, str]], body: bytes) -> bytes:
    """The body of an HTTP message without its transfer and content encoding. Raises ValueError for unknown ones."""
    if "chunked" in (header(fields, "Transfer-Encoding") or "").lower():
        body = _unchunked(body)
    encoding = (header(fields, "Content-Encoding") or "identity").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(body)
        except zlib.error as error:
            raise ValueError(f"bad {encoding} body") from error
    if encoding != "identity":
        raise ValueError(f"unknown content encoding {encoding}")
    return body


def plain_text(page: str) -> str:
    """A page's text: a line for each block, no markup, single spaces."""
    text = html.unescape(_TAG.sub(" ", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def _decoded(content: bytes, content_type: str) -> str:
    found = _CHARSET.search(content_type.encode()) or _CHARSET.search(content[:2048])
    try:
        return content.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


def derive(record: bytes) -> list[tuple[str, str, bytes, str]]:
    """The records derived from one response, as (kind, id, record, text). Raises ValueError for a broken record."""
    version, fields, rest = split_headers(record)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    if header(fields, "WARC-Type") != "response":
        return []
    source, length = header(fields, "WARC-Record-ID"), header(fields, "Content-Length")
    if not source or not length or not length.isdigit() or len(rest) < int(length):
        raise ValueError("no id, or a block shorter than its length")
    block = rest[: int(length)]
    stated = header(fields, "WARC-Block-Digest")
    if stated and stated.startswith("sha1:") and stated != digest(block):
        raise ValueError("the block does not match its digest")
    status, http, body = split_headers(block)
    content = payload(http, body)
    content_type = header(http, "Content-Type") or ""
    text = plain_text(_decoded(content, content_type)) if not content_type or "html" in content_type else _decoded(content, content_type) if content_type.startswith("text/") else ""

    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    kept = [(name, header(fields, name)) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")]
    linked = [("WARC-Refers-To", source), *((name, value) for name, value in kept if value)]
    about = [("source-status", status), *((f"source-{name.lower()}", value) for name, value in http)]
    about += [("source-block-digest", digest(block)), ("source-payload-digest", header(fields, "WARC-Payload-Digest") or digest(body)), ("conversion-id", ids["conversion"])]
    notes = "".join(f"{name}: {value}\r\n" for name, value in about).encode()
    blocks = {"metadata": (notes, "application/warc-fields"), "conversion": (text.encode(), "text/plain; charset=utf-8")}
    return [
        (kind, ids[kind], build_record(kind, [("WARC-Record-ID", ids[kind]), *linked, ("Content-Type", content)], block), text if kind == "conversion" else "")
        for kind, (block, content) in blocks.items()
    ]


def build_derivatives(records: DataFrame, key: str) -> DataFrame:
    """Derive records from all WARC records in `record` (binary, one record each, not compressed).

    Returns `<key>, kind, record_id, record, text, error`: two rows per response, `metadata` and `conversion`. Records of
    other types give no row. A null, broken or unreadable record gives one row of kind `invalid` that says why. Repeated
    records give repeated rows; other columns are ignored.
    """
    rows = records.select(key, "record")
    key_type = rows.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part, places, found = batch.slice(first, 200), [], []
                for place, record in enumerate(part["record"]):
                    try:
                        own = [(*made, None) for made in derive(record.as_py() or b"")]
                    except ValueError as error:
                        own = [("invalid", None, None, None, str(error))]
                    places += [place] * len(own)
                    found += own
                types = (pa.string(), pa.string(), pa.binary(), pa.string(), pa.string())
                columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([part[key].take(pa.array(places, pa.int64())), *columns], [key, "kind", "record_id", "record", "text", "error"])

    return rows.mapInArrow(build, f"{key} {key_type}, kind string, record_id string, record binary, text string, error string")
