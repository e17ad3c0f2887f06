"""Cut texts into pieces that a byte-level BPE tokenizer encodes independently of each other.

The tokenizer's own split never lets a token run over white space that follows other text, nor from an ASCII letter
to ASCII punctuation. Cutting there and encoding every distinct piece once gives the ids of the whole text. A text
that holds one of the tokenizer's special strings stays one piece.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from berth.llm.words import Texts, Words, hash_spans


def load_tokenizer(path: str) -> tuple[Tokenizer, list[str]]:
    """Open a byte-level BPE tokenizer file; returns it with its special strings.

    Raises ValueError for other kinds, whose texts cannot be cut this way.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    split = spec.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [token["content"] for token in spec.get("added_tokens", [])]


_LETTER, _PUNCTUATION, _SPACE = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _PUNCTUATION
_KIND[0x30:0x3A] = 0
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[[0x20, 0x0A]] = _SPACE
#: ASCII bytes that surely are no white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
#: First bytes of those characters beyond ASCII that may be white space.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def special_rows(column: pa.Array, specials: list[str]) -> np.ndarray:
    """Which rows hold one of the special strings."""
    found = np.zeros(len(column), bool)
    for special in specials:
        found |= pc.match_substring(column, special).fill_null(False).to_numpy(zero_copy_only=False)
    return found


def solid_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes surely end no white space."""
    solid = _SOLID[data]
    wide = np.flatnonzero(data >= 0x80)
    solid[wide] = ~(_MAY_BE_SPACE[data[np.maximum(wide - 1, 0)]] | _MAY_BE_SPACE[data[np.maximum(wide - 2, 0)]])
    return solid


def pieces(texts: Texts, whole: np.ndarray) -> Words:
    """Cut some rows into pieces and hash them; rows marked in `whole` stay one piece."""
    data, offsets = texts
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    kind = _KIND[data]
    solid = solid_bytes(data)
    cut = np.zeros(n, bool)
    cut[1:] = ((kind[1:] == _SPACE) & solid[:-1]) | ((kind[1:] == _PUNCTUATION) & (kind[:-1] == _LETTER))
    for row in np.flatnonzero(whole):
        cut[offsets[row] : offsets[row + 1]] = False
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


def piece_texts(texts: Texts, words: Words, which: np.ndarray) -> list[str]:
    """The strings of some pieces."""
    data = texts.data.tobytes()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist())]
