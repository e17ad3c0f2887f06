"""Group the spelling variants of a corpus's words under their usual form.

Two words are near if one edit of a single letter turns one into the other. Such an edit changes the multiset of letters in
two places at most: seen as a vector with a place for every first, second, third, ... use of a letter, near words have a
Hamming distance of two or less. The places are dealt to seven parts. Two differing places spoil two parts at most, so near
words agree on the other five, whichever these are. Every word therefore gets a signature for each choice of five parts;
equal signatures are joined, and the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.words import Texts, hash_spans, mix, text_blocks, word_spans
from berth.sources.store import shared_folder

#: Letters are A to Z, a to z and U+00C0 to U+00FF. In UTF-8 the latter are two bytes, the first of which is this one.
_WIDE = 0xC3
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B]
#: Every byte, with A-Z lower-cased.
LOWER_BYTES = np.where(_LETTERS > 0, _LETTERS, np.arange(256)).astype(np.uint8)

#: Parts that the places of the letter vectors are dealt to, and the distance up to which words must meet.
_PARTS, _DISTANCE = 7, 2
#: Distinct words that a task sums up before it hands them on.
_WORDS_HELD = 200_000


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of letters in some texts start and end."""
    data = texts.data

    def inside(begin: int, end: int) -> np.ndarray:
        own = data[begin:end]
        wide = own == _WIDE
        second = np.concatenate([data[max(0, begin - 1) : begin] == _WIDE, wide[:-1]]) if begin else np.concatenate([[False], wide[:-1]])
        return (_LETTERS[own] > 0) | wide | second

    return word_spans(inside, texts.offsets)


def count_words(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """`word, n` of all words in `text` with at least that many letters; only A-Z are lower-cased. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            words = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return words

        for batch in batches:
            for _, _, texts in text_blocks(batch["text"]):
                starts, ends = letter_runs(texts)
                long = ends - starts >= least_letters
                starts, ends = starts[long], ends[long]
                _, at, uses = np.unique(hash_spans(texts.data, starts, ends, LOWER_BYTES), return_index=True, return_counts=True)
                data = LOWER_BYTES[texts.data].tobytes()
                for a, b, n in zip(starts[at].tolist(), ends[at].tolist(), uses.tolist()):
                    counts[data[a:b].decode()] += n
                if len(counts) >= _WORDS_HELD:
                    yield taken()
        yield taken()

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))


def letter_signatures(words: list[str]) -> np.ndarray:
    """For each word a row of hashes, one for every choice of parts that two differing places can leave untouched."""
    lengths = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owners = np.repeat(np.arange(len(words)), lengths)
    order = np.lexsort((letters, owners))
    letters = letters[order]
    new = np.ones(len(letters), bool)
    new[1:] = (letters[1:] != letters[:-1]) | (owners[1:] != owners[:-1])
    use = np.arange(len(letters)) - np.maximum.accumulate(np.where(new, np.arange(len(letters)), 0))
    places = mix(letters << np.uint64(32) | (use + 1).astype(np.uint64))
    parts = np.zeros(len(words) * _PARTS, np.uint64)
    np.add.at(parts, owners * _PARTS + (places % np.uint64(_PARTS)).astype(np.int64), mix(places))
    parts = parts.reshape(-1, _PARTS)
    choices = list(combinations(range(_PARTS), _PARTS - _DISTANCE))
    return np.stack([mix(parts[:, choice].sum(axis=1) + np.uint64(i + 1)) for i, choice in enumerate(choices)], axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs `a, b` of the table's distinct `word`s that one inserted, deleted or replaced letter turns into each other.

    Each pair comes in both orders. Words of the same letters in another order are signed and joined as one.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = letter_signatures(batch["letters"].to_pylist())
            ends = np.arange(0, signatures.size + 1, signatures.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["letters"], pa.ListArray.from_arrays(ends, pa.array(signatures.ravel().view(np.int64)))], ["letters", "signatures"])

    spelled = words.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"))
    signed = spelled.select("letters").distinct().mapInArrow(sign, "letters string, signatures array<long>")
    # The longer side of a pair, or the later one of equal length, is looked up by its own length and by one less.
    length = F.char_length("letters")
    short = signed.select(F.col("letters").alias("letters_a"), length.alias("length"), F.explode("signatures").alias("signature"))
    long = signed.select(F.col("letters").alias("letters_b"), F.explode(F.array(length, length - 1)).alias("length"), "signatures")
    long = long.select("letters_b", "length", F.explode("signatures").alias("signature"))
    later = (F.char_length("letters_b") > F.col("length")) | (F.col("letters_b") > F.col("letters_a"))
    # In sorted letters, a replaced one is a deletion and an insertion.
    alike = F.levenshtein("letters_a", "letters_b", _DISTANCE) >= 0
    sets = short.join(long, ["signature", "length"]).where(later & alike).select("letters_a", "letters_b").distinct()
    left = spelled.select(F.col("word").alias("a"), F.col("letters").alias("letters_a"))
    right = spelled.select(F.col("word").alias("b"), F.col("letters").alias("letters_b"))
    pairs = sets.join(left, "letters_a").join(right, "letters_b").where(F.levenshtein("a", "b", 1) == 1)
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")).select("pair.*")


def group_spellings(docs: DataFrame, least_letters: int = 6, least_uses: int = 5, times: int = 5) -> DataFrame:
    """The usual form of every word in the `text` of some documents: `word, form, root, n, n_near, form_n`.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, with A-Z lower-cased. Listed are those with at least
    `least_letters` letters and `least_uses` uses, `n`. `n_near` counts the listed words one edit away. `form` is the most
    used of them (of equal ones the first by code point) and `form_n` its uses, if it has at least `times` as many uses as
    the word itself; otherwise both are null. `root` is where the forms lead to, from form to form, or the word itself.

    Null and empty texts have no words, and a table without words gives an empty result. Repeated rows count again, very
    long texts are read whole, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "spelling")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_uses), "words")
    uses = words.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    nearest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("b").alias("form")))
    near = near_words(words).join(uses, "b").groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), nearest.alias("nearest"))
    usual = -F.col("nearest.minus_n") >= times * F.col("n")
    listed = stored(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("nearest.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("nearest.minus_n")).alias("form_n"),
        ),
        "listed",
    )

    # Every round doubles the steps that have been followed. A form has several times the uses, so few rounds do.
    roots = listed.where("form is not null").select("word", F.col("form").alias("root"))
    followed = 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{followed}")
        followed += 1
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return listed.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
