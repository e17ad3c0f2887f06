"""Find near copies of documents by HyperMinHash sketches, and confirm them on their full sets of word n-grams.

A sketch deals a set's members to a fixed number of buckets and keeps of each bucket's smallest hash only its count of
leading zeros and a few bits after them, 16 bits in all. Two sets agree on a register about as often as their Jaccard
similarity says. Registers are banded: documents that agree on all registers of a band meet in one group.

Large groups are not paired out. Each document is first compared with its group's anchor, the one that meets the most
others over all bands; in a group of edited copies that is the text they were made from. Only documents that stay outside
the anchor's component are then compared with the rest of the group. Every comparison first estimates the similarity from
the sketches, less the agreement that chance gives, and reads texts only where the estimate comes near the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.components import connected_components
from berth.llm.ngram_join import linked_pairs, set_digest, shingle_sets, texts_of
from berth.llm.words import mix, text_blocks
from berth.sources.store import shared_folder

#: Bands and the registers of each. Documents with 85 % in common miss each other in all bands once in four million pairs.
BANDS, BAND_REGISTERS = 26, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Bits kept after the first one of a bucket's smallest hash; six more bits hold the leading zeros.
_MANTISSA_BITS = 10
#: Estimates may fall this many standard deviations below the limit before a pair is dropped.
_DEVIATIONS = 6

#: For every bucket the order in which an empty one looks for a full one, the same for all sets.
_PROBES = np.argsort(mix(np.arange(1, REGISTERS * REGISTERS + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of some sets of 64-bit hashes, a row each. Sets without members get zeros.

    An empty bucket borrows the register of another one, so that small sets too fill all bands and agree on each register
    with the same chance as large ones.
    """
    members = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    buckets = ((members >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(sets) * REGISTERS, ~np.uint64(0))
    np.minimum.at(least, owners * REGISTERS + buckets, mix(members) >> np.uint64(1))
    full = (least != ~np.uint64(0)).reshape(-1, REGISTERS)
    # As a fraction and a power of two, a hash shows its leading zeros and the bits after the first one.
    fraction, power = np.frexp((least >> np.uint64(10)).astype(np.float64))
    mantissa = np.maximum(0, (2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    registers = (np.clip(53 - power, 0, 63).astype(np.uint16) << np.uint16(_MANTISSA_BITS) | mantissa).reshape(-1, REGISTERS)
    registers[~full.any(axis=1)] = 0
    rows, places = np.nonzero(~full & full.any(axis=1)[:, None])
    for step in range(REGISTERS):
        if not len(rows):
            break
        source = _PROBES[places, step]
        found = full[rows, source]
        registers[rows[found], places[found]] = registers[rows[found], source[found]]
        rows, places = rows[~found], places[~found]
    return registers


def estimated_jaccard(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The similarity of sets with these registers and sizes, a row each, corrected for registers that agree by chance.

    Smallest hashes of unlike sets fall on one register with a chance of 0.16992 / 2 ** mantissa bits if the sets are of
    equal size, and less often if they differ (the expected collisions of Yu and Weber, "HyperMinHash").
    """
    ratio = n_a / n_b
    chance = 0.16992 / (1 << _MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(0, ((a == b).mean(axis=1) - chance) / (1 - chance))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """`doc_id, n, d1, d2, registers` of every document; `d1` and `d2` name its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                sets = shingle_sets(texts, size)
                digests = np.array([set_digest(s) for s in sets], np.int64).reshape(-1, 2)
                registers = [row.tobytes() for row in sketch(sets)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array(registers, pa.binary())],
                    ["doc_id", "n", "d1", "d2", "registers"],
                )

    return docs.mapInArrow(describe, "doc_id long, n long, d1 long, d2 long, registers binary")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` whose estimated similarity comes near the limit."""
    limit = percent / 100
    limit -= _DEVIATIONS * np.sqrt(limit * (1 - limit) / REGISTERS)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            near = estimated_jaccard(a, b, batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) >= limit
            yield batch.select(["a", "b"]).filter(pa.array(near))

    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("registers").alias("registers_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("registers").alias("registers_b"))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.join(left, "a").join(right, "b").where(sizes).select("a", "b", "n_a", "n_b", "registers_a", "registers_b").mapInArrow(estimate, "a long, b long").distinct()


def group_near_copies(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Group the rows of `doc_id, text` by links: `doc_id, n_shingles, component_id, kept`.

    Words are runs of characters other than space and the control characters 9 to 13, A-Z lower-cased. A document's set
    holds its distinct runs of `size` words, or all its words as one run if there are fewer. Two documents link if 100
    times the common members are at least `percent` times all members of both. `component_id` is the smallest id that links
    lead to, the row's own included, and `kept` marks the row that has it.

    Null texts and those without words have an empty set and no links; a row without an id has no links either, a null
    component, and is kept. Rows that repeat an id are each grouped by their own text, and texts whose first document has
    the same id share their links. An empty table gives an empty result; other columns are ignored. Very long texts are
    read whole.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = shared_folder(spark, "near-copies")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Equal sets are one: the document with the smallest id stands for all of them.
    rows = stored(_describe(docs, size), "described")
    named = rows.where("doc_id is not null and n > 0")
    same = stored(named.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("id")), "same")
    first_of = same.withColumnRenamed("id", "doc_id")
    sets = stored(named.join(first_of, ["d1", "d2", "n", "doc_id"], "left_semi").select(F.col("doc_id").alias("id"), "n", "registers").distinct(), "sets")

    band_bytes = 2 * BAND_REGISTERS
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", 1 + i * band_bytes, band_bytes)) for i in range(BANDS)))
    bands = sets.select("id", F.explode(keys).alias("key"))
    groups = stored(bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    shared = stored(bands.join(groups, "key"), "shared")

    def linked_of(pairs: DataFrame, name: str) -> DataFrame:
        likely = stored(_likely(pairs, sets, percent), f"{name}-likely")
        ids = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
        return stored(linked_pairs(likely, stored(texts_of(docs, ids), f"{name}-texts"), size, percent), f"{name}-links")

    # First step: every document against the anchors of its groups.
    met = shared.groupBy("id").agg(F.sum("members").alias("met"))
    anchor = F.max(F.struct("met", (-F.col("id")).alias("least")))
    anchors = stored(shared.join(met, "id").groupBy("key").agg((-anchor["least"]).alias("anchor")), "anchors")
    pairs = stored(shared.join(anchors, "key").where("id <> anchor").select(F.col("id").alias("a"), F.col("anchor").alias("b")).distinct(), "pairs")
    links = linked_of(pairs, "anchor")
    reached = connected_components(links)

    # Second step: documents outside their anchor's component against the other components of the group.
    known = stored(shared.join(reached, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), "known")
    main = known.join(anchors, "key").where("id = anchor").select("key", F.col("component").alias("main"))
    outside = known.join(stored(main, "main"), "key").where("component <> main").select("key", "main", F.col("id").alias("a"), F.col("component").alias("own"))
    others = (F.col("component") != F.col("own")) & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("a")))
    found = outside.join(known, "key").where(others).select("a", F.col("id").alias("b")).distinct()
    tried = pairs.union(pairs.select("b", "a"))
    more = linked_of(found.join(tried, ["a", "b"], "left_anti"), "group")

    linked = connected_components(links.union(more))
    of_set = stored(same.join(linked, "id", "left").select("d1", "d2", "n", F.coalesce("component", "id").alias("component")), "set-components")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.join(of_set, ["d1", "d2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
