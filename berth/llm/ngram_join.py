"""Link documents whose sets of word n-grams have a high Jaccard similarity, exactly.

Two sets that are similar enough share one of their first few members, if all sets list their members in the same order,
rare ones first. An index lists, for every such member, the sets that begin with it and the position it has there. The
position bounds how much two sets can still share, so most entries of a list need no look.

Links are found in two steps that use what similar sets have in common. First every set is compared with the anchor of each
of its lists, the set that has the member earliest. A set that links to the anchor takes over the anchor's answers:
both reach the same documents. Then only the sets outside the anchor's component search their lists further, block by
block, and skip blocks whose positions and sizes rule out a link. A list of thousands of near copies thus costs one
comparison each instead of one for every pair.

Before texts are fetched for a comparison, short bit maps of both sets rule out most pairs that cannot link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.llm.components import connected_components
from berth.llm.words import SPACED_LOWER, Texts, mix, split_words, text_blocks, windows
from berth.sources.store import shared_folder

#: Buckets that count how many documents hold an n-gram; the counts only decide which n-grams are listed first.
_FREQUENCY_BITS = 20
#: Rows of one list that a single task gathers; longer lists are split.
_LIST_ROWS = 2_000
#: Bits that mark the documents of the index's lists.
_MEMBER_BITS = 22
#: Bits of a set's map; each tells whether an odd number of members fall on it.
_MAP_BITS = 4_096
#: Positions of an index list that are skipped or searched together.
_BLOCK_POSITIONS = 4


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of `size` words, hashed and sorted; all words as one run where there are fewer."""
    words = split_words(texts, SPACED_LOWER)
    hashes, at = windows(words, size)
    cuts = np.searchsorted(at, words.rows)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    counts = np.diff(words.rows)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.rows[row] : words.rows[row + 1]]
        places = np.arange(3, 2 * len(own) + 3, 2, dtype=np.uint64)
        sets[row] = mix((own * places).sum(keepdims=True) + np.uint64(len(own)))
    return sets


def set_digest(members: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return tuple(int(mix(members ^ np.uint64(salt)).sum(dtype=np.uint64)) - (1 << 63) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F))


def _odd_map(members: np.ndarray) -> np.ndarray:
    """A set's map as 64-bit numbers. Maps of two sets differ in no more bits than the sets do in members."""
    counts = np.bincount((members % np.uint64(_MAP_BITS)).astype(np.int64), minlength=_MAP_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """A row per document (`doc_id, n, d1, d2, bits`), and rows that count frequent n-grams (`bucket, uses`)."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "n", "d1", "d2")] + [("bits", pa.list_(pa.int64())), ("bucket", pa.int64()), ("uses", pa.int64())]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                sets = shingle_sets(texts, size)
                members = np.concatenate(sets)
                uses += np.bincount((members >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64), minlength=len(uses))
                digests = np.array([set_digest(s) for s in sets], np.int64).reshape(-1, 2)
                maps = np.concatenate([_odd_map(s) for s in sets])
                bits = pa.ListArray.from_arrays(np.arange(0, len(maps) + 1, _MAP_BITS // 64, dtype=np.int32), pa.array(maps))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), bits, none, none],
                    schema=schema,
                )
        usual = uses.mean()
        frequent = np.flatnonzero(uses > usual + 6 * np.sqrt(usual) + 8)
        none = pa.nulls(len(frequent), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(frequent), schema.field("bits").type), pa.array(frequent), pa.array(uses[frequent])], schema=schema)

    return docs.mapInArrow(describe, "doc_id long, n long, d1 long, d2 long, bits array<long>, bucket long, uses long")


def _may_link(percent: int, n1: Column, rest1: Column, n2: Column, rest2: Column) -> Column:
    """Whether two sets of these sizes can be similar enough if they share at most the smaller rest of their members."""
    return (100 + percent) * F.least(rest1, rest2) >= percent * (n1 + n2)


def _index(docs: DataFrame, uses: np.ndarray, size: int, percent: int) -> DataFrame:
    """The index's entries `member, part, doc_id, n, rest`; `rest` counts the set's members from this one on."""
    table = docs.sparkSession.sparkContext.broadcast(uses)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[tuple[int, int]] = set()
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                ids = batch["doc_id"].slice(first, end - first).to_numpy()
                members, owners, sizes, rests = [], [], [], []
                for doc_id, own in zip(ids.tolist(), shingle_sets(texts, size)):
                    if not len(own) or (name := set_digest(own)) in known:
                        continue
                    known.add(name)
                    n = len(own)
                    head = n - -(-percent * n // 100) + 1
                    often = table.value[(own >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)]
                    rare = own[often == 0]
                    begin = rare[:head] if len(rare) >= head else own[np.lexsort((own, often))[:head]]
                    members.append(begin)
                    owners.append(np.full(len(begin), doc_id))
                    sizes.append(np.full(len(begin), n))
                    rests.append(n - np.arange(len(begin)))
                if not members:
                    continue
                members, owners = np.concatenate(members), np.concatenate(owners)
                parts = table.value[(members >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)] // _LIST_ROWS
                part = np.where(parts > 0, 1 + mix(owners.astype(np.uint64)) % (parts + 1).astype(np.uint64), 0).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members.view(np.int64)), pa.array(part), pa.array(owners), pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(np.concatenate(rests).astype(np.int32))],
                    ["member", "part", "doc_id", "n", "rest"],
                )

    return docs.mapInArrow(enter, "member long, part int, doc_id long, n int, rest int")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`id, text` of the documents named in `ids`. Bits of a fixed number drop most others before texts are shuffled."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(1 << _MEMBER_BITS)).alias("bucket")
    marked = np.zeros(1 << _MEMBER_BITS, bool)
    marked[ids.select(bucket).distinct().toArrow()["bucket"].to_numpy()] = True
    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(bits.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(marks[batch["bucket"].to_numpy()])).drop_columns(["bucket"])

    near = docs.select(F.col("doc_id").alias("id"), "text").select("*", bucket).mapInArrow(keep, "id long, text string")
    return near.join(ids, "id", "left_semi").distinct()


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a, b` without those whose maps differ in more bits than linked sets of their sizes differ in members."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    unequal = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(unequal, F.lit(0), lambda total, bits: total + bits)
    near = (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(left, "a").join(right, "b").where(near).select("a", "b").distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs `a, b` whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for first, end, left in text_blocks(batch["text_a"]):
                right = (s for _, _, block in text_blocks(batch["text_b"].slice(first, end - first)) for s in shingle_sets(block, size))
                for i, (x, y) in enumerate(zip(shingle_sets(left, size), right), first):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = common > 0 and 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def link_similar(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """Group the rows of `doc_id, text` by links: `doc_id, n_shingles, component_id`.

    Words are runs of characters other than space and the control characters 9 to 13, A-Z lower-cased. A document's set
    holds its distinct runs of `size` words, or all its words as one run if there are fewer. Two documents link if 100
    times the common members are at least `percent` times all members of both. `component_id` is the smallest id that
    links lead to, the row's own included. Null texts and those without words have an empty set and no links; a row
    without an id has no links either and a null component. Rows that repeat an id are each
    grouped by their own text, and texts whose first document has the same id share their links. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = shared_folder(spark, "ngram-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(_describe(docs, size), "described")
    frequent = described.where("bucket is not null").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(1 << _FREQUENCY_BITS, np.int64)
    uses[frequent["bucket"].to_numpy()] = frequent["uses"].to_numpy()

    # Equal sets are one: the document with the smallest id stands for all of them.
    rows = described.where("bucket is null").select("doc_id", "n", "d1", "d2", "bits")
    sets = rows.where("doc_id is not null and n > 0")
    same = sets.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("first_id"))
    first_of = stored(sets.join(same, ["d1", "d2", "n"]).select("doc_id", "first_id").distinct(), "first")

    # Lists with one entry lead nowhere. Entries of a long list are counted in parts, and all of them stay.
    entries = _index(docs.where("doc_id is not null"), uses, size, percent)
    in_list = F.count("*").over(Window.partitionBy("member", "part"))
    shared = entries.withColumn("in_list", in_list).where("in_list > 1 or part > 0")
    lists = stored(
        shared.join(first_of, "doc_id").groupBy("member", F.col("first_id").alias("id"), "n").agg(F.max("rest").alias("rest")), "lists"
    )

    def linked_of(pairs: DataFrame, name: str) -> DataFrame:
        possible = stored(_possible(pairs, sets, percent), f"{name}-possible")
        ids = possible.select(F.col("a").alias("id")).union(possible.select("b")).distinct()
        return stored(linked_pairs(possible, stored(texts_of(docs, ids), f"{name}-texts"), size, percent), f"{name}-links")

    # First step: each set against the anchor of its lists.
    anchor = lists.groupBy("member").agg(F.min(F.struct(F.col("n") - F.col("rest"), "n", "id", "rest")).alias("anchor"), F.count("*").alias("entries"))
    anchored = lists.join(anchor.where("entries > 1"), "member")
    near = (F.col("id") != F.col("anchor.id")) & _may_link(percent, F.col("n"), F.col("rest"), F.col("anchor.n"), F.col("anchor.rest"))
    pairs = stored(anchored.where(near).select(F.col("id").alias("a"), F.col("anchor.id").alias("b")).distinct(), "pairs")
    links = linked_of(pairs, "anchor")
    reached = connected_components(links)

    # Second step: sets outside their anchor's component against all blocks of the list that may hold a link.
    known = lists.join(reached, "id", "left").select("member", "id", "n", "rest", F.coalesce("component", "id").alias("component"))
    least = known.groupBy("member").agg(F.min(F.struct(F.col("n") - F.col("rest"), "n", "id", "component"))["component"].alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    block = F.floor((F.col("n") - F.col("rest")) / _BLOCK_POSITIONS).alias("block")
    mixed = stored(known.join(least.where("low <> high").select("member", "main"), "member").select("*", block), "mixed")
    blocks = mixed.groupBy("member", "block").agg(F.max("rest").alias("most_rest"), F.min("n").alias("least_n"))
    outside = mixed.where("component <> main").select("member", *(F.col(c).alias(f"own_{c}") for c in ("id", "n", "rest", "component")))
    open_blocks = outside.join(blocks, "member").where(_may_link(percent, F.col("own_n"), F.col("own_rest"), F.col("least_n"), F.col("most_rest")))
    wanted = (
        (F.col("component") != F.col("own_component"))
        & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("own_id")))
        & _may_link(percent, F.col("own_n"), F.col("own_rest"), F.col("n"), F.col("rest"))
    )
    found = open_blocks.join(mixed, ["member", "block"]).where(wanted).select(F.col("own_id").alias("a"), F.col("id").alias("b")).distinct()
    tried = pairs.union(pairs.select("b", "a"))
    more = linked_of(found.join(tried, ["a", "b"], "left_anti"), "block")

    # Copies are no part of the graph: they take the component of the document that stands for them.
    linked = connected_components(links.union(more))
    own = rows.join(same, ["d1", "d2", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return own.join(linked, own["first_id"] == linked["id"], "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """The rows of `docs` whose id is the smallest of its group; rows without an id all stay."""
    groups = link_similar(docs, percent, size)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
