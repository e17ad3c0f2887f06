"""Mix sources to target weights and deal the result to output shards.

Each source's documents are put in a random but repeatable order and cut into blocks of about equal size. A source's
target says how many passes over its blocks the mix takes. How many blocks of each source an output shard gets is drawn
by a splitting tree: the root holds all blocks taken, and every node deals its blocks to its two halves by a multivariate
hypergeometric draw, as a full shuffle would. A node's draw depends on the seed and its place alone, so every task can
walk to its shards by itself. Shards then take disjoint runs of each source's blocks and shuffle them locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berth.sources.store import shared_folder

BLOCK_WORDS = 100_000


class Source(NamedTuple):
    name: str | None
    size: int
    target: float
    blocks: int


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split `total` by weight; no source gets over `most` times its size, and others take over the excess by weight."""
    targets, open_to_more, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0], total
    while open_to_more:
        weight = sum(weights[i] for i in open_to_more)
        full = [i for i in open_to_more if left * weights[i] >= most * sizes[i] * weight]
        for i in full or open_to_more:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_to_more = [i for i in open_to_more if i not in full]
    return targets


def shard_quota(blocks: Sequence[int], shards: int, shard: int, seed: int) -> list[tuple[int, int]]:
    """For each source the first block and the number of blocks that a shard gets, by a walk down the splitting tree."""
    counts, first = np.asarray(blocks, np.int64), np.zeros(len(blocks), np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        to_left = int(counts.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, to_left, method="marginals")
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return list(zip(first.tolist(), counts.tolist()))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_repeats: int = 2,
    shards: int = 64,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Plan the mix: all rows and columns of `docs` (`doc_id, text, source`) plus five.

    `mix_size` is the number of words (runs of characters other than space and the control characters 9 to 13; null:
    0), `mix_source_size` and `mix_target` are those of the row's source, `mix_key` orders its documents, and
    `mix_shards` names the output shard of each copy that the mix takes; it is empty if it takes none.

    Sources in code point order, null last as a source of its own, take the weights in turn. Together they get
    `total_share` of all words, none more than `most_repeats` times its own. A source's taken words miss its target by
    less than one document. The same rows give the same mix in any order and partitioning. Repeated rows count as
    documents of their own. An empty table stays empty. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    sized = docs.withColumns({"mix_size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"), "mix_key": order})
    folder = shared_folder(spark, "mix")
    sized.select("source", "mix_size", "mix_key").write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    found = sorted(sizes.groupBy("source").agg(F.sum("mix_size").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    own_weights = [weights[i % len(weights)] for i in range(len(found))]
    targets = share_targets([r.n for r in found], own_weights, total_share * sum(r.n for r in found), most_repeats)
    sources = [Source(r.source, r.n, t, -(-r.n // block_words) or 1) for r, t in zip(found, targets)]
    numbered = spark.createDataFrame(
        [(i, s.name, s.size, s.target, s.blocks) for i, s in enumerate(sources)],
        "mix_no int, mix_name string, mix_source_size long, mix_target double, mix_blocks long",
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        place = (F.shiftrightunsigned("mix_key", 32) * F.col("mix_blocks")) / F.lit(float(1 << 32))
        return rows.join(F.broadcast(numbered), rows["source"].eqNullSafe(F.col("mix_name"))).withColumn("mix_block", F.floor(place))

    # Where each block begins in its source, and how many copies of it the mix takes at least in part.
    before = Window.partitionBy("mix_no").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.floor(F.col("mix_target") / F.greatest(F.col("mix_source_size"), F.lit(1)))
    rest = F.col("mix_target") - passes * F.col("mix_source_size")
    in_blocks(sizes).groupBy("mix_no", "mix_block", "mix_blocks", "mix_source_size", "mix_target").agg(F.sum("mix_size").alias("words")).withColumn(
        "begin", F.coalesce(F.sum("words").over(before), F.lit(0))
    ).select("mix_no", "mix_block", "begin", (passes + F.when(F.col("begin") < rest, 1).otherwise(0)).cast("int").alias("copies")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    # The taken copies of a source's blocks are numbered through, first pass first, and dealt to the shards.
    taken = {r.mix_no: r.n for r in blocks.groupBy("mix_no").agg(F.sum("copies").alias("n")).collect()}
    quota = [taken.get(i, 0) for i in range(len(sources))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"mix_no": no, "shard": shard, "first": first, "n": n}
                for shard in batch["id"].to_pylist()
                for no, (first, n) in enumerate(shard_quota(quota, shards, shard, seed))
                if n
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("mix_no", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("n", pa.int64())]))

    dealt = (
        spark.range(shards)
        .mapInArrow(deal, "mix_no int, shard int, first long, n long")
        .select("mix_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("unit"))
    )
    passes_before = Window.partitionBy("mix_no", "copy").orderBy("mix_block")
    units = (
        blocks.select("*", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"))
        .where(F.col("copy") <= F.col("copies"))
        .withColumn("rank", F.row_number().over(passes_before))
    )
    firsts = units.groupBy("mix_no", "copy").agg(F.count("*").alias("n"))
    firsts = firsts.withColumn("offset", F.coalesce(F.sum("n").over(Window.partitionBy("mix_no").orderBy("copy").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    shard_of = (
        units.join(firsts.drop("n"), ["mix_no", "copy"])
        .withColumn("unit", F.col("offset") + F.col("rank") - 1)
        .join(dealt, ["mix_no", "unit"])
        .groupBy("mix_no", "mix_block")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("block_shards"))
    )
    shard_of.join(blocks, ["mix_no", "mix_block"], "right").write.parquet(f"{folder}/dealt")
    plan = spark.read.parquet(f"{folder}/dealt")

    within = Window.partitionBy("mix_no", "mix_block").orderBy("mix_key", "mix_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("begin") + F.sum("mix_size").over(within) - F.col("mix_size") / 2
    copies = (passes + F.when(middle <= rest, 1).otherwise(0)).cast("int")
    return (
        in_blocks(sized)
        .join(plan, ["mix_no", "mix_block"])
        .withColumn("mix_shards", F.slice(F.coalesce("block_shards", F.array().cast("array<int>")), F.lit(1), copies))
        .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_key", "mix_shards")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of `docs`, a row for each copy taken, one shard after the other, shuffled within.

    Takes the options of `mix_sources`.
    """
    seed = options.get("seed", 7)
    rows = mix_sources(docs, **options).select(*docs.columns, "mix_key", F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    shuffled = F.xxhash64(F.lit(seed + 1), "mix_key", "mix_copy")
    return rows.repartition("mix_shard").sortWithinPartitions("mix_shard", shuffled).select(*docs.columns)
