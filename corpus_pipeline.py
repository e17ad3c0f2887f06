"""Turn a corpus of documents into token records for training.

Each stage takes what the stage before it kept, as a stored table: toxic documents go, one document of every group of
near copies stays, documents with benchmark passages go, sources are mixed to their target weights, and the mix is written
as token records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berth.llm import decontaminate, mixing, ngram_join, queries, token_records, toxicity
from berth.sources.store import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity score, learned from the corpus's labels, does not reject."""
    terms = toxicity.learn_toxic_terms(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.remove_toxic(docs, terms)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its runs of five words."""
    return ngram_join.keep_one_per_group(docs, percent=80, size=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that share no ten words in a row with the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token records and return each record's document, place, length and checksum."""
    out = shared_folder(spark, "training-records")
    token_records.write_token_records(docs, out, queries.byte_bpe())
    return token_records.read_token_records(spark, out, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = shared_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
