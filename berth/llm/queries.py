"""Named jobs over a folder of corpus tables: each applies one operator to a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.llm import decontaminate, hyperminhash, mixing, ngram_join, quality_classifier, quality_rules, token_alignment, token_counts, token_records, toxicity, url_filter
from berth.sources.store import shared_folder

URL_RULES = [
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_record_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back, and return each document's place, length and checksum."""
    out = shared_folder(spark, "token-records")
    token_records.write_token_records(_table(spark, folder, "documents"), out, byte_bpe())
    return token_records.read_token_records(spark, out, with_ids=False)


def _held_out(parts: int, part: int):
    """Whether a document is kept from learning: the CRC-32 of its id, written as text, leaves `part` modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(4, 2)
    terms = toxicity.learn_toxic_terms(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, terms).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of those that are not held out."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    known = quality_classifier.fit_neighbours(docs, _table(spark, folder, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, known).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words."""
    return ngram_join.link_similar(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), byte_bpe())


#: Up to so many ids of trusted documents go to the texts (about 50 bytes each), which then need no shuffle.
MOST_BROADCAST_IDS = 3_000_000


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document, measured against all documents labelled good."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    if good.count() <= MOST_BROADCAST_IDS:
        good = F.broadcast(good)
    return quality_rules.apply_quality_rules(docs, docs.join(good, "doc_id", "left_semi"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark's texts, in windows of ten words."""
    found = decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_at",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    model = url_filter.train_url_model(url_filter.stated_labels(spark))
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES, model).drop("url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = (F.col("mix_size") * F.size("mix_shards")).alias("taken")
    return mix.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), taken, F.col("mix_shards").alias("shards"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of five words, and the one to keep of each."""
    return hyperminhash.group_near_copies(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level BPE vocabulary and of the sentencepiece model line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), byte_bpe(), pieces)
