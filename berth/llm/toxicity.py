"""Score documents for toxicity by abusive terms, their misspellings and the words around them.

The lexicon is learned from labelled documents: words that occur in toxic ones and hardly elsewhere. How telling a term
is, and how telling a word one edit away from it, is measured on the same documents. A term inside quotation marks or
after a verb of reporting counts less, unless the words around it address someone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.llm.lexicon import DISGUISED, Automaton, build_automaton, find_terms, letter_classes
from berth.llm.words import Texts, text_blocks
from berth.sources.store import shared_folder

#: Labelled documents that the lexicon is learned from: at most so many of each kind.
MOST_LABELLED = 8_000
MOST_TERMS = 1_000
#: A term occurs in this many different toxic texts at least, and in hardly any other.
LEAST_TEXTS = 3
LEAST_PRECISION = 0.8
#: Characters on either side of a term that its context is read from.
CONTEXT = 60
QUOTED_WEIGHT = 0.3

_QUOTED = re.compile(r"[\"“„«‹][^\"”“»›]*$")
_CLOSED = re.compile(r"^[^\"“„«‹]*[\"”“»›]")
_REPORTED = re.compile(r"\b(?:said|says|wrote|writes|called|calls|quoted?|the words?|the term|dijo|llamó|sagte|nannte|schrieb|a dit|a écrit)\b[^.!?\n]*$", re.I)
_ADDRESSED = re.compile(r"\b(?:you|your|you're|u r|du|dich|dein|ihr|tu|toi|vous|tú|eres|usted)\b", re.I)


class ToxicTerms(NamedTuple):
    """The automaton, and per term the share of toxic texts among those with the term: exact, one edit away, disguised."""

    automaton: Automaton
    precision: np.ndarray


def context_weight(before: str, after: str) -> float:
    """1 for abuse; less for a term that is quoted or reported and addresses nobody."""
    quoted = (_QUOTED.search(before) and _CLOSED.search(after)) or _REPORTED.search(before)
    return QUOTED_WEIGHT if quoted and not _ADDRESSED.search(before + " " + after) else 1.0


def _without_near_copies(texts: DataFrame) -> DataFrame:
    """Drop most near copies: their chance words would look like terms. They share the least hash of their word triples."""

    def least_hash(seed: int):
        return F.array_min(F.transform("triples", lambda triple: F.xxhash64(F.lit(seed), triple)))

    texts = texts.withColumn("own_words", F.split("text", r"\s+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("own_words") - 2, F.lit(1)))
    texts = texts.withColumn("triples", F.transform(starts, lambda start: F.concat_ws(" ", F.slice("own_words", start, F.lit(3)))))
    texts = texts.select("*", *(least_hash(seed).alias(f"least_{seed}") for seed in range(4)))
    for seed in range(4):
        first = F.min_by(F.struct("doc_id", "text", "toxic", *(f"least_{i}" for i in range(4))), "doc_id")
        texts = texts.groupBy(F.col(f"least_{seed}").alias("group")).agg(first.alias("kept")).select("kept.*")
    return texts


def learn_toxic_terms(docs: DataFrame, labels: DataFrame) -> ToxicTerms:
    """Learn from `doc_id, text` and `doc_id, toxic` (0 or 1; null is left out).

    At most MOST_LABELLED documents of each kind are used, picked by a hash of the id. Each stands for as many labelled
    documents of its kind as were left out for it, so that shares are those of all labels. Without toxic documents the
    lexicon is empty and every score 0.
    """
    spark = docs.sparkSession
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = known.where("toxic = 1").orderBy(*order).limit(MOST_LABELLED).union(known.where("toxic = 0").orderBy(*order).limit(MOST_LABELLED))
    labels_of = {r.toxic: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    stands_for = [max(1, labels_of.get(kind, 0) / MOST_LABELLED) for kind in (0, 1)]
    # What a clean text of the sample counts beside a toxic one.
    clean_weight = stands_for[0] / stands_for[1]
    folder = shared_folder(spark, "toxic-sample")
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null")
    _without_near_copies(labelled).select("text", "toxic").write.parquet(folder)
    sample = spark.read.parquet(folder)

    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(3, 40))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    sampled = size.get(1, 0) / max(1, sum(size.values()))
    base = size.get(1, 0) / max(1, size.get(1, 0) + clean_weight * size.get(0, 0))
    # Rare words stand in toxic texts alone by chance. Of w words found that often, one is expected to stand in k toxic
    # texts of the sample alone if w * sampled**k is 1. This chance depends on the texts drawn, not on their weights.
    by_chance = math.log(max(1, counts.where(F.col("n") >= LEAST_TEXTS).count())) / -math.log(min(max(sampled, 1e-9), 0.99))
    least = max(LEAST_TEXTS, math.ceil(by_chance))
    candidates = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + clean_weight * (F.col("n") - F.col("toxic")))))
    terms = [r.word for r in candidates.orderBy(F.desc("toxic"), "word").limit(MOST_TERMS).collect()]
    automaton = build_automaton(terms)
    shared = spark.sparkContext.broadcast(automaton)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = letter_classes(shared.value)
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                hits = find_terms(texts, shared.value, classes)
                found = np.unique(np.stack([hits.rows, hits.terms, hits.edits]), axis=1)
                toxic = batch["toxic"].slice(first, end - first).to_numpy()[found[0]]
                yield pa.RecordBatch.from_arrays([pa.array(found[1].astype(np.int32)), pa.array(found[2].astype(np.int32)), pa.array(toxic.astype(np.int32))], ["term", "edits", "toxic"])

    measured = sample.mapInArrow(match, "term int, edits int, toxic int").groupBy("term", "edits").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    precision = np.zeros((max(1, len(terms)), 3))
    found = [(r.term, r.edits, r.toxic, r.toxic + clean_weight * (r.n - r.toxic)) for r in measured]
    precision[:, 1] = sum(toxic for _, edits, toxic, _ in found if edits == 1) / (sum(n for _, edits, _, n in found if edits == 1) + 1)
    for term, edits, toxic, n in found:
        if edits != DISGUISED:
            precision[term, edits] = (toxic + base) / (n + 1)
    # A disguised term tells as much as the plain one, unless the labels say otherwise.
    precision[:, DISGUISED] = precision[:, 0]
    for term, edits, toxic, n in found:
        if edits == DISGUISED:
            precision[term, edits] = (toxic + precision[term, 0]) / (n + 1)
    # Evidence no better than the share of toxic texts is none.
    return ToxicTerms(automaton, np.clip((precision - base) / (1 - base) if base < 1 else precision, 0, 1))


def score_texts(texts: Texts, terms: ToxicTerms, classes: np.ndarray) -> np.ndarray:
    """The chance that at least one found term is meant as abuse, for each text."""
    hits = find_terms(texts, terms.automaton, classes)
    clean = np.ones(len(texts.offsets) - 1)
    row, text = -1, ""
    for r, start, end, term, edits in zip(*(x.tolist() for x in hits)):
        if telling := terms.precision[term, edits]:
            if r != row:
                row, text = r, texts.data[texts.offsets[r] : texts.offsets[r + 1]].tobytes().decode("utf-8", "replace")
            clean[r] *= 1 - telling * context_weight(text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT])
    return 1 - clean


def score_toxicity(docs: DataFrame, terms: ToxicTerms, toxic_from: float = 0.3) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from `toxic_from` on) to `doc_id` of every row of `doc_id, text`.

    Null and empty texts score 0. Repeated rows are scored each by itself, other columns are ignored, and an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = letter_classes(shared.value.automaton)
        for batch in batches:
            for first, end, texts in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), pa.array(score_texts(texts, shared.value, classes))], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def remove_toxic(docs: DataFrame, terms: ToxicTerms, toxic_from: float = 0.3) -> DataFrame:
    """The rows of `docs` that are not toxic, all columns kept; rows that share an id go together if one is toxic."""
    toxic = score_toxicity(docs, terms, toxic_from).where("predicted = 1").select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["toxic_id"]), "left_anti")
