"""Turns raw documents into packed training sequences, one stage after the other.

Each stage works on all that the one before it kept. Its result is written to the
cluster's shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import contamination, language, minhash, packing, toxicity
from candlewick.llm.storage import stored
from candlewick.sources.tables import read_table

#: Less than this share of n-grams known to any language marks a text as no language at all.
MIN_LANGUAGE_SCORE = 0.2
#: Words remembered while packing: fewer than by default, as workers still hold memory of earlier stages.
PACKING_WORDS = 250_000


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``rejected``. These are written first, so their true size tells Spark how to join them."""
    ids = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those scored as toxic."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scored.where("predicted = 1"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    found = language.identify(docs, language.learn(docs))
    unknown = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return without(docs, unknown)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    copies = minhash.near_duplicates(docs).where("NOT kept")
    return without(docs, copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = contamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in sequences for training."""
    return packing.pack(docs, packing.vocabulary_file(), memory_words=PACKING_WORDS)


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("contamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
