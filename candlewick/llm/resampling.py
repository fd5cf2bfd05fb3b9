"""Choosing the documents whose word sequences are likest to those of a target text collection."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.storage import stored
from candlewick.llm.textblocks import blocks
from candlewick.sources.tables import read_table

#: What parts words in lower-case text: every ASCII sign but a-z and 0-9.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Documents of fewer words are never drawn. Of the others, DRAWN of 100 are.
MIN_WORDS, DRAWN, SEED = 20, 5, 42


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of one to three words of each text, the text it is in, and each text's number of words.

    Words become their numbers in the texts' dictionary, and shifted against each other pairs and
    triples of numbers. Only distinct ones are hashed, each from the hash of what it begins with.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), GAPS)
    full = pc.greater(pc.binary_length(pc.list_flatten(lists)), 0)  # a text may begin or end with a gap
    owner = pc.list_parent_indices(lists).filter(full).to_numpy()
    encoded = pc.list_flatten(lists).filter(full).dictionary_encode()
    word = encoded.indices.to_numpy().astype(np.int64)
    plain = encoded.dictionary.cast(pa.binary()).to_pylist()
    following = np.empty(len(plain), object)
    following[:] = [b" " + x for x in plain]
    code, crc = word, np.fromiter(map(zlib.crc32, plain), np.int64, len(plain))
    hashes, owners = [crc[code]], [owner]
    for run in (2, 3):
        whole = owner[run - 1 :] == owner[: len(owner) - run + 1]
        last = word[run - 1 :][whole]
        distinct = pa.array(code[: len(whole)][whole] * max(len(plain), 1) + last).dictionary_encode()
        pairs = distinct.dictionary.to_numpy()
        start, end = pairs // max(len(plain), 1), pairs % max(len(plain), 1)
        crc = np.fromiter(map(zlib.crc32, following[end], crc[start].tolist()), np.int64, len(pairs))
        code = np.full(len(whole), 0)
        code[whole] = distinct.indices.to_numpy()
        hashes.append(crc[code[whole]])
        owners.append(owner[: len(whole)][whole])
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall in each bucket, repeats included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for row, block in blocks(batch.column(0)):
                counts += np.bincount(features(batch.column(0).slice(row, len(block)))[0] % buckets, minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its share in the target over that in the corpus, rounded down."""
    s, t, size = corpus.astype(float), target.astype(float), float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of its features' gains) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                n = len(block)
                crc, owner, words = features(batch.column(1).slice(row, n))
                order = np.argsort(owner, kind="stable")
                total = np.r_[0, np.cumsum(gain[crc[order] % len(gain)])]
                ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))]
                columns = [batch.column(0).slice(row, n), *map(pa.array, (words, np.diff(ends), np.diff(total[ends])))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, drawn: int = DRAWN, min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text), to match ``target`` (text).

    A word is a run of a-z, A-Z, digits and characters beyond ASCII; letter case of A-Z doesn't
    count. Features are all runs of one to three words, in buckets by hash. A document's weight
    is the logarithm of how much likelier its features are in the target. Noise from a hash of
    ``<seed>:<doc_id>`` turns the highest scores into a draw without replacement in proportion
    to that likelihood. Of documents with at least ``min_words`` words, ``drawn`` of 100 get a
    rank, from 1; equal scores go by the smaller doc_id. A null text has no words and a weight of
    0. Repeated rows are scored alike and ranked one after the other. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weigh(docs, gain).withColumn("score", F.col("weight") + noise), "weights")
    eligible = F.coalesce(F.col("n_words") >= min_words, F.lit(False))

    # Sorted, a row's number is its task in the upper bits and its place in that task in the lower 33.
    ordered = scored.orderBy(eligible.desc(), F.desc("score"), "doc_id").withColumn("number", F.monotonically_increasing_id())
    ordered = stored(ordered, "by-score")
    sizes = ordered.groupBy(F.shiftright("number", 33).alias("task")).agg(F.count("*").alias("n")).toPandas().sort_values("task")
    sizes["before"] = sizes["n"].cumsum() - sizes["n"]
    tasks = docs.sparkSession.createDataFrame(sizes[["task", "before"]], "task long, before long")
    wanted = drawn * scored.where(eligible).count() // 100
    place = F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.join(F.broadcast(tasks), F.shiftright("number", 33) == F.col("task"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(place <= wanted, place).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn to resemble them."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
