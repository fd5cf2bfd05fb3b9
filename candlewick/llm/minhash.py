"""Near-duplicate documents by ProbMinHash over distinct five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.storage import stored
from candlewick.llm.textblocks import Block, blocks, mix
from candlewick.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 16 bands of 4 values: a pair at the least similarity meets in a band with probability 0.9998.
BANDS, BAND_VALUES = 16, 4
SLOTS = BANDS * BAND_VALUES
#: Texts to read again are marked by a hash of their id in so many bits.
MARKS = 1 << 25
#: Texts are joined by how many differences they have, in so many steps from a number to its double.
LEVELS = 4


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of five words; a shorter text is one run by itself."""
    text, _, _, key = block.words()
    first = np.searchsorted(text, np.arange(len(block)))
    count = np.bincount(text, minlength=len(block))
    runs = np.maximum(count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(block)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
    last = np.repeat(first + count, runs)
    value = np.zeros(len(owner), np.uint64)
    padded = np.r_[key, np.zeros(SHINGLE_WORDS, np.uint64)]
    for k in range(SHINGLE_WORDS):
        value = mix(value ^ np.where(at + k < last, padded[at + k], np.uint64(0)))
    return owner, value


def signatures(owner: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """A row of ``SLOTS`` shingle hashes per text; two texts agree in a slot with the share of distinct shingles they have in common.

    Each distinct shingle arrives again and again at random slots, as a Poisson process of
    one rate for all, however often the text repeats it. A slot keeps its first arrival. A shingle drops out once it arrives
    after every slot of its text is filled by an earlier one.
    """
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])][: len(owner)]
    owner, value = owner[new], value[new]
    first = np.full(texts * SLOTS, np.inf)
    winner = np.zeros(texts * SLOTS, np.uint64)
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        random = mix(value + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        slot = owner * SLOTS + (random & np.uint64(SLOTS - 1)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = value[won]
        going = time < first.reshape(texts, SLOTS).max(1)[owner]
        owner, value, time = owner[going], value[going], time[going]
    return winner.reshape(texts, SLOTS)


def band_table(docs: DataFrame) -> DataFrame:
    """doc_id, two hashes of all its words in order, and the hashes of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                n = len(block)
                text, _, _, key = block.words()
                place = np.arange(len(key), dtype=np.uint64) - np.searchsorted(text, text).astype(np.uint64)
                whole = np.zeros((2, n), np.uint64)
                for k in range(2):
                    np.add.at(whole[k], text, mix(key ^ mix(place + np.uint64(k << 40))))
                values = signatures(*shingles(block), n).reshape(n, BANDS, BAND_VALUES)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for k in range(BAND_VALUES):
                    band = mix(band ^ values[:, :, k])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(band.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *(pa.array(x.view(np.int64)) for x in whole), lists], ["doc_id", "words_a", "words_b", "bands"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, words_a long, words_b long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted distinct shingles of each text, as unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                owner, value = shingles(block)
                bounds = np.searchsorted(owner, np.arange(len(block) + 1))
                packed = [np.unique(value[a:b].astype(np.uint32)).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(block)), pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles binary")


def picked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of all ``docs`` with an id in ``ids``, and of few others.

    Each id marks one of ``MARKS`` bits by its hash. Only these bits are sent to the executors, so no text is shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 AS int))")
    marks = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = (F.shiftright(slot, 6) == F.col("word")) & (F.getbit("bits", (slot % 64).cast("int")) == 1)
    return docs.select("doc_id", "text").join(F.broadcast(marks), found, "left_semi")


def compared(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``pairs`` (a, b) with the size of the first text's set, whether both share at least ``least`` of their shingles, and those that only one has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, near, different = [], [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                only = np.setxor1d(x, y, assume_unique=True)
                shared = (len(x) + len(y) - len(only)) // 2
                size.append(len(x))
                near.append(shared >= least * (len(x) + len(y) - shared))
                different.append(only.view(np.int32))
            bounds = np.r_[0, np.cumsum([len(x) for x in different], dtype=np.int64)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *different])))
            columns = [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(near, pa.bool_()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "size", "near", "different"])

    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(compare, "a long, b long, size long, near boolean, different array<int>")


def telling_differences(heads: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """The rarest differences of each text from its heads: head, shingle, doc_id, component, size, n_different, place by rarity, and whether it is ``early``.

    ``heads`` comes from ``compared``: texts (a), each with a head (b). ``groups`` gives some texts (node) a component; the others are alone.

    What two texts have in common with their head, or both lack, tells nothing of how they differ from each other. If they are
    near-duplicates and one of them isn't its head's, they share many of their differences from it. With the
    differences of the head's other groups ordered alike, the first that they share has an early place in the text with fewer
    differences, and a place before (1 - ``least``) / ``least`` of the set's size in the other. Differences that no other group has come first
    and are left out.
    """
    texts = heads.join(groups.toDF("a", "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    groups_of = [F.min("component").alias("low"), F.max("component").alias("high")]
    mixed = texts.groupBy("b").agg(*groups_of).where("low < high").select("b")
    columns = [F.col("b").alias("head"), F.col("a").alias("doc_id"), "component", "size", F.size("different").cast("long").alias("n_different")]
    rows = texts.join(mixed, "b", "left_semi").select(*columns, F.explode("different").alias("shingle"))
    shared = rows.groupBy("head", "shingle").agg(F.count("*").alias("n"), *groups_of).where("low < high").select("head", "shingle", "n")
    own = Window.partitionBy("head", "doc_id")
    place = F.col("n_different") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1
    most = F.col("size") * ((1 - least) / least) + 1e-6  # differences between the text and a near-duplicate
    early = F.col("place") <= F.least(most / 2, F.col("n_different") / (1 + least) + 1e-6)
    return rows.join(shared, ["head", "shingle"]).withColumn("place", place).where(F.col("place") <= most).withColumn("early", early).drop("n")


def remaining_pairs(rare: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of texts of different groups that may share ``least`` of their shingles.

    ``rare`` comes from ``telling_differences``. A place among a text's differences bounds how many the other text can have, so
    only texts with about so many are joined. Pairs of groups are sought first, so a large group costs no pairs within itself.
    """
    level = lambda n: F.floor(F.log2(n) * LEVELS)
    most = F.col("n_different") - 2 * F.col("place") + F.col("size") * ((1 - least) / least) + 1e-6
    rows = rare.withColumn("level", level(F.col("n_different")))
    fewer = rare.where(F.col("early") & (most >= F.col("n_different")))
    fewer = fewer.withColumn("level", F.explode(F.sequence(level(F.col("n_different")), level(most))))
    key = ["head", "shingle", "level"]
    side = lambda rows, x: rows.select(*key, *[F.col(c).alias(f"{c}_{x}") for c in ("component", "doc_id", "size", "n_different", "place")])
    meeting = fewer.select(*key, F.col("component").alias("component_a")).distinct()
    meeting = meeting.join(rows.select(*key, F.col("component").alias("component_b")).distinct(), key).where("component_a != component_b")
    pairs = side(fewer, "a").join(meeting, [*key, "component_a"]).join(side(rows, "b"), [*key, "component_b"])
    ordered = F.struct("n_different_a", "doc_id_a") < F.struct("n_different_b", "doc_id_b")
    common = F.least(F.col("n_different_a") - F.col("place_a"), F.col("n_different_b") - F.col("place_b"))  # differences that they can still share
    apart = F.col("n_different_a") + F.col("n_different_b") - 2 * common
    enough = apart <= (1 - least) / (1 + least) * (F.col("size_a") + F.col("size_b")) + 1e-6
    return pairs.where(ordered & enough).select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, class_id and kept for every row of ``docs`` (doc_id unique, text).

    Documents with the same words, letter case and punctuation aside, are one text. Texts are
    linked when they share ``least`` of their distinct five-word shingles; a class holds all
    that links reach, and class_id is its smallest doc_id, which is the one kept. Texts
    without words, null ones included, form one class. An empty table gives no rows.

    In each band bucket every text is first compared with the bucket's head, the text that most others meet, which joins
    most copies. Texts that this leaves apart are compared where they differ from the head in the same
    way, as near-duplicates do. So no bucket is too large to be searched in full.
    """
    rows = stored(band_table(docs), "bands")
    texts = stored(rows.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")), "texts")
    buckets = texts.select("node", F.explode("bands").alias("bucket"))
    crowds = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(buckets.join(crowds, "bucket").select("bucket", "node", "n"), "buckets")
    sets = stored(shingle_sets(picked(docs, met.select(F.col("node").alias("doc_id")))), "shingles")  # only these texts are read again
    weights = met.groupBy("node").agg(F.sum("n").alias("weight"))
    heads = met.join(weights, "node").groupBy("bucket").agg(F.min_by("node", F.struct(-F.col("weight"), "node")).alias("head"))
    pairs = met.join(heads, "bucket").where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    pairs = stored(compared(pairs, sets, least), "heads")
    links = pairs.where("near").select("a", "b")
    groups = stored(connected_components(links), "groups")

    rare = stored(telling_differences(pairs, groups, least), "differences")
    more = stored(remaining_pairs(rare, least), "pairs")
    ids = more.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    more = compared(more, stored(sets.join(ids, "doc_id", "left_semi"), "apart"), least).where("near").select("a", "b")
    groups = connected_components(links.union(more))

    classes = texts.select("words_a", "words_b", "node").join(groups, "node", "left").select("words_a", "words_b", F.coalesce("component", "node").alias("class_id"))
    return rows.join(classes, ["words_a", "words_b"]).select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and which one of it to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
