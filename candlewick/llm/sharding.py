"""Assigning documents to shards of nearly equal size, equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import stored
from candlewick.sources.tables import read_table

SHARDS = 24
#: Bytes that a document takes besides its text.
OVERHEAD_BYTES = 8
#: Groups of texts, by a hash of the text. The driver sees their sizes only, whatever the number of documents.
GROUPS = 1 << 16
#: Parts in which the rows of a shard are numbered, by a hash of the id.
CELLS = 1 << 12
#: Orders of the groups that are tried, to cut a small corpus of uneven texts evenly.
ORDERS = 32


def cuts(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """The smallest feasible capacity for ``shards`` runs of consecutive groups, and where the runs end.

    The capacity is found by binary search, each value being checked greedily. Then each run
    ends near its equal share of what is left, as far as the capacity lets the others follow.
    """
    total = np.r_[0, np.cumsum(sizes)]

    def greedy(capacity: int) -> list[int]:
        ends = [0]
        while ends[-1] < len(sizes) and len(ends) <= shards:
            ends.append(int(np.searchsorted(total, total[ends[-1]] + capacity, side="right")) - 1)
        return ends

    low, high = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy(middle)[-1] == len(sizes) else (middle + 1, high)
    earliest = [len(sizes)]  # from the back: where a run may end so that the later ones still fit
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(total, total[earliest[-1]] - low, side="left")))
    ends, at = [], 0
    for left in range(shards, 0, -1):
        share = total[at] + (total[-1] - total[at]) / left
        near = int(np.searchsorted(total, share))
        near -= near > at and share - total[near - 1] < total[min(near, len(sizes))] - share
        latest = int(np.searchsorted(total, total[at] + low, side="right")) - 1
        at = min(max(near, earliest[left - 1], at), latest)
        ends.append(at)
    return low, np.array(ends)


def balanced(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group. A group above the average shard gets one alone; the others are cut evenly."""
    shard = np.zeros(len(sizes), np.int64)
    rest, first = np.argsort(-sizes, kind="stable"), 0
    while shards - first > 1 and len(rest) and sizes[rest[0]] * (shards - first) > sizes[rest].sum():
        shard[rest[0]] = first
        rest, first = rest[1:], first + 1
    best = None
    for seed in range(ORDERS):
        order = np.random.default_rng(seed).permutation(np.sort(rest))
        capacity, ends = cuts(sizes[order], shards - first)
        if best is None or capacity < best[0]:
            best = capacity, order, ends
    _, order, ends = best
    shard[order] = first + np.searchsorted(ends, np.arange(len(order)), side="right")
    return shard


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, ... in the shard) of each row of ``docs`` (doc_id, text).

    A null text counts as empty. Equal texts share a shard, so copies can't straddle two; a
    text whose copies exceed an average shard fills one alone. An empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").toPandas()
    groups["shard"] = balanced(groups["size"].to_numpy(np.int64), shards)
    plan = docs.sparkSession.createDataFrame(groups[["group", "shard"]], "group int, shard int")
    placed = rows.join(F.broadcast(plan), "group")  # at most GROUPS rows
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).select("shard", "cell", before.alias("before"))
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("in_cell", in_cell).join(F.broadcast(cells), ["shard", "cell"])  # at most shards * CELLS rows
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_cell") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of nearly equal bytes for even loading."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
