"""Near-duplicate vectors, compared block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from candlewick.llm.components import connected_components
from candlewick.llm.storage import stored
from candlewick.sources.tables import read_table

MIN_COSINE = 0.9
#: Distinct vectors for each drawn centre. Of centres with this cosine or more, only one stays.
SHARD_VECTORS, SAME_CENTRE = 4_096, 0.8
#: Most centres, so that what the driver sends out stays bounded.
MAX_CENTRES = 2_048
#: Most vectors in a block, about. Vectors near the same centre share blocks.
BLOCK_VECTORS = 8_192
#: Blocks that a task holds of either side, unless there are few.
PART_BLOCKS, FEW_PARTS = 16, 16


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that links reach from each of n rows."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def spread_centres(drawn: np.ndarray) -> np.ndarray:
    """Those of the unit vectors ``drawn`` that aren't close to an earlier one kept."""
    kept = np.zeros_like(drawn)
    n = 0
    for unit in drawn:
        if n == 0 or (kept[:n] @ unit).max() < SAME_CENTRE:
            kept[n] = unit
            n += 1
    return kept[:n]


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a block as one row, with their middle and the greatest angle to it."""
    v, norm = np.stack(rows["v"].to_numpy()), rows["norm"].to_numpy(float)
    x = v.astype(float) / norm[:, None]
    middle = x.mean(0)
    middle /= np.linalg.norm(middle) or 1.0
    reach = np.arccos(np.clip((x @ middle).min(), -1, 1))
    packed = [rows["node"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64), norm, v]
    return pd.DataFrame([[key[0], v.shape[1], middle, reach, *(values.tobytes() for values in packed)]], columns=BLOCK_COLUMNS)


BLOCK_COLUMNS = ["block", "size", "middle", "reach", "nodes", "copies", "norms", "vectors"]
BLOCK_SCHEMA = "block long, size long, middle array<double>, reach double, nodes binary, copies binary, norms binary, vectors binary"


def _link_blocks(least: float, kind: type):
    def run(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each linked vector's links within the task's pairs of blocks, and a smaller or equal vector of its group."""
        nodes, links, low, merged = {}, {}, {}, []
        for pair in (row for batch in pairs for row in batch.to_dict("records")):
            sides = []
            for side in "12":
                block, norm = pair[f"block{side}"], np.frombuffer(pair[f"norms{side}"])
                x = np.frombuffer(pair[f"vectors{side}"], kind).reshape(len(norm), -1).astype(float) / norm[:, None]
                if block not in nodes:
                    nodes[block] = np.frombuffer(pair[f"nodes{side}"], np.int64)
                    links[block], low[block] = np.zeros(len(x), np.int64), nodes[block]
                sides.append((block, x, np.frombuffer(pair[f"copies{side}"], np.int64).astype(float)))
            (one, left, left_copies), (two, right, right_copies) = sides
            names, codes = np.unique(np.concatenate([low[one], low[two]]), return_inverse=True)
            group = np.arange(len(names))
            a_code, b_code = codes[: len(left)], codes[len(left) :]
            rough_left, rough_right = left.astype(np.float32), right.astype(np.float32).T
            for start in range(0, len(left), 256):
                # Single precision finds the rows that may have links, double precision decides.
                near = rough_left[start : start + 256] @ rough_right >= least - 1e-3
                if one == two:
                    near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                rows = start + np.flatnonzero(near.any(1))
                if not len(rows):
                    continue
                near = left[rows] @ right.T >= least
                if one == two:
                    near[np.arange(len(rows)), rows] = False
                a, b = np.nonzero(near & (group[a_code[rows]][:, None] != group[b_code]))
                if len(a):
                    group = _groups(group[a_code[rows[a]]], group[b_code[b]], len(names))[group]
                links[one][rows] += (near @ right_copies).astype(np.int64)
                if one != two:
                    links[two] += (left_copies[rows] @ near).astype(np.int64)
            moved = group != np.arange(len(names))
            merged.append((names[moved], names[group[moved]]))
            low[one], low[two] = names[group[a_code]], names[group[b_code]]
        for block, node in nodes.items():
            linked = links[block] > 0
            yield pd.DataFrame({"node": node[linked], "links": links[block][linked], "low": low[block][linked]})
        for node, other in merged:
            yield pd.DataFrame({"node": node, "links": np.zeros(len(node), np.int64), "low": other})

    return run


def _pairs(blocks: DataFrame, least: float) -> DataFrame:
    """Every two blocks that can hold linked vectors, and each block with itself.

    The angle of linked vectors is at least that of the middles less what both blocks reach. Each task
    reads two parts of the blocks, so vectors are written once however many blocks theirs meets.
    """
    n = blocks.count()
    parts = blocks.repartition(max(1, min(n, max(FEW_PARTS, n // PART_BLOCKS))))
    one, two = (parts.toDF(*[f"{name}{side}" for name in BLOCK_COLUMNS]) for side in "12")
    cosine = F.aggregate(F.zip_with("middle1", "middle2", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = apart - F.col("reach1") - F.col("reach2") <= float(np.arccos(least)) + 1e-6
    return one.hint("shuffle_replicate_nl").join(two, (F.col("block1") <= F.col("block2")) & (F.col("size1") == F.col("size2")) & near)


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id unique, embedding).

    Two vectors link when their cosine in double precision is ``least`` or more. n_links counts
    a vector's direct links, component_id is the smallest vec_id that links reach, and kept
    marks that one. A vector that is null, empty or zero, or has a null or non-finite value,
    links with nothing; so do vectors of different lengths with each other.

    Equal vectors are one node with a count, so a very common vector costs one row. Vectors
    near the same centre form blocks. Two blocks are compared in full unless they lie too far
    apart for any link. So work grows with the square of the vectors where they lie
    in all directions, but what is written grows with their number.
    """
    value = F.col("embedding").cast("array<double>")
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long"), (F.col("embedding") if single else value).alias("v"), norm.alias("norm"), F.xxhash64(value).alias("hash"), F.xxhash64(value, F.lit(1)).alias("check"))
    rows = rows.withColumn("usable", F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False)))
    nodes = rows.where("usable").groupBy("hash", "check").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v"), F.first("norm").alias("norm"))
    nodes = stored(nodes, "nodes")

    total = nodes.count()
    wanted = min(MAX_CENTRES, total // SHARD_VECTORS + 1)
    chosen = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= int(1_000_000 * wanted / max(total, 1))).orderBy("node").limit(MAX_CENTRES)
    drawn: dict[int, list[np.ndarray]] = {}
    for v, size in chosen.select("v", "norm").toPandas().itertuples(index=False):
        drawn.setdefault(len(v), []).append(np.asarray(v, float) / size)
    centres = {size: spread_centres(np.array(x)) for size, x in drawn.items()}

    def place(batches):
        for batch in batches:
            shards = np.zeros(len(batch), np.int64)
            sizes = batch["v"].map(len).to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                shards[at] = size * MAX_CENTRES
                if size in centres:
                    shards[at] += (np.stack(batch["v"].to_numpy()[at]) @ centres[size].T).argmax(1)
            yield batch.assign(shard=shards)

    kind = nodes.schema["v"].dataType.simpleString()
    placed = nodes.select("node", "copies", "v", "norm").mapInPandas(place, f"node long, copies long, v {kind}, norm double, shard long")
    sizes = stored(placed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")), "shard-sizes")
    # Numbers of blocks: a shard has fewer than 2^24.
    block = F.shiftleft("shard", 24) + F.pmod(F.xxhash64("node", F.lit(2)), "blocks")
    members = placed.join(F.broadcast(sizes), "shard").select(block.alias("block"), "node", "copies", "v", "norm")
    blocks = stored(members.groupBy("block").applyInPandas(_pack, BLOCK_SCHEMA), "blocks")
    number = np.float32 if kind == "array<float>" else np.float64
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = vectors.sparkSession.conf.get(setting)
    vectors.sparkSession.conf.set(setting, "1")  # a row holds two blocks
    try:
        linked = stored(_pairs(blocks, least).mapInPandas(_link_blocks(least, number), "node long, links long, low long"), "linked")
    finally:
        vectors.sparkSession.conf.set(setting, before)
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("low").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    ends = nodes.select("hash", "check", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    joined = rows.select("vec_id", "hash", "check", "usable").join(ends, ["hash", "check"], "left")
    component = F.when(F.col("usable"), F.coalesce("component", "node")).otherwise(F.col("vec_id"))
    n_links = F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return joined.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def audit_recall(vectors: DataFrame, linked: DataFrame, sample: int = 200, least: float = MIN_COSINE) -> float:
    """Share of the true links of about ``sample`` vectors that ``linked`` counts, by comparing them with all rows."""
    share = max(1, vectors.count() // sample)
    usable = vectors.where("embedding IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    probes = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).toPandas()
    ids, probe = probes["vec_id"].to_numpy(), np.stack(probes["v"].to_numpy())
    probe /= np.linalg.norm(probe, axis=1)[:, None]

    def count(batches):
        for batch in batches:
            x = np.stack(batch["v"].to_numpy())
            near = probe @ (x / np.linalg.norm(x, axis=1)[:, None]).T >= least
            near &= ids[:, None] != batch["vec_id"].to_numpy()
            yield pd.DataFrame({"vec_id": ids, "n": near.sum(1)})

    truth = usable.mapInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    sums = truth.join(linked, "vec_id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings, and which one of each group to keep."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
