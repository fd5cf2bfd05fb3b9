"""Numbers and consecutive pairs along an ordered column, without one task per group.

A plain ``lead`` over ``partitionBy(key)`` sends all of a key's rows to one
task: a topic partition or a hot product can hold a third of the data. Here
the order column is cut into buckets: pairs inside a bucket come from a window
over (key, bucket), which is bounded by the bucket size, and pairs across
buckets come from each bucket's first and last row, a table far smaller than
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every pair of consecutive distinct ``order`` values per key.

    Returns ``keys``, ``prev_<order>``, ``next_<order>`` and ``prev_``/``next_``
    of each ``carry`` column (taken from the row holding that value; rows
    sharing an order value must agree on ``carry``). ``bucket`` must be
    monotone in ``order``.
    """
    rows = df.select(*keys, order, *carry).dropDuplicates([*keys, order]).withColumn("_b", bucket)
    point = F.struct(F.col(order).alias("v"), *[F.col(c) for c in carry])

    inner_w = Window.partitionBy(*keys, "_b").orderBy(order)
    inner = (
        rows.withColumn("_p", point)
        .withColumn("_n", F.lead("_p").over(inner_w))
        .filter(F.col("_n").isNotNull())
        .select(*keys, "_p", "_n")
    )

    # Without other columns to carry, plain values keep the aggregation hash-based.
    end = (lambda pick: pick(point)) if carry else (lambda pick: F.struct(pick(order).alias("v")))
    ends = rows.groupBy(*keys, "_b").agg(end(F.min).alias("_first"), end(F.max).alias("_last"))
    outer_w = Window.partitionBy(*keys).orderBy("_b")
    outer = (
        ends.withColumn("_n", F.lead("_first").over(outer_w))
        .filter(F.col("_n").isNotNull())
        .select(*keys, F.col("_last").alias("_p"), "_n")
    )
    pairs = inner.unionByName(outer)
    out = [*keys, F.col("_p.v").alias(f"prev_{order}"), F.col("_n.v").alias(f"next_{order}")]
    for c in carry:
        out += [F.col(f"_p.{c}").alias(f"prev_{c}"), F.col(f"_n.{c}").alias(f"next_{c}")]
    return pairs.select(*out)


def numbered(df: DataFrame, keys: Sequence[str], order: str, bucket: Column) -> DataFrame:
    """``df`` with ``n``, each row's place among those of its key, from 1, by ``order``.

    Rows are numbered within buckets, and each bucket starts after the rows of the earlier
    ones. ``bucket`` must be monotone in ``order``, and ``order`` without repeats.
    """
    rows = df.withColumn("_b", bucket)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys, "_b").agg(F.count("*").alias("_size"))
    before = sizes.select(*keys, "_b", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(order))
    return rows.withColumn("_place", place).join(before, [*keys, "_b"]).withColumn("n", F.col("_before") + F.col("_place")).select(*df.columns, "n")
