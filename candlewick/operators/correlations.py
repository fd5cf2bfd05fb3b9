"""How the hourly price moves of each two products go together.

With thousands of products there are millions of pairs, and joining their hours would give
billions of rows. Products are put into blocks instead and hours into stretches. One task
takes two blocks over one stretch, and matrix products give the sums of all their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import columns as C

MIN_HOURS = 12
# Products in a block and hours in a stretch: a matrix of them takes 8 MB.
BLOCK = 256
STRETCH = 4096

_SUMS = ("hours", "a", "b", "aa", "bb", "ab", "a_changes", "b_changes")


def hourly_prices(final: DataFrame) -> DataFrame:
    """The price at each full hour that follows a candle: that of the last candle to end by then.

    ``final`` holds the candles of one timeframe. Prices that aren't finite and above 0 are left out.
    """
    ended = F.unix_seconds(C.label_time("window_end_ts"))
    usable = final.where((F.col("avg_price") > 0) & (F.col("avg_price") < float("inf"))).withColumn("ended", ended)
    return usable.groupBy("product_id", F.ceil(F.col("ended") / 3600).alias("hour")).agg(F.max_by("avg_price", "ended").alias("price"))


def _stretches(hourly: DataFrame) -> DataFrame:
    """Each product's returns in each stretch from its second hour to its last. Hours without candles are left out: their return is 0."""
    # A product has fewer than 10,000 hours a year, so one task can hold them.
    order = Window.partitionBy("product_id").orderBy("hour")
    returns = hourly.withColumn("move", F.ln(F.col("price") / F.lag("price").over(order))).where(F.col("move").isNotNull())
    stretch = lambda hour: F.floor(hour / STRETCH)
    # A stretch also sees the last return before it, to tell whether returns change.
    seen = F.array_distinct(F.array(stretch(F.col("hour")), stretch(F.col("hour") + 1)))
    lists = returns.withColumn("stretch", F.explode(seen)).groupBy("product_id", "stretch").agg(F.collect_list(F.struct("hour", "move")).alias("returns"))
    whole = F.ln(F.max_by("price", "hour") / F.min_by("price", "hour"))
    spans = hourly.groupBy("product_id").agg((F.min("hour") + 1).alias("first"), F.max("hour").alias("last"), whole.alias("whole"))
    spans = spans.where("last >= first").withColumn("mean", F.col("whole") / (F.col("last") - F.col("first") + 1))
    spans = spans.withColumn("stretch", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("last")))))
    return spans.join(lists, ["product_id", "stretch"], "left").select(
        "product_id", "stretch", "first", "last", "mean", F.col("returns.hour").alias("hours"), F.col("returns.move").alias("moves")
    )


def _matrices(rows: pd.DataFrame, start: int) -> tuple[np.ndarray, ...]:
    """For each product (row) and hour (column): in its span, in it with the hour before, return less its mean, return changed."""
    hours = np.arange(start, start + STRETCH)
    first, last = rows["first"].to_numpy()[:, None], rows["last"].to_numpy()[:, None]
    moves = np.zeros((len(rows), STRETCH + 1))
    for line, at, values in zip(moves, rows["hours"], rows["moves"]):
        if at is not None:
            line[np.asarray(at) - start + 1] = values
    inside = (hours >= first) & (hours <= last)
    follows = inside & (hours > first)
    changed = follows & (moves[:, 1:] != moves[:, :-1])
    centred = np.where(inside, moves[:, 1:] - rows["mean"].to_numpy()[:, None], 0.0)
    return inside.astype(float), follows.astype(float), centred, changed.astype(float)


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the common hours of each pair with one product in either block, or of each pair within one block."""
    low, high, stretch = (int(rows[name].iloc[0]) for name in ("low", "high", "stretch"))
    left, right = rows[rows["block"] == low], rows[rows["block"] == high]
    in_a, follows_a, a, changed_a = _matrices(left, stretch * STRETCH)
    in_b, follows_b, b, changed_b = _matrices(right, stretch * STRETCH)
    sums = (in_a @ in_b.T, a @ in_b.T, in_a @ b.T, (a * a) @ in_b.T, in_a @ (b * b).T, a @ b.T, changed_a @ follows_b.T, follows_a @ changed_b.T)
    names_a, names_b = left["product_id"].to_numpy(), right["product_id"].to_numpy()
    wanted = sums[0] > 0
    if low == high:
        wanted &= names_a[:, None] < names_b[None, :]
    i, j = np.nonzero(wanted)
    return pd.DataFrame({"product_a": names_a[i], "product_b": names_b[j]} | {name: values[i, j] for name, values in zip(_SUMS, sums)})


def return_correlations(hourly: DataFrame, blocks: int = 1, min_hours: int = MIN_HOURS) -> DataFrame:
    """Correlation of the hourly returns of each two products with at least ``min_hours`` hours in common.

    ``hourly`` comes from ``hourly_prices``; products are dealt over ``blocks``. The correlation is null if
    either product's returns in those hours are all equal.
    """
    own = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int")
    rows = _stretches(hourly).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    schema = "product_a string, product_b string, " + ", ".join(f"{name} double" for name in _SUMS)
    parts = rows.groupBy("low", "high", "stretch").applyInPandas(_pair_sums, schema)
    pairs = parts.groupBy("product_a", "product_b").agg(*[F.sum(name).alias(name) for name in _SUMS]).where(F.col("hours") >= min_hours)
    spread = lambda one, square: F.col("hours") * F.col(square) - F.col(one) * F.col(one)
    together = F.col("hours") * F.col("ab") - F.col("a") * F.col("b")
    value = F.try_divide(together, F.sqrt(spread("a", "aa")) * F.sqrt(spread("b", "bb")))
    varied = (F.col("a_changes") > 0) & (F.col("b_changes") > 0)
    return pairs.select(
        F.least("product_a", "product_b").alias("product_a"),
        F.greatest("product_a", "product_b").alias("product_b"),
        F.col("hours").cast("bigint").alias("hours"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"),
    )
