"""How a trading rule would have done on past candles.

A product's candles are cut into pieces of bounded length. Each piece is worked through by
itself and leaves a summary, and a product's summaries combine in order. So no task
holds a product's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.sequences import numbered

FAST, SLOW = 5, 20
# The fast mean must exceed the slow one by this share of it, more than rounding can do.
MARGIN = 1e-9
# Candles in a piece.
PIECE = 4096


def _steps(final: DataFrame, fast: int, slow: int, piece: int) -> DataFrame:
    """Each step from one candle to the next, once the slow mean has all its candles: its price ratio, and whether the rule holds the product."""
    start = F.to_date(F.col("window_start_ts"))
    usable = final.where((F.col("avg_price") > 0) & (F.col("avg_price") < float("inf")))
    rows = numbered(usable.select("product_id", "window_start_ts", F.col("avg_price").alias("price")), ["product_id"], "window_start_ts", start)
    own = F.floor((F.col("n") - 1) / piece)
    # A piece also sees the candles before it that its first means need, and the one after it.
    seen = F.sequence(F.floor((F.col("n") - 2) / piece), F.floor((F.col("n") - 1 + slow) / piece))
    rows = rows.withColumn("own", own).withColumn("piece", F.explode(seen))
    order = Window.partitionBy("product_id", "piece").orderBy("n")
    mean = lambda size: F.avg("price").over(order.rowsBetween(1 - size, 0))
    rows = rows.withColumn("ratio", F.lead("price").over(order) / F.col("price"))
    rows = rows.withColumn("held", (mean(fast) > mean(slow) * (1 + MARGIN)) & (F.col("n") >= slow))
    rows = rows.withColumn("begins", F.col("held") & ~F.coalesce(F.lag("held").over(order), F.lit(False)))
    return rows.where((F.col("piece") == F.col("own")) & (F.col("n") >= slow) & F.col("ratio").isNotNull())


def _joined(a: Column, b: Column) -> Column:
    """The summary of two stretches, one after the other.

    ``growth`` is the value at the end of a stretch that starts at 1, ``high`` and ``low`` are its extremes
    on the way, the start included, and ``trough`` is its least quotient with its highest level so far.
    """
    return F.struct(
        (a["market"] * b["market"]).alias("market"),
        (a["growth"] * b["growth"]).alias("growth"),
        F.greatest(a["high"], a["growth"] * b["high"]).alias("high"),
        F.least(a["low"], a["growth"] * b["low"]).alias("low"),
        F.least(a["trough"], b["trough"], a["growth"] * b["low"] / a["high"]).alias("trough"),
    )


def _in_order(part: str, place: str) -> Column:
    """The summaries ``part`` of a group, joined in the order of ``place``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct(place, part))), lambda x: x[part])
    one = F.struct(*[F.lit(1.0).alias(x) for x in ("market", "growth", "high", "low", "trough")])
    return F.aggregate(parts, one, _joined)


def moving_average_backtest(final: DataFrame, fast: int = FAST, slow: int = SLOW, piece: int = PIECE) -> DataFrame:
    """Per product, what holding it only while its mean price of ``fast`` candles exceeds that of ``slow`` would have brought.

    ``final`` has one candle per window, of one timeframe. Gaps between candles don't count. The value starts at 1;
    ``strategy_growth`` is its end, ``market_growth`` that of holding the product all the time, and
    ``trough_ratio`` the deepest fall from the highest value so far. Candles whose price isn't finite and above 0 are
    left out; products with too few candles for a step give no row.
    """
    growth = F.when(F.col("held"), F.col("ratio")).otherwise(1.0)
    step = F.struct(
        F.col("ratio").alias("market"), growth.alias("growth"), F.greatest(growth, F.lit(1.0)).alias("high"),
        F.least(growth, F.lit(1.0)).alias("low"), F.least(growth, F.lit(1.0)).alias("trough"),
    )
    counts = {"steps": F.lit(1), "held_steps": F.col("held").cast("long"), "trades": F.col("begins").cast("long")}
    steps = _steps(final, fast, slow, piece).withColumns({name: value.cast("long") for name, value in counts.items()} | {"part": step})
    sums = [F.sum(name).alias(name) for name in counts]
    pieces = steps.groupBy("product_id", "piece").agg(*sums, _in_order("part", "n").alias("part"))
    whole = pieces.groupBy("product_id").agg(*sums, _in_order("part", "piece").alias("all"))
    return whole.select(
        "product_id", *counts, F.col("all.growth").alias("strategy_growth"), F.col("all.market").alias("market_growth"), F.col("all.trough").alias("trough_ratio")
    )
