"""The single trades in the exchange feed: what was really traded, and how the market moved afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import columns as C
from candlewick.operators.feed import trade_messages
from candlewick.operators.ticks import dedup_ticks

SIDES = ("buy", "sell")


def trades(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each trade once: product_id, trade_id, event_time, price, size and side.

    A trade is a complete ticker message of a subscribed product with a readable time, a whole-number
    trade id, and a finite price and size above 0. Of a trade sent more than once, the message with
    the lowest ``msg_id`` counts.
    """
    positive = lambda name: (F.col(name) > 0) & (F.col(name) < float("inf"))
    read = trade_messages(messages, symbols).select(
        "msg_id",
        C.normalize_symbol("product_id").alias("product_id"),
        F.when(F.col("trade_id").rlike(r"^-?[0-9]+\z"), F.col("trade_id").try_cast("bigint")).alias("trade_id"),
        C.iso_instant("event_time").alias("event_time"),
        "price",
        C.readable_double("last_size").alias("size"),
        "side",
    )
    valid = read.where(F.col("trade_id").isNotNull() & F.col("event_time").isNotNull() & positive("price") & positive("size"))
    return dedup_ticks(valid, ["product_id", "trade_id"], ["msg_id"]).drop("msg_id")


def trade_candles(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Candles of trades: open and close by trade id, volume really traded, its mean price, and the buyers' part."""
    if 86400 % int(seconds) != 0:
        raise ValueError("window length must divide one day")
    size = F.col("size")
    candles = trades.groupBy("product_id", F.window("event_time", f"{int(seconds)} seconds").alias("w")).agg(
        F.min_by("price", "trade_id").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "trade_id").alias("close_price"),
        F.count("*").alias("trades"),
        F.sum("size").alias("traded_volume"),
        F.sum(F.col("price") * size).alias("_paid"),
        F.sum(F.when(F.col("side") == "buy", size).otherwise(0.0)).alias("buy_volume"),
    )
    return candles.select(
        "product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "open_price", "high_price", "low_price",
        "close_price", "trades", "traded_volume", (F.col("_paid") / F.col("traded_volume")).alias("vwap"), "buy_volume",
    )


def later_quotes(trades: DataFrame, quotes: DataFrame, seconds: int) -> DataFrame:
    """``trades`` with ``later_mid``: the mid price of the last quote after each trade and at most ``seconds`` after it, or null.

    Time is cut into stretches of ``seconds``. A trade looks for its quote in the stretch where its time runs
    out and in the one before, so a task holds one product's quotes of one stretch, and no pairs are formed.
    """
    span = int(seconds) * 1_000_000
    at = F.unix_micros("event_time")
    stretch = F.floor(F.col("at") / span)
    asked = trades.withColumn("at", at + span).withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    quoted = quotes.select("product_id", at.alias("at"), F.col("price").alias("quote_price"), F.struct(at.alias("at"), "mid_price").alias("quote"))
    both = asked.unionByName(quoted.withColumn("stretch", stretch), allowMissingColumns=True)
    # Quotes come before the trades whose time runs out with them; of equal times, the highest price comes last.
    order = Window.partitionBy("product_id", "stretch").orderBy("at", F.col("trade_id").isNotNull(), "quote_price")
    newest = F.last("quote", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("newest", newest).where(F.col("trade_id").isNotNull())
    in_time = F.when(F.col("newest.at") > F.col("at") - span, F.col("newest.at"))
    return found.groupBy(*trades.columns).agg(F.max_by("newest.mid_price", in_time).alias("later_mid"))


def markouts(trades: DataFrame, quotes: DataFrame, seconds: int = 60) -> DataFrame:
    """Per product and side: by how many percent the market moved in the trades' favour within ``seconds``.

    ``trades`` without a later quote are counted, but have no part in the mean and the worst move.
    """
    priced = later_quotes(trades.where(F.col("side").isin(*SIDES)), quotes, seconds)
    moved = (F.col("later_mid") - F.col("price")) / F.col("price") * 100
    return priced.withColumn("moved", F.when(F.col("side") == "sell", -moved).otherwise(moved)).groupBy("product_id", "side").agg(
        F.count("*").alias("trades"),
        F.count("moved").alias("priced_trades"),
        F.avg("moved").alias("mean_markout_pct"),
        F.min("moved").alias("worst_markout_pct"),
    )
