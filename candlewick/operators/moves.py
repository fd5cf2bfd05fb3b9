"""Price moves: alerts on sharp ones, and each price against its last 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import columns as C

DAY = 86400


def move_alerts(candles: DataFrame, minutes: int = 15, percent: float = 2.0) -> DataFrame:
    """One alert per episode in which a product's price moves by ``percent`` within ``minutes``.

    A candle is compared with the earliest one that starts at most ``minutes`` before it.
    Candles over the limit in one direction belong to one alert while each starts at most
    ``minutes`` after the one before. Candles without a finite average are left out.

    A product's candles are split by day. Those that the next day looks back to are in both.
    """
    reach = int(minutes) * 60
    price = F.col("avg_price")
    finite = candles.where(~F.isnan(price) & (F.abs(price) < float("inf")))
    timed = finite.select("product_id", "avg_price", F.unix_seconds(C.label_time("window_start_ts")).alias("start"))
    day = lambda seconds: F.floor(seconds / DAY)
    spread = timed.withColumn("part", F.explode(F.sequence(day(F.col("start")), day(F.col("start") + reach))))
    before = Window.partitionBy("product_id", "part").orderBy("start").rangeBetween(-reach, 0)
    based = spread.withColumn("base", F.first("avg_price").over(before)).where(F.col("part") == day(F.col("start")))
    moved = based.withColumn("move_pct", (price / F.col("base") - 1) * 100)
    direction = F.when(F.col("move_pct") >= percent, "up").when(F.col("move_pct") <= -percent, "down")
    alarming = moved.withColumn("direction", direction).where("direction IS NOT NULL")
    # Starts are whole minutes, so half a minute more takes in a gap of exactly ``minutes``.
    episode = F.session_window(F.timestamp_seconds("start"), f"{reach + 30} seconds")
    return alarming.groupBy("product_id", "direction", episode).agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.count("*").alias("candles"),
        F.max(F.abs("move_pct")).alias("peak"),
    ).select(
        "product_id",
        "direction",
        C.time_label(F.timestamp_seconds("first")).alias("started_at"),
        C.time_label(F.timestamp_seconds("last")).alias("ended_at"),
        "candles",
        F.when(F.col("direction") == "up", F.col("peak")).otherwise(-F.col("peak")).alias("peak_move_pct"),
    )


def daily_trend(good: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per product and window, the last price against the 24-hour open and range sent with it.

    The last tick has the greatest event time and, among ties, the highest price.
    """
    sent = ("price", "volume_24h", "open_24h", "high_24h", "low_24h")
    last = F.max(F.struct("event_time", *sent)).alias("last")
    ticks = good.groupBy("product_id", C.truncate_to("event_time", seconds).alias("window_start")).agg(last)
    price, start, high, low = (F.col(c) for c in ("price", "open_24h", "high_24h", "low_24h"))
    return ticks.select("product_id", "window_start", *(f"last.{c}" for c in sent)).select(
        "*",
        (F.try_divide(price - start, start) * 100).alias("change_pct"),
        F.when((high != low) | F.isnan(high), F.try_divide(price - low, high - low) * 100).alias("range_position_pct"),
    )
