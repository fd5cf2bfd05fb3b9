"""Correcting candles that are already written, when further ticks turn up for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.config import Timeframe
from candlewick.functions import columns as C
from candlewick.operators import candles as K
from candlewick.operators import ticks as T


def touched_candles(ticks: DataFrame, timeframes: Sequence[Timeframe] = config.TIMEFRAMES) -> DataFrame:
    """The candles in whose windows ``ticks`` lie, whether or not these count: their names, windows and dates, and ``ticks``, how many lie there."""
    sizes = F.array(*[F.struct(F.lit(tf.label).alias("timeframe"), F.lit(tf.seconds).alias("seconds")) for tf in timeframes])
    each = ticks.select("product_id", "event_time", F.inline(sizes))
    start = C.truncate_to("event_time", F.col("seconds")).alias("window_start")
    found = each.groupBy("timeframe", "product_id", "seconds", start).agg(F.count("*").alias("ticks"))
    label = C.time_label("window_start")
    return found.select(
        "timeframe",
        "product_id",
        label.alias("window_start_ts"),
        C.time_label(F.col("window_start") + F.make_dt_interval(secs=F.col("seconds"))).alias("window_end_ts"),
        F.year("window_start").alias("year"),
        F.month("window_start").alias("month"),
        F.dayofmonth("window_start").alias("day"),
        F.concat_ws("_", "product_id", label).alias("doc_id"),
        "ticks",
    )


def ticks_near(clean: DataFrame, added: DataFrame, timeframes: Sequence[Timeframe] = config.TIMEFRAMES) -> DataFrame:
    """The good ticks of ``clean`` and ``added`` in all windows that ``added`` ticks touch; ``added`` tells where each comes from.

    Both inputs have the columns of ``clean_ticks``. Copies of a tick share its time, so they lie in the same window,
    and ticks of all other windows are left out before the dedup shuffle.
    """
    span = C.truncate_to("event_time", max(tf.seconds for tf in timeframes))
    near = added.select("product_id", span.alias("span")).distinct()
    ticks = clean.select(*schemas.TICK_COLUMNS, F.lit(False).alias("added")).union(added.select(*schemas.TICK_COLUMNS, F.lit(True)))
    ticks = ticks.withColumn("span", span).join(near, ["product_id", "span"], "left_semi")
    return T.gate_ticks(T.enrich_ticks(T.dedup_ticks(ticks)))


def candles_of(good: DataFrame, added: DataFrame, timeframes: Sequence[Timeframe] = config.TIMEFRAMES) -> DataFrame:
    """The candles that ``added`` ticks touch, built anew from ``good``, which comes from ``ticks_near`` and is read twice.

    ``repaired_ticks`` is the number of a candle's good ticks that were added. A window without good ticks gives no row.
    """
    key = ["timeframe", "doc_id"]
    built = K.candle_table(good, timeframes).join(touched_candles(added, timeframes).select(key), key, "left_semi")
    repaired = touched_candles(good.where("added"), timeframes).select(*key, F.col("ticks").alias("repaired_ticks"))
    return built.join(repaired, key, "left").na.fill(0, ["repaired_ticks"]).select("timeframe", *schemas.CANDLE_COLUMNS, "repaired_ticks")


def corrected_candles(clean: DataFrame, added: DataFrame, timeframes: Sequence[Timeframe] = config.TIMEFRAMES) -> DataFrame:
    """The candles that ``added`` ticks touch, built anew from the good ticks of ``clean`` and ``added``, as ``candles_of`` gives them."""
    return candles_of(ticks_near(clean, added, timeframes), added, timeframes)
