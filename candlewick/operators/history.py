"""Operators over versioned candle history.

History holds one row per emitted version of a candle, keyed by
(timeframe, doc_id, batch_id); a retried batch may have written identical
copies. All windows here are partitioned by candle, whose version count is
bounded by the batches of one window's lifetime, so no task holds more than
one candle's versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import columns as C
from candlewick.operators.sequences import next_pairs

CANDLE_KEY: tuple[str, ...] = ("timeframe", "doc_id")
VERSION_KEY: tuple[str, ...] = ("timeframe", "doc_id", "batch_id")
HISTORY_COLUMNS: tuple[str, ...] = ("timeframe", *schemas.CANDLE_COLUMNS, "batch_id")


def latest_versions(history: DataFrame, timeframe: str | None = None) -> DataFrame:
    """The current version of each candle: the row with the greatest ``batch_id``.

    Planned as a window group limit, so each map task keeps only its newest
    row per candle before the shuffle.
    """
    if timeframe is not None:
        history = history.filter(F.col("timeframe") == F.lit(timeframe))
    w = Window.partitionBy(*CANDLE_KEY).orderBy(F.col("batch_id").desc())
    return (
        history.withColumn("_newest", F.row_number().over(w))
        .filter(F.col("_newest") == 1)
        .drop("_newest")
    )


def distinct_versions(history: DataFrame) -> DataFrame:
    """One row per (timeframe, doc_id, batch_id): copies from retried batches collapse."""
    return history.dropDuplicates(list(VERSION_KEY))


def start_range_filter(
    from_ts: str | None = None, to_ts: str | None = None, start_col: str = "window_start_ts"
) -> Column:
    """Window start in [from_ts, to_ts), on the label, plus a date predicate.

    The date predicate on ``year``/``month``/``day`` lets a date-partitioned
    table skip every partition outside the range.
    """
    cond = F.lit(True)
    day = F.make_date("year", "month", "day")
    if from_ts is not None:
        cond = cond & (F.col(start_col) >= F.lit(from_ts)) & (day >= F.lit(from_ts[:10]).cast("date"))
    if to_ts is not None:
        cond = cond & (F.col(start_col) < F.lit(to_ts)) & (day <= F.lit(to_ts[:10]).cast("date"))
    return cond


def range_scan(
    history: DataFrame,
    timeframe: str = "1m",
    products: Sequence[str] | None = None,
    from_ts: str | None = None,
    to_ts: str | None = None,
) -> DataFrame:
    """Final candles of one timeframe and chosen products with start in [from_ts, to_ts).

    The window start is fixed per candle, so the range and product filters are
    applied before the newest version is picked and reach the scan.
    """
    cond = (F.col("timeframe") == F.lit(timeframe)) & start_range_filter(from_ts, to_ts)
    if products is not None:
        if len(products) == 0:
            cond = F.lit(False)
        else:
            cond = cond & F.col("product_id").isin(list(products))
    latest = latest_versions(history.filter(cond))
    return latest.select(
        "timeframe",
        "product_id",
        "doc_id",
        "window_start_ts",
        "window_end_ts",
        *schemas.CANDLE_STAT_COLUMNS,
        "year",
        "month",
        "day",
    )


def final_candles(history: DataFrame) -> DataFrame:
    """History compacted to one final candle per window, without ``batch_id``."""
    return latest_versions(history).select("timeframe", *schemas.CANDLE_COLUMNS)


def product_catalogue(final: DataFrame) -> DataFrame:
    """Per timeframe and product: candles, ticks, and the first and last window start."""
    return final.groupBy("timeframe", "product_id").agg(
        F.count("*").alias("candles"),
        F.sum("tick_count").alias("ticks"),
        F.min("window_start_ts").alias("first_window_start_ts"),
        F.max("window_start_ts").alias("last_window_start_ts"),
    )


def version_audit(history: DataFrame) -> DataFrame:
    """Per candle: versions, retry copies, batch range, final count, monotone growth.

    Monotone means that, by ``batch_id``, the tick count strictly increases,
    the minimum never rises and the maximum never falls.
    """
    versions = history.groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("tick_count").alias("tick_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    w = Window.partitionBy(*CANDLE_KEY).orderBy("batch_id")
    grows = (
        (F.col("tick_count") > F.lag("tick_count").over(w))
        & (F.col("min_price") <= F.lag("min_price").over(w))
        & (F.col("max_price") >= F.lag("max_price").over(w))
    )
    steps = versions.withColumn("_ok", F.coalesce(grows, F.lit(True)))
    return steps.groupBy(*CANDLE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.max_by("tick_count", "batch_id").alias("final_tick_count"),
        F.bool_and("_ok").alias("monotone"),
    )


def update_direction(history: DataFrame) -> DataFrame:
    """Per version: previous version's average, up or down, and ticks added."""
    w = Window.partitionBy(*CANDLE_KEY).orderBy("batch_id")
    v = distinct_versions(history).select(*VERSION_KEY, "avg_price", "tick_count")
    prev_avg = F.lag("avg_price").over(w)
    prev_count = F.lag("tick_count").over(w)
    return v.select(
        *VERSION_KEY,
        "avg_price",
        prev_avg.alias("prev_avg_price"),
        F.coalesce(F.col("avg_price") >= prev_avg, F.lit(True)).alias("is_up"),
        (F.col("tick_count") - F.coalesce(prev_count, F.lit(0))).alias("tick_delta"),
    )


def rollup(
    final: DataFrame, source_timeframe: str = "15m", target_minutes: int = 60
) -> DataFrame:
    """Roll final candles of one timeframe up into longer epoch-aligned windows.

    The average is weighted by tick count; extremes, counts and volumes combine
    as min, max and sums.
    """
    seconds = int(target_minutes) * 60
    src = final.filter(F.col("timeframe") == F.lit(source_timeframe))
    start = C.truncate_to(C.label_time("window_start_ts"), seconds)
    agg = (
        src.withColumn("_start", start)
        .groupBy("product_id", "_start")
        .agg(
            (F.sum(F.col("avg_price") * F.col("tick_count")) / F.sum("tick_count")).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("total_volume").alias("total_volume"),
            F.count(F.lit(1)).alias("candles"),
        )
    )
    return agg.select(
        "product_id",
        C.time_label("_start").alias("window_start_ts"),
        C.time_label(F.col("_start") + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end_ts"),
        *schemas.CANDLE_STAT_COLUMNS,
        "candles",
    )


def fill_gaps(final: DataFrame, bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Final candles plus one for each window without ticks between a series' first and last.

    A filled window repeats the average price of the candle before it, with no ticks or volume.
    """
    start = F.unix_seconds(C.label_time("window_start_ts"))
    seconds = F.unix_seconds(C.label_time("window_end_ts")) - start
    timed = final.select("timeframe", "product_id", "avg_price", start.alias("start"), seconds.alias("seconds"))
    pairs = next_pairs(
        timed, ["timeframe", "product_id"], "start", F.floor(F.col("start") / bucket_seconds), ["avg_price", "seconds"]
    )
    step = F.col("prev_seconds")
    gaps = pairs.where(F.col("next_start") - F.col("prev_start") > step)
    empty = gaps.withColumn("at", F.explode(F.sequence(F.col("prev_start") + step, F.col("next_start") - step, step)))
    price = F.col("prev_avg_price")
    filled = empty.select(
        "timeframe",
        "product_id",
        C.time_label(F.timestamp_seconds("at")).alias("window_start_ts"),
        C.time_label(F.timestamp_seconds(F.col("at") + step)).alias("window_end_ts"),
        price.alias("avg_price"),
        price.alias("min_price"),
        price.alias("max_price"),
        F.lit(0).cast("bigint").alias("tick_count"),
        F.lit(0.0).alias("total_volume"),
        F.lit(True).alias("filled"),
    )
    return final.withColumn("filled", F.lit(False)).select(filled.columns).unionByName(filled)


def timeframe_consistency(final: DataFrame, base_seconds: int = 900) -> DataFrame:
    """Per product and quarter hour, 1m and 5m tick counts summed against the 15m count."""
    bucket = C.truncate_to(C.label_time("window_start_ts"), base_seconds)
    tf = F.col("timeframe")
    agg = (
        final.filter(tf.isin("1m", "5m", "15m"))
        .withColumn("_bucket", bucket)
        .groupBy("product_id", "_bucket")
        .agg(
            F.sum(F.when(tf == "1m", F.col("tick_count"))).alias("count_1m"),
            F.sum(F.when(tf == "5m", F.col("tick_count"))).alias("count_5m"),
            F.sum(F.when(tf == "15m", F.col("tick_count"))).alias("count_15m"),
        )
    )
    consistent = F.coalesce(
        (F.col("count_1m") == F.col("count_5m")) & (F.col("count_5m") == F.col("count_15m")),
        F.lit(False),
    )
    return agg.select(
        "product_id",
        C.time_label("_bucket").alias("window_start_ts"),
        "count_1m",
        "count_5m",
        "count_15m",
        consistent.alias("consistent"),
    )
