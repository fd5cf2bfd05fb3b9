"""Outcome of the streaming jobs over landed records, computed in batch.

Records arrive in micro-batches cut by broker time: batch ``k`` holds the
records with broker time in ``[k*T, (k+1)*T)`` from the Unix epoch, and empty
intervals run no batch (so batch ids count the non-empty intervals from 0).
The watermark of a batch is the greatest event time among cleaned ticks of
earlier batches minus the delay; a tick at or before it is dropped as late.

``lateness="previous"`` models Spark's own rule for chained stateful
operators (dedup then aggregation): rows are tested against the watermark
the previous batch ran under, one batch behind, while state is evicted with
the current one. That is what the live queries do; the default is the
stricter current-batch rule.
Surviving ticks are deduplicated keeping the first arrival, then scored with
the broker time as clock, gated and aggregated.

Scale: records are parsed once and fanned out to the timeframes with
``explode``. The per-interval table has one row per trigger interval (time
span over T), not per tick, so the running maximum over it is cheap; it is
joined back to the ticks on (timeframe, interval), an equi-join that AQE
broadcasts when small. The rest is the batch pipeline: one dedup shuffle and
one aggregation, both keyed by timeframe too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.config import Timeframe
from candlewick.functions import columns as C
from candlewick.operators import candles as K
from candlewick.operators import ticks as T
from candlewick.operators.history import latest_versions

ARRIVAL = ("ingestion_time", "partition", "offset")
TF_COLUMNS = ("timeframe", "_len", "_trigger", "_delay")


def _timeframes(timeframes: Sequence[Timeframe]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(tf.label).alias("timeframe"),
                F.lit(tf.seconds).alias("_len"),
                F.lit(tf.trigger_seconds).alias("_trigger"),
                F.lit(tf.delay_seconds).alias("_delay"),
            )
            for tf in timeframes
        ]
    )


def fan_out(df: DataFrame, timeframes: Sequence[Timeframe]) -> DataFrame:
    """One copy of each row per timeframe, with its window, trigger and delay."""
    return df.withColumn("_tf", F.explode(_timeframes(timeframes))).select(
        *[F.col("_tf." + c).alias(c) for c in TF_COLUMNS], *df.columns
    )


def interval_id(trigger_seconds: Column) -> Column:
    """Trigger interval of a record's broker (ingestion) time."""
    step = trigger_seconds.cast("bigint") * F.lit(1_000_000).cast("bigint")
    return F.floor(F.unix_micros("ingestion_time") / step).cast("bigint")


LATENESS_RULES = {"current": -1, "previous": -2}


def with_watermarks(
    records: DataFrame, timeframes: Sequence[Timeframe], lateness: str = "current"
) -> DataFrame:
    """Cleaned ticks per timeframe with ``batch_id`` and the ``watermark`` they are tested against."""
    last = LATENESS_RULES[lateness]
    parsed = T.parse_tick_records(records)
    rows = fan_out(parsed.withColumn("_clean", T.is_clean()), timeframes).withColumn(
        "_k", interval_id(F.col("_trigger"))
    )
    per = rows.groupBy("timeframe", "_k").agg(
        F.max(F.when(F.col("_clean"), F.col("event_time"))).alias("_max_et"),
        F.first("_delay").alias("_delay"),
    )
    order = Window.partitionBy("timeframe").orderBy("_k")
    earlier = order.rowsBetween(Window.unboundedPreceding, last)
    per = per.select(
        "timeframe",
        "_k",
        (F.row_number().over(order) - 1).cast("bigint").alias("batch_id"),
        (F.max("_max_et").over(earlier) - F.make_dt_interval(secs=F.col("_delay"))).alias("watermark"),
    )
    cleaned = rows.filter(F.col("_clean")).drop("_clean").withColumn(
        "product_id", C.normalize_symbol("product_id")
    )
    return cleaned.join(per, ["timeframe", "_k"]).drop("_k")


def is_late() -> Column:
    return F.col("watermark").isNotNull() & (F.col("event_time") <= F.col("watermark"))


def accepted_ticks(
    records: DataFrame, timeframes: Sequence[Timeframe], lateness: str = "current"
) -> DataFrame:
    """Ticks each timeframe's streaming dedup emits: not late, first arrival of each key."""
    marked = with_watermarks(records, timeframes, lateness)
    return T.dedup_ticks(marked.filter(~is_late()), keys=("timeframe", *config.DEDUP_KEYS), order=ARRIVAL)


def candle_versions(
    records: DataFrame,
    timeframes: Sequence[Timeframe] = config.TIMEFRAMES,
    lateness: str = "current",
) -> DataFrame:
    """Every candle version the update-mode streams write to history.

    One row per (candle, batch) in which the candle gained a good tick, with
    the values over all its ticks accepted up to the end of that batch. The
    running totals are a window over one candle's batches.
    """
    good = T.gate_ticks(T.enrich_ticks(accepted_ticks(records, timeframes, lateness)))
    per_batch = good.groupBy(
        "timeframe",
        "_len",
        "product_id",
        C.truncate_to("event_time", F.col("_len")).alias("window_start"),
        "batch_id",
    ).agg(
        F.sum("price").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.min("price").alias("_min"),
        F.max("price").alias("_max"),
        F.sum("volume_24h").alias("_vol"),
    )
    w = (
        Window.partitionBy("timeframe", "product_id", "window_start")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_batch.select(
        "timeframe",
        "product_id",
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.col("_len"))).alias("window_end"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("avg_price"),
        F.min("_min").over(w).alias("min_price"),
        F.max("_max").over(w).alias("max_price"),
        F.sum("_n").over(w).alias("tick_count"),
        F.sum("_vol").over(w).alias("total_volume"),
        "batch_id",
    )
    return K.candle_columns(running).select("timeframe", *schemas.CANDLE_COLUMNS, "batch_id")


def stream_final(
    records: DataFrame,
    timeframes: Sequence[Timeframe] = config.TIMEFRAMES,
    lateness: str = "current",
) -> DataFrame:
    """The serving tables after the whole stream: newest version of each candle."""
    return latest_versions(candle_versions(records, timeframes, lateness))


def append_mode_candles(
    records: DataFrame,
    timeframes: Sequence[Timeframe] = config.TIMEFRAMES,
    lateness: str = "current",
) -> DataFrame:
    """Candles append-mode streams emit: windows closed by each timeframe's final watermark."""
    cleaned = fan_out(T.clean_ticks(T.parse_tick_records(records)), timeframes)
    final_wm = cleaned.groupBy("timeframe").agg(
        (F.max("event_time") - F.make_dt_interval(secs=F.first("_delay"))).alias("_wm")
    )
    closed = stream_final(records, timeframes, lateness).join(final_wm, "timeframe").filter(
        C.label_time("window_end_ts") <= F.col("_wm")
    )
    return closed.select("timeframe", *schemas.CANDLE_COLUMNS)


def late_drops(
    records: DataFrame,
    timeframes: Sequence[Timeframe] = config.TIMEFRAMES,
    lateness: str = "current",
) -> DataFrame:
    """Per timeframe and product: ticks dropped as late, worst lateness, first drop."""
    late = with_watermarks(records, timeframes, lateness).filter(is_late())
    return late.groupBy("timeframe", "product_id").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.max(C.epoch_seconds_fraction("watermark", "event_time")).alias("max_lateness_seconds"),
        F.min("ingestion_time").alias("first_dropped_at"),
    )




def stream_dedup(
    records: DataFrame, trigger_seconds: int = 2, delay_seconds: int = 60, lateness: str = "current"
) -> DataFrame:
    """Ticks the streaming dedup emits over the whole stream, in tick columns."""
    tf = Timeframe("dedup", 60, int(delay_seconds), int(trigger_seconds))
    return accepted_ticks(records, [tf], lateness).select(*schemas.TICK_COLUMNS)


def quality_counts(enriched: DataFrame) -> DataFrame:
    """Per product and one-minute event window: ticks per quality score and flagged."""
    score = F.col("quality_score")
    agg = enriched.groupBy("product_id", F.window("event_time", "60 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(score == 100).alias("score_100"),
        F.count_if(score == 80).alias("score_80"),
        F.count_if(score == 50).alias("score_50"),
        F.count_if(score == 0).alias("score_0"),
        F.count_if("is_suspicious_spread").alias("flagged"),
    )
    return agg.select(
        "product_id",
        F.col("w.start").alias("window_start"),
        "ticks",
        "score_100",
        "score_80",
        "score_50",
        "score_0",
        "flagged",
    )


def quality_monitor(records: DataFrame, trigger_seconds: int = 2, delay_seconds: int = 60) -> DataFrame:
    """Final per-minute quality tier counts per product of the deduplicated stream."""
    return quality_counts(T.enrich_ticks(stream_dedup(records, trigger_seconds, delay_seconds)))
