"""Tick jobs: landed topic records to good ticks, candles, quarantine and backfill."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.config import QualityTier, Timeframe
from candlewick.functions.columns import normalize_symbol
from candlewick.operators import candles as K
from candlewick.operators import corrections as R
from candlewick.operators import moves as V
from candlewick.operators import ticks as T
from candlewick.session import new_run_dir
from candlewick.sources import sinks
from candlewick.sources.tables import tick_records


def parse_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record as a typed nine-field tick with its position and arrival time."""
    return T.parse_tick_records(tick_records(spark, data_dir))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ticks that pass the field, range and quote checks, with normalised products."""
    return T.clean_ticks(parse_tick_records(spark, data_dir))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned tick per (product, event time, price), the first to arrive."""
    return T.dedup_ticks(clean_ticks(spark, data_dir))


def enrich_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated ticks with spread, latency against broker time, score and flag."""
    return T.enrich_ticks(dedup_ticks(spark, data_dir))


def gated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good ticks: score at least 50 and not flagged."""
    return T.gate_ticks(enrich_ticks(spark, data_dir))


def custom_quality_gate(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[QualityTier] = config.DEFAULT_TIERS,
    fallback: int = config.FALLBACK_SCORE,
    min_score: int = config.MIN_SCORE,
    flag_threshold: float = config.FLAG_SPREAD_PCT,
) -> DataFrame:
    """Good ticks under caller-chosen tiers, fallback score, minimum score and flag threshold."""
    enriched = T.enrich_ticks(dedup_ticks(spark, data_dir), tiers, fallback, flag_threshold)
    return T.gate_ticks(enriched, min_score).select(
        "product_id",
        "event_time",
        "price",
        "latency_seconds",
        "spread_pct",
        "quality_score",
        "is_suspicious_spread",
    )


def candles_one_timeframe(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Candles of good ticks for one window length in seconds."""
    return K.candles(gated_ticks(spark, data_dir), seconds)


def ohlc_candles(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Candles with the true open and close of each window."""
    return K.ohlc_candles(gated_ticks(spark, data_dir), seconds)


def candle_replay(spark: SparkSession, data_dir: str, timeframes: Sequence[Timeframe] = config.TIMEFRAMES) -> DataFrame:
    """Candles of every timeframe from the landed records, in serving columns."""
    return K.candle_table(gated_ticks(spark, data_dir), timeframes)


def candles_batch(
    spark: SparkSession,
    data_dir: str,
    serving_path: str | None = None,
    history_path: str | None = None,
    replay_id: int = 0,
) -> DataFrame:
    """Replay landed records into 1, 5 and 15 minute candles; write serving and history.

    The candles are computed once and persisted for both writes. Both writes
    replace only the partitions of this replay id, so a rerun leaves the
    tables as they were. In tables that a stream or an earlier replay also wrote,
    a replay's candles count. Returns the serving table as read back.
    """
    if serving_path is None or history_path is None:
        root = new_run_dir(spark, "candles_batch")
        serving_path = serving_path or f"{root}/serving"
        history_path = history_path or f"{root}/history"
    return publish_candles(candle_replay(spark, data_dir), serving_path, history_path, replay_id)


def publish_candles(candles: DataFrame, serving_path: str, history_path: str, replay_id: int) -> DataFrame:
    """Write candles, computed once, to both tables; return the serving table as read back."""
    table = candles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_serving(table, serving_path, sinks.replay_version(replay_id))
        sinks.write_history(table, history_path, sinks.replay_version(replay_id))
    finally:
        table.unpersist()
    return sinks.read_serving(candles.sparkSession, serving_path).select("timeframe", *schemas.CANDLE_COLUMNS)


def reject_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None, run_id: int = 0) -> DataFrame:
    """Write every rejected record with its first failing reason; return the quarantine table."""
    path = quarantine_path or f"{new_run_dir(spark, 'quarantine')}/rejects"
    rejects = T.quarantine(tick_records(spark, data_dir)).drop("product_id")
    return sinks.write_run(rejects, path, run_id)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per reason and normalised product, with first and last broker time."""
    rejects = T.quarantine(tick_records(spark, data_dir))
    return rejects.groupBy("reason", normalize_symbol("product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    from_date: date | None = None,
    to_date: date | None = None,
    history_path: str | None = None,
    replay_id: int = 0,
) -> DataFrame:
    """Rebuild the candles of [from_date, to_date] in a history that ``candles_batch`` or a stream also writes.

    Every window lies within one day, so ticks of other days are left out before any shuffle.
    All that history holds for these dates is replaced, also where no ticks are left: readers
    get the rebuilt candles only. Other dates stay as they are. A later rebuild of the same
    dates needs a higher ``replay_id`` than the last one, unless it is to repeat it.
    """
    path = history_path or f"{new_run_dir(spark, 'backfill')}/history"
    ticks = clean_ticks(spark, data_dir)
    day, dates = F.make_date("year", "month", "day"), F.lit(True)
    if from_date is not None:
        ticks = ticks.filter(F.to_date("event_time") >= F.lit(from_date))
        dates &= day >= F.lit(from_date)
    if to_date is not None:
        ticks = ticks.filter(F.to_date("event_time") <= F.lit(to_date))
        dates &= day <= F.lit(to_date)
    good = T.gate_ticks(T.enrich_ticks(T.dedup_ticks(ticks)))
    version = sinks.replay_version(replay_id)
    sinks.replace_history(K.candle_table(good, config.TIMEFRAMES), path, version, dates)
    rebuilt = spark.read.parquet(path).where((F.col("batch_id") == version) & dates & (F.col("tick_count") > 0))
    return rebuilt.select("timeframe", *schemas.CANDLE_COLUMNS)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    serving_path: str | None = None,
    history_path: str | None = None,
    quarantine_path: str | None = None,
    replay_id: int = 1,
) -> DataFrame:
    """Rebuild the candles that lack ticks rejected only because their numbers were sent as text.

    Every record is parsed once. Only windows that hold such a tick are computed again, from all of their ticks, and only
    those candles get a new version in the serving table and history. Records that stay
    unusable go to the quarantine table with their reason. ``replay_id`` must be above that of the
    replay being corrected. Returns the corrected candles with the number of repaired ticks in each.
    """
    root = new_run_dir(spark, "quarantine_replay")
    examined = sinks.write_new(T.examined_records(tick_records(spark, data_dir)), f"{root}/examined")
    rejects = examined.where("reason IS NOT NULL").select("partition", "offset", "broker_time", "raw_value", "reason")
    repaired = sinks.write_run(T.repaired_ticks(rejects), f"{root}/repaired", replay_id)
    unusable = rejects.join(repaired.select("partition", "offset"), ["partition", "offset"], "left_anti")
    sinks.write_run(unusable, quarantine_path or f"{root}/rejects", replay_id)

    clean = T.clean_ticks(examined.withColumnRenamed("broker_time", "ingestion_time").select(*schemas.TICK_COLUMNS))
    good = sinks.write_new(R.ticks_near(clean, repaired), f"{root}/good")
    corrected = sinks.write_run(R.candles_of(good, repaired), f"{root}/corrected", replay_id)
    sinks.correct_candles(
        corrected.drop("repaired_ticks"),
        R.touched_candles(repaired),
        serving_path or f"{root}/serving",
        history_path or f"{root}/history",
        sinks.replay_version(replay_id),
    )
    return corrected


def daily_range_trend(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Per product and hour, the last price against its rolling 24-hour open and range."""
    return V.daily_trend(gated_ticks(spark, data_dir), seconds)


def price_move_alerts(
    spark: SparkSession, data_dir: str, minutes: int = 15, percent: float = 2.0, alert_path: str | None = None, run_id: int = 0
) -> DataFrame:
    """Write one alert per sharp price move within minutes; the same run again replaces its alerts."""
    path = alert_path or f"{new_run_dir(spark, 'alerts')}/alerts"
    return sinks.write_run(V.move_alerts(candle_replay(spark, data_dir, config.TIMEFRAMES[:1]), minutes, percent), path, run_id)
