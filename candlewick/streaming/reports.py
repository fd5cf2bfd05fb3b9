"""What the live candle queries report about themselves: their micro-batches, and the state they keep."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick import config
from candlewick.config import Timeframe

PROGRESS_SCHEMA = (
    "timeframe string, batch_id long, input_records long, watermark timestamp, late_ticks long, duration_ms long, trigger_ms long, kept_up boolean"
)
#: Spark's names of the operators that keep state, and what they keep.
STATES = {"dedupe": "dedup", "stateStoreSave": "candles"}


def _watermark(progress: dict) -> datetime | None:
    """The watermark of a micro-batch, null while it stands at the start of time."""
    time = datetime.fromisoformat(progress["eventTime"].get("watermark", "1970-01-01T00:00:00Z").replace("Z", "+00:00"))
    return time if time.timestamp() else None


def last_watermark(query: StreamingQuery) -> datetime | None:
    """The watermark of the query's last micro-batch."""
    progress = query.lastProgress
    return _watermark(json.loads(progress.json)) if progress else None


def progress_report(spark: SparkSession, queries: Sequence[tuple[Timeframe, StreamingQuery]]) -> DataFrame:
    """One row for each micro-batch with records that Spark still remembers of ``queries``.

    ``watermark`` is the time up to which the batch dropped and forgot ticks, null at first, ``late_ticks`` how
    many valid ticks it dropped for coming too late. ``kept_up`` tells whether it took no longer
    than its trigger interval. Spark remembers ``spark.sql.streaming.numRecentProgressUpdates`` batches.
    """
    rows = []
    for tf, query in queries:
        for update in query.recentProgress:
            progress = json.loads(update.json)
            if not progress["numInputRows"]:
                continue
            late = sum(state.get("numRowsDroppedByWatermark", 0) for state in progress["stateOperators"])
            duration, trigger = progress["batchDuration"], tf.trigger_seconds * 1000
            rows.append((tf.label, progress["batchId"], progress["numInputRows"], _watermark(progress), late, duration, trigger, duration <= trigger))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def _operators(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """The number of each stateful operator in a query's checkpoint, by what it keeps."""
    rows = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorName").distinct().collect()
    return {STATES[row.operatorName]: row.operatorId for row in rows if row.operatorName in STATES}


def state_report(spark: SparkSession, checkpoints: Sequence[tuple[Timeframe, str, datetime | None]]) -> DataFrame:
    """What candle queries still hold in their checkpoints: for each timeframe, the ticks kept to drop copies and the candles still open.

    ``checkpoints`` has each query's timeframe, checkpoint folder and last watermark. ``entries`` counts the
    distinct ticks and the candles, ``oldest_at`` is the least event time or window start among them.
    """
    report = None
    for tf, checkpoint, watermark in checkpoints:
        numbers = _operators(spark, checkpoint)
        for state, oldest in (("dedup", F.min("key.event_time")), ("candles", F.min("key.window.start"))):
            kept = spark.read.format("statestore").option("operatorId", numbers[state]).load(checkpoint)
            names = [f"key.{name}" for name in config.DEDUP_KEYS] if state == "dedup" else ["key.product_id", "key.window"]
            entries = F.count_distinct(F.struct(*names))
            row = kept.agg(entries.alias("entries"), oldest.alias("oldest_at")).select(
                F.lit(tf.label).alias("timeframe"), F.lit(state).alias("state"), "entries", "oldest_at", F.lit(watermark).cast("timestamp").alias("watermark")
            )
            report = row if report is None else report.union(row)
    return report
