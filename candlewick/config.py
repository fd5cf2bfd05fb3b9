"""Defaults shared by the operators: timeframes, quality tiers and formats.

Every value here is also a parameter of the operator that uses it; these are
only the defaults the live job runs with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Timeframe:
    """One candle timeframe of the live job.

    ``seconds`` is the tumbling window length, ``delay_seconds`` the watermark
    delay (how late a tick may arrive and still count) and ``trigger_seconds``
    the micro-batch interval of its streaming query.
    """

    label: str
    seconds: int
    delay_seconds: int
    trigger_seconds: int


# The three timeframes of the live job: window, watermark delay, trigger.
TIMEFRAMES: tuple[Timeframe, ...] = (
    Timeframe("1m", 60, 60, 2),
    Timeframe("5m", 300, 360, 5),
    Timeframe("15m", 900, 660, 10),
)
TIMEFRAMES_BY_LABEL = {tf.label: tf for tf in TIMEFRAMES}


@dataclass(frozen=True)
class QualityTier:
    """A tick scores ``score`` when latency < ``max_latency`` and spread% < ``max_spread_pct``."""

    score: int
    max_latency: float
    max_spread_pct: float


# Quality tiers, checked in order; the first whose two limits both exceed the
# tick's latency (seconds) and spread percentage gives its score.
DEFAULT_TIERS: tuple[QualityTier, ...] = (
    QualityTier(100, 5, 1.0),
    QualityTier(80, 10, 5.0),
    QualityTier(50, 30, 10.0),
)
FALLBACK_SCORE = 0
MIN_SCORE = 50
FLAG_SPREAD_PCT = 10.0

# A tick is identified by these columns; repeats are dropped.
DEDUP_KEYS: tuple[str, ...] = ("product_id", "event_time", "price")
# Arrival order used to pick the first copy of a tick.
ARRIVAL_ORDER: tuple[str, ...] = ("ingestion_time", "partition", "offset")

# Candle bound labels, second precision, no zone (all times are UTC).
LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# ISO 8601 instant with an optional 1-6 digit fraction and a Z or +hh:mm zone.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Dashboard defaults: look back two hours, at most 200 bars per chart,
# ten ladder levels split five asks over five bids.
LOOKBACK_SECONDS = 2 * 3600
CHART_LIMIT = 200
LADDER_LEVELS = 10
LADDER_ASKS = 5
