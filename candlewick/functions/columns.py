"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Comparisons follow Spark's NaN rules: NaN is greater than every number and
equal to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick import config
from candlewick.config import QualityTier

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_double(c: ColumnOrName, default: float = 0.0) -> Column:
    """Lenient number: text or a number as double; missing or unreadable gives ``default``.

    A number with a type letter, such as ``1.5d``, is unreadable, although Spark casts it.
    """
    return F.coalesce(readable_double(c), F.lit(default))


def readable_double(c: ColumnOrName) -> Column:
    """Text or a number as double, null where ``safe_double`` falls back to its default."""
    typed = _col(c).cast("string").rlike(r"[0-9.][dDfF]\s*$")
    return F.when(~typed, _col(c).try_cast("double"))


def normalize_symbol(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and upper-case a product id."""
    return F.upper(F.trim(_col(c)))


def iso_instant(c: ColumnOrName) -> Column:
    """Parse an ISO 8601 instant (optional fraction, zone Z or +hh:mm) to a timestamp.

    Anything else, including a bare number, gives null. Microseconds are kept, finer digits cut.
    """
    micros = F.regexp_replace(_col(c), r"(\.[0-9]{6})[0-9]+", "$1")
    return F.try_to_timestamp(micros, F.lit(config.ISO_INSTANT_FORMAT))


def spread(bid: ColumnOrName = "bid", ask: ColumnOrName = "ask") -> Column:
    """Ask minus bid."""
    return _col(ask) - _col(bid)


def spread_pct(
    bid: ColumnOrName = "bid", ask: ColumnOrName = "ask", price: ColumnOrName = "price"
) -> Column:
    """Spread as a percentage of the traded price (not of the mid price)."""
    return F.try_divide(spread(bid, ask), _col(price)) * F.lit(100.0)


def mid_price(bid: ColumnOrName = "bid", ask: ColumnOrName = "ask") -> Column:
    """Mean of bid and ask."""
    return (_col(bid) + _col(ask)) / F.lit(2.0)


def latency_seconds(
    clock: ColumnOrName = "ingestion_time", event_time: ColumnOrName = "event_time"
) -> Column:
    """Whole seconds from event to arrival; both are truncated to the second first.

    May be negative when the event time is ahead of the clock.
    """
    return F.unix_seconds(_col(clock)) - F.unix_seconds(_col(event_time))


def quality_score(
    latency: ColumnOrName = "latency_seconds",
    pct: ColumnOrName = "spread_pct",
    tiers: Sequence[QualityTier] = config.DEFAULT_TIERS,
    fallback: int = config.FALLBACK_SCORE,
) -> Column:
    """Score of the first tier whose latency and spread limits both exceed the tick's values."""
    lat, pc = _col(latency), _col(pct)
    expr = None
    for tier in tiers:
        cond = (lat < F.lit(tier.max_latency)) & (pc < F.lit(float(tier.max_spread_pct)))
        score = F.lit(int(tier.score))
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    if expr is None:
        return F.lit(int(fallback))
    return expr.otherwise(F.lit(int(fallback))).cast("int")


def flag_wide_spread(
    pct: ColumnOrName = "spread_pct", threshold: float = config.FLAG_SPREAD_PCT
) -> Column:
    """True when the spread percentage is above the threshold (NaN counts as above)."""
    return _col(pct) > F.lit(float(threshold))


def truncate_to(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    if isinstance(seconds, Column):
        step = seconds.cast("bigint") * F.lit(1_000_000).cast("bigint")
    else:
        step = F.lit(int(seconds) * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def time_label(ts: ColumnOrName) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` label of a timestamp in the session zone (UTC)."""
    return F.date_format(_col(ts), config.LABEL_FORMAT)


def label_time(label: ColumnOrName) -> Column:
    """Timestamp of a ``yyyy-MM-ddTHH:mm:ss`` label, read as UTC."""
    return F.try_to_timestamp(_col(label), F.lit(config.LABEL_FORMAT))


def epoch_seconds_fraction(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Difference of two timestamps in seconds, with the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
