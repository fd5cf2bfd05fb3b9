"""Builders for small, made-up tick records and candles used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas

UTC = timezone.utc
T0 = datetime(2026, 3, 27, 12, 0, 0, tzinfo=UTC)


def iso(ts: datetime) -> str:
    return ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def tick_json(product, price, bid, ask, volume, event_time, **extra) -> str:
    body = {
        "product_id": product,
        "price": price,
        "bid": bid,
        "ask": ask,
        "volume_24h": volume,
        "open_24h": 1.0,
        "high_24h": 2.0,
        "low_24h": 0.5,
        "event_time": iso(event_time) if isinstance(event_time, datetime) else event_time,
    }
    body.update(extra)
    return json.dumps(body)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, broker_time, key text or None, value text or None)."""
    data = [
        (p, o, b, None if k is None else k.encode(), None if v is None else v.encode())
        for p, o, b, k, v in rows
    ]
    return spark.createDataFrame(data, schemas.RECORD_SCHEMA)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)
