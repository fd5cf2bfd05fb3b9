"""Price moves, unbroken series and candles from feed lines, on made-up rows with exact results."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest

from candlewick.operators import history as H
from candlewick.operators import moves as V
from candlewick.plans import feed as FP
from tests.records import T0, iso


def _label(minute: int) -> str:
    return (T0.replace(hour=23, minute=50) + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S")


def _candles(spark, rows):
    """rows: (product, minute, average price); one-minute candles around midnight."""
    data = [("1m", p, _label(m), _label(m + 1), price, price - 1, price + 1, 3, 9.0) for p, m, price in rows]
    columns = "timeframe string, product_id string, window_start_ts string, window_end_ts string, avg_price double, min_price double, max_price double, tick_count bigint, total_volume double"
    return spark.createDataFrame(data, columns)


def test_alerts_join_moves_across_midnight(spark):
    rows = [
        ("A", 0, 100.0), ("A", 5, 103.0), ("A", 20, 106.0),  # 20 looks back to 5 only, and joins it
        ("A", 36, 108.2), ("A", 51, 108.3),  # too far from 20; no move of its own
        ("A", 52, 100.0), ("A", 53, math.inf), ("A", 54, math.nan),
        ("B", 0, 100.0), ("B", 16, 200.0),  # more than 15 minutes apart
    ]
    got = sorted(tuple(r) for r in V.move_alerts(_candles(spark, rows)).collect())
    assert [r[:5] for r in got] == [("A", "down", _label(52), _label(52), 1), ("A", "up", _label(5), _label(20), 2)]
    assert got[0][5] == pytest.approx((100 / 108.3 - 1) * 100)
    assert got[1][5] == pytest.approx(3.0)
    assert V.move_alerts(_candles(spark, rows).limit(0)).count() == 0


def test_gaps_carry_the_last_price(spark):
    final = _candles(spark, [("A", 0, 5.0), ("A", 3, math.inf), ("A", 5, 7.0), ("B", 1, 2.0)])
    for bucket in (30 * 86400, 120):  # one bucket, and gaps across buckets
        rows = sorted(tuple(r) for r in H.fill_gaps(final, bucket).collect())
        assert [(r[1], r[2], r[4], r[7], r[9]) for r in rows] == [
            ("A", _label(0), 5.0, 3, False),
            ("A", _label(1), 5.0, 0, True),
            ("A", _label(2), 5.0, 0, True),
            ("A", _label(3), math.inf, 3, False),
            ("A", _label(4), math.inf, 0, True),
            ("A", _label(5), 7.0, 3, False),
            ("B", _label(1), 2.0, 3, False),
        ]
        assert all(a[3] == b[2] for a, b in zip(rows, rows[1:]) if a[1] == b[1])


def test_daily_trend_takes_the_last_tick(spark):
    at = lambda s: (T0 + timedelta(seconds=s)).replace(tzinfo=None)
    columns = "product_id string, event_time timestamp, price double, volume_24h double, open_24h double, high_24h double, low_24h double"
    rows = [
        ("A", at(1), 9.0, 1.0, 1.0, 1.0, 1.0),
        ("A", at(9), 11.0, 1.0, 10.0, 12.0, 8.0),
        ("A", at(9), 10.0, 1.0, 1.0, 1.0, 1.0),
        ("A", at(3600), 5.0, 1.0, 0.0, 4.0, 4.0),
        ("B", at(1), 5.0, None, None, None, 4.0),
    ]
    got = sorted((r.product_id, r.window_start, r.price, r.change_pct, r.range_position_pct) for r in V.daily_trend(spark.createDataFrame(rows, columns)).collect())
    assert got == [("A", at(0), 11.0, 10.0, 75.0), ("A", at(3600), 5.0, None, None), ("B", at(0), 5.0, None, None)]


def test_candles_from_feed_lines(spark, scratch):
    def ticker(second, price, **more):  # made-up feed messages
        body = {"type": "ticker", "product_id": "ab-usd ", "price": str(price), "best_bid": str(price), "best_ask": str(price), "time": iso(T0 + timedelta(seconds=second))}
        return json.dumps(body | more)

    lines = [
        ticker(1, 10), ticker(1, 10), ticker(70, 20, volume_24h="5"), ticker(80, 30, best_bid=None), ticker(2, 10, product_id="XX"),
        '{"type":"error","message":"limit","reason":"slow down"}', '{"type":"subscriptions","channels":[]}', '{"type":"heartbeat"}',
    ]
    received = (T0 + timedelta(seconds=72)).replace(tzinfo=None)
    early = (T0 + timedelta(seconds=2)).replace(tzinfo=None)
    rows = [(i, 1, early if i < 2 else received, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "msg_id bigint, conn_id bigint, received_at timestamp, line string").write.parquet(f"{scratch}/feed_messages.parquet")
    spark.createDataFrame([("AB-USD", True)], "product_id string, subscribed boolean").write.parquet(f"{scratch}/symbols.parquet")
    for _ in range(2):  # a rerun leaves the tables as they were
        out = FP.feed_to_candles(spark, scratch, f"{scratch}/serving", f"{scratch}/history", f"{scratch}/events")
        got = sorted((r.timeframe, r.window_start_ts[11:], r.avg_price, r.tick_count, r.total_volume) for r in out.collect())
        assert got == [("15m", "12:00:00", 15.0, 2, 5.0), ("1m", "12:00:00", 10.0, 1, 0.0), ("1m", "12:01:00", 20.0, 1, 5.0), ("5m", "12:00:00", 15.0, 2, 5.0)]
        assert spark.read.parquet(f"{scratch}/history").count() == 4
        events = spark.read.parquet(f"{scratch}/events").collect()
        assert sorted((r.route, r.message, r.reason) for r in events) == [("error", "limit", "slow down"), ("subscriptions", None, None)]
