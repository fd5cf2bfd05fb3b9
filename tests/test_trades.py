"""Trades of the feed and correlations of products against plain Python, on made-up rows and the sample tables."""

from __future__ import annotations

import bisect
import json
import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlewick.operators import correlations as R
from candlewick.operators import trades as TR
from candlewick.plans import feed as FP
from candlewick.plans import ticks as TP
from tests.records import T0, iso

START = T0.replace(tzinfo=None)


def _messages(spark, bodies):
    """Made-up ticker messages; each of ``bodies`` changes or adds fields."""
    usual = {"type": "ticker", "product_id": "AB-USD", "price": "10", "time": iso(T0), "trade_id": 1, "last_size": "2", "side": "buy"}
    rows = [(i, 1, START, json.dumps(usual | body)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_id bigint, conn_id bigint, received_at timestamp, line string")


def _symbols(spark):
    return spark.createDataFrame([("AB-USD", True), ("CD-USD", False)], "product_id string, subscribed boolean")


def test_what_counts_as_a_trade(spark):
    messages = _messages(spark, [
        {}, {"price": "99"},  # the same trade again: the first message counts
        {"trade_id": "2", "product_id": " ab-usd ", "last_size": 3}, {"trade_id": 3, "side": None},
        {"trade_id": 4, "product_id": "CD-USD"}, {"trade_id": "5.5"}, {"trade_id": None}, {"trade_id": 6, "last_size": "0"},
        {"trade_id": 7, "last_size": "1.5d"}, {"trade_id": 8, "price": "-1"}, {"trade_id": 9, "time": "noon"}, {"trade_id": 10, "last_size": "Infinity"},
    ])
    found = TR.trades(messages, _symbols(spark))
    assert sorted((r.product_id, r.trade_id, r.price, r.size, r.side) for r in found.collect()) == [
        ("AB-USD", 1, 10.0, 2.0, "buy"), ("AB-USD", 2, 10.0, 3.0, "buy"), ("AB-USD", 3, 10.0, 2.0, None),
    ]


def test_candle_opens_and_closes_by_trade_id(spark):
    later = {"time": iso(T0 + timedelta(seconds=59))}
    messages = _messages(spark, [{"trade_id": 2, "price": "30", "side": "sell"}, {"trade_id": 10, "price": "20"}, {"trade_id": 1, "price": "25", "last_size": "4"} | later, {"trade_id": 11, "time": iso(T0 + timedelta(seconds=60)), "side": "BUY"}])
    got = sorted(TR.trade_candles(TR.trades(messages, _symbols(spark))).collect(), key=lambda r: r.window_start)
    assert [tuple(r)[3:] for r in got] == [(25.0, 30.0, 20.0, 20.0, 3, 8.0, 25.0, 6.0), (10.0, 10.0, 10.0, 10.0, 1, 2.0, 10.0, 0.0)]
    assert TR.trade_candles(TR.trades(messages.limit(0), _symbols(spark))).count() == 0


def test_later_quotes_equal_a_search(spark):
    rng = random.Random(3)
    at = lambda s: START + timedelta(seconds=s)
    asked = [(rng.choice("AB"), i, at(rng.randrange(300)), 10.0, 1.0, rng.choice(["buy", "sell"])) for i in range(300)]
    quoted = {(rng.choice("AB"), at(rng.randrange(0, 300, 3)), float(rng.randrange(3))): rng.random() for _ in range(60)}
    quotes = spark.createDataFrame([(*key, mid) for key, mid in quoted.items()], "product_id string, event_time timestamp, price double, mid_price double")
    trades = spark.createDataFrame(asked, "product_id string, trade_id bigint, event_time timestamp, price double, size double, side string")
    for seconds in (1, 7, 60, 1000):
        want = {}
        for product, trade, time, *_ in asked:
            near = [key for key in quoted if key[0] == product and time < key[1] <= time + timedelta(seconds=seconds)]
            want[trade] = quoted[max(near)] if near else None
        assert {r.trade_id: r.later_mid for r in TR.later_quotes(trades, quotes, seconds).collect()} == want


def _number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return 0.0


def _plain_trades(folder):
    subscribed = {r["product_id"] for r in pq.read_table(f"{folder}/symbols.parquet").to_pylist() if r["subscribed"]}
    found = {}
    for row in sorted(pq.read_table(f"{folder}/feed_messages.parquet").to_pylist(), key=lambda r: r["msg_id"]):
        try:
            m = json.loads(row["line"])
        except ValueError:
            continue
        product = (m.get("product_id") or "").strip(" ").upper()
        price, size = _number(m.get("price")), _number(m.get("last_size"))
        if m.get("type") != "ticker" or product not in subscribed or not m.get("time") or not str(m.get("trade_id")).isdigit():
            continue
        if 0 < price < math.inf and 0 < size < math.inf:
            time = datetime.fromisoformat(m["time"]).replace(tzinfo=None)
            found.setdefault((product, int(m["trade_id"])), (time, price, size, m.get("side")))
    return found


def test_jobs_match_plain_python(spark, small_dir):
    trades = _plain_trades(small_dir)
    windows = defaultdict(list)
    for (product, trade), (time, price, size, side) in trades.items():
        windows[product, time.replace(second=0, microsecond=0)].append((trade, price, size, side))
    got = {(r.product_id, r.window_start): r for r in FP.trade_candles(spark, small_dir).collect()}
    assert got.keys() == windows.keys() and got
    for key, rows in windows.items():
        rows.sort()
        r, prices, volume = got[key], [x[1] for x in rows], sum(x[2] for x in rows)
        assert (r.open_price, r.high_price, r.low_price, r.close_price, r.trades) == (prices[0], max(prices), min(prices), prices[-1], len(rows))
        want = (volume, sum(x[1] * x[2] for x in rows) / volume, sum(x[2] for x in rows if x[3] == "buy"))
        assert (r.traded_volume, r.vwap, r.buy_volume) == pytest.approx(want)

    quotes = defaultdict(list)
    for r in TP.gated_ticks(spark, small_dir).collect():
        quotes[r.product_id].append((r.event_time, r.price, r.mid_price))
    moves = defaultdict(list)
    for (product, _), (time, price, _, side) in trades.items():
        if side in ("buy", "sell"):
            near = sorted(quotes[product])
            last = bisect.bisect_right(near, (time + timedelta(seconds=60), math.inf)) - 1
            found = last >= 0 and near[last][0] > time
            moves[product, side].append((near[last][2] - price) / price * (100 if side == "buy" else -100) if found else None)
    result = {(r.product_id, r.side): r for r in FP.trade_markouts(spark, small_dir).collect()}
    assert result.keys() == moves.keys()
    for key, all_moves in moves.items():
        r, priced = result[key], [m for m in all_moves if m is not None]
        assert (r.trades, r.priced_trades) == (len(all_moves), len(priced))
        assert (r.mean_markout_pct, r.worst_markout_pct) == (pytest.approx((sum(priced) / len(priced), min(priced))) if priced else (None, None))


@pytest.mark.parametrize("blocks", [1, 3])
def test_correlations_across_blocks_and_stretches(spark, blocks):
    rng = np.random.default_rng(5)
    first = R.STRETCH - 20
    prices = {}
    for i in range(9):
        hours = [h for h in range(first + 2 * i, R.STRETCH + 30) if h % (i + 1) == 0]
        prices[f"P{i}"] = {h: float(np.exp(rng.normal())) for h in hours}
    prices["flat"] = {first: 2.0, R.STRETCH + 29: 2.0}
    prices["doubling"] = {first + k: 2.0**k for k in range(45)}
    prices["long"] = {1: 1.0, 5: 3.0, 3 * R.STRETCH: 2.0}  # a whole stretch without a candle
    prices["once"] = {R.STRETCH: 1.0}
    returns = {}
    for product, known in prices.items():
        price, last = None, {}
        for hour in range(min(known), max(known) + 1):
            before, price = price, known.get(hour, price)
            if before is not None:
                last[hour] = math.log(price / before)
        returns[product] = last
    want = {}
    for a in returns:
        for b in returns:
            common = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(common) >= 12:
                x, y = [returns[a][h] for h in common], [returns[b][h] for h in common]
                want[a, b] = (len(common), np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else None)
    hourly = spark.createDataFrame([(p, h, v) for p, known in prices.items() for h, v in known.items()], "product_id string, hour bigint, price double")
    got = {(r.product_a, r.product_b): (r.hours, r.correlation) for r in R.return_correlations(hourly, blocks).collect()}
    assert got.keys() == want.keys()
    for pair, (hours, value) in want.items():
        assert got[pair] == (hours, value if value is None else pytest.approx(value, abs=1e-9)), pair
    assert R.return_correlations(hourly.limit(0), blocks).count() == 0
