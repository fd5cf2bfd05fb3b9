"""Ticks, quarantine, routes and subscriptions all take a text for one JSON object, or for none."""

from __future__ import annotations

import json

import pytest

from candlewick.operators import feed as FD
from candlewick.operators import ticks as T
from tests.records import at, records, tick_json

GOOD = tick_json("A-B", 1.0, 1.0, 1.0, 1.0, at(0))
# Made-up damage: what may follow or replace an object.
BROKEN = [GOOD + "]", GOOD + "] junk", GOOD + " trailing", GOOD + GOOD, f"{GOOD},{GOOD}", f"[{GOOD}]", "null", "5", "", None]


def test_ticks_and_quarantine(spark):
    recs = records(spark, [(0, i, at(1), "k", text) for i, text in enumerate([GOOD, *BROKEN])])
    parsed = {r.offset: r.price for r in T.parse_tick_records(recs).collect()}
    assert parsed == {0: 1.0} | {i + 1: None for i in range(len(BROKEN))}
    assert {r.offset: r.reason for r in T.quarantine(recs).collect()} == {i + 1: "unparsable" for i in range(len(BROKEN))}


def test_a_number_is_no_product_whatever_an_inner_object_holds(spark):
    texts = [GOOD.replace('"A-B"', "7"), GOOD.replace('"A-B"', '7, "inner": {"product_id": "C-D"}'), GOOD.replace('"A-B"', '"A-B", "inner": {"product_id": 7}')]
    found = T.parse_tick_records(records(spark, [(0, i, at(1), "k", text) for i, text in enumerate(texts)])).orderBy("offset").collect()
    assert [r.product_id for r in found] == [None, None, "A-B"]


def test_routes_and_subscriptions(spark):
    line = json.dumps({"type": "subscriptions", "channels": [{"name": "ticker", "product_ids": ["A-B"]}]})
    lines = [line, line + "]", line + "] junk", line + " x", line + line]
    messages = spark.createDataFrame([(i, i, at(i), text) for i, text in enumerate(lines)], "msg_id long, conn_id long, received_at timestamp, line string")
    symbols = spark.createDataFrame([("A-B", True)], "product_id string, subscribed boolean")
    assert [r.route for r in FD.route_messages(messages).orderBy("msg_id").collect()] == ["subscriptions"] + ["ignored"] * 4
    assert [r.conn_id for r in FD.subscriptions(messages, symbols).collect()] == [0]


def test_a_number_with_a_type_letter_counts_as_defaulted(spark):
    tick = {"type": "ticker", "product_id": "A-B", "price": "2", "time": "t"} | {x: "1" for x in ("best_bid", "best_ask", "volume_24h", "open_24h", "high_24h", "low_24h")}
    lines = [json.dumps(tick), json.dumps(tick | {"best_bid": "1.5d"})]
    messages = spark.createDataFrame([(i, 0, at(i), text) for i, text in enumerate(lines)], "msg_id long, conn_id long, received_at timestamp, line string")
    symbols = spark.createDataFrame([("A-B", True)], "product_id string, subscribed boolean")
    row = FD.ticker_quality(messages, symbols).first()
    assert (row.kept, row.defaulted) == (2, 1)
