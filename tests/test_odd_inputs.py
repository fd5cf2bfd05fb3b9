"""Malformed records and time zones; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from candlewick.functions import columns as C
from candlewick.operators import feed, ticks

TICK = '{"product_id":"A-B","price":1.5,"event_time":"2026-07-01T00:00:00.123456789Z"}'


def test_only_one_json_object_is_a_tick(spark):
    texts = [TICK, TICK + " trailing", TICK + TICK, "[]", "", TICK.replace('"A-B"', "123"), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    found = ticks.with_tick_fields(rows, F.col("value"), ["i"]).orderBy("i").collect()
    assert [(r.product_id, r.price) for r in found] == [("A-B", 1.5), *[(None, None)] * 4, (None, 1.5), (None, None)]
    assert found[0].event_time.microsecond == 123456


def test_feed_line_with_trailing_text_is_ignored(spark):
    rows = spark.createDataFrame([(1, 1, None, '{"type":"ticker"}'), (2, 1, None, '{"type":"ticker"} x')], "msg_id long, conn_id long, received_at timestamp, line string")
    assert [r.route for r in feed.route_messages(rows).orderBy("msg_id").collect()] == ["ticker", "ignored"]


def test_numbers_with_a_type_letter_are_unreadable(spark):
    rows = spark.createDataFrame([("1.5d",), ("2f",), ("1.5",), ("-3e2",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(C.safe_double("t")).collect()] == [0.0, 0.0, 1.5, -300.0, 0.0, 0.0]
