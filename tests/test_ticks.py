"""Parsing, cleaning, dedup, scoring and quarantine of ticks."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from candlewick.operators import ticks as T
from tests.records import T0, at, records, tick_json

TICK_SCHEMA = "product_id string, price double, bid double, ask double, volume_24h double, event_time timestamp"


def sample_ticks(spark):
    rows = [
        ("BTC-USD", 84320.5, 84318.0, 84323.0, 1000.0, datetime(2026, 3, 27, 12, 0, 0)),
        ("ETH-USD", 3210.4, 3209.0, 3211.0, 500.0, datetime(2026, 3, 27, 12, 0, 1)),
        ("BTC-USD", -1.0, 0.0, 0.0, 0.0, datetime(2026, 3, 27, 12, 0, 2)),
        (None, 3210.0, 3209.0, 3211.0, 100.0, datetime(2026, 3, 27, 12, 0, 3)),
        ("ETH-USD", 3210.0, 3212.0, 3209.0, 100.0, datetime(2026, 3, 27, 12, 0, 4)),
        ("btc-usd", 84320.0, 84318.0, 84322.0, 200.0, datetime(2026, 3, 27, 12, 0, 5)),
    ]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_cleaning_keeps_three_of_six(spark):
    out = T.clean_ticks(sample_ticks(spark)).orderBy("event_time").collect()
    assert [r.product_id for r in out] == ["BTC-USD", "ETH-USD", "BTC-USD"]
    assert all(r.price > 0 and r.bid <= r.ask for r in out)
    assert out[2].price == 84320.0  # the lower-case row, upper-cased


def test_cleaning_is_idempotent(spark):
    once = T.clean_ticks(sample_ticks(spark))
    assert sorted(T.clean_ticks(once).collect()) == sorted(once.collect())


def test_spread_and_mid_price(spark):
    clean = T.clean_ticks(sample_ticks(spark)).withColumn("ingestion_time", F.col("event_time"))
    out = {r.price: r for r in T.enrich_ticks(clean).collect()}
    assert round(out[84320.5].spread, 2) == 5.0 and out[84320.5].mid_price == 84320.5
    assert out[3210.4].spread == 2.0 and out[3210.4].mid_price == 3210.0
    assert out[84320.0].spread == 4.0 and out[84320.0].mid_price == 84320.0
    assert not any(r.is_suspicious_spread for r in out.values())


def test_dedup_three_become_two(spark):
    rows = [
        ("BTC-USD", 84320.5, datetime(2026, 3, 27, 12, 0, 0)),
        ("BTC-USD", 84320.5, datetime(2026, 3, 27, 12, 0, 0)),
        ("ETH-USD", 3210.4, datetime(2026, 3, 27, 12, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "product_id string, price double, event_time timestamp")
    df = df.withColumns({"ingestion_time": F.col("event_time"), "partition": F.lit(0), "offset": F.lit(0)})
    assert T.dedup_ticks(df).count() == 2


def test_dedup_keeps_first_arrival_and_its_columns(spark):
    recs = records(
        spark,
        [
            (0, 5, at(3), "A", tick_json("A", 10.0, 9.0, 11.0, 1.0, T0)),
            (1, 2, at(1), "A", tick_json(" a", 10.0, 9.5, 10.5, 2.0, T0)),
            (1, 3, at(1), "A", tick_json("A", 10.0, 8.0, 12.0, 3.0, T0)),
        ],
    )
    out = T.dedup_ticks(T.clean_ticks(T.parse_tick_records(recs))).collect()
    assert len(out) == 1
    assert (out[0].partition, out[0].offset, out[0].bid) == (1, 2, 9.5)


# Quality boundaries: ask, expected spread %, latency, score, flagged, passes.
BOUNDARIES = [
    (100.0, 0.0, -3, 100, False, True),
    (100.5, 0.5, 4, 100, False, True),
    (100.5, 0.5, 5, 80, False, True),
    (101.0, 1.0, 0, 80, False, True),
    (100.5, 0.5, 10, 50, False, True),
    (105.0, 5.0, 0, 50, False, True),
    (100.5, 0.5, 29, 50, False, True),
    (100.5, 0.5, 30, 0, False, False),
    (110.0, 10.0, 0, 0, False, False),
    (111.0, 11.0, 0, 0, True, False),
]


def test_quality_boundaries(spark):
    rows = [
        ("X", 100.0, 100.0, ask, 1.0, T0.replace(tzinfo=None), at(lat).replace(tzinfo=None), i)
        for i, (ask, _, lat, _, _, _) in enumerate(BOUNDARIES)
    ]
    df = spark.createDataFrame(
        rows,
        "product_id string, price double, bid double, ask double, volume_24h double, "
        "event_time timestamp, ingestion_time timestamp, i int",
    )
    out = {r.i: r for r in T.enrich_ticks(df).withColumn("ok", T.passes_gate()).collect()}
    for i, (_, pct, lat, score, flagged, ok) in enumerate(BOUNDARIES):
        r = out[i]
        assert math.isclose(r.spread_pct, pct, abs_tol=1e-9)
        assert (r.latency_seconds, r.quality_score, r.is_suspicious_spread, r.ok) == (lat, score, flagged, ok)


def test_latency_truncates_before_subtracting(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 1, 0, 0, 0, 999000), datetime(2026, 1, 1, 0, 0, 5, 1000))],
        "event_time timestamp, ingestion_time timestamp",
    )
    from candlewick.functions.columns import latency_seconds

    assert df.select(latency_seconds().alias("l")).first().l == 5


def test_nan_spread_scores_zero_and_is_flagged(spark):
    df = spark.createDataFrame(
        [("X", float("nan"), 1.0, 2.0, 1.0, T0.replace(tzinfo=None), T0.replace(tzinfo=None))],
        "product_id string, price double, bid double, ask double, volume_24h double, "
        "event_time timestamp, ingestion_time timestamp",
    )
    r = T.enrich_ticks(df).first()
    assert r.quality_score == 0 and r.is_suspicious_spread


# Made-up record values covering the parser's edge cases.
PARSE_CASES = [
    ('{"product_id": "A", "price": 1.5, "bid": 1, "ask": 2, "volume_24h": 3, '
     '"event_time": "2026-06-30T21:00:00.771781Z", "seq": 7}', ("A", 1.5, 1.0, 2.0, 3.0, datetime(2026, 6, 30, 21, 0, 0, 771781))),
    ('{"product_id": " a ", "price": "1.5", "event_time": "2026-06-30T21:00:00+00:00"}', (" a ", None, None, None, None, datetime(2026, 6, 30, 21))),
    ('{"product_id": "A", "price": NaN, "volume_24h": Infinity, "event_time": "2026-06-30T23:00:00.5-02:00"}', ("A", "nan", None, None, math.inf, datetime(2026, 7, 1, 1, 0, 0, 500000))),
    ('{"product_id": "A", "price": "NaN", "event_time": "day 1782870913"}', ("A", None, None, None, None, None)),
    ('{"product_id": "A", "price": 2, "event_time": 1782870913}', ("A", 2.0, None, None, None, None)),
    ('{"product_id": "A", "price": 1.5, "bi', (None,) * 6),
    ("[1, 2]", (None,) * 6),
    ("", (None,) * 6),
    (None, (None,) * 6),
]


def test_parse_edge_cases(spark):
    rows = [(0, i, at(0), None, v) for i, (v, _) in enumerate(PARSE_CASES)]
    out = {r.offset: r for r in T.parse_tick_records(records(spark, rows)).collect()}
    for i, (_, want) in enumerate(PARSE_CASES):
        r = out[i]
        got = (r.product_id, r.price, r.bid, r.ask, r.volume_24h, r.event_time)
        for g, w in zip(got, want):
            if w == "nan":
                assert g is not None and math.isnan(g), (i, got)
            else:
                assert g == w, (i, got, want)


def test_reject_reasons_in_order(spark):
    cases = [
        (None, "unparsable"),
        ("not json", "unparsable"),
        ("{}", "missing_product"),
        (tick_json("A", None, 1.0, 2.0, 1.0, T0), "missing_price"),
        (tick_json("A", "1.0", 1.0, 2.0, 1.0, T0), "missing_price"),
        (tick_json("A", 1.0, None, 2.0, 1.0, T0), "missing_bid"),
        (tick_json("A", 1.0, 1.0, None, 1.0, T0), "missing_ask"),
        (tick_json("A", 1.0, 1.0, 2.0, 1.0, "nope"), "missing_event_time"),
        (tick_json("A", -1.0, 0.0, 0.0, 1.0, T0), "bad_price"),
        (tick_json("A", 1.0, 0.0, 2.0, 1.0, T0), "bad_bid"),
        (tick_json("A", 1.0, 1.0, -2.0, 1.0, T0), "bad_ask"),
        (tick_json("A", 1.0, 1.0, 2.0, None, T0), "bad_volume"),
        (tick_json("A", 1.0, 3.0, 2.0, 1.0, T0), "crossed_quote"),
        (tick_json("A", 1.0, 2.0, 2.0, 1.0, T0), None),
    ]
    recs = records(spark, [(0, i, at(0), None, v) for i, (v, _) in enumerate(cases)])
    got = {r.offset: r.reason for r in T.quarantine(recs).collect()}
    for i, (_, want) in enumerate(cases):
        assert got.get(i) == want, (i, got.get(i), want)


def test_clean_and_quarantine_partition_the_input(spark, small_dir):
    from candlewick.sources.tables import tick_records

    recs = tick_records(spark, small_dir)
    total = recs.count()
    clean = T.clean_ticks(T.parse_tick_records(recs)).count()
    assert clean + T.quarantine(recs).count() == total
