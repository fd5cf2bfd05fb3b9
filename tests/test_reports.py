"""Reports on arrival, quality, latency and products, with exact results on made-up records."""

from __future__ import annotations

import pytest

from candlewick.config import QualityTier
from candlewick.plans import monitoring as MP
from candlewick.plans import ticks as TP
from tests.records import at, records, tick_json


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    tick = lambda product, event, half: tick_json(product, 100.0, 100.0 - half, 100.0 + half, 1.0, at(event))
    rows = [
        (0, 1, at(1), "AB-USD", tick("AB-USD", 0, 0.125)),
        (0, 2, at(17), "AB-USD", tick("AB-USD", 10, 1.0)),
        (0, 3, at(31), "AB-USD", tick("AB-USD", 30, 10.0)),
        (0, 4, at(60), "AB-USD", tick("AB-USD", 20, 0.125)),
        (0, 5, at(90), "AB-USD", tick("AB-USD", 0, 0.125)),  # the first one, sent again
        (0, 6, at(92), " ab-usd", tick(" ab-usd", 70, 0.125)),
        (1, 7, at(93), None, "no object"),
        (1, 8, at(94), "CD-USD", tick_json("CD-USD", "5", 4.0, 6.0, 1.0, at(80))),
    ]
    records(spark, rows).write.parquet(f"{path}/tick_records.parquet")
    listed = [("AB-USD", True, "online"), ("CD-USD", False, "delisted"), ("EF-USD", True, "online")]
    spark.createDataFrame(listed, "product_id string, subscribed boolean, status string").write.parquet(f"{path}/symbols.parquet")
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _time(seconds):
    return at(seconds).replace(tzinfo=None)


def test_arrival_by_minute(spark, folder):
    assert _rows(MP.arrival_rate_by_minute(spark, folder)) == [(_time(0), 3, 3, 7.0, 0, 1), (_time(60), 5, 4, 90.0, 2, 2)]


def test_quality_by_tier(spark, folder):
    assert _rows(MP.quality_tier_counts(spark, folder)) == [("AB-USD", _time(0), 5, 1, 1, 1, 2, 1, 3)]


def test_wide_spreads(spark, folder):
    assert _rows(MP.suspicious_spread_report(spark, folder)) == [("AB-USD", 1, 20.0, _time(30), _time(30), 0.2)]


def test_latency_by_hour(spark, folder):
    assert _rows(MP.latency_by_product_hour(spark, folder)) == [("AB-USD", _time(0), 5, 14.2, 1, 40, 3, 2, 1, 0)]


def test_spellings_of_products(spark, folder):
    assert _rows(MP.symbol_variants(spark, folder)) == [(" ab-usd", "AB-USD", 1, True, True), ("AB-USD", "AB-USD", 5, True, True), ("CD-USD", "CD-USD", 1, True, False)]


def test_coverage_of_the_product_list(spark, folder):
    assert _rows(MP.symbol_coverage(spark, folder)) == [
        ("AB-USD", True, True, "online", 6, 5, 3, False), ("CD-USD", True, False, "delisted", 0, 0, 0, False), ("EF-USD", True, True, "online", 0, 0, 0, True),
    ]


def test_spread_quantiles(spark, folder):
    assert _rows(MP.spread_quantiles_approx(spark, folder)) == [("AB-USD", 3, 0.25, 2.0, 2.0)]


def test_rejections_by_reason(spark, folder):
    assert _rows(TP.rejection_summary(spark, folder)) == [("missing_price", "CD-USD", 1, _time(94), _time(94)), ("unparsable", None, 1, _time(93), _time(93))]


def test_own_tiers_and_threshold(spark, folder):
    gate = lambda **own: sorted((r.event_time, r.quality_score) for r in TP.custom_quality_gate(spark, folder, [QualityTier(90, 30, 30)], 5, **own).collect())
    assert gate(min_score=90, flag_threshold=25) == [(_time(s), 90) for s in (0, 10, 30, 70)]
    assert gate(min_score=5, flag_threshold=1) == [(_time(0), 90), (_time(20), 5), (_time(70), 90)]
