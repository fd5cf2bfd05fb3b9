"""Queries that have reference SQL agree with it in DuckDB on the sample and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from candlewick.plans import feed as FP
from candlewick.plans import history as HP

REFERENCE_SQL = {
    "serving_latest": (HP.serving_latest, HP.SERVING_LATEST_SQL),
    "candle_rollup": (HP.candle_rollup, HP.CANDLE_ROLLUP_SQL),
    "candle_direction": (HP.candle_direction, HP.CANDLE_DIRECTION_SQL),
    "most_active_products": (HP.most_active_products, HP.MOST_ACTIVE_PRODUCTS_SQL),
    "candle_update_direction": (HP.candle_update_direction, HP.CANDLE_UPDATE_DIRECTION_SQL),
    "candle_ranges": (HP.candle_ranges, HP.CANDLE_RANGES_SQL),
    "history_version_audit": (HP.history_version_audit, HP.HISTORY_VERSION_AUDIT_SQL),
    "timeframe_consistency_check": (HP.timeframe_consistency_check, HP.TIMEFRAME_CONSISTENCY_CHECK_SQL),
    "return_correlations": (HP.return_correlations, HP.RETURN_CORRELATIONS_SQL),
    "ladder_spread": (HP.ladder_spread, HP.LADDER_SPREAD_SQL),
    "dashboard_ladder": (HP.dashboard_ladder, HP.DASHBOARD_LADDER_SQL),
    "dashboard_chart": (HP.dashboard_chart, HP.DASHBOARD_CHART_SQL),
    "dashboard_stats": (HP.dashboard_stats, HP.DASHBOARD_STATS_SQL),
    "feed_message_routes": (FP.feed_message_routes, FP.FEED_MESSAGE_ROUTES_SQL),
    "feed_route_counts": (FP.feed_route_counts, FP.FEED_ROUTE_COUNTS_SQL),
    "feed_error_summary": (FP.feed_error_summary, FP.FEED_ERROR_SUMMARY_SQL),
}
TABLES = ("candle_history", "feed_messages", "symbols", "tick_records")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    d = os.path.join(data_root, folder)
    job, sql = REFERENCE_SQL[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want = sorted(tuple(_norm(v) for v in row) for row in res.fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in job(spark, d).select(*cols).collect())
    assert got == want
