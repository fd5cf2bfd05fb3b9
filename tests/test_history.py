"""Versioned history: latest versions, audits, cleanup and compaction, and reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators import history as H
from candlewick.plans import history as P
from candlewick.sources.tables import candle_history

def test_latest_version_and_copies(spark, small_dir):
    hist = candle_history(spark, small_dir)
    latest = H.latest_versions(hist)
    assert latest.count() == hist.select("timeframe", "doc_id").distinct().count()
    audit = H.version_audit(hist)
    check = audit.join(
        hist.groupBy("timeframe", "doc_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("v"), F.max("batch_id").alias("b")
        ),
        ["timeframe", "doc_id"],
    )
    assert check.filter("versions != v or copies != rows - v or last_batch_id != b").count() == 0
    final = latest.select("timeframe", "doc_id", F.col("tick_count").alias("t"))
    assert audit.join(final, ["timeframe", "doc_id"]).filter("final_tick_count != t").count() == 0


def test_retry_cleanup_is_idempotent(spark, small_dir, scratch):
    out = P.history_retry_cleanup(spark, small_dir, f"{scratch}/clean")
    hist = candle_history(spark, small_dir)
    assert out.count() == hist.select("timeframe", "doc_id", "batch_id").distinct().count()
    again = H.distinct_versions(out)
    assert again.count() == out.count()


def test_compaction_rerun_replaces(spark, small_dir, scratch):
    path = f"{scratch}/compact"
    first = P.history_compaction(spark, small_dir, path)
    n = first.count()
    second = P.history_compaction(spark, small_dir, path)
    assert second.count() == n == H.latest_versions(candle_history(spark, small_dir)).count()


def test_range_scan_filters_and_prunes(spark, small_dir):
    hist = candle_history(spark, small_dir)
    some = hist.filter("timeframe = '1m'").select("product_id").first().product_id
    out = H.range_scan(hist, "1m", [some], "2026-06-29T00:00:00", "2026-06-30T00:00:00")
    rows = out.collect()
    assert all(r.product_id == some and "2026-06-29" <= r.window_start_ts < "2026-06-30" for r in rows)
    assert H.range_scan(hist, "1m", []).count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "window_start_ts" in plan
