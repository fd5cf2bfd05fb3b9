"""Jobs that write: reruns leave tables as they were, backfills touch only their dates."""

from __future__ import annotations

import os
from datetime import date
from candlewick.plans import ticks as TP


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_candles_batch_rerun_is_idempotent(spark, small_dir, scratch):
    serving, history = f"{scratch}/serving", f"{scratch}/history"
    first = _rows(TP.candles_batch(spark, small_dir, serving, history))
    hist_rows = spark.read.parquet(history).count()
    second = _rows(TP.candles_batch(spark, small_dir, serving, history))
    assert first == second
    assert spark.read.parquet(history).count() == hist_rows == len(first)


def test_backfill_replaces_only_its_dates(spark, small_dir, scratch):
    path = f"{scratch}/history"
    everything = _rows(
        TP.history_backfill(spark, small_dir, history_path=path).select(
            "timeframe", "doc_id", "tick_count", "year", "month", "day"
        )
    )
    days = sorted({r[3:] for r in everything})
    assert len(days) >= 2
    before = _files(path)
    last = date(*days[-1])
    part = TP.history_backfill(spark, small_dir, from_date=last, to_date=last, history_path=path)
    assert {(r.year, r.month, r.day) for r in part.collect()} == {days[-1]}
    after = _files(path)
    stamp = f"year={last.year}/month={last.month}/day={last.day}"
    untouched = {p: t for p, t in before.items() if stamp not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    reread = spark.read.parquet(path).select("timeframe", "doc_id", "tick_count", "year", "month", "day")
    assert _rows(reread) == everything


def test_backfill_into_a_replayed_history(spark, small_dir, scratch):
    replayed = _rows(TP.candles_batch(spark, small_dir, f"{scratch}/serving", f"{scratch}/history"))
    day = date(2026, 7, 1)
    part = TP.history_backfill(spark, small_dir, from_date=day, to_date=day, history_path=f"{scratch}/history")
    counts = lambda df: _rows(df.select("timeframe", "doc_id", "tick_count", "day"))
    everything = spark.read.parquet(f"{scratch}/history")
    assert everything.count() == len(replayed)
    assert counts(part) == counts(everything.where("day = 1")) != []


def test_backfill_empties_dates_without_ticks(spark, small_dir, scratch):
    TP.candles_batch(spark, small_dir, f"{scratch}/serving", f"{scratch}/history")
    records = spark.read.parquet(f"{small_dir}/tick_records.parquet")
    records.limit(0).write.parquet(f"{scratch}/data/tick_records.parquet")
    day = date(2026, 7, 1)
    before = spark.read.parquet(f"{scratch}/history")
    others = _rows(before.where("day != 1").select("timeframe", "doc_id"))
    assert before.where("day = 1").count() > 0
    part = TP.history_backfill(spark, f"{scratch}/data", from_date=day, to_date=day, history_path=f"{scratch}/history")
    assert part.count() == 0
    assert _rows(spark.read.parquet(f"{scratch}/history").select("timeframe", "doc_id")) == others != []
