"""Candles of repaired ticks are replaced, and no others."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import ticks as T
from candlewick.operators.corrections import corrected_candles
from candlewick.plans import ticks
from candlewick.sources import sinks
from tests.records import at, records, tick_json


def _tick(offset, price, seconds, product="A-B", late=0.5, **extra):
    # Made-up ticks; a price given as text is one that the sender wrongly quoted.
    bid = float(price) - 0.1 if str(price).replace(".", "").isdigit() else 1.0
    return (0, offset, at(seconds + late), product, tick_json(product, price, bid, bid + 0.2, 7.0, at(seconds), **extra))


ROWS = [
    _tick(0, 10.0, 5),
    _tick(1, "11.5", 10),  # repaired
    _tick(1, "11.5", 10),  # the same record, landed twice
    _tick(2, 99.0, 400),
    _tick(3, "12", 700, late=45),  # repaired, but too late to count
    _tick(4, "1.5 ", 15),
    _tick(5, "NaN", 16),
    _tick(6, "+3", 17),
    _tick(7, 5.0, 20, product="C-D"),
    (0, 8, at(1), "A-B", "{broken"),
]


def _rows(df):
    return sorted(map(tuple, df.select("timeframe", *schemas.CANDLE_COLUMNS).collect()))


def test_only_numbers_sent_as_text_are_repaired(spark):
    repaired = T.repaired_ticks(T.quarantine(records(spark, ROWS)))
    assert sorted((r.offset, r.price) for r in repaired.collect()) == [(1, 11.5), (1, 11.5), (3, 12.0)]


def test_corrected_candles(spark):
    recs = records(spark, ROWS)
    found = corrected_candles(T.clean_ticks(T.parse_tick_records(recs)), T.repaired_ticks(T.quarantine(recs))).collect()
    got = {(r.timeframe, r.window_start_ts[11:]): (r.tick_count, r.avg_price, r.repaired_ticks) for r in found}
    assert got == {("1m", "12:00:00"): (2, 10.75, 1), ("5m", "12:00:00"): (2, 10.75, 1), ("15m", "12:00:00"): (3, (10 + 11.5 + 99) / 3, 1)}


@pytest.fixture()
def landed(spark, scratch):
    records(spark, ROWS).write.parquet(f"{scratch}/landed/tick_records.parquet")
    return f"{scratch}/landed"


def test_replay_changes_only_those_candles(spark, landed, scratch):
    serving, history = f"{scratch}/serving", f"{scratch}/history"
    before = _rows(ticks.candles_batch(spark, landed, serving, history))
    for _ in range(2):  # the second run changes nothing
        new = _rows(ticks.quarantine_replay(spark, landed, serving, history, f"{scratch}/rejects"))
        for path in (serving, history):
            after = _rows(sinks.read_serving(spark, path))
            keys = {(r[0], r[-1]) for r in new}
            assert [r for r in after if (r[0], r[-1]) in keys] == new
            assert [r for r in after if (r[0], r[-1]) not in keys] == [r for r in before if (r[0], r[-1]) not in keys]
        left = spark.read.parquet(f"{scratch}/rejects").select("offset", "reason").collect()
        assert sorted(map(tuple, left)) == [(4, "missing_price"), (5, "missing_price"), (6, "missing_price"), (8, "unparsable")]


def test_replay_reads_the_landed_records_once(spark, landed, monkeypatch):
    inputs = []
    write = sinks.write_run
    monkeypatch.setattr(sinks, "write_run", lambda df, *args: inputs.extend(df.inputFiles()) or write(df, *args))
    assert ticks.quarantine_replay(spark, landed).count() == 3
    assert inputs and not [path for path in inputs if "/landed/" in path]


def test_replay_on_sample_equals_a_full_rebuild(spark, small_dir):
    found = ticks.quarantine_replay(spark, small_dir)
    recs = spark.read.parquet(os.path.join(small_dir, "tick_records.parquet"))
    clean = T.clean_ticks(T.parse_tick_records(recs)).union(T.repaired_ticks(T.quarantine(recs)))
    full = {(r[0], r[-1]): r for r in _rows(ticks.K.candle_table(T.gate_ticks(T.enrich_ticks(T.dedup_ticks(clean)))))}
    plain = {(r[0], r[-1]): r for r in _rows(ticks.candle_replay(spark, small_dir))}
    rows = {(r[0], r[-1]): r for r in _rows(found)}
    assert rows and all(r[5] == full[k][5] and r[2] == pytest.approx(full[k][2]) for k, r in rows.items())
    assert {k for k in full if k not in plain or full[k][5] != plain[k][5]} <= set(rows)


def test_backfill_replaces_what_a_stream_wrote(spark, landed, scratch):
    history = f"{scratch}/history"
    streamed = ticks.candle_replay(spark, landed)
    stale = streamed.withColumn("tick_count", F.col("tick_count") + 5).withColumn("doc_id", F.concat(F.lit("old-"), "doc_id"))
    other_day = streamed.withColumn("day", F.lit(26))
    for batch, rows in enumerate((streamed, stale, other_day)):
        sinks.write_history(rows, history, 900 + batch)
    day = date(2026, 3, 27)
    for _ in range(2):
        rebuilt = _rows(ticks.history_backfill(spark, landed, day, day, history))
        assert rebuilt == _rows(streamed)
        seen = sinks.read_serving(spark, history)
        assert _rows(seen.where("day = 27")) == rebuilt
        assert spark.read.parquet(history).where("day = 26").count() == streamed.count()


def test_merged_serving_table_and_other_formats(spark, landed, scratch):
    orc = sinks.Storage("orc", {"compression": "zlib"})
    rows = ticks.candle_replay(spark, landed)
    for batch in range(3):
        sinks.write_serving(rows.withColumn("tick_count", F.col("tick_count") + batch), f"{scratch}/serving", batch, orc)
    sinks.merge_serving(spark, f"{scratch}/serving", f"{scratch}/merged", orc)
    merged = spark.read.orc(f"{scratch}/merged")
    assert merged.count() == rows.count() and {r.batch_id for r in merged.collect()} == {2}
    assert _rows(sinks.read_serving(spark, f"{scratch}/merged", storage=orc)) == _rows(sinks.read_serving(spark, f"{scratch}/serving", storage=orc))
