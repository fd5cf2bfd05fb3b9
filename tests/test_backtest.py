"""Strategies, newest candles and the by-product history against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.operators.backtest import moving_average_backtest
from candlewick.plans import history
from candlewick.streaming import newest


def plain_backtest(series: dict[str, list[float]], fast: int, slow: int) -> dict[str, tuple]:
    out = {}
    for product, prices in series.items():
        p = [x for x in prices if math.isfinite(x) and x > 0]
        value = high = market = trough = 1.0
        steps = held_steps = trades = 0
        before = False
        for i in range(slow - 1, len(p) - 1):
            means = [sum(p[i + 1 - n : i + 1]) / n for n in (fast, slow)]
            held = means[0] > means[1] * (1 + 1e-9)
            ratio = p[i + 1] / p[i]
            steps, held_steps, trades = steps + 1, held_steps + held, trades + (held and not before)
            market, value, before = market * ratio, value * (ratio if held else 1), held
            high = max(high, value)
            trough = min(trough, value / high)
        if steps:
            out[product] = (steps, held_steps, trades, value, market, trough)
    return out


@pytest.mark.parametrize("piece", [7, 16, 4096])
def test_backtest_equals_plain_python(spark, piece):
    draw = random.Random(piece)
    series = {f"P{k}": [100.0 * math.exp(sum(draw.gauss(0, 0.03) for _ in range(3))) for _ in range(n)] for k, n in enumerate((3, 9, 10, 11, 64, 300))}
    series["FLAT"] = [5.0] * 40
    series["ODD"] = [float("inf"), -1.0, 0.0, float("nan"), *series["P4"]]
    rows = [(p, f"2026-06-{1 + i // 50:02d}T{i % 50 // 3:02d}:{i % 50 % 3:02d}:00", x) for p, prices in series.items() for i, x in enumerate(prices)]
    final = spark.createDataFrame(rows, "product_id string, window_start_ts string, avg_price double").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in moving_average_backtest(final, 3, 9, piece).collect()}
    want = plain_backtest(series, 3, 9)
    assert found.keys() == want.keys()
    for product, row in want.items():
        assert found[product] == pytest.approx(row, rel=1e-9), product


def test_newest_candles_in_any_order_and_after_a_restart(spark, small_dir, scratch):
    versions = spark.read.parquet(f"{small_dir}/candle_history.parquet")
    want = sorted(map(tuple, newest.newest_of_series(versions, 4).collect()))
    parts = versions.randomSplit([1.0] * 5, seed=3)
    stream = lambda: spark.readStream.schema(versions.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/history")
    for some in (parts[:3], parts[3:]):
        for part in some:
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/history")
        newest.start_newest_query(stream(), f"{scratch}/newest", f"{scratch}/checkpoint", 4, available_now=True).awaitTermination()
    assert sorted(map(tuple, newest.read_newest(spark, f"{scratch}/newest").collect())) == want
    for _ in range(2):  # a micro-batch that is run again
        newest.newest_sink(f"{scratch}/newest", 4)(parts[4], 4)
    assert sorted(map(tuple, newest.read_newest(spark, f"{scratch}/newest").collect())) == want


def test_dashboards_on_the_newest_candles(spark, small_dir, scratch):
    table = history.newest_candles(spark, small_dir)
    table.write.parquet(f"{scratch}/candle_history.parquet")
    as_of = history.DEFAULT_AS_OF
    for report in (history.dashboard_stats, history.dashboard_ladder):
        assert sorted(map(str, report(spark, scratch, as_of).collect())) == sorted(map(str, report(spark, small_dir, as_of).collect()))


def test_one_product_is_read_without_the_rest(spark, data_root, small_dir, scratch):
    for _ in range(2):
        catalogue = history.history_by_product(spark, small_dir, f"{scratch}/history")
        final = history.serving_latest(spark, small_dir)
        assert catalogue.agg(F.sum("candles")).first()[0] == final.count() == spark.read.parquet(f"{scratch}/history").count()
    want = defaultdict(list)
    for r in final.collect():
        want[r.timeframe, r.product_id].append((r.window_start_ts, r.tick_count))
    got = {(r[0], r[1]): tuple(r)[2:] for r in catalogue.collect()}
    assert got == {k: (len(v), sum(n for _, n in v), min(v)[0], max(v)[0]) for k, v in want.items()}

    more = history.serving_latest(spark, os.path.join(data_root, "sf0.01")).drop("batch_id")
    history.sinks.write_by_product(more, f"{scratch}/small", row_group_bytes=2_000)
    groups = [pq.ParquetFile(x.removeprefix("file://")).metadata for x in spark.read.parquet(f"{scratch}/small").inputFiles()]
    bounds = [f.row_group(i).column(0) for f in groups for i in range(f.num_row_groups)]
    assert bounds[0].path_in_schema == "product_id"
    hits = [b for b in bounds if b.statistics.min <= "BTC-USD" <= b.statistics.max]
    assert len(bounds) > 6 and len(hits) < len(bounds) / 2
