"""Topic and feed health reports against plain-Python computations."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlewick.operators import monitoring as M
from candlewick.operators import ticks as T
from candlewick.operators.sequences import next_pairs
from candlewick.sources.tables import tick_records


def test_offset_gaps_match_python(spark, small_dir):
    rows = pq.read_table(os.path.join(small_dir, "tick_records.parquet")).to_pylist()
    per = defaultdict(dict)
    for r in rows:
        per[r["partition"]][r["offset"]] = r["broker_time"]
    want = set()
    for p, offs in per.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    for size in (1 << 20, 7):
        got = {
            (r.partition, r.gap_start, r.gap_end, r.missing)
            for r in M.offset_gaps(tick_records(spark, small_dir), bucket_size=size).collect()
        }
        assert got == want


def test_next_pairs_across_buckets(spark):
    base = datetime(2026, 1, 1)
    times = [0, 10, 10, 100, 3599, 3600, 7300, 7300]
    df = spark.createDataFrame([("A", base + timedelta(seconds=s)) for s in times], "product_id string, event_time timestamp")
    pairs = next_pairs(df, ["product_id"], "event_time", F.floor(F.unix_seconds("event_time") / 3600))
    got = sorted((int((r.prev_event_time - base).total_seconds()), int((r.next_event_time - base).total_seconds())) for r in pairs.collect())
    assert got == [(0, 10), (10, 100), (100, 3599), (3599, 3600), (3600, 7300)]
    gaps = M.tick_gaps(df, 60).collect()
    assert sorted(r.gap_seconds for r in gaps) == [90.0, 3499.0, 3700.0]


def test_partition_load_matches_python(spark, small_dir):
    rows = pq.read_table(os.path.join(small_dir, "tick_records.parquet")).to_pylist()
    got = {r.partition: r for r in M.partition_load(tick_records(spark, small_dir)).collect()}
    by = defaultdict(list)
    for r in rows:
        by[r["partition"]].append(r)
    for p, rs in by.items():
        pos = {r["offset"]: r for r in rs}
        seen = defaultdict(int)
        for r in pos.values():
            seen[(r["key"], r["value"])] += 1
        keys = defaultdict(int)
        for r in pos.values():
            if r["key"] is not None:
                keys[r["key"]] += 1
        g = got[p]
        assert (g.records, g.positions, g.landed_twice) == (len(rs), len(pos), len(rs) - len(pos))
        assert g.resent == sum(n - 1 for n in seen.values())
        assert g.distinct_keys == len(keys)
        assert math.isclose(g.top_key_share, max(keys.values()) / len(pos))


def test_quantiles_within_rank_tolerance(spark, small_dir):
    enriched = T.enrich_ticks(T.dedup_ticks(T.clean_ticks(T.parse_tick_records(tick_records(spark, small_dir)))))
    hour = F.date_trunc("hour", "ingestion_time")
    values = defaultdict(list)
    for r in enriched.select("product_id", hour.alias("h"), "latency_seconds").collect():
        values[(r.product_id, r.h)].append(r.latency_seconds)
    for r in M.latency_quantiles(enriched).collect():
        vals = sorted(values[(r.product_id, r.hour_start)])
        n = len(vals)
        assert r.ticks == n and r.p50 <= r.p95 <= r.p99
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n, (vals, q, got)


def test_distinct_products_exact_when_small(spark, small_dir):
    cleaned = T.clean_ticks(T.parse_tick_records(tick_records(spark, small_dir)))
    exact = {
        r.h: r.n
        for r in cleaned.groupBy(F.date_trunc("hour", "ingestion_time").alias("h"))
        .agg(F.count_distinct("product_id").alias("n"))
        .collect()
    }
    for r in M.distinct_products(cleaned).collect():
        n = exact[r.hour_start]
        assert r.products == n if n < 100 else abs(r.products - n) <= 0.05 * n


def test_coverage_counts(spark, small_dir):
    recs = tick_records(spark, small_dir)
    cov = M.pipeline_counts(recs)
    totals = cov.agg(F.sum("cleaned"), F.sum("deduped"), F.sum("good")).first()
    assert totals[0] == T.clean_ticks(T.parse_tick_records(recs)).count()
    assert totals[1] == T.dedup_ticks(T.clean_ticks(T.parse_tick_records(recs))).count()
    assert totals[2] == T.good_ticks(recs).count()
