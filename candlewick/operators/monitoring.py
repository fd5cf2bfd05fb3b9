"""Feed and topic health reports: arrival, partitions, gaps, coverage, quality, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import columns as C
from candlewick.operators import ticks as T
from candlewick.operators.sequences import next_pairs

HOUR = 3600


def arrival_rate(records: DataFrame) -> DataFrame:
    """Per broker minute: records, parsed ticks, worst latency, late ticks, partitions."""
    parsed = T.with_tick_fields(
        records, T.decode_text("value"), ["partition", "broker_time"]
    ).select("partition", "broker_time", "event_time")
    latency = C.epoch_seconds_fraction("broker_time", "event_time")
    return parsed.groupBy(C.truncate_to("broker_time", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("event_time").alias("parsed"),
        F.max(latency).alias("max_latency_seconds"),
        F.count_if(latency >= 30).alias("late_30"),
        F.count_distinct("partition").alias("partitions"),
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Per topic partition: volume, distinct positions, copies, resends, key skew, bounds."""
    bounds = [
        F.min("first_broker_time").alias("first_broker_time"),
        F.max("last_broker_time").alias("last_broker_time"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
    ]
    # A digest stands for each message, and copies of a position are equal, so each step
    # aggregates the one before and no partition's or key's rows meet in one task.
    positions = records.groupBy("partition", "offset", "key", F.sha2("value", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    messages = positions.withColumns({"min_offset": F.col("offset"), "max_offset": F.col("offset")}).groupBy(
        "partition", "key", "digest"
    ).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("positions"), *bounds)
    keys = messages.groupBy("partition", "key").agg(
        F.sum("records").alias("records"),
        F.sum("positions").alias("positions"),
        F.sum(F.col("positions") - 1).alias("resent"),
        *bounds,
    )
    out = keys.groupBy("partition").agg(
        F.sum("records").alias("records"),
        F.sum("positions").alias("positions"),
        F.sum("resent").alias("resent"),
        F.count("key").alias("distinct_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("positions"))).alias("_top"),
        *bounds,
    )
    return out.select(
        "partition",
        "records",
        "positions",
        (F.col("records") - F.col("positions")).alias("landed_twice"),
        "resent",
        "distinct_keys",
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("positions")).alias("top_key_share"),
        "first_broker_time",
        "last_broker_time",
        "min_offset",
        "max_offset",
    )


def offset_gaps(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Missing offset ranges inside each partition, with the broker times around them."""
    pairs = next_pairs(
        records.select("partition", "offset", "broker_time"),
        ["partition"],
        "offset",
        F.floor(F.col("offset") / F.lit(bucket_size)),
        carry=["broker_time"],
    )
    gaps = pairs.filter(F.col("next_offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("prev_offset") - 1).alias("missing"),
        F.col("prev_broker_time").alias("before_time"),
        F.col("next_broker_time").alias("after_time"),
    )


def tick_gaps(good: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Silences per product: consecutive good-tick times more than the threshold apart."""
    pairs = next_pairs(
        good.select("product_id", "event_time"),
        ["product_id"],
        "event_time",
        C.truncate_to("event_time", HOUR),
    )
    gap = C.epoch_seconds_fraction("next_event_time", "prev_event_time")
    return pairs.filter(gap > F.lit(float(threshold_seconds))).select(
        "product_id",
        F.col("prev_event_time").alias("gap_start"),
        F.col("next_event_time").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def symbol_variants(records: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each raw product spelling, its normalised id, and whether that is a known product."""
    raw = (
        T.parse_tick_records(records)
        .filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("raw_product_id"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("normalised", C.normalize_symbol("raw_product_id"))
    )
    listed = (
        symbols.select(F.col("product_id").alias("normalised"), F.lit(True).alias("_k"), "subscribed")
    )
    return raw.join(listed, "normalised", "left").select(
        "raw_product_id",
        "normalised",
        "records",
        F.coalesce(F.col("_k"), F.lit(False)).alias("known"),
        "subscribed",
    )


def pipeline_counts(records: DataFrame) -> DataFrame:
    """Per normalised product: cleaned, deduplicated and good tick counts, in one pass.

    Marks the first arrival of each tick instead of filtering, so the three
    stage counts come from a single shuffle and aggregation.
    """
    cleaned = T.clean_ticks(T.parse_tick_records(records))
    w = Window.partitionBy("product_id", "event_time", "price").orderBy(
        "ingestion_time", "partition", "offset"
    )
    marked = T.enrich_ticks(cleaned.withColumn("_first", F.row_number().over(w) == 1))
    return marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if("_first").alias("deduped"),
        F.count_if(F.col("_first") & T.passes_gate()).alias("good"),
    )


def symbol_coverage(records: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per listed product (and unlisted seen ones): ticks per stage and silent subscriptions."""
    counts = pipeline_counts(records)
    listed = symbols.select("product_id", F.lit(True).alias("in_list"), "subscribed", "status")
    joined = listed.join(counts, "product_id", "full")
    good = F.coalesce(F.col("good"), F.lit(0))
    return joined.select(
        "product_id",
        F.coalesce(F.col("in_list"), F.lit(False)).alias("in_list"),
        "subscribed",
        "status",
        F.coalesce(F.col("cleaned"), F.lit(0)).alias("cleaned"),
        F.coalesce(F.col("deduped"), F.lit(0)).alias("deduped"),
        good.alias("good"),
        (F.coalesce(F.col("subscribed"), F.lit(False)) & (good == 0)).alias("silent"),
    )


def quality_tiers(enriched: DataFrame) -> DataFrame:
    """Per product and event hour: ticks per quality score, flagged, passing the gate."""
    score = F.col("quality_score")
    return enriched.groupBy("product_id", C.truncate_to("event_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(score == 100).alias("score_100"),
        F.count_if(score == 80).alias("score_80"),
        F.count_if(score == 50).alias("score_50"),
        F.count_if(score == 0).alias("score_0"),
        F.count_if("is_suspicious_spread").alias("flagged"),
        F.count_if(T.passes_gate()).alias("passed"),
    )


def suspicious_spreads(enriched: DataFrame) -> DataFrame:
    """Per product with flagged ticks: how many, the worst spread %, when, and the share."""
    flag = F.col("is_suspicious_spread")
    agg = enriched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(flag).alias("flagged"),
        F.max(F.when(flag, F.col("spread_pct"))).alias("max_spread_pct"),
        F.min(F.when(flag, F.col("event_time"))).alias("first_event_time"),
        F.max(F.when(flag, F.col("event_time"))).alias("last_event_time"),
    )
    return agg.filter(F.col("flagged") > 0).select(
        "product_id",
        "flagged",
        "max_spread_pct",
        "first_event_time",
        "last_event_time",
        (F.col("flagged") / F.col("_all")).alias("share_flagged"),
    )


def latency_profile(enriched: DataFrame) -> DataFrame:
    """Per product and arrival hour: latency mean and extremes, shares over the limits."""
    lat = F.col("latency_seconds")
    return enriched.groupBy(
        "product_id", C.truncate_to("ingestion_time", HOUR).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg(lat).alias("mean_latency"),
        F.min(lat).alias("min_latency"),
        F.max(lat).alias("max_latency"),
        F.count_if(lat >= 5).alias("over_5"),
        F.count_if(lat >= 10).alias("over_10"),
        F.count_if(lat >= 30).alias("over_30"),
        F.count_if(lat < 0).alias("negative"),
    )


# Relative rank accuracy of the quantile sketch: 1 / 10,000 of the group.
QUANTILE_ACCURACY = 10_000


def latency_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 of latency per product and arrival hour."""
    q = F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy)
    agg = enriched.groupBy(
        "product_id", C.truncate_to("ingestion_time", HOUR).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
    return agg.select(
        "product_id",
        "hour_start",
        "ticks",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def spread_quantiles(good: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of spread % per product over good ticks."""
    q = F.percentile_approx("spread_pct", [0.5, 0.9, 0.99], accuracy)
    agg = good.groupBy("product_id").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
    return agg.select(
        "product_id",
        "ticks",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# HyperLogLog sketch size (log2 of registers); about 1% relative error, and
# exact while an hour has few distinct products.
HLL_LG_K = 14


def distinct_products(cleaned: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct normalised products per arrival hour, from mergeable sketches."""
    agg = cleaned.groupBy(C.truncate_to("ingestion_time", HOUR).alias("hour_start")).agg(
        F.hll_sketch_agg("product_id", lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "hour_start", F.hll_sketch_estimate("_sketch").alias("products"), "records"
    )
