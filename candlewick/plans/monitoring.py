"""Monitoring jobs over the landed topic and the product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import monitoring as M
from candlewick.operators import ticks as T
from candlewick.plans import ticks as P
from candlewick.sources.tables import symbols, tick_records


def arrival_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker minute: records landed and how late they were."""
    return M.arrival_rate(tick_records(spark, data_dir))


def quality_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and hour: deduplicated ticks per quality tier, flagged and passing."""
    return M.quality_tiers(P.enrich_ticks(spark, data_dir))


def suspicious_spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: ticks flagged for a wide spread, the worst one and when."""
    return M.suspicious_spreads(P.enrich_ticks(spark, data_dir))


def latency_by_product_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and arrival hour: latency mean, extremes and shares over the limits."""
    return M.latency_profile(P.enrich_ticks(spark, data_dir))


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw product spelling in the topic and the product it normalises to."""
    return M.symbol_variants(tick_records(spark, data_dir), symbols(spark, data_dir))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: volume, repeats, key skew and bounds."""
    return M.partition_load(tick_records(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges of each topic partition."""
    return M.offset_gaps(tick_records(spark, data_dir))


def tick_gaps(spark: SparkSession, data_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Silences longer than the threshold between good ticks of a product."""
    return M.tick_gaps(P.gated_ticks(spark, data_dir), threshold_seconds)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: ticks per pipeline stage and whether a subscription is silent."""
    return M.symbol_coverage(tick_records(spark, data_dir), symbols(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency p50, p95, p99 per product and arrival hour."""
    return M.latency_quantiles(P.enrich_ticks(spark, data_dir))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread % p50, p90, p99 per product over good ticks."""
    return M.spread_quantiles(P.gated_ticks(spark, data_dir))


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct normalised products per arrival hour."""
    return M.distinct_products(T.clean_ticks(T.parse_tick_records(tick_records(spark, data_dir))))
