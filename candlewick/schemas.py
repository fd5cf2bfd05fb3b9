"""Schemas of the tables and wire formats the operators read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# A landed topic record: position, broker append time, raw key and value bytes.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PRICE_FIELDS: tuple[str, ...] = (
    "price",
    "bid",
    "ask",
    "volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
)

# JSON value of a tick record. event_time is read as text and parsed
# separately, so that a number or an unreadable time becomes null.
WIRE_TICK_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]
    + [T.StructField("event_time", T.StringType())]
)

TICK_COLUMNS: tuple[str, ...] = (
    "partition",
    "offset",
    "product_id",
    *PRICE_FIELDS,
    "event_time",
    "ingestion_time",
)

ENRICHED_COLUMNS: tuple[str, ...] = TICK_COLUMNS + (
    "spread",
    "spread_pct",
    "mid_price",
    "latency_seconds",
    "quality_score",
    "is_suspicious_spread",
)

# Exchange feed message fields, every one read as text.
FEED_FIELDS: tuple[str, ...] = (
    "type",
    "product_id",
    "price",
    "best_bid",
    "best_ask",
    "volume_24h",
    "open_24h",
    "high_24h",
    "low_24h",
    "time",
    "message",
    "reason",
)
FEED_MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FEED_FIELDS])
# What a ticker message tells of the trade that caused it.
TRADE_FIELDS: tuple[str, ...] = ("trade_id", "last_size", "side")
TRADE_MESSAGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in (*FEED_FIELDS, *TRADE_FIELDS)])

# Subscription confirmation: the channels and the products on each.
SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "channels",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("product_ids", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
    ]
)

CANDLE_STAT_COLUMNS: tuple[str, ...] = (
    "avg_price",
    "min_price",
    "max_price",
    "tick_count",
    "total_volume",
)

# Serving and history columns of a candle, in sink order.
CANDLE_COLUMNS: tuple[str, ...] = (
    "product_id",
    *CANDLE_STAT_COLUMNS,
    "window_start_ts",
    "window_end_ts",
    "year",
    "month",
    "day",
    "doc_id",
)

HISTORY_PARTITIONS: tuple[str, ...] = ("timeframe", "year", "month", "day")
