"""Exchange feed lines -> routed messages -> keyed tick records.

Feed normalisation is stateless, one message at a time, so it runs as one
narrow stage; the only join is with the product list, which Spark broadcasts when
its files are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import columns as C
from candlewick.operators.records import with_json_object

ROUTED_TYPES: tuple[str, ...] = ("ticker", "subscriptions", "error")
# Tick fields and the feed fields they come from.
TICK_FIELD_SOURCES: tuple[tuple[str, str], ...] = (
    ("price", "price"),
    ("bid", "best_bid"),
    ("ask", "best_ask"),
    ("volume_24h", "volume_24h"),
    ("open_24h", "open_24h"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
)


def parse_feed(messages: DataFrame) -> DataFrame:
    """Each line read as one JSON object with every field as text, under ``m``."""
    return with_json_object(messages, "line", schemas.FEED_MESSAGE_SCHEMA, "m")


def route() -> Column:
    """'ticker', 'subscriptions' or 'error' when ``type`` is exactly that word, else 'ignored'."""
    t = F.col("m.type")
    expr = F.when(t == F.lit(ROUTED_TYPES[0]), ROUTED_TYPES[0])
    for name in ROUTED_TYPES[1:]:
        expr = expr.when(t == F.lit(name), name)
    return expr.otherwise("ignored")


def route_messages(messages: DataFrame) -> DataFrame:
    """Every message with its route; errors keep their message and reason."""
    parsed = parse_feed(messages).withColumn("route", route())
    is_error = F.col("route") == "error"
    return parsed.select(
        "msg_id",
        "conn_id",
        "received_at",
        F.col("m.type").alias("type"),
        "route",
        F.when(is_error, F.col("m.message")).alias("message"),
        F.when(is_error, F.col("m.reason")).alias("reason"),
    )


def route_counts(routed: DataFrame) -> DataFrame:
    """Per connection and route: messages, first and last received."""
    return routed.groupBy("conn_id", "route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def error_summary(routed: DataFrame) -> DataFrame:
    """Exchange errors by exact message and reason text."""
    return (
        routed.filter(F.col("route") == "error")
        .groupBy("message", "reason")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("conn_id").alias("connections"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def subscriptions(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per connection, the products confirmed on the ticker channel, against the product list."""
    subs = (
        with_json_object(messages, "line", schemas.SUBSCRIPTIONS_SCHEMA, "s")
        .filter(F.col("s.type") == F.lit("subscriptions"))
        .select("conn_id", "received_at", F.explode("s.channels").alias("ch"))
        .filter(F.col("ch.name") == F.lit("ticker"))
        .select("conn_id", "received_at", F.explode("ch.product_ids").alias("product_id"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("conn_id", "product_id")
        .agg(F.min("received_at").alias("confirmed_at"))
    )
    listed = symbols.select(
        "product_id", F.lit(True).alias("in_list"), F.col("subscribed").alias("subscribed")
    )
    joined = subs.join(listed, "product_id", "left")
    return joined.select(
        "conn_id",
        "product_id",
        "confirmed_at",
        F.coalesce(F.col("in_list"), F.lit(False)).alias("in_list"),
        "subscribed",
    )


def _ticker_fields(parsed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Ticker messages with the tick fields, numbers defaulted to 0.0, and the text of the fields ``also``."""
    cols = [
        "msg_id",
        "received_at",
        F.col("m.product_id").alias("product_id"),
        *[C.safe_double(F.col("m." + src)).alias(dst) for dst, src in TICK_FIELD_SOURCES],
        F.col("m.time").alias("event_time"),
        C.normalize_symbol(F.col("m.product_id")).alias("_symbol"),
        _defaulted().alias("_defaulted"),
        *[F.col("m." + name).alias(name) for name in also],
    ]
    return parsed.filter(F.col("m.type") == F.lit("ticker")).select(*cols)


def _defaulted() -> Column:
    any_default = F.lit(False)
    for _, src in TICK_FIELD_SOURCES:
        any_default = any_default | C.readable_double("m." + src).isNull()
    return any_default


def is_complete() -> Column:
    """Product and time present and non-empty, price not 0 (negative prices pass)."""
    present = F.col("product_id").isNotNull() & (F.col("product_id") != F.lit(""))
    timed = F.col("event_time").isNotNull() & (F.col("event_time") != F.lit(""))
    return present & timed & (F.col("price") != F.lit(0.0))


def _subscribed(symbols: DataFrame) -> DataFrame:
    return (
        symbols.filter(F.col("subscribed")).select(F.col("product_id").alias("_symbol"), F.lit(True).alias("_sub"))
    )


def _kept(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    return _wanted(_ticker_fields(parse_feed(messages)), symbols)


def _wanted(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    return ticks.join(_subscribed(symbols), "_symbol", "left_semi").filter(is_complete())


def trade_messages(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """The rows of ``feed_ticks`` with the message's ``trade_id``, ``last_size`` and ``side`` as text."""
    parsed = with_json_object(messages, "line", schemas.TRADE_MESSAGE_SCHEMA, "m")
    return _wanted(_ticker_fields(parsed, schemas.TRADE_FIELDS), symbols)


def arrived_ticks(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """The ticks of ``feed_ticks`` in the columns of parsed topic records.

    They arrive when their message is received, in the order of ``msg_id``.
    """
    return _kept(messages, symbols).select(
        F.lit(0).alias("partition"),
        F.col("msg_id").alias("offset"),
        "product_id",
        *schemas.PRICE_FIELDS,
        C.iso_instant("event_time").alias("event_time"),
        F.col("received_at").alias("ingestion_time"),
    )


def feed_events(messages: DataFrame) -> DataFrame:
    """What the exchange reports beside prices: subscription confirmations and errors."""
    return route_messages(messages).where(F.col("route").isin("subscriptions", "error")).drop("type")


def feed_ticks(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keyed tick records from feed lines: subscribed, complete ticker messages only.

    ``product_id`` and ``event_time`` keep the message text; ``key`` is the
    product id as UTF-8 bytes.
    """
    return _kept(messages, symbols).select(
        "msg_id",
        F.col("product_id").cast("binary").alias("key"),
        "product_id",
        *[dst for dst, _ in TICK_FIELD_SOURCES],
        "event_time",
    )


def ticker_quality(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per normalised product: ticker messages, kept, and why the rest were dropped.

    Incompleteness is tested first, then the subscription.
    """
    ticks = _ticker_fields(parse_feed(messages)).join(_subscribed(symbols), "_symbol", "left")
    complete = is_complete()
    subscribed = F.coalesce(F.col("_sub"), F.lit(False))
    kept = complete & subscribed
    return ticks.groupBy(F.coalesce(F.col("_symbol"), F.lit("")).alias("product_id")).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(kept).alias("kept"),
        F.count_if(complete & ~subscribed).alias("not_subscribed"),
        F.count_if(~complete).alias("incomplete"),
        F.count_if(kept & F.col("_defaulted")).alias("defaulted"),
    )
