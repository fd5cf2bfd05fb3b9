"""Feed jobs: route raw exchange lines, report on them, publish tick records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as K
from candlewick.operators import feed as FD
from candlewick.functions import columns as C
from candlewick.operators import ticks as T
from candlewick.operators import trades as TR
from candlewick.plans.ticks import gated_ticks, publish_candles
from candlewick.session import new_run_dir
from candlewick.sources import sinks
from candlewick.sources.tables import feed_messages, symbols


def feed_message_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message labelled ticker, subscriptions, error or ignored."""
    return FD.route_messages(feed_messages(spark, data_dir))


def feed_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection and route: message counts and time span."""
    return FD.route_counts(feed_message_routes(spark, data_dir))


def feed_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange errors by message and reason."""
    return FD.error_summary(feed_message_routes(spark, data_dir))


def feed_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection, the products confirmed on the ticker channel vs the product list."""
    return FD.subscriptions(feed_messages(spark, data_dir), symbols(spark, data_dir))


def feed_ticks_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: ticker messages kept and the reasons the rest were dropped."""
    return FD.ticker_quality(feed_messages(spark, data_dir), symbols(spark, data_dir))


def feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed tick records from the feed lines (not written)."""
    return FD.feed_ticks(feed_messages(spark, data_dir), symbols(spark, data_dir))


def report_events(spark: SparkSession, data_dir: str, path: str | None = None, run_id: int = 0) -> DataFrame:
    """Write subscription confirmations, and errors with message and reason, to a table of events."""
    path = path or f"{new_run_dir(spark, 'feed_events')}/events"
    return sinks.write_run(FD.feed_events(feed_messages(spark, data_dir)), path, run_id)


def feed_to_candles(
    spark: SparkSession,
    data_dir: str,
    serving_path: str | None = None,
    history_path: str | None = None,
    events_path: str | None = None,
    run_id: int = 0,
) -> DataFrame:
    """Build candles straight from feed lines and write serving, history and event tables; return the serving table."""
    root = new_run_dir(spark, "feed_candles")
    report_events(spark, data_dir, events_path, run_id)
    ticks = T.clean_ticks(FD.arrived_ticks(feed_messages(spark, data_dir), symbols(spark, data_dir)))
    good = T.gate_ticks(T.enrich_ticks(T.dedup_ticks(ticks)))
    return publish_candles(K.candle_table(good), serving_path or f"{root}/serving", history_path or f"{root}/history", run_id)


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trades(feed_messages(spark, data_dir), symbols(spark, data_dir))


def trade_candles(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Candles of single trades: true open and close, traded volume and its mean price."""
    return TR.trade_candles(_trades(spark, data_dir), seconds)


def trade_markouts(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Per product and side: how far the market moved after each trade, with good ticks of the topic as quotes."""
    return TR.markouts(_trades(spark, data_dir), gated_ticks(spark, data_dir), seconds)


def feed_to_topic(
    spark: SparkSession, data_dir: str, topic_path: str | None = None, run_id: int = 0, events_path: str | None = None
) -> DataFrame:
    """Publish feed ticks as keyed JSON records to a folder, and report events; return the ticks written.

    The records (``key``, ``value``) are what a Kafka sink receives.
    """
    path = topic_path or f"{new_run_dir(spark, 'feed_topic')}/records"
    report_events(spark, data_dir, events_path, run_id)
    ticks = feed_ticks(spark, data_dir)
    framed = sinks.tick_records_frame(ticks)
    rows = framed.select("msg_id", "key", "value", *[c for c in ticks.columns if c not in ("msg_id", "key")])
    return sinks.write_run(rows, path, run_id).select(*ticks.columns)


def tick_json_roundtrip(spark: SparkSession, data_dir: str, topic_path: str | None = None, run_id: int = 0) -> DataFrame:
    """Write feed ticks as topic records, read them back with the tick parser, compare."""
    path = topic_path or f"{new_run_dir(spark, 'roundtrip')}/records"
    ticks = feed_ticks(spark, data_dir)
    written = sinks.write_run(sinks.tick_records_frame(ticks).select("msg_id", "key", "value"), path, run_id)
    back = T.with_tick_fields(written, T.decode_text("value"), ["msg_id"])
    back = back.select("msg_id", *[F.col(c).alias("_r_" + c) for c in back.columns if c != "msg_id"])
    joined = ticks.join(back, "msg_id")
    same = F.lit(True)
    for c in ("product_id", "price", "bid", "ask", "volume_24h", "open_24h", "high_24h", "low_24h"):
        same = same & F.col(c).eqNullSafe(F.col("_r_" + c))
    written_time = C.iso_instant("event_time")
    same = same & F.col("_r_event_time").isNotNull() & F.col("_r_event_time").eqNullSafe(written_time)
    return joined.select(
        "msg_id",
        F.col("_r_product_id").alias("product_id"),
        F.col("_r_event_time").alias("event_time"),
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


_ROUTES_SQL = """
  SELECT msg_id, conn_id, received_at, type,
         CASE WHEN type IN ('ticker', 'subscriptions', 'error') THEN type ELSE 'ignored' END AS route,
         CASE WHEN type = 'error' THEN json_extract_string(line, '$.message') END AS message,
         CASE WHEN type = 'error' THEN json_extract_string(line, '$.reason') END AS reason
  FROM (
    SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                   THEN json_extract_string(line, '$.type') END AS type
    FROM feed_messages
  )
"""

# Reference SQL (DuckDB) for feed_message_routes.
FEED_MESSAGE_ROUTES_SQL = _ROUTES_SQL

# Reference SQL (DuckDB) for feed_route_counts.
FEED_ROUTE_COUNTS_SQL = f"""
SELECT conn_id, route, count(*) AS messages, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM ({_ROUTES_SQL}) GROUP BY conn_id, route
"""

# Reference SQL (DuckDB) for feed_error_summary.
FEED_ERROR_SUMMARY_SQL = f"""
SELECT message, reason, count(*) AS errors, count(DISTINCT conn_id) AS connections,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({_ROUTES_SQL}) WHERE route = 'error' GROUP BY message, reason
"""
