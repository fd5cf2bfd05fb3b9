"""Jobs over versioned candle history: serving view, audits, compaction, dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import backtest as B
from candlewick.operators import correlations as R
from candlewick.operators import history as H
from candlewick.operators import serving as S
from candlewick.session import new_run_dir
from candlewick.sources import sinks
from candlewick.sources.tables import candle_history, stream_path
from candlewick.streaming import newest as N
from candlewick.streaming.jobs import run_to_the_end

DEFAULT_AS_OF = S.DEFAULT_AS_OF


def serving_latest(spark: SparkSession, data_dir: str, timeframe: str | None = None) -> DataFrame:
    """Current version of each candle, as a serving table keyed by doc_id holds it."""
    return H.latest_versions(candle_history(spark, data_dir), timeframe).select(*H.HISTORY_COLUMNS)


# Reference SQL (DuckDB) for serving_latest over the table ``candle_history``.
SERVING_LATEST_SQL = """
SELECT timeframe, product_id, avg_price, min_price, max_price, tick_count, total_volume,
       window_start_ts, window_end_ts, year, month, day, doc_id, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY timeframe, doc_id ORDER BY batch_id DESC) AS rn
  FROM candle_history
) WHERE rn = 1
"""


def _final(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_versions(candle_history(spark, data_dir))


def history_range_scan(
    spark: SparkSession,
    data_dir: str,
    timeframe: str = "1m",
    products: Sequence[str] | None = None,
    from_ts: str | None = None,
    to_ts: str | None = None,
) -> DataFrame:
    """Final candles of chosen products and timeframe with window start in [from_ts, to_ts)."""
    return H.range_scan(candle_history(spark, data_dir), timeframe, products, from_ts, to_ts)


def candle_rollup(
    spark: SparkSession, data_dir: str, source_timeframe: str = "15m", target_minutes: int = 60
) -> DataFrame:
    """Final candles of one timeframe rolled up into longer windows per product."""
    hist = candle_history(spark, data_dir)
    return H.rollup(H.latest_versions(hist, source_timeframe), source_timeframe, target_minutes)


# Reference SQL (DuckDB) for candle_rollup with the defaults (15m into 60 minutes).
CANDLE_ROLLUP_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timeframe, doc_id ORDER BY batch_id DESC) AS rn
    FROM candle_history WHERE timeframe = '15m'
  ) WHERE rn = 1
), b AS (
  SELECT *, time_bucket(INTERVAL 60 MINUTE, strptime(window_start_ts, '%Y-%m-%dT%H:%M:%S')) AS ws
  FROM latest
)
SELECT product_id, strftime(ws, '%Y-%m-%dT%H:%M:%S') AS window_start_ts,
       strftime(ws + INTERVAL 60 MINUTE, '%Y-%m-%dT%H:%M:%S') AS window_end_ts,
       sum(avg_price * tick_count) / sum(tick_count) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price,
       sum(tick_count) AS tick_count, sum(total_volume) AS total_volume, count(*) AS candles
FROM b GROUP BY product_id, ws
"""


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final candles as unbroken series: windows without ticks carry the last price."""
    return H.fill_gaps(_final(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str, min_hours: int = R.MIN_HOURS, hourly_path: str | None = None) -> DataFrame:
    """Correlation of the hourly price moves of each two products, from one-minute candles.

    Hourly prices are written first, as the number of their products decides how the pairs are divided.
    """
    path = hourly_path or f"{new_run_dir(spark, 'correlations')}/hourly"
    hourly = sinks.write_run(R.hourly_prices(H.latest_versions(candle_history(spark, data_dir), "1m")), path, 0)
    products = hourly.select("product_id").distinct().count()
    return R.return_correlations(hourly, 1 + products // R.BLOCK, min_hours)


# Reference SQL (DuckDB) for return_correlations with the defaults.
RETURN_CORRELATIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY batch_id DESC) AS rn
    FROM candle_history WHERE timeframe = '1m'
  ) WHERE rn = 1 AND isfinite(avg_price) AND avg_price > 0
), ended AS (
  SELECT *, epoch(strptime(window_end_ts, '%Y-%m-%dT%H:%M:%S')) AS ended_at FROM latest
), hourly AS (
  SELECT product_id, CAST(ceil(ended_at / 3600) AS BIGINT) AS hour, arg_max(avg_price, ended_at) AS price FROM ended GROUP BY ALL
), hours AS (
  SELECT product_id, unnest(range(min(hour), max(hour) + 1)) AS hour FROM hourly GROUP BY product_id
), prices AS (
  SELECT product_id, hour, last_value(price IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY hour) AS price
  FROM hours LEFT JOIN hourly USING (product_id, hour)
), returns AS (
  SELECT product_id, hour, ln(price / lag(price) OVER (PARTITION BY product_id ORDER BY hour)) AS move FROM prices
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS hours,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.product_id < b.product_id
WHERE a.move IS NOT NULL AND b.move IS NOT NULL
GROUP BY ALL HAVING count(*) >= 12
"""


def candle_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range of every final candle, absolute and as a percentage of its average."""
    return S.candle_ranges(_final(spark, data_dir))


def candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final candle up or down against the previous candle of its product and timeframe."""
    return S.candle_direction(_final(spark, data_dir))


CANDLE_DIRECTION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timeframe, doc_id ORDER BY batch_id DESC) AS rn
    FROM candle_history
  ) WHERE rn = 1
)
SELECT timeframe, doc_id, product_id, window_start_ts, avg_price,
       lag(avg_price) OVER w AS prev_avg_price,
       coalesce(avg_price >= lag(avg_price) OVER w, true) AS is_up
FROM latest
WINDOW w AS (PARTITION BY timeframe, product_id ORDER BY window_start_ts)
"""


def candle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final candles formatted for display."""
    return S.candle_report(_final(spark, data_dir))


def most_active_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per hour, the ten products with the most ticks in final one-minute candles."""
    return S.most_active(H.latest_versions(candle_history(spark, data_dir), "1m"), top)


MOST_ACTIVE_PRODUCTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timeframe, doc_id ORDER BY batch_id DESC) AS rn
    FROM candle_history WHERE timeframe = '1m'
  ) WHERE rn = 1
), per AS (
  SELECT substr(window_start_ts, 1, 13) || ':00:00' AS hour_start, product_id,
         sum(tick_count) AS ticks, count(*) AS candles
  FROM latest GROUP BY 1, 2
)
SELECT * FROM (
  SELECT hour_start,
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY ticks DESC, product_id) AS INTEGER) AS rank,
         product_id, ticks, candles
  FROM per
) WHERE rank <= 10
"""


def history_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candle: versions, retry copies, batch range, final count, monotone growth."""
    return H.version_audit(candle_history(spark, data_dir))


def timeframe_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and quarter hour, whether 1m, 5m and 15m tick counts agree."""
    return H.timeframe_consistency(_final(spark, data_dir))


def history_retry_cleanup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write history with each version exactly once to a new table, same layout."""
    path = output_path or f"{new_run_dir(spark, 'history_cleanup')}/history"
    cleaned = H.distinct_versions(candle_history(spark, data_dir)).select(*H.HISTORY_COLUMNS)
    sinks.write_dated(cleaned, path)
    return spark.read.parquet(path).select(*H.HISTORY_COLUMNS)


def history_compaction(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one final candle per window into a new date-partitioned table.

    Rewrites every date present, so a rerun replaces its own output.
    """
    path = output_path or f"{new_run_dir(spark, 'history_compaction')}/history"
    final = H.final_candles(candle_history(spark, data_dir))
    sinks.write_dated(final, path)
    return spark.read.parquet(path).select("timeframe", *schemas.CANDLE_COLUMNS)


def history_by_product(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rewrite the final candles so that one product's can be read without the rest; return what each product has."""
    path = output_path or f"{new_run_dir(spark, 'history_by_product')}/history"
    sinks.write_by_product(_final(spark, data_dir).select("timeframe", *schemas.CANDLE_COLUMNS), path)
    return H.product_catalogue(spark.read.parquet(path))


def newest_candles(spark: SparkSession, data_dir: str, keep: int = N.KEEP, root: str | None = None) -> DataFrame:
    """Keep a table of each series' newest candles from the history, read as a stream; return the table.

    Dashboards then read that table instead of the whole history. On the same ``root`` the job resumes.
    """
    root = root or new_run_dir(spark, "newest_candles")
    schema = candle_history(spark, data_dir).schema
    stream = spark.readStream.schema(schema).parquet(stream_path(data_dir, "candle_history"))
    run_to_the_end([N.start_newest_query(stream, f"{root}/newest", f"{root}/checkpoint", keep, available_now=True)])
    return N.read_newest(spark, f"{root}/newest")


def candle_backtest(spark: SparkSession, data_dir: str, timeframe: str = "1m", fast: int = B.FAST, slow: int = B.SLOW) -> DataFrame:
    """Per product, the outcome of a moving-average strategy on past candles, against simply holding the product."""
    return B.moving_average_backtest(H.latest_versions(candle_history(spark, data_dir), timeframe), fast, slow)


def candle_update_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successive version of a candle: up or down against the previous version."""
    return H.update_direction(candle_history(spark, data_dir))


CANDLE_UPDATE_DIRECTION_SQL = """
WITH v AS (SELECT DISTINCT timeframe, doc_id, batch_id, avg_price, tick_count FROM candle_history)
SELECT timeframe, doc_id, batch_id, avg_price,
       lag(avg_price) OVER w AS prev_avg_price,
       coalesce(avg_price >= lag(avg_price) OVER w, true) AS is_up,
       tick_count - coalesce(lag(tick_count) OVER w, 0) AS tick_delta
FROM v WINDOW w AS (PARTITION BY timeframe, doc_id ORDER BY batch_id)
"""


def dashboard_chart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    product: str | None = None,
    timeframe: str | None = None,
) -> DataFrame:
    """Chart bars per product and timeframe over the two hours up to ``as_of``."""
    hist = S.in_lookback(candle_history(spark, data_dir), as_of, product=product, timeframe=timeframe)
    return S.chart_bars(H.latest_versions(hist), as_of, product, timeframe)


def dashboard_stats(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest-candle statistics per product and timeframe at ``as_of``."""
    hist = S.in_lookback(candle_history(spark, data_dir), as_of)
    return S.latest_stats(H.latest_versions(hist), as_of)


def dashboard_ladder(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ten newest candles per series as five ask and five bid levels."""
    hist = S.in_lookback(candle_history(spark, data_dir), as_of)
    return S.price_ladder(H.latest_versions(hist), as_of)


def ladder_spread(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest candle's high minus the sixth newest candle's low per series."""
    hist = S.in_lookback(candle_history(spark, data_dir), as_of)
    return S.ladder_spread(H.latest_versions(hist), as_of)


_LATEST_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timeframe, doc_id ORDER BY batch_id DESC) AS rn
    FROM candle_history
  ) WHERE rn = 1
"""

# Reference SQL (DuckDB) for candle_ranges.
CANDLE_RANGES_SQL = f"""
WITH latest AS ({_LATEST_SQL})
SELECT timeframe, doc_id, product_id, window_start_ts,
       max_price - min_price AS price_range,
       CASE WHEN avg_price = 0 THEN NULL
            WHEN isfinite((max_price - min_price) / avg_price) THEN round((max_price - min_price) / avg_price * 100, 3)
            ELSE 'NaN'::DOUBLE END AS price_range_pct
FROM latest
"""

# Reference SQL (DuckDB) for history_version_audit.
HISTORY_VERSION_AUDIT_SQL = """
WITH v AS (
  SELECT timeframe, doc_id, batch_id, count(*) AS n, max(tick_count) AS tick_count,
         min(min_price) AS min_price, max(max_price) AS max_price
  FROM candle_history GROUP BY ALL
), s AS (
  SELECT *, coalesce(tick_count > lag(tick_count) OVER w AND min_price <= lag(min_price) OVER w
                     AND max_price >= lag(max_price) OVER w, true) AS ok
  FROM v WINDOW w AS (PARTITION BY timeframe, doc_id ORDER BY batch_id)
)
SELECT timeframe, doc_id, count(*) AS versions, sum(n) - count(*) AS copies,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       arg_max(tick_count, batch_id) AS final_tick_count, bool_and(ok) AS monotone
FROM s GROUP BY timeframe, doc_id
"""

# Reference SQL (DuckDB) for timeframe_consistency_check.
TIMEFRAME_CONSISTENCY_CHECK_SQL = f"""
WITH latest AS ({_LATEST_SQL}), b AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, strptime(window_start_ts, '%Y-%m-%dT%H:%M:%S')) AS q FROM latest
)
SELECT product_id, strftime(q, '%Y-%m-%dT%H:%M:%S') AS window_start_ts,
       sum(tick_count) FILTER (WHERE timeframe = '1m') AS count_1m,
       sum(tick_count) FILTER (WHERE timeframe = '5m') AS count_5m,
       sum(tick_count) FILTER (WHERE timeframe = '15m') AS count_15m,
       coalesce(count_1m = count_5m AND count_5m = count_15m, false) AS consistent
FROM b GROUP BY product_id, q
"""

_IN_RANGE_SQL = f"""
  SELECT * FROM ({_LATEST_SQL})
  WHERE window_start_ts BETWEEN '2026-06-30T19:00:00' AND '2026-06-30T21:00:00'
"""

# Reference SQL (DuckDB) for ladder_spread at the default as_of.
LADDER_SPREAD_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY timeframe, product_id ORDER BY window_start_ts DESC) AS rk
  FROM ({_IN_RANGE_SQL})
)
SELECT timeframe, product_id,
       max(max_price) FILTER (WHERE rk = 1)
       - coalesce(nullif(max(min_price) FILTER (WHERE rk = 6), 0), max(min_price) FILTER (WHERE rk = 1)) AS ladder_spread
FROM r GROUP BY timeframe, product_id
"""

# Reference SQL (DuckDB) for dashboard_ladder at the default as_of.
DASHBOARD_LADDER_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY timeframe, product_id ORDER BY window_start_ts DESC) AS rk
  FROM ({_IN_RANGE_SQL})
), k AS (
  SELECT *, max(coalesce(nullif(tick_count, 0), 1)) OVER (PARTITION BY timeframe, product_id) AS m
  FROM r WHERE rk <= 10
)
SELECT timeframe, product_id, CAST(rk AS INTEGER) AS rank,
       CASE WHEN rk <= 5 THEN 'ask' ELSE 'bid' END AS side, window_start_ts,
       CASE WHEN rk <= 5 THEN max_price ELSE min_price END AS level_price, tick_count,
       CAST(round(CAST(tick_count AS DECIMAL(38, 10)) * 100 / m, 0) AS INTEGER) AS activity_pct
FROM k
"""

# Reference SQL (DuckDB) for dashboard_chart at the default as_of.
DASHBOARD_CHART_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY timeframe, product_id ORDER BY window_start_ts) AS n
  FROM ({_IN_RANGE_SQL})
), bars AS (
  SELECT timeframe, product_id,
         epoch(strptime(window_start_ts, '%Y-%m-%dT%H:%M:%S'))::BIGINT AS time,
         avg_price AS open, max_price AS high, min_price AS low, avg_price AS close
  FROM r WHERE n <= 200
)
SELECT * FROM bars
WHERE time IS NOT NULL AND time <> 0 AND high IS NOT NULL AND high <> 0 AND NOT isnan(high)
  AND low IS NOT NULL AND low <> 0 AND NOT isnan(low)
"""

# Reference SQL (DuckDB) for dashboard_stats at the default as_of.
DASHBOARD_STATS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY timeframe, product_id ORDER BY window_start_ts DESC) AS rk
  FROM ({_IN_RANGE_SQL})
), p AS (
  SELECT timeframe, product_id, avg_price AS prev FROM r WHERE rk = 2
)
SELECT r.timeframe, r.product_id, window_start_ts, avg_price AS price, max_price AS window_high,
       min_price AS window_low, total_volume, tick_count, max_price - min_price AS price_range,
       CASE WHEN avg_price = 0 THEN NULL
            WHEN isfinite((max_price - min_price) / avg_price) THEN round((max_price - min_price) / avg_price * 100, 3)
            ELSE 'NaN'::DOUBLE END AS price_range_pct,
       coalesce(avg_price >= prev, true) AS is_up
FROM r LEFT JOIN p USING (timeframe, product_id) WHERE rk = 1
"""
