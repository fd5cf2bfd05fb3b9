"""Reading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream to read, whether it is one file or a folder of files.

    A stream takes a single file only by a pattern; this one matches no other name.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; the session is switched to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick topic as landed: partition, offset, broker_time, key, value."""
    return read_table(spark, data_dir, "tick_records")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exchange socket lines: msg_id, conn_id, received_at, line."""
    return read_table(spark, data_dir, "feed_messages")


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list."""
    return read_table(spark, data_dir, "symbols")


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned candle history, one row per emitted version."""
    return read_table(spark, data_dir, "candle_history")
