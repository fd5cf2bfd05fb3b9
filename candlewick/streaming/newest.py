"""A small table of each series' newest candles, kept up to date from the history stream.

The table is a few whole snapshots. Each micro-batch merges its candles into the snapshot of
the one before and writes the result over the oldest. So a retried micro-batch starts from the
same snapshot again, readers keep one that nobody touches, and nothing piles up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.history import HISTORY_COLUMNS, latest_versions
from candlewick.sources import sinks

KEEP = 200
SNAPSHOTS = 3


def newest_of_series(versions: DataFrame, keep: int = KEEP) -> DataFrame:
    """The current version of the ``keep`` candles with the latest window starts per timeframe and product."""
    latest = latest_versions(versions)
    order = Window.partitionBy("timeframe", "product_id").orderBy(F.desc("window_start_ts"), F.desc("doc_id"))
    return latest.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep).select(*HISTORY_COLUMNS)


def newest_sink(path: str, keep: int = KEEP) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that merges a micro-batch of candle versions into the table at ``path``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = newest_of_series(batch.select(*HISTORY_COLUMNS), keep)
        if batch_id > 0:
            table = batch.sparkSession.read.parquet(path)
            last = table.where((F.col("snapshot") == (batch_id - 1) % SNAPSHOTS) & (F.col("merged_batch") == batch_id - 1))
            rows = newest_of_series(rows.unionByName(last.select(*HISTORY_COLUMNS)), keep)
        written = rows.withColumns({"merged_batch": F.lit(batch_id).cast("bigint"), "snapshot": F.lit(batch_id % SNAPSHOTS)})
        sinks.overwrite_partitions(written, path, ["snapshot"])

    return merge


def start_newest_query(history: DataFrame, path: str, checkpoint: str, keep: int = KEEP, available_now: bool = False) -> StreamingQuery:
    """Keep the table at ``path`` up to date with ``history``, a stream of candle versions. Table and checkpoint belong together."""
    writer = history.writeStream.foreachBatch(newest_sink(path, keep)).option("checkpointLocation", checkpoint).queryName("newest_candles")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last micro-batch left it."""
    table = spark.read.parquet(path)
    last = table.agg(F.max("merged_batch").alias("merged_batch"))
    return table.join(F.broadcast(last), "merged_batch").select(*HISTORY_COLUMNS)
