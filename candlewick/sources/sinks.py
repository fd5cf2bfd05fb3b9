"""Candle sinks: serving table, history table and the topic record sink.

A caller chooses the format and options of each table (``Storage``). Without a
transactional format, every write is made idempotent by dynamic partition
overwrite: a write replaces exactly the partitions it produces, so running a batch
again (a retried micro-batch or a rerun job) leaves the table as it was. Partitions
carry the micro-batch or replay id, so two batches never write the same partition.

A candle's newest version counts. A stream numbers its micro-batches from 0; replays
and corrections have numbers above all of those, so they replace what a stream wrote.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.operators.history import latest_versions

SERVING_PARTITIONS: tuple[str, ...] = ("timeframe", "batch_id")
VERSIONED_HISTORY_PARTITIONS: tuple[str, ...] = schemas.HISTORY_PARTITIONS + ("batch_id",)
# Versions from here on come from replays and corrections, not from a stream's micro-batches.
FIRST_REPLAY = 1 << 40


@dataclass(frozen=True)
class Storage:
    """How a table is stored: a format that Spark can write by partition, and its options."""

    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options)
        return (reader if schema is None else reader.schema(schema)).load(path)


PARQUET = Storage()


def replay_version(replay_id: int) -> int:
    """The version of the candles that a replay writes; a replay with a higher id replaces them."""
    return FIRST_REPLAY + int(replay_id)


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str], storage: Storage = PARQUET) -> None:
    """Write ``df`` replacing only the partitions it holds; others stay untouched."""
    (
        df.hint("rebalance", *partitions)  # few files per partition, split where one is large
        .write.format(storage.fmt)
        .options(**storage.options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .save(path)
    )


def write_run(df: DataFrame, path: str, run_id: int) -> DataFrame:
    """Write the rows of one run and return them as read back; the same run again replaces them."""
    rows = df.withColumn("run_id", F.lit(run_id))
    overwrite_partitions(rows, path, ["run_id"])
    written = df.sparkSession.read.schema(rows.schema).parquet(path)  # a run may have no rows to infer it from
    return written.where(F.col("run_id") == run_id).drop("run_id")


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to an unused path and return it as read back, so that it is worked out once however often it is used."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _versioned(candles: DataFrame, batch_id: int) -> DataFrame:
    return candles.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))


def write_serving(candles: DataFrame, path: str, batch_id: int, storage: Storage = PARQUET) -> None:
    """Upsert candles by ``doc_id``: add them as version ``batch_id``.

    Readers see the newest version of each candle (``read_serving``), which is
    what a keyed store holds after an upsert.
    """
    overwrite_partitions(_versioned(candles, batch_id), path, SERVING_PARTITIONS, storage)


def read_serving(spark: SparkSession, path: str, timeframe: str | None = None, storage: Storage = PARQUET) -> DataFrame:
    """Current candle per (timeframe, doc_id) of a serving or history table, less withdrawn ones."""
    return latest_versions(storage.read(spark, path), timeframe).where("tick_count > 0")


def merge_serving(spark: SparkSession, path: str, merged_path: str, storage: Storage = PARQUET) -> None:
    """Write the current candles of a serving table to a new one, without their earlier versions.

    Each micro-batch adds a folder to a serving table. Stop the stream, merge, and start
    it again on the new table with the same checkpoints; then the old table can go.
    """
    current = read_serving(spark, path, storage=storage)
    newest = F.max("batch_id").over(Window.partitionBy("timeframe"))
    overwrite_partitions(current.withColumn("batch_id", newest), merged_path, SERVING_PARTITIONS, storage)


def write_history(candles: DataFrame, path: str, batch_id: int, storage: Storage = PARQUET) -> None:
    """Append candles to history as version ``batch_id``, by timeframe and date.

    Writing the same batch again replaces its own partitions, so a retried
    batch leaves one copy.
    """
    overwrite_partitions(_versioned(candles, batch_id), path, VERSIONED_HISTORY_PARTITIONS, storage)


def _withdrawn(candles: DataFrame, replaced: DataFrame) -> DataFrame:
    """``candles``, and a version without ticks of each candle in ``replaced`` that isn't among them."""
    gone = replaced.join(candles.select("timeframe", "doc_id"), ["timeframe", "doc_id"], "left_anti").dropDuplicates(["timeframe", "doc_id"])
    empty = {name: F.lit(None).cast("double") for name in ("avg_price", "min_price", "max_price", "total_volume")}
    gone = gone.withColumns(empty | {"tick_count": F.lit(0).cast("bigint")})
    return candles.unionByName(gone.select(candles.columns))


def replace_history(candles: DataFrame, path: str, batch_id: int, dates: Column, storage: Storage = PARQUET) -> None:
    """Write candles as ``write_history`` does, in place of all that history holds for ``dates``.

    ``dates`` is a condition on the partition columns. Earlier versions of a candle that is
    written again are outdated by it; candles that aren't written again are withdrawn.
    """
    spark, schema, keys = candles.sparkSession, _versioned(candles, batch_id).schema, list(schemas.HISTORY_PARTITIONS)
    write = lambda rows, mode: rows.write.format(storage.fmt).options(**storage.options).mode(mode)
    write(spark.createDataFrame([], schema), "append").partitionBy(*VERSIONED_HISTORY_PARTITIONS).save(path)  # a table to read
    present = storage.read(spark, path, schema).where(dates)
    rows = _withdrawn(candles, present.where(F.col("batch_id") != batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The write replaces only partitions that get rows; others of an earlier run are replaced by empty ones.
        own = present.where(F.col("batch_id") == batch_id).select(keys).distinct()
        left = own.join(rows.select(keys).distinct(), keys, "left_anti").collect()  # at most one per timeframe and day
        write_history(rows, path, batch_id, storage)
        for row in left:
            folder = "/".join(f"{key}={row[key]}" for key in keys)
            write(spark.createDataFrame([], candles.drop(*keys).schema), "overwrite").save(f"{path}/{folder}/batch_id={int(batch_id)}")
    finally:
        rows.unpersist()


def correct_candles(
    candles: DataFrame, replaced: DataFrame, serving_path: str, history_path: str, batch_id: int, storage: Storage = PARQUET
) -> None:
    """Write ``candles`` to both tables in place of those in ``replaced``; all other candles stay as they are.

    ``replaced`` names candles by timeframe, product, window, date and ``doc_id``.
    """
    rows = _withdrawn(candles, replaced).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_serving(rows, serving_path, batch_id, storage)
        write_history(rows, history_path, batch_id, storage)
    finally:
        rows.unpersist()


def write_dated(candles: DataFrame, path: str) -> None:
    """Write final candles partitioned by timeframe and date, replacing those dates."""
    overwrite_partitions(candles, path, schemas.HISTORY_PARTITIONS)


def write_by_product(candles: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write candles so that one product's can be read without the rest, in place of what ``path`` held.

    Files are sorted by product, so a product lies in few row groups, and each row group's
    bounds and Bloom filter tell a reader whether to skip it. A product with very many
    candles spans several files.
    """
    order = ["timeframe", "product_id", "window_start_ts"]
    writer = candles.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("timeframe")
    writer.options(**{"parquet.bloom.filter.enabled#product_id": "true", "parquet.block.size": row_group_bytes}).parquet(path)


# Double fields of a tick record; a non-finite value is written as a bare
# JSON token (NaN, Infinity, -Infinity) so that it reads back as a number.
_RECORD_NUMBERS = "|".join(schemas.PRICE_FIELDS)


def tick_record_value(df: DataFrame) -> F.Column:
    """JSON text of a tick: the nine fields, numbers as JSON numbers."""
    text = F.to_json(F.struct("product_id", *schemas.PRICE_FIELDS, "event_time"))
    return F.regexp_replace(
        text, '"(' + _RECORD_NUMBERS + ')":"(NaN|Infinity|-Infinity)"', '"$1":$2'
    )


def tick_records_frame(ticks: DataFrame) -> DataFrame:
    """Keyed records (``key``, ``value`` bytes) of ticks, plus their other columns."""
    return ticks.withColumn("value", tick_record_value(ticks).cast("binary"))
