"""Session settings the operators rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Work in UTC: candle bounds, date partitions and labels are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets
    a fresh private folder; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="candlewick-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """An unused path under the shared folder, for one job run; Spark creates it when it writes."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
