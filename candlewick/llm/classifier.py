"""Training and applying a boosted-tree classifier of whole texts.

The texts are read once: their features are written as a narrow table. The trees
learn from a bounded sample of its labelled rows, then score every row of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm import boosting
from candlewick.llm.storage import stored
from candlewick.llm.textblocks import Block, blocks

#: Expected number of labelled rows that the trees learn from, chosen by a hash of the id.
TRAIN_ROWS = 20_000
#: One labelled row in so many is held out. It is never learnt from, so it measures accuracy.
FOLDS = 5


def held_out(doc_id: str = "doc_id", folds: int = FOLDS) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def feature_table(docs: DataFrame, features: Callable[[Block], np.ndarray]) -> DataFrame:
    """doc_id and the features of each text; a null text has those of an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                values = features(block)
                flat = pa.array(values.ravel(), pa.float64())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(block)), lists], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def labelled(rows: DataFrame, labels: DataFrame, label: str, count: int = TRAIN_ROWS) -> DataFrame:
    """About ``count`` of ``rows`` (doc_id, ...) that have a 0/1 label and aren't held out, with it as ``label``."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select(F.col("doc_id").cast("long"), F.col(label).alias("label"))
    share = count / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return rows.join(F.broadcast(known), "doc_id")  # about ``count`` rows at most


def training_rows(features: DataFrame, labels: DataFrame, label: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the training sample, as arrays on the driver."""
    sample = labelled(features, labels, label, count).orderBy("doc_id").toPandas()
    if sample.empty:
        return np.zeros((0, 1)), np.zeros(0)
    return np.array(sample["features"].tolist(), float), sample["label"].to_numpy(float)


def score_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: Callable[[Block], np.ndarray],
    threshold: float,
    calibrate: bool = False,
    train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """doc_id, held_out, score from 0 to 1 (higher: label 1 likelier) and predicted 0 or 1, one row per document.

    ``calibrate`` sets a quarter of the training rows aside and fits an isotonic curve
    from raw scores to the share of label 1 on them. Without usable labels, every text
    gets the same score.
    """
    table = stored(feature_table(docs, features), f"{label}-features")
    x, y = training_rows(table, labels, label, train_rows)
    aside = np.arange(len(y)) % 4 == 3 if calibrate else np.zeros(len(y), bool)
    trees = boosting.fit(x[~aside], y[~aside])
    curve = None
    if aside.any():
        raw = boosting.sigmoid(trees.log_odds(x[aside]))
        curve = boosting.isotonic(raw, y[aside])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
            score = boosting.sigmoid(trees.log_odds(rows))
            if curve is not None:
                # The raw score keeps the order of rows within one step of the curve.
                score = 0.98 * np.interp(score, *curve) + 0.02 * score
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = table.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
