"""Text quality: boosted trees over statistics of the whole document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.classifier import score_texts
from candlewick.llm.textblocks import IS_DIGIT, IS_UPPER, IS_WORD, Block, mix
from candlewick.sources.tables import read_table

THRESHOLD = 0.3


def document_statistics(block: Block) -> np.ndarray:
    """One row of statistics per text: size, character classes, word lengths and repetition.

    Shares are per byte or per word, so they compare across lengths; an empty text has zeros.
    """
    data, n = block.data, len(block)
    size = block.ends - block.starts
    per_byte = 1 / np.maximum(size, 1)
    text, first, _, key = block.words()
    words = np.bincount(text, minlength=n)
    per_word = 1 / np.maximum(words, 1)
    symbols = ~IS_WORD[data] & (data > 32)
    after_symbol = np.r_[False, symbols[:-1]]
    distinct = np.bincount(text[np.unique(key ^ mix(text), return_index=True)[1]], minlength=n)
    same = np.r_[False, (key[1:] == key[:-1]) & (text[1:] == text[:-1])][: len(key)]
    pair = key[1:] * np.uint64(3) ^ key[:-1]
    inside = text[1:] == text[:-1]
    pairs = np.bincount(text[1:][inside], minlength=n)
    distinct_pairs = np.bincount(text[1:][inside][np.unique((pair ^ mix(text[1:]))[inside], return_index=True)[1]], minlength=n)
    capital = np.bincount(text[IS_UPPER[data[first]]], minlength=n) if len(first) else np.zeros(n)
    columns = [
        np.log1p(size),
        np.log1p(words),
        block.per_text(IS_WORD[data]) * per_byte,
        block.per_text(IS_UPPER[data]) * per_byte,
        block.per_text(IS_DIGIT[data]) * per_byte,
        block.per_text(data > 127) * per_byte,
        block.per_text(data <= 32) * per_byte,
        block.per_text(data == 10) * per_byte,
        block.per_text((data == ord(".")) | (data == ord(","))) * per_byte,
        block.per_text(symbols & (data != ord(".")) & (data != ord(","))) * per_byte,
        block.per_text(symbols & after_symbol) * per_byte,
        block.per_text(data == ord("|")) * per_byte,
        size * per_word,
        capital * per_word,
        distinct * per_word,
        np.bincount(text[same], minlength=n) * per_word,
        distinct_pairs / np.maximum(pairs, 1),
    ]
    return np.stack(columns, 1).astype(float)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, quality).

    Nulls: a null text scores as an empty one; rows with a null label aren't learnt from.
    Repeated rows are scored once each. Other columns are ignored.
    """
    return score_texts(docs, labels, "quality", document_statistics, threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, to filter or weight training data."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
