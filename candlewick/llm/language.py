"""Language identification with one Bloom filter whose slots hold a bit for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.textblocks import IS_DIGIT, IS_UPPER, IS_WORD, Block, blocks, lowered, mix
from candlewick.sources.tables import read_table

UNKNOWN = "und"
#: Expected number of texts of each language that the filter learns from, chosen by a hash of the id. Of a rarer one it learns from all.
TRAIN_ROWS = 8_000
#: An n-gram belongs to a language if it makes up this share of the language's n-grams or more.
#: At most 1 / MIN_SHARE n-grams a language reach it, so the filter's load is bounded.
MIN_SHARE = 2e-5
SLOTS = 1 << 19
HASHES = 2
#: Languages in one word of the filter; further ones take further words.
WORD_LANGUAGES = 64

#: Letters stay; every other ASCII byte is a word boundary.
_LETTERS = np.where(IS_WORD & ~IS_DIGIT, np.arange(256), 32).astype(np.uint8)


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of each run of four bytes, words being parted by one space."""
    data = _LETTERS[lowered(block.data)]
    keep = (data != 32) | np.r_[True, data[:-1] != 32]
    bounds = np.r_[0, np.cumsum(keep)][np.r_[block.starts, block.ends[-1:]]]
    data = data[keep].astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    code = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    at = np.arange(len(code))
    text = np.repeat(np.arange(len(block)), np.diff(bounds))[: len(code)]
    whole = at + 4 <= bounds[text + 1]
    return text[whole], code[whole]


@dataclass
class LanguageFilter:
    """``slots`` holds a bit for each language at each position of the filter, 64 languages to a row."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, lang: np.ndarray, languages: list[str], slots: int = SLOTS) -> LanguageFilter:
        """The filter of the n-grams ``grams``, each typical of the language with the number beside it."""
        table = np.zeros((-(-len(languages) // WORD_LANGUAGES), slots), np.uint64)
        bits = np.uint64(1) << (lang % WORD_LANGUAGES).astype(np.uint64)
        for at in cls._positions(grams, slots):
            np.bitwise_or.at(table, (lang // WORD_LANGUAGES, at), bits)
        return cls(languages, table)

    @staticmethod
    def _positions(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        code = mix(grams)
        for k in range(HASHES):
            yield (code >> np.uint64(32 * k) & np.uint64(slots - 1)).astype(np.int64)

    def shares(self, block: Block) -> np.ndarray:
        """For each text and language, the share of n-grams in it, less the filter's false positives."""
        text, grams = ngrams(block)
        places = list(self._positions(grams, self.slots.shape[1]))
        n = np.maximum(np.bincount(text, minlength=len(block)), 1)
        out = np.zeros((len(block), len(self.languages)))
        for k in range(len(self.languages)):
            word, bit = self.slots[k // WORD_LANGUAGES], np.uint64(1 << k % WORD_LANGUAGES)
            if k % WORD_LANGUAGES == 0:
                found = np.bitwise_and.reduce([word[at] for at in places])
            false = ((word & bit) != 0).mean() ** HASHES
            hits = np.bincount(text[(found & bit) != 0], minlength=len(block)) / n
            out[:, k] = np.clip((hits - false) / (1 - false), 0, 1)
        return out


def learn(texts: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageFilter:
    """The filter of the n-grams typical of each ``lang`` in ``texts`` (doc_id, text, lang).

    Learns from about ``train_rows`` texts of each language, so a rare one is learnt as well.
    Spark counts n-grams; only those frequent in a language, a bounded number, reach the driver.
    """
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = texts.groupBy("lang").agg(F.count("*").alias("rows"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("rows") < train_rows * 1_000_000
    texts = texts.join(F.broadcast(sizes), "lang").where(drawn)  # a row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_pylist()
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            lang = np.array([known[x] for x in names])
            for row, block in blocks(batch.column(0)):
                text, grams = ngrams(block)
                keys, n = np.unique(lang[row + text].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
                langs = pa.array(list(known), pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([langs, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * MIN_SHARE).select("lang", "gram").toPandas()
    counts.unpersist()
    languages = sorted(rows["lang"].unique())
    number = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(rows["gram"].to_numpy(np.uint64), number, languages)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    A null text, one without a letter, or a model without languages gives ``und`` and 0.
    On equal shares the language that comes first by name wins. Repeated rows give equal rows, an
    empty table none. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        ascii_letter = IS_UPPER | IS_UPPER[np.arange(256) & 0xDF] & (np.arange(256) < 128)
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                letters = block.per_text(ascii_letter[block.data]) > 0
                for i in np.flatnonzero(~letters & (block.per_text(block.data > 127) > 0)):
                    letters[i] = any(map(str.isalpha, block.data[block.starts[i] : block.ends[i]].tobytes().decode()))
                shares = np.c_[model.shares(block), np.zeros(len(block))]
                best = np.where(letters, shares[:, : max(len(model.languages), 1)].argmax(1), len(model.languages))
                score = shares[np.arange(len(block)), best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
