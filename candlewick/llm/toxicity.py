"""Toxicity: boosted trees over lexicon densities and signs of shouting or hiding, calibrated."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.classifier import labelled, score_texts
from candlewick.llm.textblocks import IS_UPPER, IS_WORD, Block, blocks, lowered, word_hashes
from candlewick.sources.tables import read_table

THRESHOLD = 0.5

#: Words that insult a person.
INSULTS = (
    "ass asshole bastard bitch bozo clown coward creep cretin degenerate dimwit dipshit douchebag dumbass dummy dunce "
    "freak fool fuckface idiot idiots imbecile jackass jerk liar loser losers lowlife maggot moron morons nitwit "
    "parasite pig prick psycho rat retard scum scumbag simpleton slob sucker twat vermin weasel weirdo wretch"
).split()
#: Words of contempt or abuse.
CONTEMPT = (
    "abysmal awful brainless contemptible crap damn despicable dirty disgrace disgraceful disgusting dumb filth filthy "
    "fuck fucking garbage gross horrible hate idiotic ignorant laughable lousy miserable moronic nasty pathetic pitiful "
    "repulsive revolting rotten rubbish shit shitty sickening stupid suck sucks trash ugly useless vile worthless"
).split()
#: Words that threaten.
THREATS = "beat burn choke destroy die hang hurt kill murder punch rape shoot slap smash stab strangle".split()
SECOND_PERSON = "you your yours yourself u ur tu te toi vous dich dir du euch ihr sie tú usted ustedes vosotros".split()
#: Characters written in place of letters to slip past word filters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
#: An ASCII word with a disguise or a mark between its letters.
DISGUISED = re.compile(rb"(?<![\w\x80-\xff])[A-Za-z@$](?:[A-Za-z]*[0134579@$!*._-])+[A-Za-z@$]+(?![\w\x80-\xff])")
NEAR_WORDS = 5
#: Bytes of a word's beginning that the learnt lexicon holds: enough to tell stems apart in any language.
STEM_BYTES = 5
#: A stem is learnt if it repeats in so many toxic texts at least, and so many times as often in them as in clean ones.
STEM_TEXTS = 4
STEM_RATIO = 6
MAX_STEMS = 5_000

_INSULTS, _CONTEMPT, _THREATS, _SECOND = (np.sort(word_hashes(x)) for x in (INSULTS, CONTEMPT, THREATS, SECOND_PERSON))
_PLAIN = frozenset(INSULTS + CONTEMPT)


def _is_in(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, keys), len(table) - 1)] == keys


def _disguised(block: Block) -> np.ndarray:
    """Lexicon words per text that are spelt with disguises, such as ``1d10t`` or ``s.c.u.m``."""
    found = np.zeros(len(block))
    for m in DISGUISED.finditer(block.data.tobytes()):
        word = m[0].decode().lower()
        plain = (re.sub(r"[^a-z]", "", word.translate(DISGUISES)), re.sub(r"[^a-z]", "", word))
        if not _PLAIN.isdisjoint(plain):
            found[np.searchsorted(block.ends, m.start(), side="right")] += 1
    return found


def stems(block: Block, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The first bytes of each word, in lower case, packed into a number."""
    data = np.r_[lowered(block.data), np.zeros(STEM_BYTES, np.uint8)]
    code = np.zeros(len(first), np.int64)
    for k in range(STEM_BYTES):
        code = code << 8 | np.where(k < size, data[first + k], 0)
    return code


def learn_stems(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Word beginnings that repeat within toxic texts far more often than within clean ones.

    They extend the lexicon to languages and slang that no fixed list covers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, block in blocks(batch.column(0)):
                text, first, size, _ = block.words()
                pairs, n = np.unique(np.stack([text, stems(block, first, size)], 1), axis=0, return_counts=True)
                text, stem = pairs[n > 1].T
                yield pa.RecordBatch.from_arrays([pa.array(stem), pa.array(toxic[row + text].astype(np.int64))], ["stem", "toxic"])

    known = labelled(docs.select(F.col("doc_id").cast("long"), "text"), labels, "toxic").select("text", F.col("label").cast("long"))
    sizes = known.groupBy("label").count().collect()
    n = {int(r["label"]): r["count"] for r in sizes}
    toxic, clean = F.sum("toxic"), F.count("*") - F.sum("toxic")
    found = (
        known.mapInArrow(count, "stem long, toxic long")
        .groupBy("stem")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
        .where((F.col("toxic") >= STEM_TEXTS) & (F.col("toxic") * n.get(0, 0) > (F.col("clean") + 0.5) * STEM_RATIO * n.get(1, 0)))
    )
    return np.sort(found.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).toPandas()["stem"].to_numpy(np.int64))


def toxicity_features(block: Block, learnt: np.ndarray) -> np.ndarray:
    """One row per text: lexicon counts and densities, insults near a second person, capitals, marks, disguises."""
    data, n = block.data, len(block)
    per_byte = 1 / np.maximum(block.ends - block.starts, 1)
    text, first, size, key = block.words()
    words = np.bincount(text, minlength=n)
    per_word = 1 / np.maximum(words, 1)
    insult, contempt, threat, second = (_is_in(key, x) for x in (_INSULTS, _CONTEMPT, _THREATS, _SECOND))
    rude = np.flatnonzero(insult | contempt)
    others = np.flatnonzero(second)
    near = np.zeros(len(rude), bool)
    if len(others):
        for side in (np.searchsorted(others, rude) - 1, np.searchsorted(others, rude)):
            other = others[np.clip(side, 0, len(others) - 1)]
            near |= (np.abs(other - rude) <= NEAR_WORDS) & (text[other] == text[rude])
    per_text = lambda chosen: np.bincount(text[chosen], minlength=n)
    disguised = _disguised(block)
    marked = per_text(_is_in(stems(block, first, size), learnt)) if len(learnt) else np.zeros(n)
    any_rude = per_text(insult | contempt) + disguised
    columns = [
        any_rude,
        any_rude * per_word,
        marked,
        marked * per_word,
        per_text(insult),
        per_text(contempt),
        per_text(threat) * per_word,
        per_text(second) * per_word,
        per_text(rude[near]),
        disguised,
        np.log1p(words),
        block.per_text(IS_UPPER[data]) * per_byte,
        block.per_text((data == ord("!")) | (data == ord("?"))) * per_byte,
        block.per_text(~IS_WORD[data] & (data > 32)) * per_byte,
    ]
    return np.stack(columns, 1).astype(float)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text), learning from ``labels`` (doc_id, toxic).

    Nulls: a null text scores as an empty one; rows with a null label aren't learnt from.
    Repeated rows are scored once each. Other columns are ignored.
    """
    features = partial(toxicity_features, learnt=learn_stems(docs, labels))
    return score_texts(docs, labels, "toxic", features, threshold, calibrate=True)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, to keep abuse out of training data."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
