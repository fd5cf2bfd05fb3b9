"""Licence notices in texts, exact or with a few wrong letters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.textblocks import IS_WORD, LOWER
from candlewick.sources.tables import read_table

#: Phrases that state a licence outright, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Short notices that are also found with edits.
NOTICES = PHRASES | {
    "permission is hereby granted free of charge": "mit",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
}
#: Words that tell one licence from another. They must stand as they are: a letter more or less names another one.
TELLING = frozenset("mit apache 2 cc by nc gnu general lesser affero mozilla eclipse attribution noncommercial non commercial sharealike share alike".split())
#: One edit (a letter added, lost or changed) is allowed for so many letters.
LETTERS_PER_EDIT = 10

#: Bytes of words in lower case; all others become spaces.
_WORDS_ONLY = bytes(np.where(IS_WORD, LOWER, 32).astype(np.uint8))

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label: string, word: long, text: string, edits: long>>"
)


class Notice:
    """A notice with its seeds and its pattern of bounded errors.

    With e edits, one of e + 1 parts of a notice stands unchanged (the pigeonhole
    principle), so only places around an exact part need the slow search.
    """

    def __init__(self, phrase: str, label: str):
        self.label, self.plain = label, phrase.encode()
        self.edits = len(phrase) // LETTERS_PER_EDIT
        bounds = np.linspace(0, len(phrase), self.edits + 2).astype(int).tolist()
        self.seeds = [(self.plain[a:b], a) for a, b in zip(bounds, bounds[1:], strict=False)]
        self.telling = {word.encode() for word in phrase.split() if word in TELLING}
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (self.plain, self.edits))

    def find(self, text: bytes) -> Iterator[tuple[int, bytes, int]]:
        """Start, text and edits of each match in a text whose words are parted by one space."""
        starts = set()
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                starts.add(max(0, at - offset - self.edits - 1))
                at = text.find(seed, at + 1)
        done = 0
        for start in sorted(starts):
            match = self.pattern.search(text, max(start, done), start + len(self.plain) + 3 * self.edits + 3) if start + len(self.plain) > done else None
            if match and self.telling <= set(match[0].split()):
                done = match.end()
                yield match.start(), match[0], sum(match.fuzzy_counts)


def _places(text: bytes, phrase: bytes) -> list[int]:
    """Each place, counted in words, where the phrase's words stand one after the other."""
    places, sought = [], b" %b " % phrase
    at = text.find(sought)
    while at >= 0:
        places.append(text.count(b" ", 0, at))
        at = text.find(sought, at + 1)
    return places


def scan_text(text: str | None, notices: list[Notice]) -> tuple:
    """The columns of ``SCHEMA`` after doc_id, for one text."""
    words = (text or "").encode().translate(_WORDS_ONLY).split()
    line = b" %b " % b" ".join(words)
    base = {label: _places(line, phrase.encode()) for phrase, label in PHRASES.items()}
    places = [x for found in base.values() for x in found]
    exact = {label for label, found in base.items() if found}
    spans = [(n, *found) for n in notices for found in n.find(line)]
    # A notice within a longer one is only its beginning.
    spans = [x for x in spans if not any(y is not x and y[1] <= x[1] and x[1] + len(x[2]) <= y[1] + len(y[2]) and len(y[2]) > len(x[2]) for y in spans)]
    score = max([0.0, *(1.0 for _ in exact), *(1 - edits / len(n.plain) for n, _, _, edits in spans)])
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(exact)),
        ",".join(sorted(exact | {n.label for n, *_ in spans})),
        score,
        [{"label": n.label, "word": line.count(b" ", 0, at) - 1, "text": found.decode(errors="replace"), "edits": edits} for n, at, found, edits in spans],
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every whole text of ``docs`` (doc_id, text), one row for each row.

    A word is a run of letters (A-Z in lower case), digits and characters beyond ASCII.
    n_base, first_word, last_word and base_labels tell where the phrases stand word for
    word; labels adds the notices found with edits, which spans lists; score is the likeness
    of the best find (0: none). Words that tell licences apart, such as "mit" or a version
    number, must stand without an edit. Labels are distinct, sorted and joined by commas. A null text
    counts as empty; without a find the places are null and the labels empty. Repeated rows give
    equal rows, an empty table none. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notices = [Notice(phrase, label) for phrase, label in NOTICES.items()]
        names = [x.split()[0] for x in SCHEMA.split("array")[0].split(", ")]
        for batch in batches:
            rows = pd.DataFrame([scan_text(x, notices) for x in batch["text"]], columns=names[1:])
            places = {c: rows[c].astype("Int64") for c in ("first_word", "last_word")}
            yield rows.assign(doc_id=batch["doc_id"].to_numpy(), **places)[names]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, to keep out texts that can't be trained on."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("spans")
