"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import itertools
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How the tokenizers split texts: lower-case text without its white space, and any text with its spaces.
LOWER_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACED_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Signs that Python and Arrow take for white space and the tokenizers don't; the first also marks where a text is cut.
SEPARATORS = "\x1c\x1d\x1e\x1f"
MARK = SEPARATORS[0]
#: New words after which those not met since the last such point are forgotten.
MEMORY_WORDS = 500_000
#: Bytes of text encoded at a time: more find more words repeated, and take more memory.
PORTION_BYTES = 2 << 20
#: Byte-level vocabularies write a byte that can't be printed as a letter from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _PRINTED)}
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])
ID_BYTES = 4


class Remembered(dict):
    """Values that ``make`` gives when a key is first asked for; of ``size`` new keys, those not asked for again are forgotten."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        super().__init__()
        self.make, self.size, self.earlier = make, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.earlier = self.copy()
            self.clear()
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def portions(batch: pa.RecordBatch, texts: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``size`` bytes of text, which is in column ``texts``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last


class Encoder:
    """Encodes texts as unsigned 32-bit ids, without special tokens.

    ``vocabulary`` holds the bytes of the tokenizer's file, ``memory_words`` bounds the
    words whose ids are remembered: fewer take less memory and more time.
    """

    def __init__(self, vocabulary: bytes, memory_words: int = MEMORY_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.model = self.tokenizer.model
        self.words = Remembered(self._word, memory_words)

    @classmethod
    def of_worker(cls, memory: dict, memory_words: int = MEMORY_WORDS) -> Encoder:
        """The encoder kept in ``memory``. Broadcast a dict with the ``vocabulary``: each Python worker then has one for all its tasks."""
        if "encoder" not in memory:
            memory["encoder"] = cls(memory["vocabulary"], memory_words)
        return memory["encoder"]

    def _pieces(self, text: str) -> list[str]:
        """The parts of a text across which nothing is merged."""
        raise NotImplementedError

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Each text as a list of words that can be encoded one by one. No text has a separator."""
        raise NotImplementedError

    def _word(self, word: str) -> bytes:
        pieces = self._pieces(word)
        if len(pieces) != 1:
            return b"".join(map(self.words.__getitem__, pieces))
        letters = pieces[0]
        if letters.isascii() and letters.isprintable():
            letters = letters.replace(" ", SPACE_LETTER)
        else:
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian ids of a text; a null text has none."""
        return b"".join(map(self.words.__getitem__, self._pieces(text or "")))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """What ``encode`` gives for each of ``texts``, with each distinct word looked up once."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, f"[{SEPARATORS}]")).as_py():
            return list(map(self.encode, texts.to_pylist()))
        cut = self._cut(texts)
        words = cut.flatten().dictionary_encode()
        known = pa.array(map(self.words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        ids = known.take(words.indices)
        starts = np.r_[0, np.cumsum(pc.list_value_length(cut).to_numpy())]
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in itertools.pairwise(bounds)]


class LowerCaseEncoder(Encoder):
    """For vocabularies of lower-case words: white space is dropped and never merged across."""

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() and text.isalpha():
            return [text.lower()]
        # A final sigma is lowered like any other, as the tokenizer does.
        return LOWER_PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _cut(self, texts: pa.Array) -> pa.Array:
        return pc.utf8_split_whitespace(texts)


class SpacedEncoder(Encoder):
    """For byte-level vocabularies, in which a word's piece begins with the space before it."""

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() and text[1:].isalpha() and text[0] == " ":
            return [text]
        return SPACED_PIECES.findall(text)

    def _cut(self, texts: pa.Array) -> pa.Array:
        marked = pc.replace_substring(texts, " ", MARK + " ")
        # How white space splits depends on all of it, so it is never cut.
        whole = pc.replace_substring_regex(marked, rf"([\s\v\x85\pZ]){MARK}", r"\1")
        return pc.split_pattern(whole, MARK)
