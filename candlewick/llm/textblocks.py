"""Whole texts of an Arrow batch as numpy arrays: bytes, word hashes and sums per text.

A batch is cut into blocks of about a megabyte, so memory stays bounded whatever
the batch size; a longer text forms a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

IS_UPPER = np.zeros(256, bool)
IS_UPPER[ord("A") : ord("Z") + 1] = True
IS_DIGIT = np.zeros(256, bool)
IS_DIGIT[ord("0") : ord("9") + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[IS_UPPER] += 32
#: Letters a-z and A-Z, digits, and every byte of a character beyond ASCII.
IS_WORD = IS_UPPER | IS_DIGIT
IS_WORD[ord("a") : ord("z") + 1] = True
IS_WORD[128:] = True


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z and the capital letters À to Þ in lower case."""
    out = LOWER[data]
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit integer (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(256))


class Block:
    """Consecutive texts: ``data`` holds their bytes, text i being ``data[starts[i]:ends[i]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.starts, self.ends = data, bounds[:-1], bounds[1:]

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The number of set flags, one flag per byte, in each text."""
        at = np.flatnonzero(flags)
        return np.searchsorted(at, self.ends) - np.searchsorted(at, self.starts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's text number, first byte, size in bytes and 64-bit hash, letter case aside."""
        inside = IS_WORD[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True  # a word ends where its text ends
        before, after = np.r_[False, inside], np.r_[inside, False]
        first = np.flatnonzero(after & (~before | edge))
        last = np.flatnonzero(before & (~after | edge))
        codes = BYTE_HASH[lowered(self.data)]
        total = np.r_[np.uint64(0), np.cumsum(codes)]
        codes *= np.arange(len(codes), dtype=np.uint64)
        placed = np.r_[np.uint64(0), np.cumsum(codes)]
        sums = total[last] - total[first]
        order = placed[last] - placed[first] - sums * first.astype(np.uint64)
        text = np.searchsorted(self.ends, first, side="right")
        return text, first, last - first, mix(sums ^ mix(order))


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """The texts of an Arrow string column as blocks, each with its first row's number; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, Block(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes that ``Block.words`` gives to these single words, in order."""
    return np.concatenate([b.words()[3] for _, b in blocks(pa.array(words, pa.string()))])
