"""Packing documents into training sequences with minimum bin slack."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tokens import ID_BYTES, MEMORY_WORDS, LowerCaseEncoder, portions
from candlewick.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Tokens of document ends that a task gathers before it fills sequences from them.
POOL_TOKENS = 4_000_000
VOCABULARY = "word_bpe_49k.json"
#: Pieces handed on at a time.
BATCH_PIECES = 1_000

PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)


def fullest(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, given the number there is of each.

    Bit i of ``reach`` says that some of the lengths seen so far add up to i. Adding n
    pieces of a length shifts the bits; going back through the steps gives the counts.
    """
    reach, steps = 1, []
    mask = (1 << capacity + 1) - 1
    for length in sorted((x for x in lengths if x <= capacity), reverse=True):
        left, share = min(lengths[length], capacity // length), 1
        while left and not reach >> capacity:
            taken = min(share, left)
            steps.append((reach, length, taken))
            reach |= reach << length * taken & mask
            left, share = left - taken, share * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return dict(chosen)


class Packer:
    """Fills the sequences of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, task: int, capacity: int):
        self.capacity, self.next_id = capacity, task << 40
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.tokens, self.rows = 0, []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Whole sequences are cut off at once; the rest of the document waits in the pool."""
        n = len(ids) // ID_BYTES
        whole = n - n % self.capacity
        for start in range(0, whole, self.capacity):
            self._write([(doc_id, start, ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES], n)])
        if n > whole:
            self._keep((doc_id, whole, ids[whole * ID_BYTES :], n))

    def _keep(self, piece: tuple) -> None:
        size = len(piece[2]) // ID_BYTES
        self.pool[size].append(piece)
        self.tokens += size

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.tokens -= length
        return piece

    def _cut(self, length: int, size: int) -> tuple:
        """The first ``size`` ids of a piece of ``length``; the others go back to the pool."""
        doc_id, start, ids, n = self._take(length)
        if length > size:
            self._keep((doc_id, start + size, ids[size * ID_BYTES :], n))
        return doc_id, start, ids[: size * ID_BYTES], n

    def fill(self, last: bool) -> None:
        """Fill sequences from the pool, each with the largest piece and the best company for it.

        Where no choice fits exactly, the rest of the sequence is cut from one more document.
        What then fills no sequence waits for more documents or, at the ``last`` call, goes
        into sequences whose lengths are powers of two, which need no padding.
        """
        while self.tokens >= self.capacity:
            largest = max(self.pool)
            counts = {x: len(pieces) for x, pieces in self.pool.items()}
            counts[largest] -= 1
            chosen = Counter(fullest(counts, self.capacity - largest)) + Counter({largest: 1})
            slack = self.capacity - sum(x * n for x, n in chosen.items())
            repeats = 1 if slack else min(len(self.pool[x]) // n for x, n in chosen.items())
            for _ in range(repeats):
                pieces = [self._take(x) for x, n in chosen.items() for _ in range(n)]
                if slack:  # every piece left is longer, else it would have been chosen
                    pieces.append(self._cut(max(self.pool), slack))
                self._write(pieces)
        while last and self.tokens:
            room, pieces = 1 << self.tokens.bit_length() - 1, []
            while room:
                size = min(room, max(self.pool))
                pieces.append(self._cut(max(self.pool), size))
                room -= size
            self._write(pieces)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.rows.append((doc_id, start, len(ids) // ID_BYTES, n, self.next_id, offset, ids))
            offset += len(ids) // ID_BYTES
        self.next_id += 1

    def written(self) -> Iterator[pa.RecordBatch]:
        """The pieces written since the last call. Each batch is small, and its pieces are let go before the next is made."""
        rows, self.rows = self.rows[::-1], []
        while rows:
            columns = zip(*reversed(rows[-BATCH_PIECES:]), strict=True)
            del rows[-BATCH_PIECES:]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, memory_words: int = MEMORY_WORDS) -> DataFrame:
    """Cut the token ids of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and ids as little-endian unsigned 32-bit numbers.
    Each document ends with the id 2; a null or empty text is that id alone. Every task
    packs the documents it reads, so nothing is shuffled, a common length or long text
    burdens no other task, and a task that is run again gives the same sequences, as long
    as its rows come in the same order (as from files). Repeated rows are packed as often
    as they occur. ``vocabulary`` is the path of the tokenizer's file on the driver;
    ``memory_words`` bounds the words whose ids a Python worker remembers.
    """
    with open(vocabulary, "rb") as file:
        memory = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LowerCaseEncoder.of_worker(memory.value, memory_words)
        packer = Packer(TaskContext.get().partitionId(), capacity)
        end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for part in portions(batch, texts=1):
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode_all(part.column(1)), strict=True):
                    packer.add(doc_id, ids + end)
                if packer.tokens >= POOL_TOKENS:
                    packer.fill(last=False)
                yield from packer.written()
        packer.fill(last=True)
        yield from packer.written()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, which is that of TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), vocabulary_file(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
