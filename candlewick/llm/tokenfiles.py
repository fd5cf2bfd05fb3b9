"""Token ids of a corpus in Parquet files from which single documents, or only their sizes, can be read."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tokens import ID_BYTES, MEMORY_WORDS, SpacedEncoder, portions
from candlewick.session import new_run_dir
from candlewick.sources.tables import read_table

END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"
#: A reader that looks for some documents skips whole row groups, and within them whole pages.
ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 1_000


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS, memory_words: int = MEMORY_WORDS
) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids to ``path`` in ascending doc_id order.

    Each document ends with the id 0; a null or empty text is that id alone. Rows with the same
    id follow each other. Other columns are ignored. ``vocabulary`` is the path of the
    tokenizer's file on the driver; what ``path`` held before is replaced.

    The folder gets two tables. ``tokens`` has a row per document: doc_id, part, before (ids
    of the part's earlier documents), n_tokens and ids. Ids are dictionary-encoded, so each takes
    two bytes or less; the numbers are delta-encoded. Every page has its bounds in the
    file's page index. ``parts`` tells where each part's ids begin in the corpus.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        memory = spark.sparkContext.broadcast({"vocabulary": file.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder.of_worker(memory.value, memory_words)
        end, before = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little"), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows in portions(batch, texts=1):
                ids = [ids + end for ids in encoder.encode_all(rows.column(1))]
                bounds = np.r_[0, np.cumsum([len(x) // ID_BYTES for x in ids])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = [rows.column(0), pa.array(np.full(len(rows), part), pa.int32()), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", F.xxhash64("text"))
    encoded = rows.mapInArrow(encode, "doc_id long, part int, before long, n_tokens long, ids array<int>")
    options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": PAGE_BYTES,
        "parquet.page.row.count.limit": page_rows,
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true",
        "compression": "zstd",
    }
    encoded.write.mode("overwrite").options(**options).parquet(f"{path}/tokens")
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    sizes["start"] = sizes["n"].cumsum() - sizes["n"]
    parts = spark.createDataFrame(sizes[["part", "start"]], "part int, start long")  # a row per file
    parts.coalesce(1).write.mode("overwrite").parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of the documents ``first`` to ``last``.

    Only the row groups and pages that can hold those documents are read, and only the
    columns that the caller goes on to use: sizes are read without the ids.
    """
    rows = spark.read.parquet(f"{path}/tokens")
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return rows.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of the documents in ``tokens``, counted and summed over the ids as they were read.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy().tolist()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[a * ID_BYTES : b * ID_BYTES]) for a, b in zip(bounds, bounds[1:], strict=False)]
            sizes = np.diff(bounds).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of every document to files; return each one's place and checksum as read back."""
    path = path or new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return checksums(read_tokens(spark, path))
