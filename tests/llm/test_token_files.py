"""Token files give back what the tokenizer makes of each text, and can be read in part."""

from __future__ import annotations

import copy
import glob
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlewick.llm import tokenfiles
from candlewick.llm.packing import vocabulary_file
from candlewick.llm.tokens import LowerCaseEncoder, SpacedEncoder, portions

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.VOCABULARY)


def tokenizer_of(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoders():
    pairs = []
    for kind, path in ((SpacedEncoder, BYTE_LEVEL), (LowerCaseEncoder, vocabulary_file())):
        with open(path, "rb") as file:
            pairs.append((kind(file.read(), memory_words=50), tokenizer_of(path)))
    return pairs


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"abZ 1'st.,\n\t éςΣ世🙂", "\x1c", "\x1f", "\x00", " ", "　", "İ", "́", "<|endoftext|>"]), max_size=30).map("".join))
def test_encoders_equal_the_tokenizer(encoders, text):
    for encoder, tokenizer in encoders:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from([*"abZ 1'st.,\n\t\x0b\x85 éςΣ世🙂", "  ", " \n ", "\u2003", "\u3000", "\xa0", "İ", "\u0301", "\x1c"]), max_size=20).map("".join), max_size=6))
def test_columns_are_encoded_like_single_texts(encoders, texts):
    for encoder, tokenizer in encoders:
        found = encoder.encode_all(pa.array(texts, pa.string()))
        assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_repeated_words_are_looked_up_once(encoders, words):
    for encoder, _ in encoders:
        asked = Counter()

        class Counted(dict):
            def __missing__(self, word):
                asked[word] += 1
                return encoder._word(word)

        encoder = copy.copy(encoder)
        encoder.words = Counted()
        encoder.encode_all(pa.array([words(50) + " "] * 40))
        assert max(asked.values()) == 1


def test_portions_hold_all_rows_in_order():
    texts = ["a" * 30, None, "b", "c" * 500, "", "d" * 60, "e" * 60, None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"]).slice(1)
    found = [x.column(0).to_pylist() for x in portions(batch, texts=1, size=100)]
    assert found == [[1, 2], [3], [4, 5], [6, 7]]
    assert list(portions(batch.slice(0, 0), texts=1)) == []


def test_round_trip_and_partial_reads(spark, words, scratch):
    texts = {i: words(5 + i % 40, i) for i in range(3000)} | {5000: None, 5001: "", 5002: words(30_000), 5003: "  two  spaces \n"}
    rows = [(i, text, 0, 0) for i, text in texts.items()] + [(7, texts[7], 1, 1)]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, part int").repartition(5)
    tokenfiles.write_tokens(docs, scratch, BYTE_LEVEL, row_group_bytes=20_000, page_rows=100)
    found = tokenfiles.checksums(tokenfiles.read_tokens(spark, scratch)).toPandas().sort_values(["doc_id", "start"])
    tokenizer = tokenizer_of(BYTE_LEVEL)
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for _, text, *_ in sorted(rows, key=lambda r: r[0])]
    assert found.doc_id.tolist() == sorted(r[0] for r in rows)
    assert found.n_tokens.tolist() == [len(x) for x in ids]
    assert found.ids_crc32.tolist() == [zlib.crc32(x.tobytes()) for x in ids]
    assert found.start.tolist() == [0, *np.cumsum([len(x) for x in ids])[:-1]]

    some = tokenfiles.read_tokens(spark, scratch, first=100, last=102).orderBy("doc_id").collect()
    assert [list(r.ids) for r in some] == [ids[i + 1].tolist() for i in (100, 101, 102)]
    plan = tokenfiles.read_tokens(spark, scratch, first=100).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,100)" in plan and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]

    files = [pq.ParquetFile(x).metadata for x in glob.glob(f"{scratch}/tokens/*.parquet")]
    assert max(x.num_row_groups for x in files) > 1
    columns = {x.row_group(0).column(i).path_in_schema: x.row_group(0).column(i) for x in files for i in range(x.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for name, c in columns.items() if "ids" not in name)
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings


def test_empty_table(spark, scratch):
    tokenfiles.write_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch, BYTE_LEVEL)
    assert tokenfiles.checksums(tokenfiles.read_tokens(spark, scratch)).count() == 0
