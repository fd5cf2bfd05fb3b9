"""Packing gives back every document; shards are even and keep equal texts together."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from candlewick.llm.packing import BATCH_PIECES, Packer, fullest, pack, vocabulary_file
from candlewick.llm.sharding import assign_shards, cuts
from candlewick.llm.tokens import LowerCaseEncoder


def test_fullest_equals_brute_force():
    lengths = {7: 2, 5: 3, 3: 1}
    pieces = [x for x, n in lengths.items() for _ in range(n)]
    sums = {sum(c) for r in range(len(pieces) + 1) for c in itertools.combinations(pieces, r)}
    for capacity in range(1, 30):
        chosen = fullest(lengths, capacity)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= capacity)
        assert all(n <= lengths[x] for x, n in chosen.items())


def test_pack_round_trip(spark, words):
    from tokenizers import Tokenizer

    texts = {1: None, 2: "", 3: words(3000), 4: "Don't stop!!'s 42 ΑΣ", 5: words(40, 1), 6: words(40, 1), 7: "\x1c a"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    rows = pack(docs, vocabulary_file(), capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary_file())
    for doc_id, text in texts.items():
        own = rows[rows.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, np.uint32) for x in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        used = own.length.sum()
        assert used == 256 or used & (used - 1) == 0


def test_full_pool_is_handed_on_in_small_batches():
    packer = Packer(0, capacity=16)
    for doc_id in range(2 * BATCH_PIECES + 5):
        packer.add(doc_id, bytes(4 * 8))
    packer.fill(last=True)
    batches = list(packer.written())
    assert len(batches) > 2 and max(map(len, batches)) <= BATCH_PIECES
    rows = [row for x in batches for row in x.to_pylist()]
    assert sorted({x["doc_id"] for x in rows}) == list(range(2 * BATCH_PIECES + 5))
    assert sum(x["length"] for x in rows) == 8 * (2 * BATCH_PIECES + 5)
    assert not list(packer.written())


def test_forgotten_words_are_encoded_again(words):
    from tokenizers import Tokenizer

    with open(vocabulary_file(), "rb") as file:
        encoder = LowerCaseEncoder(file.read(), memory_words=5)
    tokenizer = Tokenizer.from_file(vocabulary_file())
    for text in [words(4), words(9, 1), words(4), "", words(9, 2), words(9, 1), words(4)]:
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pack_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file()).count() == 0


def test_cuts_find_the_least_capacity():
    sizes = np.array([4, 1, 7, 3, 3, 9, 2, 5])
    for shards in (1, 2, 3, 5):
        splits = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sizes[a:b].sum() for a, b in itertools.pairwise([0, *s, len(sizes)])) for s in splits)
        capacity, ends = cuts(sizes, shards)
        assert capacity == best
        assert max(sizes[a:b].sum() for a, b in itertools.pairwise([0, *ends])) == best
        assert ends[-1] == len(sizes)


@pytest.mark.parametrize("copies", [1, 400])
def test_shards(spark, words, copies):
    rows = [(i, words(20 + i % 7, i)) for i in range(600)] + [(1000 + i, "one text") for i in range(copies)] + [(5000, None), (5001, "")]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    assert sorted(found.doc_id) == sorted(i for i, _ in rows)
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    total = found.groupby("shard")["size"].sum()
    assert len(total) == 5 and total.max() - total.min() < 0.05 * total.mean()


def test_shards_of_an_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
