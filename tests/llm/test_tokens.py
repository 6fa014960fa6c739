"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import time
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linewise.llm.byte_pairs import BytePairs, coder, decode_tokens, encode_texts, frequent_words, read_config, token_digests
from linewise.llm.lexicon import Lexicon, compile_lexicon
from linewise.llm.storage import RunFolder
from linewise.llm.training_order import slots, write_training_order

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def library_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_ids(text):
    return library_tokenizer().encode(text, add_special_tokens=False).ids


def test_encoding_equals_the_library():
    rng = random.Random(2)
    pieces = ["a", " ", "  ", "\n", "é", "12", "'s", "<|endoftext|>", "\t", "漢", "!", "Hello", "　", "aaaa", "р", "\u00a0", "\x1c", "\r\n", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)] + ["b" * 5000]
    pairs = BytePairs(read_config(VOCABULARY))
    for some in (texts, [t for t in texts if "<|" not in t], [None, "", None], []):
        coded = pairs.encode_all(pa.array(some, pa.string()))
        assert coded.to_pylist() == [library_ids(t or "") for t in some]
        assert pairs.decode_all(coded).to_pylist() == [t or "" for t in some]
    half = library_ids("漢")[:1]
    assert pairs.decode_all(pa.array([half, None], pa.list_(pa.int32()))).to_pylist() == ["\ufffd", ""]


def test_documents_round_trip_with_a_lexicon(spark):
    rows = [(1, "the word and the word"), (2, None), (None, ""), (2, "tail  space "), (3, "the word " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = coder(docs, read_config(VOCABULARY), 10)
    got = decode_tokens(encode_texts(docs, pairs), pairs).collect()
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t in rows)
    assert all(r.token_ids == library_ids(r.text or "") for r in got)
    assert encode_texts(docs.limit(0), coder(docs.limit(0), read_config(VOCABULARY))).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    words = {b"rating": [1], b"rate": [2, 3], b"dating": [4], b"date": [], b"": [5]}
    (tmp_path / "words").write_bytes(compile_lexicon(words.items()))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert {w: lexicon.find(w) for w in words} == words
    assert lexicon.find(b"rat") is None and lexicon.find(b"ratings") is None


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(total):
    assert sorted(slots(np.arange(total), total, 9).tolist()) == list(range(total))


def test_records_are_read_back_by_slot(spark):
    rows = [(1, list(range(25))), (2, []), (3, None), (None, [10, 10]), (1, list(range(25)))]
    index, shards = write_training_order(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), RunFolder(spark, "test"), length=8, shard_records=3, padding=0)
    records = {r.slot: np.frombuffer(bytes(r.record), "<u2").tolist() for r in shards.read(spark, 0, shards.total).collect()}
    places = index.collect()
    assert sorted(p.slot for p in places) == list(range(9)) == sorted(records)
    for p in places:
        ids = [10, 10] if p.doc_id is None else list(range(25))[8 * p.part : 8 * p.part + 8]
        assert records[p.slot] == ids + [0] * (8 - len(ids)) and p.n_tokens == len(ids)
    assert [r.slot for r in shards.read(spark, 4, 6).orderBy("slot").collect()] == [4, 5]


def test_written_shards_leave_no_shuffle_files(spark):
    def shuffled() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_"))

    rng = np.random.default_rng(1)
    tokens = spark.createDataFrame([(i, rng.integers(0, 1 << 16, 5000).tolist()) for i in range(100)], "doc_id long, token_ids array<int>")
    before = shuffled()
    _, shards = write_training_order(tokens, RunFolder(spark, "test"), shard_records=100)
    until = time.monotonic() + 20
    while (left := shuffled() - before) > 100_000 and time.monotonic() < until:
        time.sleep(0.2)
    assert shards.total == 1000 and left <= 100_000
    assert shards.read(spark, 0, 1000).select("slot").distinct().count() == 1000


def test_wide_ids_keep_their_value(spark):
    tokens = spark.createDataFrame([(1, [70_000, 3])], "doc_id long, token_ids array<int>")
    _, shards = write_training_order(tokens, RunFolder(spark, "test"), length=4, padding=0, vocabulary=100_000)
    assert np.frombuffer(bytes(shards.read(spark, 0, 1).first().record), "<u4").tolist() == [70_000, 3, 0, 0]
    with pytest.raises(Exception, match="70000"):
        write_training_order(tokens, RunFolder(spark, "test"), length=4, padding=0)


def test_no_texts_have_no_sequences(spark):
    index, shards = write_training_order(spark.createDataFrame([], "doc_id long, token_ids array<int>"), RunFolder(spark, "test"))
    assert index.count() == shards.total == 0


def test_digests(spark):
    rows = [(1, "a b<|endoftext|>"), (1, None), (None, "漢 x"), (2, ""), (3, "the word " * 20_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, coded string, n_tokens int")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(i, len(ids := library_ids(t or "")), digest(",".join(map(str, ids))), digest(t or "")) for i, t in rows]
    assert sorted(map(tuple, token_digests(docs, VOCABULARY).collect()), key=str) == sorted(want, key=str)


def test_frequent_words_are_the_commonest(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(10) for _ in range(2**i)),), (None,)], "text string")
    assert sorted(frequent_words(docs, 4)) == [" w6", " w7", " w8", " w9"]
    assert frequent_words(docs.limit(0), 4) == []
