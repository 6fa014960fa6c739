"""Ids and texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece

from linewise.llm.piece_pairs import PiecePairs, coder, decode_tokens, encode_texts, read_pieces, token_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
PIECES = PiecePairs(read_pieces(MODEL))


def library_ids(text):
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


def test_encoding_equals_the_library():
    rng = random.Random(5)
    parts = ["a", " ", "  ", "\n", "é", "12", "'s", "</s>", "\t", "漢", "!", "Hello", "ing", "aaaa", "р", "▁", "\x00", "\r\n", "😀", "𒀀", "th", "er", "<0x0A>", "�"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    texts += ["".join(rng.choices("abcdefghinorstuE ", k=rng.randrange(40))) for _ in range(3000)]
    texts += ["b" * 5000, " " * 999 + "t", "=" * 777, "A" * 3 + " " * 17 + "the"]
    for some in (texts, [None, "", None], []):
        coded = PIECES.encode_all(pa.array(some, pa.string()))
        assert coded.to_pylist() == [library_ids(t) for t in some]
        assert PIECES.decode_all(coded).to_pylist() == [LIBRARY.decode(library_ids(t)) for t in some]


def test_any_pieces_decode_as_in_the_library():
    rng = random.Random(6)
    lists = [[rng.choice([rng.randrange(1, 260), rng.randrange(259, 32_000), 28705]) for _ in range(rng.randrange(1, 7))] for _ in range(5000)]
    assert PIECES.decode_all(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [LIBRARY.decode(ids) for ids in lists]


def test_without_cuts_at_spaces_ids_are_the_same():
    whole = PiecePairs(read_pieces(MODEL))
    whole.cuts_at_spaces = False
    texts = pa.array(["the  cat sat on   the mat", "", "in  ▁ the end", None, "x" * 50 + " y" * 300])
    assert whole.encode_all(texts) == PIECES.encode_all(texts)


def test_texts_encoded_together_are_split_in_parts():
    texts = pa.array([" ".join(f"w{i * 50 + j}x{i}" for j in range(50)) for i in range(5000)])
    tracemalloc.start()
    coded = PIECES.encode_all(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert coded[4321].as_py() == library_ids(texts[4321].as_py())
    assert peak < 80 * texts.nbytes


def test_documents(spark):
    rows = [(1, "the word and the word"), (2, None), (None, ""), (2, "tail  space "), (3, "the word " * 50_000), (4, "same"), (4, "same")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, n_tokens int, coded string")
    pieces = coder(spark, MODEL)
    for r in decode_tokens(encode_texts(docs, pieces), pieces).collect():
        assert r.token_ids == library_ids(r.text) and r.decoded == (r.text or "")
    want = [(i, len(ids := library_ids(t)), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted(map(tuple, token_digests(docs, pieces).collect()), key=str) == sorted(want, key=str)
    assert token_digests(docs.limit(0), pieces).count() == encode_texts(docs.limit(0), pieces).count() == 0
