"""Importance resampling against a plain calculation over the same rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from linewise.llm.importance import draw_highest, resample, run_buckets, run_patterns
from linewise.llm.storage import RunFolder


def buckets_of(text, low, high):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(low, high + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("text", [None, "", " ", "One", "a-b_c É漢字 2x\x00Y z `q` {r}", "the the the end", "x " * 3000])
@pytest.mark.parametrize("sizes", [(1, 1), (1, 3), (2, 2)])
def test_runs_of_words(text, sizes):
    n, found = run_buckets(text, run_patterns(sizes), 10_000)
    assert (n, found.tolist()) == buckets_of(text, *sizes)


@pytest.mark.parametrize("sizes", [(1, 1), (1, 2)])
def test_scores_and_draws(spark, sizes):
    docs = [(i, f"word{i % 7} Alpha beta, " * (5 + i % 9) + f"n{i}") for i in range(120)] + [(None, "word " * 30), (3, None), (4, ""), (4, "word1 " * 25), (4, "word1 " * 25)]
    target = [(1, "alpha word3 alpha"), (1, None), (None, "beta")]
    corpus, aim = (Counter(b for _, t in rows for b in buckets_of(t, *sizes)[1]) for rows in (docs, target))
    s_all, t_all, want = sum(corpus.values()), sum(aim.values()), []
    for i, text in docs:
        n, own = buckets_of(text, *sizes)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fitting = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is None, w[0] or 0))
    for rank, w in enumerate(fitting[: len(fitting) // 10], 1):
        w[5] = rank
    got = resample(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"),
        spark.createDataFrame(target, "item_id long, text string"), RunFolder(spark, "test"), sizes)
    key = lambda r: [(v is None, v or 0) for v in r]
    assert sorted(map(list, got.collect()), key=key) == sorted(want, key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, RunFolder(spark, "test")).count() == 0


def test_ranks_go_on_over_ranges(spark):
    scored = spark.range(0, 5000, 1, 8).selectExpr("id AS doc_id", "50L AS n_words", "id % 10 AS score")
    drawn = draw_highest(scored, RunFolder(spark, "test"), 50).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in drawn] == list(enumerate(sorted(range(5000), key=lambda i: (-(i % 10), i))[:2500], 1))
