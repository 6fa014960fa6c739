"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from linewise.llm.near_duplicates import near_duplicate_groups
from linewise.llm.shingles import shingle_set


def brute_force(rows):
    """Smallest reachable id of each document, by comparing every pair."""
    sets = {i: set(shingle_set(t, 5).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(len(rows)):
        for a, s in sets.items():
            for b, t in sets.items():
                if s and t and 100 * len(s & t) >= 85 * len(s | t):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows, bases = [], [[f"w{rng.randrange(900)}" for _ in range(120)] for _ in range(12)]
    for i in range(160):  # copies with zero to four changed words
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = f"new{i}"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = brute_force(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_links_within_a_large_family_of_forms(spark):
    # Made-up forms: any two share 81% of their shingles, but those with the same first entry 86%.
    form = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        text = list(form)
        text[20] = f"pair{i % 300}"
        for place in (60, 100, 140):
            text[place] = f"entry{i}at{place}"
        rows.append((i, " ".join(text)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(600)}


def test_odd_rows(spark):
    rows = [(5, "One two\tthree", 1), (4, "one TWO three ", 2), (3, None, 3), (2, "", 4), (1, " \n", 5), (None, "one two three", 6), (5, "One two\tthree", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(near_duplicate_groups(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_shingles))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got] == [
        (None, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
