"""The filter audit against applying the filters one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from linewise.llm.filter_audit import audit_filters, failures

LONG = " ".join(f"w{i}" for i in range(200))
ROWS = [
    (1, LONG, "en"), (2, LONG, "de"), (3, LONG, "en"), (4, None, None), (5, "", ""), (6, "\t \x0b", "en"), (7, LONG + " #", "en"),
    (8, "same " * 250, "en"), (9, LONG.upper(), "en"), (9, LONG.upper(), "en"), (None, LONG, "en"), (10, "a b " * 120, "de"),
    (11, "X" * 3 + "y" * 97, "de"), (12, "X" * 4 + "y" * 96, "de"), (13, "x " * 50_000, "de"), (14, "Same same " * 100, "en")]
LABELS = [(1, 1, 0), (3, 1, 1), (3, 0, None), (8, 0, 1), (99, 1, 1), (None, 1, 1), (7, None, 1)]


def failed_filters(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        yield i, lang or "", {f for f in fails if fails[f]}


def one_by_one(rows, labels):
    good, toxic = {i for i, q, _ in labels if q == 1 and i}, {i for i, _, t in labels if t == 1 and i}
    docs, out, removed_by = list(failed_filters(rows)), {}, Counter()
    for part in {p for _, p, _ in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            gone = []
            for step, f in enumerate(order, 1):
                here = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                removed_by[part, f] += len(here)
                out[part, "".join(order), step] = [
                    len(left), len(here), sum(f in d[2] for d in gone), sum(d[2] == {f} and d[1] == part for d in docs),
                    sum(d[0] in good for d in here), sum(d[0] in toxic for d in here)]
                gone += here
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("rows", [ROWS, []])
def test_every_order_and_step(spark, rows):
    docs = spark.createDataFrame([(*r, True, 0) for r in rows], "doc_id long, text string, lang string, is_first boolean, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").selectExpr("*", "'x' AS lang", "'y' AS digest")
    got = audit_filters(failures(docs, labels)).collect()
    assert len(got) == 600 * len({r[2] or "" for r in rows})
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == one_by_one(rows, LABELS)
