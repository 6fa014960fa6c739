"""Neighbouring documents by id, however the ids are spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.llm import fingerprints

SPREADS = {
    "dense": list(range(3000)),
    "one far-off id": [*range(2000), 2**60],
    "clusters": [c * 10**15 + i * i for c in (-3, 0, 5) for i in range(700)],
    "extremes": [-(2**63), -1, 0, 2**63 - 1],
    "single": [7],
}


@pytest.mark.parametrize("range_rows", [2, 256])
@pytest.mark.parametrize("spread", SPREADS)
def test_next_document(spark, monkeypatch, spread, range_rows):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(fingerprints, "LIMITS", 8)
    ids = sorted(SPREADS[spread])
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*ids, None]], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.next and r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert got == {i: f"text {ids[n - 1]}" for n, i in enumerate(ids)} | {None: None}

    parts = docs.where("doc_id IS NOT NULL").groupBy(fingerprints.id_ranges(docs).alias("part")).agg(F.count("*").alias("n"))
    assert parts.agg(F.max("n")).first()[0] <= max(2 * range_rows, len(ids) / 20)


def test_no_ids(spark):
    docs = spark.createDataFrame([(None, "a")], "doc_id long, text string")
    assert [r.next for r in fingerprints.with_next(docs, ["text"]).collect()] == [None]
    assert fingerprints.with_next(docs.limit(0), ["text"]).count() == 0
