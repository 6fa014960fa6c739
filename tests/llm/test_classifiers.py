"""Held-out accuracy of the quality and toxicity scores, and their odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from linewise.llm.quality import document_quality, quality_scores
from linewise.llm.toxicity import BoostedTrees, document_toxicity, isotonic, toxicity_scores


@pytest.mark.parametrize(("query", "label", "share"), [(document_quality, "quality", 0.9), (document_toxicity, "toxic", 0.85)])
def test_held_out_documents_are_told_apart(spark, small_dir, query, label, share):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = query(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(right) > 30 and np.mean(right) >= share


@pytest.mark.parametrize(("score", "label", "column"), [
    (quality_scores, "quality", "quality_score"), (toxicity_scores, "toxic", "toxicity_score")])
def test_odd_rows_are_scored(spark, score, label, column):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "", "x"), (None, "a word", None), (2, "word " * 50_000, "y")], f"doc_id long, text string, {column} string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], f"doc_id long, {label} int")
    rows = score(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r[column] <= 1 for r in rows)
    assert score(docs.limit(0), labels).count() == 0


def test_isotonic_regression_pools_what_falls():
    at, value = isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert at.tolist() == [1, 2, 3, 4] and value.tolist() == [0, 0.5, 0.5, 1]


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.5)).astype(float)
    assert (np.round(BoostedTrees().fit(x, y).predict(x)) == y).mean() > 0.98
