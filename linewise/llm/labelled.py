"""Training rows for the classifiers: a bounded, reproducible sample of the labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(folds: int) -> Column:
    """``crc32`` of the decimal ``doc_id`` modulo ``folds``; null for a missing id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id, a label other than 0 or 1, or ``usable`` false are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        usable & F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` pairs of numbers


def scored_columns(score: Column, held_out: Column, threshold: float) -> list[Column]:
    return [F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
            (score >= threshold).cast("int").alias("predicted")]
