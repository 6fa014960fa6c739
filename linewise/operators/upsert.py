"""Keyed merges: the latest arrival of each key replaces earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.core import top_per_group
from linewise.sources.merged import MergedTable


def keep_latest(df: DataFrame, key: str, order: str, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value.

    Other columns break ties so the choice is deterministic.
    """
    cols = list(cols or df.columns)
    ranking = [F.col(order).desc()] + [F.col(c).asc() for c in cols if c not in (key, order)]
    return top_per_group(df.select(*cols), key, ranking)


def latest_table(spark: SparkSession, path: str, key: str, order: str) -> MergedTable:
    """A table with one row per ``key``: new keys are inserted, later rows win."""
    return MergedTable(spark, path, lambda rows: keep_latest(rows, key, order))
