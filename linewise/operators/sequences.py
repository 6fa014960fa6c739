"""Per-key sequences that stay parallel when one key is huge.

Comparing each event with the previous one of the same key normally needs a
window partitioned by the key, which puts a dominant key (one account with a
third of all rows) into one task.  Here the window is partitioned by the key
and a time bucket instead; the only cross-bucket information, the last event
of each earlier bucket, comes from a one-row-per-(key, bucket) summary that
is small whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def time_bucket(ts: Column | str, seconds: int = 86400) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prev_<c>`` for each ``carry`` column: its value on the key's previous row.

    ``order`` must be a total order within a key and ``bucket`` must be
    non-decreasing along it (a time bucket of the first order column).
    """
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    d = d.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry],
                 (F.row_number().over(w) == 1).alias("__first"))
    last = d.groupBy(key, BUCKET).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last")
    )
    wb = Window.partitionBy(key).orderBy(BUCKET)
    carried = last.select(key, BUCKET, F.lag("__last").over(wb).alias("__carry"))
    joined = d.join(carried, [key, BUCKET], "left")
    fixed = [
        F.when(F.col("__first"), F.col("__carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in carry
    ]
    keep = [c for c in df.columns]
    return joined.select(*keep, BUCKET, *fixed)
