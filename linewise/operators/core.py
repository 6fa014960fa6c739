"""General operators of line-oriented batch jobs.

These are the building blocks the dataset-specific modules compose:
tokenising, validity filters, keyed aggregates, sorts and per-group top rows.
All are lazy DataFrame transformations; none collects or sorts unless the
operator is itself a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.functions.text import regex_literal, split_fields


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Rows that one task may keep in memory to sort or to group.
TASK_ROWS = 1 << 18


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, so that a task's memory does not follow the size of the table.

    ``rows`` is the number of rows to expect.  Where the session's own number of shuffle partitions
    does for them, ``df`` stays as it is, and Spark may combine rows before it shuffles them.
    """
    parts = -(-rows // TASK_ROWS)
    return df if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(parts, *keys)


def tokenize(df: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """One row per token of ``col``: ``word``.  See :func:`split_fields`."""
    return df.select(F.explode(split_fields(F.col(col), sep)).alias("word"))


def word_count(df: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of every token: ``word``, ``count``.

    Planned as a partial count per task, a hash shuffle on the word and a
    final count, so a frequent word never meets all its rows in one task.
    """
    return tokenize(df, col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def drop_empty_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop zero-length lines; lines of blanks stay."""
    return df.where(F.length(F.col(col)) > 0)


def field_count_is(value: Column | str, n: int, sep: str = ",") -> Column:
    """True when the value splits into exactly ``n`` fields (null counts as false)."""
    return F.coalesce(F.size(split_fields(_col(value), sep)) == n, F.lit(False))


def filter_field_count(df: DataFrame, n: int = 3, sep: str = ",", col: str = "value") -> DataFrame:
    """Keep lines that split into exactly ``n`` fields."""
    return df.where(field_count_is(col, n, sep))


def fields_present(cols: Sequence[str]) -> Column:
    """True when every column is non-null and at least one character long."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.length(F.col(c)) > 0, F.lit(False))
    return cond


def filter_required_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose ``cols`` are all non-empty; nothing is trimmed."""
    return df.where(fields_present(cols))


def record_is_valid(value: Column | str, n: int = 3, sep: str = ",") -> Column:
    """Exactly ``n`` fields, each non-empty; a null line is invalid."""
    fields = split_fields(_col(value), sep)
    ok = (F.size(fields) == n) & F.forall(fields, lambda x: F.length(x) > 0)
    return F.coalesce(ok, F.lit(False))


def parse_fields(df: DataFrame, names: Sequence[str], sep: str = ",", col: str = "value") -> DataFrame:
    """Name the first ``len(names)`` fields of each line (as strings)."""
    fields = split_fields(F.col(col), sep)
    return df.select(*[F.get(fields, i).alias(n) for i, n in enumerate(names)])


def parse_records(df: DataFrame, schema: StructType, sep: str = ",", col: str = "value") -> DataFrame:
    """Turn delimited lines into typed columns by position; extra fields are ignored.

    A missing field or a value that does not cast raises, as the cast runs in
    ANSI mode; columns that are not selected later are never cast.
    """
    fields = F.split(F.col(col), regex_literal(sep), -1)
    return df.select(
        *[F.element_at(fields, i + 1).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def clean_records(df: DataFrame, names: Sequence[str], sep: str = ",", col: str = "value") -> DataFrame:
    """Distinct complete records: exactly ``len(names)`` non-empty fields."""
    valid = df.where(record_is_valid(F.col(col), len(names), sep))
    return parse_fields(valid, names, sep, col).distinct()


def count_invalid(df: DataFrame, n: int = 3, sep: str = ",", col: str = "value") -> DataFrame:
    """One row: ``invalid_records``, lines rejected by :func:`record_is_valid`."""
    return df.agg(F.count_if(~record_is_valid(F.col(col), n, sep)).cast("bigint").alias("invalid_records"))


def div_trunc(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero, as in ``sum div count``; null for 0."""
    exact_multiple = (num - num % den).cast("decimal(38,0)")
    return F.when(den != 0, (exact_multiple / den).cast("bigint"))


def average_by_key(df: DataFrame, key: str | Sequence[str], value: str, truncate: bool = True) -> DataFrame:
    """Mean of ``value`` per key: ``average``.

    With ``truncate`` the sum is divided by the count in integer arithmetic,
    the quotient truncated toward zero, and returned as a float; otherwise
    the exact mean as a double.  Sums are 64-bit.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("bigint")).alias("__sum"), F.count(F.col(value)).alias("__n")
    )
    avg = div_trunc(F.col("__sum"), F.col("__n")).cast("float") if truncate else (F.col("__sum") / F.col("__n"))
    return agg.select(*keys, avg.alias("average"))


def global_max(df: DataFrame, col: str, alias: str = "max_value") -> DataFrame:
    """One row holding the largest value (null for no rows); partial max per task."""
    return df.agg(F.max(F.col(col)).alias(alias))


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Total order by the key, ascending; strings compare as bytes."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc() for k in keys])


def secondary_sort(df: DataFrame, first: str = "first", second: str = "second") -> DataFrame:
    """Order by ``first`` ascending, then ``second`` descending; duplicates stay."""
    return df.orderBy(F.col(first).asc(), F.col(second).desc())


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """All rows of one key in one partition, contiguous there; every row kept."""
    return df.repartition(F.col(key)).sortWithinPartitions(F.col(key))


def top_n_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    ``row_number`` filtered by a constant lets Spark insert a group limit on
    both sides of the shuffle, so each task forwards at most ``n`` rows per
    group and a dominant group cannot swamp one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order``."""
    return top_n_per_group(df, keys, order, 1, "__rank").drop("__rank")
