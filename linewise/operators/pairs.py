"""Integer pairs ``first,second``: parsing, secondary sort and per-first stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int32
from linewise.functions.text import split_fields
from linewise.operators.core import secondary_sort, top_n_per_group


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Adds ``first``, ``second`` and ``valid`` to each line.

    A line is valid with at least two comma-separated fields whose first two,
    trimmed of spaces, are signed 32-bit decimal integers.
    """
    fields = split_fields(F.col("value"), ",")
    two = F.size(fields) >= 2
    first = F.when(two, parse_int32(F.trim(F.get(fields, 0))))
    second = F.when(two, parse_int32(F.trim(F.get(fields, 1))))
    return lines.select(
        "*", first.alias("first"), second.alias("second"), (first.isNotNull() & second.isNotNull()).alias("valid")
    )


def valid_pairs(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select("first", "second")


def invalid_pair_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not two integers: ``path, line_no, value``."""
    return parsed.where(~F.col("valid")).select("path", "line_no", "value")


def sorted_pairs(pairs: DataFrame) -> DataFrame:
    """All pairs, first ascending then second descending (range-partitioned sort)."""
    return secondary_sort(pairs, "first", "second")


def pair_group_stats(pairs: DataFrame) -> DataFrame:
    """Per first: ``pairs, seconds, min_second, max_second``."""
    return pairs.groupBy("first").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("second").alias("seconds"),
        F.min("second").alias("min_second"),
        F.max("second").alias("max_second"),
    )


def pair_top_seconds(pairs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest distinct seconds per first: ``first, rank, second``.

    Distinct pairs are formed by a shuffle on both columns, which spreads a
    dominant ``first``; the ranking then forwards at most ``n`` rows per first
    from each task.
    """
    distinct = pairs.select("first", "second").distinct()
    ranked = top_n_per_group(distinct, "first", [F.col("second").desc()], n)
    return ranked.select("first", F.col("rank").cast("int"), "second")
