"""Files of one integer per line: validation, maxima and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int64, trim_blanks


def classify_number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``number`` (parsed 64-bit value or null), ``empty`` and ``invalid`` flags.

    Zero-length lines are empty; every other line is trimmed of spaces and
    tabs and must be a signed 64-bit decimal integer.
    """
    empty = F.length("value") == 0
    number = F.when(~empty, parse_int64(trim_blanks(F.col("value"))))
    return lines.select(
        "*",
        number.alias("number"),
        empty.alias("empty"),
        (~empty & number.isNull()).alias("invalid"),
    )


def invalid_number_lines(classified: DataFrame) -> DataFrame:
    """Non-empty lines that are not integers: ``path, line_no, value``."""
    return classified.where("invalid").select("path", "line_no", "value")


def max_value(classified: DataFrame) -> DataFrame:
    """One row: ``max_value`` over valid lines, null when none."""
    return classified.agg(F.max("number").alias("max_value"))


def number_max_per_file(classified: DataFrame) -> DataFrame:
    """Per file: ``path, max_value, valid_lines, empty_lines, invalid_lines``."""
    return classified.groupBy("path").agg(
        F.max("number").alias("max_value"),
        F.count("number").alias("valid_lines"),
        F.count_if("empty").cast("bigint").alias("empty_lines"),
        F.count_if("invalid").cast("bigint").alias("invalid_lines"),
    )


def number_summary(classified: DataFrame) -> DataFrame:
    """One row: min, max, exact decimal total and line counts."""
    return classified.agg(
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.coalesce(F.sum(F.col("number").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("total"),
        F.count("number").alias("valid_lines"),
        F.count_if("empty").cast("bigint").alias("empty_lines"),
        F.count_if("invalid").cast("bigint").alias("invalid_lines"),
    )
