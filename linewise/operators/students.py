"""Comma-separated ``name,age,major`` records: validation, cleaning, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import split_fields
from linewise.operators.core import field_count_is, fields_present, record_is_valid

STUDENT_FIELDS = ("name", "age", "major")


def student_field_count_filter(lines: DataFrame) -> DataFrame:
    """Lines with exactly three comma-separated fields: ``path, line_no, value``."""
    return lines.where(field_count_is("value", 3, ",")).select("path", "line_no", "value")


def student_required_fields(lines: DataFrame) -> DataFrame:
    """Three-field lines whose fields are all non-empty: ``path, line_no, name, age, major``."""
    fields = split_fields(F.col("value"), ",")
    parsed = student_field_count_filter(lines).select(
        "path", "line_no", *[F.get(fields, i).alias(n) for i, n in enumerate(STUDENT_FIELDS)]
    )
    return parsed.where(fields_present(STUDENT_FIELDS))


def student_invalid_count(lines: DataFrame) -> DataFrame:
    """One row: ``invalid_records``, every rejected line counted once."""
    return lines.agg(F.count_if(~record_is_valid("value", 3, ",")).cast("bigint").alias("invalid_records"))


def student_clean_with_rejects(lines: DataFrame) -> DataFrame:
    """Distinct valid records plus one row counting the rejects, in one shuffle.

    Valid lines group by their three fields; every invalid line falls in the
    group whose fields are null, and its partial counts are combined before
    the shuffle.  Columns: ``valid, name, age, major, lines``.
    """
    fields = split_fields(F.col("value"), ",")
    valid = record_is_valid("value", 3, ",")
    keyed = lines.select(
        valid.alias("valid"),
        *[F.when(valid, F.get(fields, i)).alias(n) for i, n in enumerate(STUDENT_FIELDS)],
    )
    return keyed.groupBy("valid", *STUDENT_FIELDS).agg(F.count(F.lit(1)).alias("lines"))


def clean_students(lines: DataFrame) -> DataFrame:
    """Distinct valid ``name, age, major`` records."""
    return student_required_fields(lines).select(*STUDENT_FIELDS).distinct()


def students_per_major(clean: DataFrame) -> DataFrame:
    """``major, students`` over distinct clean records."""
    return clean.groupBy("major").agg(F.count(F.lit(1)).alias("students"))


def student_repeats(required: DataFrame) -> DataFrame:
    """Valid records found on two or more lines: ``name, age, major, copies``."""
    return (
        required.groupBy(*STUDENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def student_invalid_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason: ``fields`` (not three fields) or ``empty_field``."""
    fields = split_fields(F.col("value"), ",")
    reason = (
        F.when(F.coalesce(F.size(fields) != 3, F.lit(True)), "fields")
        .when(~record_is_valid("value", 3, ","), "empty_field")
    )
    return lines.select("path", "line_no", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
