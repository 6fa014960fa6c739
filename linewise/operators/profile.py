"""What the columns of a table hold: counts of missing and different values, and the range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType, TimestampType

from linewise.functions.text import trim_white
from linewise.functions.times import utc_day
from linewise.operators.core import spread


def _as_long(name: str, kind: DataType) -> Column:
    """A value that is no text as a 64-bit integer that sorts as it does."""
    if isinstance(kind, IntegralType):
        return F.col(name).cast("long")
    if isinstance(kind, TimestampType):
        return F.unix_micros(name)
    if isinstance(kind, DecimalType) and kind.precision <= 18:
        return (F.col(name) * F.lit(10**kind.scale).cast("decimal(19,0)")).cast("long")
    raise ValueError(f"column {name}: values of type {kind.simpleString()} cannot be profiled")


def _as_text(number: Column, kind: DataType) -> Column:
    """The text of a value that :func:`_as_long` made an integer; times are in UTC with microseconds."""
    if isinstance(kind, TimestampType):
        time = F.timestamp_micros(number)
        second = F.pmod(F.unix_seconds(time), F.lit(86400))
        return F.when(number.isNotNull(), F.format_string(
            "%s %02d:%02d:%02d.%06d", utc_day(time).cast("string"), F.floor(second / 3600), F.floor(second / 60) % 60, second % 60,
            F.pmod(number, F.lit(1_000_000))))
    scale = kind.scale if isinstance(kind, DecimalType) else 0
    return (number.cast("decimal(19,0)") / F.lit(10**scale).cast("decimal(19,0)")).cast(f"decimal(38,{scale})").cast("string")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, also for empty tables.

    Columns: ``table_name, column_name, rows, nulls, blanks, distinct_values, min_value,
    max_value``.  ``blanks`` counts texts without a visible character and is null for
    other columns.  Each column is scanned for itself.  Equal values are counted together in
    each task before they are shuffled, unless there are too many for the session's
    shuffle partitions (:func:`spread`).
    """
    columns = [(t, f.name, f.dataType) for t, df in tables.items() for f in df.schema]
    numbers = {(t, name): i for i, (t, name, _) in enumerate(columns)}

    def values(table: str, name: str, kind: DataType) -> DataFrame:
        text = isinstance(kind, StringType)
        return tables[table].select(
            F.lit(numbers[table, name]).alias("column"),
            (F.lit(None).cast("long") if text else _as_long(name, kind)).alias("number"),
            (F.col(name) if text else F.lit(None).cast("string")).alias("text"))

    # Column by column, so that a task meets the values of one column only.
    every = reduce(DataFrame.union, (values(*column) for column in columns))
    cells = sum(df.count() * len(df.columns) for df in tables.values())
    counted = spread(every, cells, "column", "number", "text").groupBy("column", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    found = counted.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.length(trim_white("text")) == 0, F.col("n"))).alias("blanks"), F.count_if(~missing).alias("distinct_values"),
        *(f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("number", "text")))

    spark = every.sparkSession
    names = spark.createDataFrame([(i, t, name, isinstance(kind, StringType)) for i, (t, name, kind) in enumerate(columns)],
                                  "column int, table_name string, column_name string, is_text boolean")

    def shown(end: str) -> Column:
        texts = [F.when(F.col("column") == i, _as_text(F.col(f"{end}_number"), kind))
                 for i, (_, _, kind) in enumerate(columns) if not isinstance(kind, StringType)]
        return F.coalesce(f"{end}_text", *texts).alias(f"{end}_value")

    def counts(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    return names.join(found, "column", "left").select(
        "table_name", "column_name", counts("rows").alias("rows"), counts("nulls").alias("nulls"),
        F.when(F.col("is_text"), counts("blanks")).alias("blanks"), counts("distinct_values").alias("distinct_values"),
        shown("min"), shown("max"))
