"""Text sinks: unquoted delimited lines, optionally one folder per key.

The CSV writer quotes empty strings, escapes quotes and may trim blanks; the
jobs here write raw ``key<TAB>value`` or comma-joined lines instead, through
``concat_ws`` and the text writer.  Each write replaces earlier output at the
target, and refuses a target that holds the job's own input, because an
overwrite deletes the target before the input is read.
"""

from __future__ import annotations

from urllib.parse import unquote
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualify(path: str) -> str:
    """``path`` with the scheme and host that its file system, or the default one, gives it."""
    spark = SparkSession.active()
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    jpath = fs.Path(path)
    folder = fs.Path("/") if jpath.isAbsolute() else jpath.getFileSystem(conf).getWorkingDirectory()
    return jpath.makeQualified(fs.FileSystem.getDefaultUri(conf), folder).toString()


def _inside(child: str, parent: str) -> bool:
    c, p = _qualify(child), _qualify(parent)
    return c == p or c.startswith(p.rstrip("/") + "/")


def guard_output(target: str, df: DataFrame | None = None, inputs: Iterable[str] = ()) -> None:
    """Raise if ``target`` equals or contains any input of ``df`` or any path in ``inputs``."""
    sources = list(inputs)
    if df is not None:
        # Listed input files are URIs with percent-encoded characters.
        sources.extend(unquote(f) for f in df.inputFiles())
    for src in sources:
        if _inside(src, target):
            raise ValueError(f"output path {target!r} contains input {src!r}; refusing to overwrite it")


def as_text(c: Column | str) -> Column:
    """Column as text with null written as the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def write_lines(df: DataFrame, target: str, line: Column, inputs: Iterable[str] = ()) -> None:
    guard_output(target, df, inputs)
    df.select(line.alias("value")).write.mode("overwrite").text(target)


def write_key_value(
    df: DataFrame, target: str, key: str, value: str, sep: str = "\t", inputs: Iterable[str] = ()
) -> None:
    """Write ``key<sep>value`` lines, unquoted, replacing earlier output."""
    write_lines(df, target, F.concat_ws(sep, as_text(key), as_text(value)), inputs)


def write_records(
    df: DataFrame, target: str, cols: Sequence[str] | None = None, sep: str = ",", inputs: Iterable[str] = ()
) -> None:
    """Write rows as unquoted ``sep``-joined lines; nulls become empty fields."""
    cols = list(cols or df.columns)
    write_lines(df, target, F.concat_ws(sep, *[as_text(c) for c in cols]), inputs)


def write_partitioned(
    df: DataFrame,
    target: str,
    by: str,
    cols: Sequence[str] | None = None,
    sep: str = ",",
    inputs: Iterable[str] = (),
) -> None:
    """Write one folder per distinct value of ``by``; each line keeps all ``cols``.

    The rebalance hint lets adaptive execution split a dominant key over
    several files and merge small ones, instead of funnelling a large key
    through one task.  Null and empty keys share Spark's default folder.
    """
    guard_output(target, df, inputs)
    cols = list(cols or df.columns)
    line = F.concat_ws(sep, *[as_text(c) for c in cols]).alias("value")
    (
        df.select(line, F.col(by).alias("__key"))
        .hint("rebalance", "__key")
        .withColumnRenamed("__key", by)
        .write.mode("overwrite")
        .partitionBy(by)
        .text(target)
    )


def write_single_value(spark_df: DataFrame, target: str, col: str, inputs: Iterable[str] = ()) -> None:
    """Write a one-row result as one text line (empty for null)."""
    write_lines(spark_df, target, as_text(col), inputs)
