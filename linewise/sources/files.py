"""Text files as rows of lines.

A text dataset arrives either as a directory of files or as a table with one
row per file (``path``, ``content``).  Both become the same shape, one row per
line with its file and 1-based line number, through built-in expressions.
Directories are read in splits, so that several tasks share a large file; a
table's files are whole already, and ``posexplode`` numbers their lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import LINE_END_PATTERN, is_marker_path, regex_literal, strip_bom
from linewise.sources.scratch import new_run_dir


def read_text_dir(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as one row: ``path`` (relative to root), ``content``.

    Spark's file listing already skips names that start with ``_`` or ``.``;
    :func:`data_files` repeats that test on the relative path so both inputs
    behave alike.
    """
    root_uri = root.rstrip("/")
    df = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(root_uri)
        .select(F.col("_metadata.file_path").alias("abs_path"), F.col("value").alias("content"))
    )
    return df.select(relative_path(F.col("abs_path"), root_uri).alias("path"), "content")


def relative_path(abs_path, root: str):
    """The part of a listed file's path below ``root``, or below the fixed part of a glob.

    The root is made absolute by its own file system, so relative paths, hidden
    parents and omitted host names all compare equal to what Spark lists.  A root
    that is a single file gives that file's name.  Listed paths are URIs with
    characters such as spaces percent-encoded; they are decoded first (a literal
    ``+`` is protected, since URL decoding would read it as a space).
    """
    decoded = F.url_decode(F.replace(abs_path, F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(decoded, "^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")
    prefix = _absolute_folder(root) + "/"
    below = F.substr(plain, F.lit(len(prefix) + 1))
    return F.when(plain.startswith(prefix), below).otherwise(F.element_at(F.split(plain, "/"), -1))


def _absolute_folder(root: str) -> str:
    """``root`` as an absolute URI with one slash after the scheme, up to its first glob segment."""
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    segments = re.sub("^([A-Za-z][A-Za-z0-9+.-]*):/+", r"\1:/", full).rstrip("/").split("/")
    fixed = next((i for i, s in enumerate(segments) if re.search(r"[*?\[{]", s)), len(segments))
    return "/".join(segments[:fixed])


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every data file under ``root``: ``path`` (below root), ``value``.

    Spark's line reader splits large files across tasks, drops a leading
    byte-order mark, ends lines at LF, CRLF or a lone CR and skips names
    starting with ``_`` or ``.``.  It gives no line numbers; see
    :func:`read_numbered_lines`.
    """
    df = spark.read.option("recursiveFileLookup", True).text(root.rstrip("/"))
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "value")


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of every data file under ``paths``: ``path`` (below its root), ``line_no`` from 1, ``value``.

    Large files are read by several tasks, each taking one split.  The lines are kept
    once, as Parquet in a run folder, with their split and their place in it; the number of
    lines in the splits before its own then completes a line's number.  Where
    splits begin is thus decided once, even if the cluster grows or a task is repeated.
    """
    kept = new_run_dir(spark, "numbered-lines")
    for i, root in enumerate([paths] if isinstance(paths, str) else paths):
        found = spark.read.option("recursiveFileLookup", True).text(root.rstrip("/")).select(
            relative_path(F.col("_metadata.file_path"), root).alias("path"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), "value")
        found.where(~is_marker_path("path")).write.parquet(f"{kept}/root={i}")
    lines = spark.read.parquet(kept)
    split = ["root", "file", "split"]
    sizes = lines.groupBy(*split).agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("root", "file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*split, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(sizes, split).select("path", (F.col("place") + F.col("shift") + 1).alias("line_no"), "value")


def data_files(files: DataFrame) -> DataFrame:
    """Keep data files; drop markers, temporary and hidden files."""
    return files.where(~is_marker_path("path"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of every data file: ``path``, ``line_no``, ``value``.

    A leading U+FEFF is dropped per file; lines end at LF, CRLF or a lone CR;
    a final line end adds no line; an empty file has no lines.  The text is
    split once per file; the empty piece after a final line end is dropped
    after numbering instead of slicing the array, which would split it again.
    """
    src = data_files(files).select("path", "content")
    parts = src.select("path", F.split(strip_bom(F.col("content")), LINE_END_PATTERN, -1).alias("parts"))
    numbered = parts.select("path", F.size("parts").alias("n"), F.posexplode("parts").alias("pos", "value"))
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("value") == "")
    return numbered.where(~last_empty).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def line_tokens(lines: DataFrame, sep: str = " ", keep_cols: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token of each line: ``keep_cols``, ``position`` (1-based), ``word``.

    Lines are split at every ``sep`` with trailing empty tokens dropped, so an
    empty line gives one empty token and a line of only separators gives none.
    """
    trimmed = lines.select(*keep_cols, "value", F.rtrim(F.col("value"), F.lit(sep)).alias("__t"))
    tokens = (
        F.when(F.col("value") == "", F.array(F.lit("")))
        .when(F.col("__t") == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.col("__t"), regex_literal(sep), -1))
    )
    return trimmed.select(*keep_cols, F.posexplode(tokens).alias("pos", "word")).select(
        *keep_cols, (F.col("pos") + 1).cast("int").alias("position"), "word"
    )
