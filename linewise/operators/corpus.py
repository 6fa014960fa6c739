"""Word statistics over a text corpus given as numbered lines.

Inputs are the ``path, line_no, value`` rows of
:func:`linewise.sources.files.file_lines` and the token rows of
:func:`linewise.sources.files.line_tokens`.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linewise.functions.text import split_fields
from linewise.operators.core import top_n_per_group

# The pandas steps of this module run in Python workers, which need not have
# this package installed: serialise its functions by value instead of by
# module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Java regular expression for a string of Unicode white space only.
BLANK_LINE = r"^\p{IsWhite_Space}*\z"


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all token rows (empty tokens included)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _normalise_word(piece: str) -> str:
    piece = unicodedata.normalize("NFC", piece)
    start, end = 0, len(piece)
    while start < end and unicodedata.category(piece[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(piece[end - 1]).startswith("P"):
        end -= 1
    return piece[start:end].lower()


@F.pandas_udf(StringType())
def normalised_word(pieces: pd.Series) -> pd.Series:
    """Each piece in NFC and lower case, without punctuation around it.

    Spark has no Unicode normalisation or punctuation category test, so this
    one step runs in Python over Arrow batches.
    """
    return pieces.map(_normalise_word)


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """``word, count`` ignoring case, Unicode form and surrounding punctuation.

    Lines are split at white space and counted in Spark first, so that Python
    sees every distinct piece once.
    """
    pieces = lines.select(F.explode(F.split("value", r"\p{IsWhite_Space}+")).alias("piece")).where("piece <> ''")
    counted = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    words = counted.select(normalised_word("piece").alias("word"), "n")
    return words.where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("count"))


def word_index(lines: DataFrame) -> DataFrame:
    """``path, word, count`` of every word, as in :func:`word_count_normalized`, in every file that holds it."""
    pieces = lines.select("path", F.explode(F.split("value", r"\p{IsWhite_Space}+")).alias("piece")).where("piece <> ''")
    counted = pieces.groupBy("path", "piece").agg(F.count(F.lit(1)).alias("n"))
    words = counted.select("path", normalised_word("piece").alias("word"), "n").where(F.col("word") != "")
    return words.groupBy("path", "word").agg(F.sum("n").alias("count"))


def weigh_words(index: DataFrame) -> DataFrame:
    """:func:`word_index` with ``files``, how many hold the word, and ``weight``.

    The weight is the word's count in the file times the logarithm of all files over
    those with the word: 0 for a word in every file, more for a word that marks few.
    """
    per_word = index.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = index.agg(F.countDistinct("path")).scalar()
    weight = F.col("count") * F.log(total / F.col("files"))
    return index.join(per_word, "word").select("word", "path", "count", "files", weight.alias("weight"))


def top_words_per_file(tokens: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty tokens of each file: ``path, rank, word, count``."""
    counts = tokens.where(F.col("word") != "").groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counts, "path", [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("path", F.col("rank").cast("int"), "word", "count")


def word_file_frequency(tokens: DataFrame) -> DataFrame:
    """``word, files, count``: files holding each non-empty token, and its occurrences.

    Counting per (word, file) first shrinks the data before the shuffle on
    the word alone.
    """
    per_file = tokens.where(F.col("word") != "").groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("count")
    )


def word_bigram_count(lines: DataFrame, sep: str = " ") -> DataFrame:
    """``first, second, count`` of adjacent tokens within each line.

    Pairs are built inside each row from the token array, so no window or
    self-join is needed and pairs never cross lines.
    """
    toks = split_fields(F.col("value"), sep)
    n = F.size(toks)
    pairs = F.arrays_zip(F.slice(toks, 1, n - 1).alias("first"), F.slice(toks, 2, n - 1).alias("second"))
    exploded = lines.where(n >= 2).select(F.explode(pairs).alias("p"))
    return (
        exploded.select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines occurring at least twice: ``value, copies, files``."""
    return (
        lines.where(~F.col("value").rlike(BLANK_LINE))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("path").alias("files"))
        .where(F.col("copies") >= 2)
    )


def file_profile(files: DataFrame, sep: str = " ") -> DataFrame:
    """Per data file: BOM, first line-end style and line, empty-line and token counts.

    Everything is computed inside each file's row with array functions, so
    the profile needs no shuffle at all.
    """
    from linewise.functions.text import BOM, split_lines, strip_bom

    content = F.col("content")
    lines = split_lines(strip_bom(content))
    ending = F.regexp_extract(content, r"(\r\n|\r|\n)", 1)
    sizes = F.transform(lines, lambda line: F.size(split_fields(line, sep)))
    return files.select(
        "path",
        content.startswith(BOM).alias("bom"),
        F.when(ending == "\r\n", "crlf").when(ending == "\n", "lf").when(ending == "\r", "cr").alias("line_end"),
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda line: line == "")).cast("bigint").alias("empty_lines"),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("tokens"),
        F.coalesce(F.array_max(sizes), F.lit(0)).cast("int").alias("max_tokens"),
    )


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``words``, a HyperLogLog++ estimate of distinct tokens.

    ``rsd`` 0.005 keeps a 2% error bound four standard errors away.
    """
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("words"))


def heavy_words(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Non-empty tokens holding at least ``share`` of all tokens: ``word, est_count``.

    Counts come from a partial-then-final aggregation, so the reported counts
    are exact; the total is a scalar subquery over the same counts.
    """
    counts = tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)
