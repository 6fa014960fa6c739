"""Queries over the text datasets: corpus, scores, numbers, students, pairs.

Every text dataset is a table of whole files (``path``, ``content``); the
queries turn it into numbered lines with :func:`file_lines` and go from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import split_lines
from linewise.operators import corpus, numbers, pairs, scores, students
from linewise.sources.files import data_files, file_lines, line_tokens
from linewise.sources.tables import load_table


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return file_lines(load_table(spark, data_dir, table))


# --- corpus -------------------------------------------------------------------


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every corpus data file: ``path, line_no, value``."""
    return _lines(spark, data_dir, "corpus_files")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its position: ``path, line_no, position, word``."""
    return line_tokens(read_corpus_lines(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the corpus ignoring case, Unicode form and surrounding punctuation."""
    return corpus.word_count_normalized(read_corpus_lines(spark, data_dir))


def major_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per major and subject, of clean student records and valid score lines with the same name."""
    clean = students.clean_students(_lines(spark, data_dir, "student_files"))
    return scores.major_score_report(clean, scores.parse_score_lines(_lines(spark, data_dir, "score_files")))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-empty tokens of each corpus file."""
    return corpus.top_words_per_file(tokenize_corpus(spark, data_dir))


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: the number of corpus files holding it and its occurrences."""
    return corpus.word_file_frequency(tokenize_corpus(spark, data_dir))


def word_bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of adjacent token pairs within corpus lines."""
    return corpus.word_bigram_count(read_corpus_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank corpus lines occurring more than once, with copies and files."""
    return corpus.repeated_lines(read_corpus_lines(spark, data_dir))


def corpus_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus data file: BOM, first line-end style, lines, empty lines and tokens."""
    return corpus.file_profile(data_files(load_table(spark, data_dir, "corpus_files")))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct corpus tokens."""
    return corpus.approx_distinct_words(tokenize_corpus(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens holding at least a thousandth of all non-empty corpus tokens."""
    return corpus.heavy_words(tokenize_corpus(spark, data_dir))


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over ``documents.text``, split into lines first, tokens at single spaces."""
    # Texts are not files: a leading U+FEFF belongs to the first token.
    texts = load_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    lines = texts.select(F.explode(split_lines("text")).alias("value"))
    return corpus.word_count(line_tokens(lines, keep_cols=()))


# --- scores -------------------------------------------------------------------


def parse_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score line typed: subject, name, score and validity."""
    return scores.parse_score_lines(_lines(spark, data_dir, "score_files"))


def score_average_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean score and number of scores per name."""
    return scores.score_average(parse_score_lines(spark, data_dir), truncate=False)


def score_average_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean and number of scores per subject and name."""
    return scores.score_average_per_subject(parse_score_lines(spark, data_dir))


def score_best_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name that reached its subject's top score."""
    return scores.score_best_per_subject(parse_score_lines(spark, data_dir))


def score_rank_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each name's truncated average within its subject."""
    return scores.score_rank_per_subject(score_average_per_subject(spark, data_dir))


def score_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name with its truncated average in each of the six subjects."""
    return scores.score_table_by_name(parse_score_lines(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scores per subject in ten-point bands."""
    return scores.score_histogram(parse_score_lines(spark, data_dir))


def score_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid score lines with the reason."""
    return scores.score_invalid_lines(_lines(spark, data_dir, "score_files"))


# --- numbers ------------------------------------------------------------------


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbers.classify_number_lines(_lines(spark, data_dir, "number_files"))


def drop_empty_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number lines of length one or more; lines of blanks stay."""
    from linewise.operators.core import drop_empty_lines

    return drop_empty_lines(_lines(spark, data_dir, "number_files"))


def number_max_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number file: largest valid value and counts of valid, empty and invalid lines."""
    return numbers.number_max_per_file(_numbers(spark, data_dir))


def number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, exact sum and line counts over all number files."""
    return numbers.number_summary(_numbers(spark, data_dir))


def number_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty number lines that are not 64-bit integers (the max job's quarantine)."""
    return numbers.invalid_number_lines(_numbers(spark, data_dir))


# --- students -----------------------------------------------------------------


def student_field_count_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student lines with exactly three comma-separated fields."""
    return students.student_field_count_filter(_lines(spark, data_dir, "student_files"))


def student_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-field student lines whose fields are all non-empty, parsed."""
    return students.student_required_fields(_lines(spark, data_dir, "student_files"))


def student_invalid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rejected student lines."""
    return students.student_invalid_count(_lines(spark, data_dir, "student_files"))


def students_per_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean student records per major."""
    clean = students.clean_students(_lines(spark, data_dir, "student_files"))
    return students.students_per_major(clean)


def student_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid student records found on two or more lines."""
    return students.student_repeats(student_required_fields(spark, data_dir))


def student_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected student lines with the reason, one row per line."""
    return students.student_invalid_lines(_lines(spark, data_dir, "student_files"))


# --- pairs --------------------------------------------------------------------


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.valid_pairs(pairs.parse_pairs(_lines(spark, data_dir, "pair_files")))


def pair_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value of the pairs: count, distinct seconds, smallest and largest second."""
    return pairs.pair_group_stats(_pairs(spark, data_dir))


def pair_top_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest distinct second values per first value."""
    return pairs.pair_top_seconds(_pairs(spark, data_dir))


def pair_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines that are not two 32-bit integers (the sort job's quarantine)."""
    return pairs.invalid_pair_lines(pairs.parse_pairs(_lines(spark, data_dir, "pair_files")))
