"""The classic file-to-file batch jobs.

Each ``run_*`` function takes a DataFrame of whole files (``path``,
``content``) or rows, writes the job's text output to ``output`` (replacing
earlier output, refusing a target that holds the input) and returns the
result as a DataFrame that is not computed again when it is used.  The
``(spark, data_dir)`` wrappers run them on a dataset folder, writing under a
new run folder in the session's shared scratch space.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.phone import register_phone_region
from linewise.operators import corpus, logins, numbers, orders, pairs, scores, students
from linewise.operators.core import sort_by_key
from linewise.operators.corpus import word_count
from linewise.operators.phones import with_phone_region
from linewise.sources.files import file_lines, line_tokens, read_numbered_lines
from linewise.sources.records import LineFormat, split_records
from linewise.sources.scratch import new_run_dir
from linewise.sources.tables import load_table, table_path
from linewise.sources.writers import (
    guard_output,
    write_key_value,
    write_partitioned,
    write_records,
    write_single_value,
)

log = logging.getLogger(__name__)

QUARANTINE = "_invalid_lines"
REPORT = "_report"


def _report(spark: SparkSession, output: str, name: str, value: int) -> None:
    """Write a one-line ``name<TAB>value`` report beside the output and log it."""
    log.info("%s: %s=%s", output, name, value)
    spark.createDataFrame([(name, int(value))], "name string, value bigint").select(
        F.concat_ws("\t", "name", F.col("value").cast("string")).alias("value")
    ).coalesce(1).write.mode("overwrite").text(f"{output}/{REPORT}/{name}")


def _keep_rows(rows: DataFrame, name: str) -> DataFrame:
    """Work ``rows`` out once, as Parquet in a run folder; text output is derived from there.

    Text can't carry every value back: a reader drops a U+FEFF that starts a
    file and can't tell separators from the same characters inside a value.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _read_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.text(output)


def _quarantine(spark: SparkSession, output: str, bad: DataFrame) -> int:
    """Write invalid lines with path and line number; return how many there were."""
    target = f"{output}/{QUARANTINE}"
    write_records(bad.select("path", "line_no", "value"), target, sep="\t")
    return spark.read.text(target).count()


# --- word count -------------------------------------------------------------


def run_word_count(files: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Count space-separated tokens of whole files; see :func:`run_word_count_on_lines`."""
    return run_word_count_on_lines(file_lines(files), output, inputs)


def run_word_count_on_lines(lines: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Count space-separated tokens; write ``word<TAB>count`` lines ordered by word."""
    guard_output(output, lines, inputs or [])
    counts = _keep_rows(word_count(line_tokens(lines, keep_cols=())), "word_counts")
    write_key_value(sort_by_key(counts, "word"), output, "word", "count", inputs=inputs or [])
    return counts


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    files = load_table(spark, data_dir, "corpus_files")
    out = output or new_run_dir(spark, "word_count_job")
    return run_word_count(files, out, [table_path(data_dir, "corpus_files")])


# --- search index -------------------------------------------------------------


INDEX_SCHEMA = "word string, path string, count long, files long, weight double"


def _word_shard(word: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def run_search_index(lines: DataFrame, output: str, shards: int = 64, inputs: list[str] | None = None) -> DataFrame:
    """Write which files hold each word, with weights, so that :func:`look_up_word` reads little of it.

    Words are dealt to ``shards`` folders and sorted there; a word in very many files spans several files.
    """
    guard_output(output, lines, inputs or [])
    index = corpus.weigh_words(_keep_rows(corpus.word_index(lines), "word_index"))
    order = ["shard", "word", "path"]
    index.withColumn("shard", _word_shard(F.col("word"), shards)).repartitionByRange(*order).sortWithinPartitions(*order).write.mode(
        "overwrite").partitionBy("shard").parquet(output)
    return lines.sparkSession.read.schema(INDEX_SCHEMA).parquet(output).drop("shard")


def look_up_word(spark: SparkSession, index: str, word: str, shards: int = 64) -> DataFrame:
    """The files that hold ``word``, from an index that was written with as many ``shards``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index).where((F.col("shard") == _word_shard(F.lit(word), shards)) & (F.col("word") == word)).drop("shard")


def corpus_search_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    lines = file_lines(load_table(spark, data_dir, "corpus_files"))
    return run_search_index(lines, output or new_run_dir(spark, "corpus_search_index"), inputs=[table_path(data_dir, "corpus_files")])


# --- score average ----------------------------------------------------------


def run_score_average(files: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Average the scores of whole files; see :func:`run_score_average_on_lines`."""
    return run_score_average_on_lines(file_lines(files), output, inputs)


def run_score_average_on_lines(lines: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Truncated average per name; write ``name<TAB>average`` lines ordered by name.

    Invalid lines go to ``_invalid_lines`` with path and line number and
    their number to ``_report``.
    """
    spark = lines.sparkSession
    guard_output(output, lines, inputs or [])
    parsed = scores.parse_score_lines(lines)
    avg = _keep_rows(scores.score_average(parsed, truncate=True), "score_averages")
    write_key_value(sort_by_key(avg, "name"), output, "name", "average", inputs=inputs or [])
    bad = scores.score_invalid_lines(lines)
    _report(spark, output, "invalid_lines", _quarantine(spark, output, bad))
    return avg.select("name", F.col("average").cast("float").alias("average"))


def score_average_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    files = load_table(spark, data_dir, "score_files")
    out = output or new_run_dir(spark, "score_average_job")
    return run_score_average(files, out, [table_path(data_dir, "score_files")])


# --- max value --------------------------------------------------------------


def run_max_value(files: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Largest integer of whole files; see :func:`run_max_value_on_lines`."""
    return run_max_value_on_lines(file_lines(files), output, inputs)


def run_max_value_on_lines(lines: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Largest 64-bit integer over non-empty lines, written as one text line."""
    spark = lines.sparkSession
    classified = numbers.classify_number_lines(lines)
    write_single_value(numbers.max_value(classified).coalesce(1), output, "max_value", inputs or [])
    _quarantine(spark, output, numbers.invalid_number_lines(classified))
    v = F.col("value")
    return _read_lines(spark, output).select(F.when(v != "", v).cast("bigint").alias("max_value"))


def max_value_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    files = load_table(spark, data_dir, "number_files")
    out = output or new_run_dir(spark, "max_value_job")
    return run_max_value(files, out, [table_path(data_dir, "number_files")])


# --- student cleaning -------------------------------------------------------


def run_student_clean(files: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Clean the records of whole files; see :func:`run_student_clean_on_lines`."""
    return run_student_clean_on_lines(file_lines(files), output, inputs)


def run_student_clean_on_lines(lines: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Distinct complete records written as ``name,age,major``; rejects counted.

    Records and the reject count come from one aggregation, kept for its two
    consumers; the count is written to ``_report/invalid_records``.
    """
    spark = lines.sparkSession
    guard_output(output, lines, inputs or [])
    grouped = _keep_rows(students.student_clean_with_rejects(lines), "student_records")
    clean = grouped.where("valid").select(*students.STUDENT_FIELDS)
    write_records(clean, output, sep=",", inputs=inputs or [])
    invalid = grouped.where(~F.col("valid")).agg(F.sum("lines")).first()[0] or 0
    _report(spark, output, "invalid_records", invalid)
    return clean


def student_clean_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    files = load_table(spark, data_dir, "student_files")
    out = output or new_run_dir(spark, "student_clean_job")
    return run_student_clean(files, out, [table_path(data_dir, "student_files")])


# --- pair sort --------------------------------------------------------------


def run_pair_sort(files: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Sort the pairs of whole files; see :func:`run_pair_sort_on_lines`."""
    return run_pair_sort_on_lines(file_lines(files), output, inputs)


def run_pair_sort_on_lines(lines: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """All valid pairs written as ``first,second`` by first asc, second desc.

    The sort is a range-partitioned parallel sort; part files read in name
    order give the global order.  The returned DataFrame is ordered too.
    """
    spark = lines.sparkSession
    parsed = pairs.parse_pairs(lines)
    write_records(pairs.sorted_pairs(pairs.valid_pairs(parsed)), output, sep=",", inputs=inputs or [])
    _quarantine(spark, output, pairs.invalid_pair_lines(parsed))
    parts = F.split("value", ",", -1)
    back = _read_lines(spark, output).select(
        parts[0].cast("int").alias("first"), parts[1].cast("int").alias("second")
    )
    return pairs.sorted_pairs(back)


def pair_sort_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    files = load_table(spark, data_dir, "pair_files")
    out = output or new_run_dir(spark, "pair_sort_job")
    return run_pair_sort(files, out, [table_path(data_dir, "pair_files")])


# --- phone region -----------------------------------------------------------


def run_phone_region(flows: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Label every traffic record with its region and write the table as Parquet.

    Also registers ``phone_region`` as a SQL function for ad-hoc queries.
    """
    spark = flows.sparkSession
    register_phone_region(spark)
    labelled = with_phone_region(flows.select("flow_id", "phone", "flow", "ts"))
    guard_output(output, labelled, inputs or [])
    labelled.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def phone_region_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    flows = load_table(spark, data_dir, "phone_flows")
    out = output or new_run_dir(spark, "phone_region_job")
    return run_phone_region(flows, out, [table_path(data_dir, "phone_flows")])


# --- login events -------------------------------------------------------------


def run_login_events(feed: DataFrame, output: str) -> DataFrame:
    """Write clean login events to ``output/events`` and unreadable ones to ``output/quarantine``."""
    guard_output(output, feed, [])
    first = _keep_rows(logins.login_dedup(feed), "first_arrivals")
    logins.login_time_quarantine(first).write.mode("overwrite").parquet(f"{output}/quarantine")
    logins.login_events(first).write.mode("overwrite").parquet(f"{output}/events")
    return feed.sparkSession.read.parquet(f"{output}/events")


def login_events_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return run_login_events(load_table(spark, data_dir, "logins"), output or new_run_dir(spark, "login_events_job"))


# --- logins by country --------------------------------------------------------


LOGIN_RECORD = ("user_id", "login_time", "login_place")


def run_logins_by_country(feed: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Write every login as ``user_id,login_time,login_place`` under one folder per place.

    Returns the written rows (the input's three columns).
    """
    rows = feed.select(*LOGIN_RECORD)
    write_partitioned(
        rows.withColumn("place", F.col("login_place")), output, "place", LOGIN_RECORD, ",", inputs or []
    )
    return rows


def logins_by_country_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    feed = load_table(spark, data_dir, "logins")
    out = output or new_run_dir(spark, "logins_by_country_job")
    return run_logins_by_country(feed, out, [table_path(data_dir, "logins")])


# --- text files to typed tables ------------------------------------------------


def run_import(spark: SparkSession, source: str | list[str], output: str, form: LineFormat) -> DataFrame:
    """Load delimited text files into the table ``output/rows``; lines that do not fit go to ``output/quarantine``.

    Records with a phone number also get its region.
    """
    guard_output(output, inputs=[source] if isinstance(source, str) else source)
    rows, misfits = split_records(read_numbered_lines(spark, source), form)
    misfits.write.mode("overwrite").parquet(f"{output}/quarantine")
    if "phone" in form.columns:
        rows = with_phone_region(rows)
    rows.write.mode("overwrite").parquet(f"{output}/rows")
    return spark.read.parquet(f"{output}/rows")


# --- top items and lines per order -------------------------------------------


def run_top_item_per_order(items: DataFrame, output: str, inputs: list[str] | None = None) -> DataFrame:
    """Dearest item per order, written as ``order_id item_id price`` lines."""
    guard_output(output, items, inputs or [])
    top = _keep_rows(orders.top_item_per_order(items).select("order_id", "item_id", "price"), "top_items")
    write_records(top, output, ["order_id", "item_id", "price"], " ", inputs or [])
    return top


def top_item_per_order_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    items = load_table(spark, data_dir, "order_items")
    out = output or new_run_dir(spark, "top_item_per_order_job")
    return run_top_item_per_order(items, out, [table_path(data_dir, "order_items")])


def run_top3_lines_per_order(lines: DataFrame, output: str, n: int = 3, inputs: list[str] | None = None) -> DataFrame:
    """The ``n`` largest lines per order, written as ``order_id,user_id,product,price,quantity``."""
    guard_output(output, lines, inputs or [])
    top = _keep_rows(orders.top3_lines_per_order(lines, n), "top_lines")
    write_records(top, output, ["order_id", "user_id", "product", "price", "quantity"], ",", inputs or [])
    return top


def top3_lines_per_order_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    lines = load_table(spark, data_dir, "order_lines")
    out = output or new_run_dir(spark, "top3_lines_per_order_job")
    return run_top3_lines_per_order(lines, out, inputs=[table_path(data_dir, "order_lines")])
