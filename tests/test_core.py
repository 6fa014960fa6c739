"""The general operators on small made-up inputs, including edge cases."""

from __future__ import annotations

import os
from decimal import Decimal
from itertools import zip_longest

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from linewise.operators import core
from linewise.sources import records
from linewise.sources.files import read_numbered_lines
from linewise.sources.writers import write_key_value, write_records


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_edge_cases(spark):
    got = dict(core.word_count(lines_df(spark, [" a  b ", "", "   "])).collect())
    assert got == {"": 3, "a": 1, "b": 1}


def test_parse_records_types_and_failures(spark):
    schema = StructType([StructField("name", StringType()), StructField("score", IntegerType())])
    ok = core.parse_records(lines_df(spark, ["a 1 extra", "b 2"]), schema, sep=" ").collect()
    assert [tuple(r) for r in ok] == [("a", 1), ("b", 2)]
    for bad in (["a"], ["a x"], ["a 1.0"], ["a 2147483648"]):
        with pytest.raises(PySparkException):
            core.parse_records(lines_df(spark, bad), schema, sep=" ").collect()


def test_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", 90), ("a", 91), ("b", -3), ("b", -4), ("c", 2_000_000_000), ("c", 2_000_000_000)],
                               "name string, score int")
    trunc = dict(core.average_by_key(df, "name", "score").collect())
    assert trunc == {"a": 90.0, "b": -3.0, "c": 2.0e9}
    exact = dict(core.average_by_key(df, "name", "score", truncate=False).collect())
    assert exact == {"a": 90.5, "b": -3.5, "c": 2.0e9}


def test_global_max_and_empty_lines(spark):
    df = lines_df(spark, ["-5", "", "-2"])
    vals = core.drop_empty_lines(df).select(F.col("value").cast("bigint").alias("v"))
    assert core.global_max(vals, "v").first().max_value == -2
    none = core.drop_empty_lines(lines_df(spark, ["", ""])).select(F.col("value").cast("bigint").alias("v"))
    assert core.global_max(none, "v").collect()[0].max_value is None


def test_clean_and_count_invalid(spark):
    # Made-up student lines; the quoted name holding a comma is not a quote to this format.
    values = ["a,b,c", "a,b,c", "a,b,c,,", "a, ,c", "a,,c", "a,,c", "a,b,", "a,b,c,d", '"a,x",b,c', "", None]
    df = lines_df(spark, values)
    clean = sorted(tuple(r) for r in core.clean_records(df, ["name", "age", "major"]).collect())
    assert clean == [("a", " ", "c"), ("a", "b", "c")]
    assert core.count_invalid(df).first().invalid_records == 7
    assert core.filter_field_count(df).count() == 6


def test_secondary_sort_keeps_duplicates(spark):
    df = spark.createDataFrame([(10, 1), (2, 5), (2, 5), (2, 10), (-1, 0)], "first int, second int")
    assert [tuple(r) for r in core.secondary_sort(df).collect()] == [(-1, 0), (2, 10), (2, 5), (2, 5), (10, 1)]


def test_top_per_group_ties(spark):
    df = spark.createDataFrame([("o1", "b", 5), ("o1", "a", 5), ("o1", "c", 9), ("o2", "z", 1)], "o string, i string, p int")
    top = sorted(tuple(r) for r in core.top_per_group(df, "o", [F.col("p").desc(), F.col("i")]).collect())
    assert top == [("o1", "c", 9), ("o2", "z", 1)]
    top2 = sorted(tuple(r) for r in core.top_n_per_group(df, "o", [F.col("p").desc(), F.col("i")], 2).collect())
    assert top2 == [("o1", "a", 5, 2), ("o1", "c", 9, 1), ("o2", "z", 1, 1)]


def test_writers_keep_values_unquoted(spark, workdir):
    df = spark.createDataFrame([("a", None, "c"), ('q"', " pad ", "")], "x string, y string, z string")
    write_records(df, f"{workdir}/r")
    write_key_value(df, f"{workdir}/kv", "x", "y")
    def read(p):
        return sorted(r.value for r in spark.read.text(p).collect())

    assert read(f"{workdir}/r") == ["a,,c", 'q", pad ,']
    assert read(f"{workdir}/kv") == ["a\t", 'q"\t pad ']


def test_several_folders_are_one_input(spark, workdir):
    os.makedirs(f"{workdir}/x")
    os.makedirs(f"{workdir}/y")
    with open(f"{workdir}/x/a.txt", "w", newline="") as fh:
        fh.write("1\r\n2")
    with open(f"{workdir}/y/b.txt", "w", newline="") as fh:
        fh.write("3\n")
    got = sorted(tuple(r) for r in read_numbered_lines(spark, [f"{workdir}/x", f"{workdir}/y"]).collect())
    assert got == [("a.txt", 1, "1"), ("a.txt", 2, "2"), ("b.txt", 1, "3")]


def test_large_files_are_numbered_over_splits(spark, workdir):
    os.makedirs(f"{workdir}/in/_temporary")
    ends = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}
    want = []
    for name, end in ends.items():
        lines = ["é" * (i % 37) + str(i) for i in range(3000)] + [""]
        want += [(f"{name}.txt", i, v) for i, v in enumerate(lines, 1)]
        with open(f"{workdir}/in/{name}.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write("\ufeff" + end.join(lines) + end)
    for name in ("empty.txt", "_temporary/x.txt"):
        open(f"{workdir}/in/{name}", "w").close()
    sizes = {"spark.sql.files.maxPartitionBytes": "4099", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        splits = spark.read.text(f"{workdir}/in").select("_metadata.file_block_start").distinct().count()
        got = read_numbered_lines(spark, f"{workdir}/in").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert splits > 10
    assert sorted(map(tuple, got)) == sorted(want)


FIELDS = {
    records.LOGINS: [["u1", "2024/1/2 3:04", "中国"], ["u2", "", ""], ["u2", "", ""], [" ", '"a', 'b"'], ["user_id", "login_time", "login_place"]],
    records.ORDER_LINES: [["o1", "u1", " tea ", "12.5", "3"], ["o1", "", "", "", ""], ["", "", "", "-0.05", "-2147483648"], ["a", "b", "c", "9999999999999999.99", "+07"]],
    records.ORDER_ITEMS: [["O1", "007", "3"], ["O1", "8", ""], ["", "", ""]],
    records.PHONE_FLOWS: [["13612345678", "9223372036854775807"], ["", ""], ["13", "-5"]],
}
MISFITS = {
    records.LOGINS: ["", "u1", "u1,t", "u1,t,p,", "u1,t,p,extra"],
    records.ORDER_LINES: ["", "a,b,c,1,1,", "a,b,c,1", "a,b,c,1.234,1", "a,b,c,x,1", "a,b,c, 1,1", "a,b,c,10000000000000000,1", "a,b,c,1,2147483648", "a,b,c,1,1.0", "a,b,c,1.,1"],
    records.ORDER_ITEMS: ["", "O1 7", "O1 7 1 ", "O1  7 1", "O1 7 1e3"],
    records.PHONE_FLOWS: ["", "1", "1,2,", "x,1", "1,9223372036854775808", " 1,1", "1.0,2"],
}


@pytest.mark.parametrize("form", FIELDS, ids=["logins", "order lines", "order items", "phone flows"])
def test_records_that_fit_and_lines_that_do_not(spark, workdir, form):
    # Made-up records; the first line names the columns where the format has a header.
    kinds = {"string": str, "int": int, "bigint": int, "decimal(18,2)": Decimal}
    good = [form.sep.join(f) for f in FIELDS[form]]
    lines = [form.sep.join(form.columns)] * form.header + [x for pair in zip_longest(good, MISFITS[form]) for x in pair if x is not None]
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff" + "\r\n".join(lines) + "\r\n")
    rows, misfits = records.split_records(read_numbered_lines(spark, f"{workdir}/in"), form)
    want = [tuple(v if k == "string" else kinds[k](v) if v else None for k, v in zip(form.columns.values(), f)) for f in FIELDS[form]]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(want, key=str)
    assert rows.dtypes == list(form.columns.items())
    assert sorted(map(tuple, misfits.collect())) == sorted(("a.txt", i, v) for i, v in enumerate(lines, 1) if v in MISFITS[form])


def test_guard_qualifies_paths_by_the_default_store(spark):
    from linewise.sources.writers import _inside

    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://nn:8020")
        assert _inside("hdfs://nn:8020/data/in/part-0", "/data/in")
        assert _inside("/data/in/part-0", "hdfs://nn:8020/data")
        assert not _inside("file:/data/in/part-0", "/data/in")
    finally:
        conf.set("fs.defaultFS", before)


def test_output_guard_compares_qualified_paths(spark):
    from linewise.sources.writers import _inside

    assert _inside("file:/data/in/part-0.parquet", "/data")
    assert _inside("/data/in", "file:///data/in/")
    assert _inside("hdfs://nn:8020/a/b/c", "hdfs://nn:8020/a")
    assert not _inside("hdfs://nn:8020/a/b", "hdfs://other:8020/a")
    assert not _inside("/data/input", "/data/in")
