from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int32, parse_int64, trim_blanks
from linewise.functions.phone import phone_region, register_phone_region
from linewise.functions.text import split_fields, split_lines, strip_bom
from linewise.functions.times import parse_wall_clock_utc, utc_day, utc_hour_start, whole_minutes_between
from tests import brute


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_split_fields_drops_trailing_empties(spark):
    cases = {
        " a  b ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        "A a a,": ["A", "a", "a,"],
        "x\ty": ["x\ty"],
        "a": ["a"],
    }
    got = one_col(spark, list(cases)).select("v", split_fields("v", " ").alias("s")).collect()
    assert {r.v: r.s for r in got} == cases


def test_split_fields_comma_and_regex_characters(spark):
    got = one_col(spark, ["a,b,c,,", ",30,", "a|b||"]).select(
        split_fields("v", ",").alias("c"), split_fields("v", "|").alias("p")
    ).collect()
    assert got[0].c == ["a", "b", "c"]
    assert got[1].c == ["", "30"]
    assert got[2].p == ["a", "b"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab ,\t", max_size=8), min_size=1, max_size=6))
def test_split_fields_matches_model(spark, values):
    got = one_col(spark, values).select(split_fields("v", " ").alias("s"), split_fields("v", ",").alias("c")).collect()
    for v, r in zip(values, got):
        assert r.s == brute.java_split(v, " ")
        assert r.c == brute.java_split(v, ",")


def test_split_lines_and_bom(spark):
    cases = ["", "a", "a\n", "a\n\n", "\n", "a\r\nb\rc\nd", "﻿x\r\n", "﻿"]
    got = one_col(spark, cases).select(split_lines(strip_bom(F.col("v"))).alias("l")).collect()
    assert [r.l for r in got] == [brute.split_lines(c) for c in cases]


def test_parse_integers(spark):
    values = ["1", "+17", "-0", "083", "00000000000000000000000000012", "2147483647", "2147483648",
              "-2147483648", "-2147483649", "1.0", " 1", "1 ", "12x", "", "+", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "1 ", "١٢"]
    got = one_col(spark, values).select(parse_int32("v").alias("i"), parse_int64("v").alias("l")).collect()
    for v, r in zip(values, got):
        assert r.i == brute.parse_int(v, 32), v
        assert r.l == brute.parse_int(v, 64), v


def test_trim_blanks(spark):
    got = one_col(spark, [" 12\t", "\t\t", " a b "]).select(trim_blanks("v").alias("t")).collect()
    assert [r.t for r in got] == ["12", "", "a b"]


def test_wall_clock_parsing(spark):
    values = ["2024/3/7 9:05", "2024/03/07 09:05", "2024/2/30 1:00", "2024/3/7 24:00", "2024/3/7 9:5",
              "2024/3/7  9:05", "2024-3-7 9:05", "", None, "2024/2/29 23:59", " 2024/3/7 9:05"]
    got = one_col(spark, values).select(parse_wall_clock_utc("v").alias("t")).collect()
    for v, r in zip(values, got):
        assert r.t == brute.naive(brute.parse_login_time(v)), v


def test_utc_calendar_helpers_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, 15, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts + dt.timedelta(minutes=61, seconds=59))], "a timestamp, b timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = df.select(utc_day("a").alias("d"), utc_hour_start("a").alias("h"),
                      whole_minutes_between("a", "b").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2024, 3, 1)
    assert r.h.astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
    assert r.m == 61


def test_phone_region_dataframe_and_sql_agree(spark):
    phones = [13600000000, 13712345678, 13800000000, 13912345678, 12, 136, None, 15012345678]
    df = one_col(spark, phones, "bigint").select("v", phone_region("v").alias("r"))
    got = {r.v: r.r for r in df.collect()}
    assert got == {p: brute.phone_region(p) for p in phones}
    name = register_phone_region(spark)
    sql = spark.sql(f"SELECT {name}(13600000000) a, {name}('137') b, {name}(12) c, {name}(CAST(NULL AS BIGINT)) d").first()
    assert tuple(sql) == ("beijing", "shanghai", "foreign", None)


@pytest.mark.parametrize("sep", ["x", "ab"])
def test_bad_separator(sep):
    from linewise.functions.text import regex_literal

    if len(sep) == 1:
        assert regex_literal(sep) == "x"
    else:
        with pytest.raises(ValueError):
            regex_literal(sep)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                          st.integers(0, 61), st.booleans()), min_size=1, max_size=20))
def test_wall_clock_parsing_matches_model(spark, parts):
    values = []
    for y, mo, d, h, mi, pad in parts:
        fmt = "{:04d}/{:02d}/{:02d} {:02d}:{:02d}" if pad else "{:04d}/{}/{} {}:{:02d}"
        values.append(fmt.format(y, mo, d, h, mi))
    got = one_col(spark, values).select(parse_wall_clock_utc("v").alias("t")).collect()
    for v, r in zip(values, got):
        assert r.t == brute.naive(brute.parse_login_time(v)), v


def test_wall_clock_parsing_ignores_session_zone(spark):
    df = one_col(spark, ["2024/3/10 2:30", "2024/11/3 1:30"])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.m for r in df.select(F.unix_micros(parse_wall_clock_utc("v")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1710037800000000, 1730597400000000]
