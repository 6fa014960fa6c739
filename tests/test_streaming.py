"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linewise.operators.logins import LOGIN_COLUMNS, login_dedup, login_events, login_sessions
from linewise.sources.tables import load_table
from linewise.streaming import jobs
from tests import brute

LOGIN_SCHEMA = "login_id bigint, user_id string, login_time string, login_place string, received_at timestamp"


def write_text(path: str, body: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)


def test_word_count_counts_each_file_once_across_restarts(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    write_text(f"{src}/a/part-0.txt", "﻿a b a\r\n\r\n")
    write_text(f"{src}/a/_SUCCESS", "")
    write_text(f"{src}/a/.part-0.crc", "junk")
    jobs.stream_word_count(jobs.text_file_stream(spark, src), table, ckpt, available_now=True).awaitTermination()
    assert dict(jobs.read_word_count(spark, table).collect()) == {"a": 2, "b": 1, "": 1}
    write_text(f"{src}/b/part-1.txt", "b  c")
    jobs.stream_word_count(jobs.text_file_stream(spark, src), table, ckpt, available_now=True).awaitTermination()
    assert dict(jobs.read_word_count(spark, table).collect()) == {"a": 2, "b": 2, "": 2, "c": 1}
    jobs.stream_word_count(jobs.text_file_stream(spark, src), table, ckpt, available_now=True).awaitTermination()
    assert dict(jobs.read_word_count(spark, table).collect()) == {"a": 2, "b": 2, "": 2, "c": 1}


def test_running_max_resumes(spark, workdir):
    src, table, q, ckpt = (f"{workdir}/{x}" for x in ("in", "table", "quarantine", "ckpt"))
    write_text(f"{src}/p0.txt", "5\n x\n\n-9223372036854775808\n")
    jobs.stream_running_max(jobs.text_file_stream(spark, src), table, q, ckpt, True).awaitTermination()
    assert jobs.read_running_max(spark, table).first().max_value == 5
    write_text(f"{src}/p1.txt", "+17\n9223372036854775808\n")
    jobs.stream_running_max(jobs.text_file_stream(spark, src), table, q, ckpt, True).awaitTermination()
    assert jobs.read_running_max(spark, table).first().max_value == 17
    assert sorted(r.value for r in jobs.read_appended(spark, q).collect()) == [" x", "9223372036854775808"]


def _feed(spark, folder, rows):
    spark.createDataFrame(rows, LOGIN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_login_dedup_first_arrival_exactly_once(spark, workdir):
    src, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    t = dt.datetime(2024, 5, 1, 12, 0)
    # Made-up feed: login 1 resent inside the same file and again in a later file.
    _feed(spark, f"{src}/s0", [(1, "u1", "2024/5/1 11:00", "FR", t + dt.timedelta(minutes=5)),
                               (1, "u1", "2024/5/1 11:00", "FR", t),
                               (2, "u2", "2024/5/1 9:00", "DE", t)])
    schema = spark.createDataFrame([], LOGIN_SCHEMA).schema
    jobs.stream_login_dedup(jobs.table_stream(spark, src, schema), out, ckpt, True).awaitTermination()
    _feed(spark, f"{src}/s1", [(1, "u1", "2024/5/1 11:00", "FR", t + dt.timedelta(hours=3)),
                               (3, "u3", "bad time", None, t + dt.timedelta(hours=3))])
    jobs.stream_login_dedup(jobs.table_stream(spark, src, schema), out, ckpt, True).awaitTermination()
    got = sorted((r.login_id, r.received_at) for r in jobs.read_appended(spark, out).collect())
    assert got == [(1, t), (2, t), (3, t + dt.timedelta(hours=3))]


def test_late_alerts_and_upsert_stream(spark, workdir):
    src = f"{workdir}/in"
    t = dt.datetime(2024, 5, 1, 12, 0)
    _feed(spark, f"{src}/s0", [(1, "u1", "2024/5/1 10:59", "FR", t), (2, "u2", "2024/5/1 11:00", "DE", t),
                               (2, "u2", "2024/5/1 11:00", "DE", t + dt.timedelta(hours=2))])
    schema = spark.createDataFrame([], LOGIN_SCHEMA).schema
    jobs.stream_late_login_alerts(jobs.table_stream(spark, src, schema), f"{workdir}/alerts", f"{workdir}/seen", f"{workdir}/c1",
                                  available_now=True).awaitTermination()
    alerts = [(r.login_id, r.delay_minutes) for r in jobs.read_appended(spark, f"{workdir}/alerts").collect()]
    assert alerts == [(1, 61)]
    jobs.stream_login_upsert(jobs.table_stream(spark, src, schema), f"{workdir}/t", f"{workdir}/c2", True).awaitTermination()
    got = sorted((r.login_id, r.received_at) for r in jobs.read_login_upsert(spark, f"{workdir}/t").collect())
    assert got == [(1, t), (2, t + dt.timedelta(hours=2))]


def test_stream_dedup_equals_batch_dedup(spark, odd_dir, workdir):
    logins = load_table(spark, odd_dir, "logins").select(*LOGIN_COLUMNS)
    ordered = logins.withColumn("s", F.ntile(3).over(Window.orderBy("received_at")))
    for i in (1, 2, 3):
        ordered.where(F.col("s") == i).drop("s").coalesce(1).write.parquet(f"{workdir}/in/s{i}")
    stream = jobs.table_stream(spark, f"{workdir}/in", logins.schema, max_files_per_trigger=1)
    jobs.stream_login_dedup(stream, f"{workdir}/out", f"{workdir}/ckpt", True).awaitTermination()
    got = {tuple(r) for r in jobs.read_appended(spark, f"{workdir}/out").collect()}
    assert got == {tuple(r) for r in login_dedup(logins).collect()}
    assert len(got) == len(brute.login_dedup(odd_dir))


def test_flow_by_region_stream(spark, workdir):
    rows = [(1, 13600000000, 10, dt.datetime(2024, 1, 1)), (1, 13600000000, 10, dt.datetime(2024, 1, 1)),
            (2, 13600000001, None, dt.datetime(2024, 1, 1)), (3, None, 5, dt.datetime(2024, 1, 1)),
            (4, 12, 7, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "flow_id bigint, phone bigint, flow bigint, ts timestamp")
    df.coalesce(1).write.parquet(f"{workdir}/in/s0")
    stream = jobs.table_stream(spark, f"{workdir}/in", df.schema)
    jobs.stream_flow_by_region(stream, f"{workdir}/t", f"{workdir}/c", True).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_flow_by_region(spark, f"{workdir}/t").collect())
    assert got == [("beijing", 3, 20, 2), ("foreign", 1, 7, 1)]


@pytest.mark.parametrize("files", [1, 5])
def test_hours_and_sessions_do_not_depend_on_batches(spark, odd_dir, workdir, files):
    logins = load_table(spark, odd_dir, "logins").select(*LOGIN_COLUMNS)
    numbered = logins.withColumn("s", F.ntile(5).over(Window.orderBy("received_at", "login_id")))
    for i in range(1, 6):
        numbered.where(F.col("s") == i).drop("s").coalesce(1).write.parquet(f"{workdir}/in/s{i}")

    def stream():
        return jobs.table_stream(spark, f"{workdir}/in", logins.schema, max_files_per_trigger=files)

    events = login_events(login_dedup(logins))
    latest = logins.agg(F.max(F.unix_micros("received_at"))).first()[0]
    jobs.stream_login_sessions(stream(), f"{workdir}/s", f"{workdir}/s1", f"{workdir}/c1", available_now=True).awaitTermination()
    closed = F.lit(latest) - F.unix_micros("session_end") > (72 * 60 + 30) * 60_000_000
    want = {tuple(r) for r in login_sessions(events).where(closed).collect()}
    assert {tuple(r) for r in jobs.read_login_sessions(spark, f"{workdir}/s").collect()} == want and want

    jobs.stream_hourly_logins(stream(), f"{workdir}/h", f"{workdir}/s2", f"{workdir}/c2", available_now=True).awaitTermination()
    hours = Counter((e.login_place, e.hour) for e in events.select(
        "login_place", F.floor(F.unix_micros("login_ts") / 3_600_000_000).alias("hour"), F.unix_micros("received_at").alias("at")
    ).collect() if e.at < (e.hour + 3) * 3_600_000_000 and (e.hour + 3) * 3_600_000_000 <= latest)
    got = jobs.read_hourly_logins(spark, f"{workdir}/h").select("login_place", F.floor(F.unix_seconds("hour_start") / 3600), "logins")
    assert {(p, h): n for p, h, n in got.collect()} == hours and hours


def test_each_hour_is_emitted_once_as_it_closes(spark, odd_dir, workdir):
    logins = load_table(spark, odd_dir, "logins").select(*LOGIN_COLUMNS)
    numbered = logins.withColumn("s", F.ntile(4).over(Window.orderBy("received_at", "login_id"))).persist()
    events = login_events(login_dedup(logins)).select(
        "login_place", F.floor(F.unix_micros("login_ts") / 3_600_000_000).alias("hour"), F.unix_micros("received_at").alias("at")).collect()
    for i in range(1, 5):
        arrived = numbered.where(F.col("s") == i).drop("s")
        arrived.coalesce(1).write.parquet(f"{workdir}/in/s{i}")
        latest = arrived.agg(F.max(F.unix_micros("received_at"))).first()[0]
        stream = jobs.table_stream(spark, f"{workdir}/in", logins.schema)
        jobs.stream_hourly_logins(stream, f"{workdir}/h", f"{workdir}/seen", f"{workdir}/c", available_now=True).awaitTermination()
        want = Counter((e.login_place, e.hour) for e in events if e.at < (e.hour + 3) * 3_600_000_000 <= latest)
        got = jobs.read_hourly_logins(spark, f"{workdir}/h").select("login_place", F.floor(F.unix_seconds("hour_start") / 3600), "logins").collect()
        assert len(got) == len(want) and {(p, h): n for p, h, n in got} == want
    numbered.unpersist()


def test_sessions_are_emitted_as_they_close_and_corrected(spark, workdir):
    start = dt.datetime(2024, 5, 1, 8, 0)

    def login(number, user, minute, hours_late):
        at = start + dt.timedelta(minutes=minute)
        return (number, user, f"{at:%Y/%m/%d %H:%M}", "FR", start + dt.timedelta(hours=hours_late))

    # A made-up feed: login 5 joins two sessions that are out already, and login 1 comes twice.
    arrivals = [
        [login(1, "u1", 0, 1), login(2, "u1", 50, 1), login(3, "u2", 0, 1)],
        [login(4, "u3", 5000, 84)],
        [login(5, "u1", 25, 85), login(1, "u1", 0, 85)],
        [login(6, "u3", 5010, 300)],
    ]
    schema, rows = spark.createDataFrame([], LOGIN_SCHEMA).schema, []
    seen, written = [], []
    for i, arrived in enumerate(arrivals):
        _feed(spark, f"{workdir}/in/s{i}", arrived)
        rows += arrived
        jobs.stream_login_sessions(jobs.table_stream(spark, f"{workdir}/in", schema), f"{workdir}/s", f"{workdir}/seen", f"{workdir}/c",
                                   available_now=True).awaitTermination()
        got = jobs.read_login_sessions(spark, f"{workdir}/s").collect()
        latest = max(r[4] for r in rows)
        sessions = login_sessions(login_events(login_dedup(spark.createDataFrame(rows, LOGIN_SCHEMA)))).collect()
        want = {tuple(r) for r in sessions if latest - r.session_end > dt.timedelta(hours=72, minutes=30)}
        assert len(got) == len(want) and {tuple(r) for r in got} == want
        seen.append(len(got))
        changes = jobs._emitted_sessions(spark, f"{workdir}/s").stored().groupBy("change").count().collect()
        written.append({r.change: r["count"] for r in changes})
    assert seen == [0, 3, 2, 3]
    # What stays the same is not written again.
    assert written == [{}, {1: 3}, {1: 4, -1: 2}, {1: 5, -1: 2}]


def test_sessions_that_are_out_are_not_worked_out_again(spark, workdir, monkeypatch):
    start = dt.datetime(2024, 5, 1)

    def logins(first, user, day, count, received):
        times = [start + dt.timedelta(days=day, minutes=25 * i) for i in range(count)]
        return [(first + i, user, f"{t:%Y/%m/%d %H:%M}", "FR", start + dt.timedelta(days=received)) for i, t in enumerate(times)]

    # A made-up feed; the session of u2 lasts two days and closes with the last arrivals.
    arrivals = [logins(0, "u1", 0, 20, 1), logins(100, "u2", 3, 116, 7.5), logins(300, "u1", 19, 3, 20)]
    schema, oldest, join = spark.createDataFrame([], LOGIN_SCHEMA).schema, [], jobs.lg.join_pieces

    def noted(pieces, *args):
        oldest.append(pieces.agg(F.min("session_start")).first()[0])
        return join(pieces, *args)

    monkeypatch.setattr(jobs.lg, "join_pieces", noted)
    for i, arrived in enumerate(arrivals):
        _feed(spark, f"{workdir}/in/s{i}", arrived)
        oldest.clear()
        jobs.stream_login_sessions(jobs.table_stream(spark, f"{workdir}/in", schema), f"{workdir}/s", f"{workdir}/seen", f"{workdir}/c",
                                   available_now=True).awaitTermination()
    assert oldest and min(oldest) >= start + dt.timedelta(days=3)
    got = sorted((r.user_id, r.logins, r.places) for r in jobs.read_login_sessions(spark, f"{workdir}/s").collect())
    assert got == [("u1", 20, 1), ("u2", 116, 1)]
