"""Queries that join or relate rows, against plain-Python models."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linewise.operators import logins, orders
from linewise.plans import jobs, tables, text
from tests import brute
from tests.brute import naive


def words_by_file(data_dir):
    held = defaultdict(Counter)
    for path, _, value in brute.lines(data_dir, "corpus_files"):
        for piece in value.split():
            if word := brute.normalized_word(piece):
                held[word][path] += 1
    return held


def test_search_index(spark, odd_dir, workdir):
    held = words_by_file(odd_dir)
    files = len({p for own in held.values() for p in own})
    got = jobs.corpus_search_index(spark, odd_dir, f"{workdir}/index").collect()
    assert {(r.word, r.path): (r["count"], r.files) for r in got} == {(w, p): (n, len(own)) for w, own in held.items() for p, n in own.items()}
    assert len(got) == sum(map(len, held.values()))
    assert all(brute.isclose(r.weight, r["count"] * math.log(files / r.files)) for r in got)

    # Looking up a word needs no file of another shard: with those spoilt it still works.
    word = max(held, key=lambda w: len(held[w]))
    want = sorted((r.path, r["count"]) for r in got if r.word == word)
    shard = spark.range(1).select(jobs._word_shard(F.lit(word), 64)).first()[0]
    folders = [f for f in os.listdir(f"{workdir}/index") if f.startswith("shard=")]
    assert len(folders) > 10
    for folder in set(folders) - {f"shard={shard}"}:
        for name in os.listdir(f"{workdir}/index/{folder}"):
            if name.endswith(".parquet"):
                with open(f"{workdir}/index/{folder}/{name}", "wb") as fh:
                    fh.write(b"spoilt for this test")
                crc = f"{workdir}/index/{folder}/.{name}.crc"
                if os.path.exists(crc):
                    os.remove(crc)
    assert sorted((r.path, r["count"]) for r in jobs.look_up_word(spark, f"{workdir}/index", word).collect()) == want


def test_look_up_word(spark, odd_dir, workdir):
    index = jobs.corpus_search_index(spark, odd_dir, f"{workdir}/index")
    word = index.first().word
    want = index.where(F.col("word") == word).collect()
    assert sorted(jobs.look_up_word(spark, f"{workdir}/index", word).collect()) == sorted(want)
    assert jobs.look_up_word(spark, f"{workdir}/index", "no such word").count() == 0


def bought_together(rows):
    baskets, single = defaultdict(set), defaultdict(set)
    for order, product in rows:
        baskets[order].add(product)
        single[product].add(order)
    pairs = Counter(p for own in baskets.values() for p in combinations(sorted(own, key=str.encode), 2))
    return {p: (n, len(single[p[0]]), len(single[p[1]]), n * len(baskets) / len(single[p[0]]) / len(single[p[1]])) for p, n in pairs.items()}


def check_pairs(got, want):
    assert len(got) == len(want)
    for r in got:
        *counts, lift = want[r.product_a, r.product_b]
        assert [r.orders, r.orders_a, r.orders_b] == counts and brute.isclose(r.lift, lift)


def test_products_bought_together(spark, odd_dir):
    want = bought_together([(r["order_id"], r["product"]) for r in brute.rows(odd_dir, "order_lines")])
    check_pairs(tables.products_bought_together(spark, odd_dir).collect(), want)


@pytest.mark.parametrize("part_size", [1, 3, 7, 200])
def test_large_orders_are_paired_in_parts(spark, part_size):
    rows = [("large", f"p{i}") for i in range(40)] + [("small", "p1"), ("small", "p2"), ("small", "p2"), ("one", "p9")]
    got = orders.products_bought_together(spark.createDataFrame(rows, "order_id string, product string"), part_size).collect()
    check_pairs(got, bought_together(rows))


def stays(events):
    users = defaultdict(list)
    for user, ts, login_id, place in events:
        place = (place or "").strip().lower()
        if place:
            users[user].append((ts, login_id, place))
    out = set()
    for user, own in users.items():
        runs = []
        for ts, _, place in sorted(own):
            if runs and runs[-1][0] == place:
                runs[-1][2] += 1
            else:
                runs.append([place, ts, 1])
        out |= {(user, i, place, ts, runs[i][1] if i < len(runs) else None, n) for i, (place, ts, n) in enumerate(runs, 1)}
    return out


def test_user_place_history(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        events = [(e["user_id"], naive(e["login_ts"]), e["login_id"], e["login_place"]) for e in brute.login_events(data_dir)]
        got = tables.user_place_history(spark, data_dir).collect()
        assert len(got) == len(want := stays(events)) and {tuple(r) for r in got} == want


def test_stays_of_one_busy_account(spark):
    start = datetime(2024, 1, 1)
    events = [("u", start + timedelta(minutes=(i * i) % 9000), i, ["A", " a", "b", None, ""][i * 7 % 11 % 5]) for i in range(800)]
    df = spark.createDataFrame(events, "user_id string, login_ts timestamp, login_id long, login_place string")
    assert {tuple(r) for r in logins.user_place_history(df, 3600).collect()} == stays(events)


def test_login_cohort_retention(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        months = defaultdict(set)
        for e in brute.login_events(data_dir):
            months[e["user_id"]].add(brute.utc_day(e["login_ts"]).replace(day=1))
        cohorts = Counter(min(m) for m in months.values())
        want = Counter((min(own), m) for own in months.values() for m in own)
        got = tables.login_cohort_retention(spark, data_dir).collect()
        assert {(r.cohort_month, r.month): (r.cohort_users, r.users) for r in got} == {k: (cohorts[k[0]], n) for k, n in want.items()}
        assert all(brute.isclose(r.retention, r.users / r.cohort_users) for r in got)


def test_major_score_report(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        majors = defaultdict(set)
        for _, _, value in brute.lines(data_dir, "student_files"):
            if brute.student_valid(value):
                name, _, major = brute.java_split(value, ",")
                majors[name].add(major)
        found = defaultdict(list)
        for _, _, subject, name, score, valid in brute.score_rows(data_dir):
            for major in majors.get(name, ()) if valid else ():
                found[major, subject].append((name, score))
        want = {k: (len({n for n, _ in v}), len(v), t := sum(s for _, s in v), float(brute.trunc_div(t, len(v)))) for k, v in found.items()}
        got = text.major_score_report(spark, data_dir).collect()
        assert {(r.major, r.subject): (r.students, r.scores, r.total, r.average) for r in got} == want and len(got) == len(want)
