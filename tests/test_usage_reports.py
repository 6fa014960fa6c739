"""Concurrent sessions, allowances, recommendations and column profiles, against plain-Python models."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from linewise.operators import core, logins, orders, phones
from linewise.operators.profile import profile_columns
from linewise.plans import tables
from linewise.sources.tables import load_table
from tests import brute
from tests.brute import naive


def busiest(sessions):
    days = defaultdict(list)
    for start, end in sessions:
        day = start.date()
        while day <= end.date():
            days[day].append((max(start, datetime.combine(day, time())), end))
            day += timedelta(days=1)
    out = {}
    for day, own in days.items():
        peak, at = max((sum(a <= t <= b for a, b in own), -t.timestamp()) for t, _ in own)
        out[day] = (len(own), peak, datetime.fromtimestamp(-at))
    return out


def test_peak_concurrent_sessions(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        got = tables.peak_concurrent_sessions(spark, data_dir).collect()
        want = busiest([(naive(s[1]), naive(s[2])) for s in brute.sessions(data_dir)])
        assert {r.day: (r.sessions, r.peak, r.peak_at) for r in got} == want and len(got) == len(want)


def test_sessions_over_midnight(spark):
    t = datetime(2024, 2, 28, 23, 50)
    spans = [(t, t + timedelta(days=2)), (t, t), (t + timedelta(minutes=10), t + timedelta(minutes=20)),
             (t + timedelta(minutes=20), t + timedelta(minutes=30)), (datetime(1969, 12, 31, 23, 59), datetime(1970, 1, 1))]
    df = spark.createDataFrame(spans, "session_start timestamp, session_end timestamp")
    got = {r.day: (r.sessions, r.peak, r.peak_at) for r in logins.peak_concurrent_sessions(df).collect()}
    assert got == busiest(spans) and len(got) == 5
    assert logins.peak_concurrent_sessions(df.limit(0)).count() == 0


def crossings(flows, allowance):
    months = defaultdict(list)
    for flow_id, phone, flow, ts in set(flows):
        if phone is not None and flow is not None:
            months[phone, ts.date().replace(day=1)].append((ts, flow_id, flow))
    out = set()
    for (phone, month), own in months.items():
        used = 0
        for ts, flow_id, flow in sorted(own):
            used += flow
            if used > allowance:
                out.add((phone, month, flow_id, ts, Decimal(used), Decimal(sum(f for *_, f in own))))
                break
    return out


def test_phone_allowance_crossings(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        flows = [(r["flow_id"], r["phone"], r["flow"], naive(r["ts"])) for r in brute.rows(data_dir, "phone_flows")]
        got = tables.phone_allowance_crossings(spark, data_dir).collect()
        want = crossings(flows, 1_000_000)
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_allowance_with_refunds_and_a_busy_number(spark):
    start = datetime(2024, 1, 30, 20)
    flows = [(i, 7 if i % 3 else i % 50, None if i % 97 == 0 else (i * 7919) % 41 - 15, start + timedelta(minutes=i * i % 5000)) for i in range(3000)]
    flows += [(9001, 1000, 100, start), (9002, 1001, 101, start), (9003, 1001, -50, start), (9004, 1002, 2**63 - 1, start), (9005, 1002, 2**63 - 1, start)]
    df = spark.createDataFrame(flows, "flow_id long, phone long, flow long, ts timestamp")
    for allowance in (0, 100, 2000):
        got = phones.allowance_crossings(df, allowance).collect()
        want = crossings(flows, allowance)
        assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def recommended(lines, n=10, neighbours=20):
    users, buyers = defaultdict(set), defaultdict(set)
    for user, product in lines:
        if product := product.strip().lower():
            users[user].add(product)
            buyers[product].add(user)
    like = defaultdict(list)
    for a, b in {p for own in users.values() for p in combinations(sorted(own), 2)}:
        likeness = len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b])
        like[a].append((-likeness, b.encode(), b))
        like[b].append((-likeness, a.encode(), a))
    out = {}
    for user, own in users.items():
        scores = defaultdict(float)
        for product in own:
            for likeness, _, other in sorted(like[product])[:neighbours]:
                scores[other] -= likeness
        best = sorted((-round(s, 9), p.encode(), p) for p, s in scores.items() if p not in own)[:n]
        out |= {(user, i): (p, -s) for i, (s, _, p) in enumerate(best, 1)}
    return out


def check_recommendations(got, want):
    assert len(got) == len(want)
    assert {(r.user_id, r["rank"]): r["product"] for r in got} == {k: p for k, (p, _) in want.items()}
    assert all(abs(r.score - want[r.user_id, r["rank"]][1]) < 1e-8 for r in got)


def test_product_recommendations(spark, odd_dir):
    want = recommended([(r["user_id"], r["product"]) for r in brute.rows(odd_dir, "order_lines")])
    check_recommendations(tables.product_recommendations(spark, odd_dir).collect(), want)


def test_recommendations_keep_to_neighbours_and_new_products(spark):
    lines = [(f"u{i % 23}", f"{' ' * (i % 2)}P{i * i % 31}") for i in range(400)] + [("alone", "only here"), ("blank", " ")]
    df = spark.createDataFrame(lines, "user_id string, product string")
    for n, neighbours in ((10, 20), (2, 3), (5, 1)):
        want = recommended(lines, n, neighbours)
        check_recommendations(orders.product_recommendations(df, n, neighbours).collect(), want)
        assert want


def shown(value):
    if isinstance(value, datetime):
        return naive(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return None if value is None else str(value)


def test_record_table_profile(spark, odd_dir, small_dir):
    for data_dir in (odd_dir, small_dir):
        want = {}
        for table in ("logins", "order_items", "order_lines", "phone_flows"):
            rows = brute.rows(data_dir, table)
            for column in rows[0]:
                values = [r[column] for r in rows if r[column] is not None]
                text = column in ("user_id", "login_time", "login_place", "order_id", "item_id", "product")
                key = str.encode if text else None
                want[table, column] = (len(rows), len(rows) - len(values), sum(not v.strip() for v in values) if text else None,
                                       len(set(values)), shown(min(values, key=key)), shown(max(values, key=key)))
        got = tables.record_table_profile(spark, data_dir).collect()
        assert {(r.table_name, r.column_name): tuple(r)[2:] for r in got} == want and len(got) == len(want) == 17


def test_profile_of_extreme_and_missing_values(spark):
    df = spark.sql("""SELECT * FROM VALUES (-9223372036854775808, -0.05BD, TIMESTAMP'1969-12-31 23:59:59.000001Z', ''),
                      (9223372036854775807, 12.30BD, TIMESTAMP'2024-03-10 02:30:00Z', NULL) AS t(a, b, c, d)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.column_name: tuple(r)[2:] for r in profile_columns({"t": df}).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"a": (2, 0, None, 2, "-9223372036854775808", "9223372036854775807"), "b": (2, 0, None, 2, "-0.05", "12.30"),
                   "c": (2, 0, None, 2, "1969-12-31 23:59:59.000001", "2024-03-10 02:30:00.000000"), "d": (2, 1, 1, 1, "", "")}
    empty = profile_columns({"t": df.where(F.lit(False))}).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, None, 0, None, None), (0, 0, 0, 0, None, None)} and len(empty) == 4


def spread_steps(df):
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("REPARTITION_BY_NUM")


def test_many_logins_are_spread_over_more_tasks(spark, small_dir, monkeypatch):
    want = sorted(tables.peak_concurrent_sessions(spark, small_dir).collect())
    monkeypatch.setattr(core, "TASK_ROWS", load_table(spark, small_dir, "logins").count() // 30)
    got = tables.peak_concurrent_sessions(spark, small_dir)
    assert spread_steps(got) == 3 and sorted(got.collect()) == want


def test_many_values_are_spread_over_more_tasks(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "id % 7 AS few", "IF(id % 2 = 0, NULL, concat('t', id % 50)) AS text")
    monkeypatch.setattr(core, "TASK_ROWS", 30)
    got = profile_columns({"t": df})
    assert spread_steps(got) == 1
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("id", 300, 0, None, 300, "0", "299"), ("few", 300, 0, None, 7, "0", "6"), ("text", 300, 150, 0, 25, "t1", "t9")}
