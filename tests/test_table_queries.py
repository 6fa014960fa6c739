"""Login, order and traffic queries against plain-Python models, on odd rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from linewise.plans import tables
from tests import brute
from tests.brute import naive


def test_login_dedup_and_events(spark, odd_dir):
    want = brute.login_dedup(odd_dir)
    got = {r.login_id: r for r in tables.login_dedup(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        w = want[k]
        assert (r.user_id, r.login_time, r.login_place, r.received_at) == (
            w["user_id"], w["login_time"], w["login_place"], naive(w["received_at"]))
    events = {e["login_id"]: e for e in brute.login_events(odd_dir)}
    got_ev = {r.login_id: r for r in tables.login_events(spark, odd_dir).collect()}
    assert got_ev.keys() == events.keys()
    for k, r in got_ev.items():
        assert r.login_ts == naive(events[k]["login_ts"])


def test_login_aggregates(spark, odd_dir):
    dedup = list(brute.login_dedup(odd_dir).values())
    events = brute.login_events(odd_dir)
    per_place = defaultdict(set)
    cnt = Counter()
    for r in dedup:
        per_place[r["login_place"]].add(r["user_id"])
        cnt[r["login_place"]] += 1
    got = {r.login_place: (r.logins, r.users) for r in tables.logins_per_place(spark, odd_dir).collect()}
    assert got == {p: (cnt[p], len(u)) for p, u in per_place.items()}
    approx = {r.login_place: r.users for r in tables.approx_users_per_place(spark, odd_dir).collect()}
    assert approx.keys() == got.keys()
    assert all(brute.approx_ok(approx[p], got[p][1], 0.03, 2) for p in got)

    daily = defaultdict(set)
    daily_n = Counter()
    for e in events:
        d = brute.utc_day(e["login_ts"])
        daily[d].add(e["user_id"])
        daily_n[d] += 1
    got = {r.day: (r.users, r.logins) for r in tables.daily_active_users(spark, odd_dir).collect()}
    assert got == {d: (len(u), daily_n[d]) for d, u in daily.items()}

    first = {}
    for e in events:
        first[e["user_id"]] = min(first.get(e["user_id"], e["login_ts"]), e["login_ts"])
    got = dict(tables.new_users_per_day(spark, odd_dir).collect())
    assert got == dict(Counter(brute.utc_day(t) for t in first.values()))

    hourly = Counter((e["login_place"], naive(e["login_ts"].replace(minute=0, second=0, microsecond=0))) for e in events)
    got = {(r.login_place, r.hour_start): r.logins for r in tables.hourly_logins_per_place(spark, odd_dir).collect()}
    assert got == dict(hourly)

    monthly = defaultdict(list)
    for e in events:
        monthly[(e["login_place"], brute.utc_day(e["login_ts"]).replace(day=1))].append(e["user_id"])
    got = {(r.login_place, r.month): (r.logins, r.users) for r in tables.monthly_logins_per_place(spark, odd_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in monthly.items()}


def test_user_views(spark, odd_dir):
    dedup = list(brute.login_dedup(odd_dir).values())
    by_user = defaultdict(list)
    for r in dedup:
        by_user[r["user_id"]].append(r)
    got = {r.user_id: tuple(r)[1:] for r in tables.user_login_summary(spark, odd_dir).collect()}
    want = {}
    for u, rs in by_user.items():
        ts = [t for t in (brute.parse_login_time(r["login_time"]) for r in rs) if t is not None]
        places = {r["login_place"] for r in rs if r["login_place"]}
        want[u] = (len(rs), len(places), naive(min(ts)) if ts else None, naive(max(ts)) if ts else None)
    assert got == want

    multi = {}
    for u, rs in by_user.items():
        ps = sorted({r["login_place"].strip() for r in rs if r["login_place"] is not None and r["login_place"].strip()},
                    key=lambda s: s.encode())
        if len(ps) >= 2:
            multi[u] = (len(ps), ps)
    got = {r.user_id: (r.places, r.place_list) for r in tables.multi_country_users(spark, odd_dir).collect()}
    assert got == multi

    counts = Counter((r["login_place"], r["user_id"]) for r in dedup if r["login_place"] is not None)
    per_place = defaultdict(list)
    for (p, u), c in counts.items():
        per_place[p].append((u, c))
    want = {}
    for p, us in per_place.items():
        for i, (u, c) in enumerate(sorted(us, key=lambda x: (-x[1], x[0].encode()))[:10], 1):
            want[(p, i)] = (u, c)
    got = {(r.login_place, r.rank): (r.user_id, r.logins) for r in tables.top_users_per_place(spark, odd_dir).collect()}
    assert got == want


def test_sequences(spark, odd_dir):
    got = {tuple(r) for r in tables.impossible_travel(spark, odd_dir).collect()}
    assert got == brute.impossible_travel(odd_dir)
    got = {(r.user_id, r.session_start, r.session_end, r.logins, r.places) for r in tables.login_sessions(spark, odd_dir).collect()}
    want = {(u, naive(a), naive(b), n, p) for u, a, b, n, p in brute.sessions(odd_dir)}
    assert got == want


def test_sessions_split_hot_user_across_days(spark):
    from datetime import datetime

    from linewise.operators.logins import impossible_travel, login_sessions

    base = datetime(2024, 1, 1, 23, 40)
    # Made-up events: one user crossing midnight inside one session, and a second user.
    rows = [
        (1, "u1", "A", base, base),
        (2, "u1", "B", base + timedelta(minutes=25), base),
        (3, "u1", "A", base + timedelta(minutes=50), base),
        (4, "u1", "A", base + timedelta(minutes=81), base),
        (5, "u2", "A", base + timedelta(days=2), base),
    ]
    ev = spark.createDataFrame(rows, "login_id long, user_id string, login_place string, login_ts timestamp, received_at timestamp")
    sess = sorted(tuple(r) for r in login_sessions(ev).collect())
    assert sess == [("u1", base, base + timedelta(minutes=50), 3, 2),
                    ("u1", base + timedelta(minutes=81), base + timedelta(minutes=81), 1, 1),
                    ("u2", base + timedelta(days=2), base + timedelta(days=2), 1, 1)]
    trips = sorted(tuple(r) for r in impossible_travel(ev, bucket_seconds=3600).collect())
    assert trips == [("u1", 1, 2, "A", "B", 25), ("u1", 2, 3, "B", "A", 25)]


def test_late_logins_and_sample(spark, odd_dir):
    events = brute.login_events(odd_dir)
    want = {e["login_id"]: int((e["received_at"] - e["login_ts"]).total_seconds() // 60)
            for e in events if e["received_at"] - e["login_ts"] > timedelta(hours=1)}
    got = {r.login_id: r.delay_minutes for r in tables.late_logins(spark, odd_dir).collect()}
    assert got == want
    dedup = brute.login_dedup(odd_dir)
    sample = tables.sample_logins_per_place(spark, odd_dir).collect()
    assert len({r.login_id for r in sample}) == len(sample)
    assert {r.login_id for r in sample} == {r.login_id for r in tables.sample_logins_per_place(spark, odd_dir).collect()}
    n = Counter(r["login_place"] for r in dedup.values())
    k = Counter(r.login_place for r in sample)
    for p, c in n.items():
        assert abs(k[p] - 0.01 * c) <= 4 * math.sqrt(0.01 * c) + 2


def test_clustered_and_upsert(spark, odd_dir):
    df = tables.logins_clustered_by_place(spark, odd_dir)
    parts = df.rdd.glom().map(lambda rs: [r.login_place for r in rs]).collect()
    seen = set()
    for places in parts:
        runs = [p for i, p in enumerate(places) if i == 0 or places[i - 1] != p]
        assert len(runs) == len(set(runs))
        assert not (set(runs) & seen)
        seen |= set(runs)
    assert df.count() == len(brute.rows(odd_dir, "logins"))
    latest = {}
    for r in brute.rows(odd_dir, "logins"):
        if r["login_id"] not in latest or r["received_at"] > latest[r["login_id"]]["received_at"]:
            latest[r["login_id"]] = r
    got = {r.login_id: r.received_at for r in tables.login_upsert_latest(spark, odd_dir).collect()}
    assert got == {k: naive(v["received_at"]) for k, v in latest.items()}


def test_order_queries(spark, odd_dir):
    items = brute.rows(odd_dir, "order_items")
    distinct = {(r["order_id"], r["item_id"], r["price"]) for r in items}
    by_order = defaultdict(list)
    for o, i, p in distinct:
        by_order[o].append((i, p))
    stats = {r.order_id: tuple(r)[1:] for r in tables.order_item_stats(spark, odd_dir).collect()}
    want = {}
    for o, its in by_order.items():
        prices = [p for _, p in its if p is not None]
        want[o] = (len({i for i, _ in its}), len(prices), sum(prices) if prices else None,
                   min(prices, default=None), max(prices, default=None))
    assert stats == want
    top3 = {(r.order_id, r.rank): (r.item_id, r.price) for r in tables.top3_items_per_order(spark, odd_dir).collect()}
    want = {}
    for o, its in by_order.items():
        ranked = sorted([x for x in its if x[1] is not None], key=lambda x: (-x[1], x[0].encode()))
        for k, (i, p) in enumerate(ranked[:3], 1):
            want[(o, k)] = (i, p)
    assert top3 == want

    totals = brute.order_totals(odd_dir)
    got = {r.order_id: tuple(r)[1:] for r in tables.order_totals(spark, odd_dir).collect()}
    assert got == {k: (u, n, ok, units, amt) for k, (u, n, ok, units, amt) in totals.items()}
    spend = defaultdict(lambda: [0, None, Decimal(0)])
    for o, (u, _, _, units, amt) in totals.items():
        s = spend[u]
        s[0] += 1
        s[1] = s[1] if units is None else (s[1] or 0) + units
        s[2] += amt
    got = {r.user_id: tuple(r)[1:] for r in tables.user_spend(spark, odd_dir).collect()}
    assert got == {u: tuple(v) for u, v in spend.items()}

    lines = brute.rows(odd_dir, "order_lines")
    usable = [r for r in lines if r["price"] is not None and r["quantity"] is not None]
    rev = defaultdict(lambda: [set(), 0, Decimal(0)])
    for r in usable:
        t = rev[r["product"]]
        t[0].add(r["order_id"])
        t[1] += r["quantity"]
        t[2] += r["price"] * r["quantity"]
    got = {r.product: tuple(r)[1:] for r in tables.product_revenue(spark, odd_dir).collect()}
    assert got == {p: (len(o), u, v) for p, (o, u, v) in rev.items()}
    top = [(r.rank, r.product, r.revenue, r.units) for r in tables.top_products_by_revenue(spark, odd_dir).collect()]
    ranked = sorted(rev.items(), key=lambda kv: (-kv[1][2], kv[0].encode()))[:20]
    assert sorted(top) == [(i, p, v[2], v[1]) for i, (p, v) in enumerate(ranked, 1)]

    def reason(r):
        if r["price"] is None:
            return "price_null"
        if r["quantity"] is None:
            return "quantity_null"
        if r["quantity"] == 0:
            return "quantity_zero"
        if r["quantity"] < 0:
            return "quantity_negative"
        return None

    want = Counter((r["order_id"], r["user_id"], r["product"], r["price"], r["quantity"], reason(r)) for r in lines if reason(r))
    assert Counter(tuple(r) for r in tables.order_line_quarantine(spark, odd_dir).collect()) == want

    amounts = [r["price"] * r["quantity"] for r in usable]
    q = tables.approx_amount_quantiles(spark, odd_dir).first()
    for v, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert brute.within_rank(amounts, Decimal(str(v)).quantize(Decimal("0.01")), p)


def test_user_activity(spark, odd_dir):
    logins = Counter(r["user_id"] for r in brute.login_dedup(odd_dir).values())
    orders = defaultdict(lambda: [0, Decimal(0)])
    for o, (u, _, _, _, amt) in brute.order_totals(odd_dir).items():
        orders[u][0] += 1
        orders[u][1] += amt
    users = set(logins) | set(orders)
    want = {u: (logins.get(u, 0), orders[u][0] if u in orders else 0, orders[u][1] if u in orders else Decimal(0)) for u in users}
    got = {r.user_id: tuple(r)[1:] for r in tables.user_activity(spark, odd_dir).collect()}
    assert got == want


def test_phone_queries(spark, odd_dir):
    flows = brute.rows(odd_dir, "phone_flows")
    reg = defaultdict(lambda: [0, 0, set()])
    for r in flows:
        g = brute.phone_region(r["phone"])
        if g is None:
            continue
        t = reg[g]
        t[0] += 1
        t[1] += r["flow"] or 0
        t[2].add(r["phone"])
    got = {r.region: tuple(r)[1:] for r in tables.flow_by_region(spark, odd_dir).collect()}
    assert got == {g: (a, b, len(c)) for g, (a, b, c) in reg.items()}

    per_phone = defaultdict(int)
    for r in flows:
        if r["phone"] is not None:
            per_phone[r["phone"]] += r["flow"] or 0
    by_reg = defaultdict(list)
    for p, f in per_phone.items():
        by_reg[brute.phone_region(p)].append((p, f))
    want = {(g, i): (p, f) for g, ps in by_reg.items() for i, (p, f) in enumerate(sorted(ps, key=lambda x: (-x[1], x[0]))[:10], 1)}
    got = {(r.region, r.rank): (r.phone, r.flow) for r in tables.top_phones_per_region(spark, odd_dir).collect()}
    assert got == want

    daily = defaultdict(lambda: [0, 0])
    hourly = defaultdict(lambda: [0, 0])
    for r in flows:
        if r["phone"] is not None:
            d = daily[(r["phone"], brute.utc_day(r["ts"]))]
            d[0] += 1
            d[1] += r["flow"] or 0
            h = hourly[(brute.phone_region(r["phone"]), naive(r["ts"].replace(minute=0, second=0, microsecond=0)))]
            h[0] += 1
            h[1] += r["flow"] or 0
    got = {(r.phone, r.day): (r.records, r.flow) for r in tables.daily_flow_per_phone(spark, odd_dir).collect()}
    assert got == {k: tuple(v) for k, v in daily.items()}
    got = {(r.region, r.hour_start): (r.records, r.flow) for r in tables.hourly_flow_by_region(spark, odd_dir).collect()}
    assert got == {k: tuple(v) for k, v in hourly.items()}

    dd = tables.phone_flow_dedup(spark, odd_dir)
    assert dd.count() == len({r["flow_id"] for r in flows}) == dd.select("flow_id").distinct().count()

    def reason(r):
        if r["phone"] is None:
            return "phone_null"
        if len(str(abs(r["phone"]))) < 11:
            return "phone_short"
        if r["flow"] is None:
            return "flow_null"
        if r["flow"] < 0:
            return "flow_negative"
        return None

    got = Counter((r.flow_id, r.reason) for r in tables.phone_flow_quarantine(spark, odd_dir).collect())
    assert got == Counter((r["flow_id"], reason(r)) for r in flows if reason(r))

    q = {r.region: (r.p50, r.p95) for r in tables.approx_flow_quantiles_per_region(spark, odd_dir).collect()}
    vals = defaultdict(list)
    for r in flows:
        g = brute.phone_region(r["phone"])
        if g is not None and r["flow"] is not None:
            vals[g].append(r["flow"])
    assert q.keys() == vals.keys()
    for g, (p50, p95) in q.items():
        assert brute.within_rank(vals[g], p50, 0.5) and brute.within_rank(vals[g], p95, 0.95)

    days = defaultdict(set)
    for r in flows:
        if r["phone"] is not None:
            days[brute.utc_day(r["ts"])].add(r["phone"])
    got = dict(tables.approx_daily_distinct_phones(spark, odd_dir).collect())
    assert got.keys() == days.keys()
    assert all(brute.approx_ok(got[d], len(p), 0.03, 2) for d, p in days.items())


def test_normalized_places_and_home_place(spark, odd_dir):
    dedup = list(brute.login_dedup(odd_dir).values())

    def key(p):
        k = None if p is None else p.strip().lower()
        return k or None

    users = defaultdict(set)
    n = Counter()
    for r in dedup:
        users[key(r["login_place"])].add(r["user_id"])
        n[key(r["login_place"])] += 1
    got = {r.place: (r.logins, r.users) for r in tables.logins_per_place_normalized(spark, odd_dir).collect()}
    assert got == {k: (n[k], len(u)) for k, u in users.items()}

    per_user = defaultdict(Counter)
    for r in dedup:
        if key(r["login_place"]) is not None:
            per_user[r["user_id"]][key(r["login_place"])] += 1
    want = {}
    for u, c in per_user.items():
        place, cnt = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0]
        want[u] = (place, cnt, cnt / sum(c.values()))
    got = {r.user_id: (r.home_place, r.logins, r.share) for r in tables.user_home_place(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for u, (p, c, s) in got.items():
        assert (p, c) == want[u][:2] and brute.isclose(s, want[u][2])


def test_away_logins(spark, odd_dir):
    homes = {r.user_id: r.home_place for r in tables.user_home_place(spark, odd_dir).collect()}

    def key(p):
        k = None if p is None else p.strip().lower()
        return k or None

    want = {e["login_id"] for e in brute.login_events(odd_dir)
            if key(e["login_place"]) is not None and e["user_id"] in homes and key(e["login_place"]) != homes[e["user_id"]]}
    got = {r.login_id for r in tables.away_logins(spark, odd_dir).collect()}
    assert got == want and got


def test_upsert_resumes_after_a_stop(spark, odd_dir, workdir):
    from pyspark.sql import functions as F

    from linewise.functions.times import utc_day
    from linewise.operators.logins import LOGIN_COLUMNS
    from linewise.operators.upsert import latest_table
    from linewise.sources.tables import load_table

    target = f"{workdir}/logins_table"
    logins = load_table(spark, odd_dir, "logins").select(*LOGIN_COLUMNS)
    day = utc_day("received_at")
    batch = F.year(day) * 100 + F.month(day)
    # A run that stopped after merging the first two months.
    table = latest_table(spark, target, "login_id", "received_at")
    for number, month in enumerate((202401, 202402)):
        assert table.add(number, logins.where(batch == month))
    resumed = {tuple(r) for r in tables.login_upsert_latest(spark, odd_dir, target).collect()}
    fresh = {tuple(r) for r in tables.login_upsert_latest(spark, odd_dir, f"{workdir}/fresh").collect()}
    assert resumed == fresh
    parts = table.parts("rows")
    assert [p.first for p in parts] == [0, 1, 2]
    again = {tuple(r) for r in tables.login_upsert_latest(spark, odd_dir, target).collect()}
    assert again == fresh and table.parts("rows") == parts
