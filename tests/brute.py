"""Plain-Python models of the queries, used to check the Spark results.

They work row by row on small tables read with pyarrow, which makes them
slow but easy to read next to the query descriptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

UTC = timezone.utc


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_marker(path: str) -> bool:
    return any(seg.startswith(("_", ".")) for seg in path.split("/"))


def split_lines(content: str) -> list[str]:
    if content.startswith("\ufeff"):
        content = content[1:]
    parts = re.split(r"\r\n|\r|\n", content)
    if parts[-1] == "":
        parts.pop()
    return parts


def lines(data_dir: str, table: str) -> list[tuple[str, int, str]]:
    out = []
    for r in rows(data_dir, table):
        if is_marker(r["path"]):
            continue
        for i, v in enumerate(split_lines(r["content"]), 1):
            out.append((r["path"], i, v))
    return out


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_int(s: str | None, bits: int) -> int | None:
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


# --- corpus ---------------------------------------------------------------------


def tokens(data_dir: str) -> list[tuple[str, int, int, str]]:
    return [(p, n, i, w) for p, n, v in lines(data_dir, "corpus_files") for i, w in enumerate(java_split(v, " "), 1)]


def word_count(data_dir: str) -> dict[str, int]:
    return dict(Counter(t[3] for t in tokens(data_dir)))


def normalized_word(piece: str) -> str:
    w = unicodedata.normalize("NFC", piece)
    while w and unicodedata.category(w[0]).startswith("P"):
        w = w[1:]
    while w and unicodedata.category(w[-1]).startswith("P"):
        w = w[:-1]
    return w.lower()


def normalized_words(data_dir: str) -> dict[str, int]:
    c: Counter = Counter()
    for _, _, v in lines(data_dir, "corpus_files"):
        for piece in unicodedata.normalize("NFC", v).split():
            if w := normalized_word(piece):
                c[w] += 1
    return dict(c)


def bigrams(data_dir: str) -> dict[tuple[str, str], int]:
    c: Counter = Counter()
    for _, _, v in lines(data_dir, "corpus_files"):
        t = java_split(v, " ")
        for a, b in zip(t, t[1:]):
            c[(a, b)] += 1
    return dict(c)


def documents_word_count(data_dir: str) -> dict[str, int]:
    c: Counter = Counter()
    for r in rows(data_dir, "documents"):
        if r["text"] is None:
            continue
        parts = re.split(r"\r\n|\r|\n", r["text"])
        if parts[-1] == "":
            parts.pop()
        for v in parts:
            c.update(java_split(v, " "))
    return dict(c)


# --- scores, numbers, students, pairs ------------------------------------------


def score_rows(data_dir: str) -> list[tuple]:
    out = []
    for p, n, v in lines(data_dir, "score_files"):
        f = java_split(v, " ")
        score = parse_int(f[1], 32) if len(f) >= 2 else None
        m = re.search(r"(^|/)scores/([^/]+)", p)
        out.append((p, n, m.group(2) if m else "", f[0] if f else None, score, score is not None))
    return out


def score_average(data_dir: str) -> dict[str, float]:
    acc: dict = defaultdict(list)
    for *_, name, score, ok in score_rows(data_dir):
        if ok:
            acc[name].append(score)
    return {k: float(trunc_div(sum(v), len(v))) for k, v in acc.items()}


def number_lines(data_dir: str) -> list[tuple[str, int, str, int | None, bool, bool]]:
    out = []
    for p, n, v in lines(data_dir, "number_files"):
        empty = v == ""
        num = None if empty else parse_int(v.strip(" \t"), 64)
        out.append((p, n, v, num, empty, (not empty) and num is None))
    return out


def student_valid(v: str) -> bool:
    f = java_split(v, ",")
    return len(f) == 3 and all(len(x) > 0 for x in f)


def pairs(data_dir: str) -> list[tuple[int, int]]:
    out = []
    for _, _, v in lines(data_dir, "pair_files"):
        f = java_split(v, ",")
        if len(f) < 2:
            continue
        a, b = parse_int(f[0].strip(" "), 32), parse_int(f[1].strip(" "), 32)
        if a is not None and b is not None:
            out.append((a, b))
    return out


# --- logins ---------------------------------------------------------------------


def login_dedup(data_dir: str) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in rows(data_dir, "logins"):
        cur = best.get(r["login_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            best[r["login_id"]] = r
    return best


def parse_login_time(s: str | None) -> datetime | None:
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})", s)
    if not m:
        return None
    try:
        return datetime(*(int(g) for g in m.groups()), tzinfo=UTC)
    except ValueError:
        return None


def login_events(data_dir: str) -> list[dict]:
    out = []
    for r in login_dedup(data_dir).values():
        ts = parse_login_time(r["login_time"])
        if ts is not None:
            out.append({**r, "login_ts": ts})
    return out


def sessions(data_dir: str, gap=timedelta(minutes=30)) -> set[tuple]:
    by_user: dict = defaultdict(list)
    for e in login_events(data_dir):
        by_user[e["user_id"]].append(e)
    out = set()
    for u, evs in by_user.items():
        evs.sort(key=lambda e: (e["login_ts"], e["login_id"]))
        cur: list = []
        for e in evs:
            if cur and e["login_ts"] - cur[-1]["login_ts"] > gap:
                out.add(_session(u, cur))
                cur = []
            cur.append(e)
        out.add(_session(u, cur))
    return out


def _session(u, evs):
    places = {e["login_place"] for e in evs if e["login_place"] is not None}
    return (u, evs[0]["login_ts"], evs[-1]["login_ts"], len(evs), len(places))


def impossible_travel(data_dir: str) -> set[tuple]:
    def key(p):
        return p.strip().lower()

    by_user: dict = defaultdict(list)
    for e in login_events(data_dir):
        if e["login_place"] is not None and e["login_place"].strip() != "":
            by_user[e["user_id"]].append(e)
    out = set()
    for u, evs in by_user.items():
        evs.sort(key=lambda e: (e["login_ts"], e["login_id"]))
        for a, b in zip(evs, evs[1:]):
            d = b["login_ts"] - a["login_ts"]
            if key(a["login_place"]) != key(b["login_place"]) and d <= timedelta(minutes=60):
                out.add((u, a["login_id"], b["login_id"], a["login_place"], b["login_place"], int(d.total_seconds() // 60)))
    return out


def naive(ts: datetime | None) -> datetime | None:
    """An aware time as the naive UTC value Spark hands back to Python."""
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


def utc_day(ts: datetime) -> date:
    return ts.astimezone(UTC).date()


# --- orders and phones ------------------------------------------------------------


def order_totals(data_dir: str) -> dict[str, tuple]:
    acc: dict = {}
    for r in rows(data_dir, "order_lines"):
        t = acc.setdefault(r["order_id"], [r["user_id"], 0, 0, None, Decimal(0)])
        t[0] = min(t[0], r["user_id"])
        t[1] += 1
        if r["price"] is not None and r["quantity"] is not None:
            t[2] += 1
            t[3] = (t[3] or 0) + r["quantity"]
            t[4] += r["price"] * r["quantity"]
    return {k: tuple(v) for k, v in acc.items()}


def phone_region(phone: int | None) -> str | None:
    if phone is None:
        return None
    s = str(abs(phone))
    return {"136": "beijing", "137": "shanghai", "138": "shenzhen"}.get(s[:3], "foreign")


def rank_of(values: list, v) -> tuple[int, int]:
    """The 1-based rank range that value ``v`` occupies in sorted ``values``."""
    s = sorted(values)
    lo = next(i for i, x in enumerate(s) if x == v) + 1
    hi = len(s) - next(i for i, x in enumerate(reversed(s)) if x == v)
    return lo, hi


def within_rank(values: list, v, q: float, tol: float = 0.01) -> bool:
    lo, hi = rank_of(values, v)
    n = len(values)
    return lo - tol * n <= q * n <= hi + tol * n


def approx_ok(est: float, exact: float, rel: float, absolute: float = 0) -> bool:
    return abs(est - exact) <= rel * exact + absolute


def isclose(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
