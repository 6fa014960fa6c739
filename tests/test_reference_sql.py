"""Each query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from linewise.plans import jobs, tables, text
from linewise.plans.sql import available, reference_sql

TABLES = ["logins", "order_items", "order_lines", "phone_flows", "corpus_files", "student_files", "documents"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{odd_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


def query(name):
    for mod in (jobs, text, tables):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_query_equals_reference_sql(spark, duck, odd_dir, name):
    got = bag(query(name)(spark, odd_dir).collect())
    want = bag(duck.sql(reference_sql(name)).fetchall())
    assert got == want
