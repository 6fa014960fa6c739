"""Laws that hold for any input: nothing is lost or invented."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.operators import core, students
from linewise.sources.writers import write_partitioned
from tests import brute

FIELD_TEXT = st.text(alphabet='ab ,"\t', max_size=10)


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=30))
def test_valid_plus_invalid_is_every_line(spark, values):
    lines = spark.createDataFrame([("p", i + 1, v) for i, v in enumerate(values)], "path string, line_no int, value string")
    kept = students.student_required_fields(lines).count()
    rejected = students.student_invalid_count(lines).first().invalid_records
    assert kept + rejected == len(values)
    assert kept == sum(1 for v in values if brute.student_valid(v))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(-5, 5)), max_size=40))
def test_secondary_sort_is_a_sorted_permutation(spark, pairs):
    df = spark.createDataFrame(pairs, "first int, second int").repartition(3)
    got = [tuple(r) for r in core.secondary_sort(df).collect()]
    assert got == sorted(pairs, key=lambda p: (p[0], -p[1]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["FR", "fr", "FR ", "", None, "中国"])),
                min_size=1, max_size=25))
def test_partitioned_write_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, "user_id string, login_place string")
    target = tempfile.mkdtemp(prefix="linewise-prop-") + "/out"
    write_partitioned(df.withColumn("place", F.col("login_place")), target, "place", ["user_id", "login_place"])
    written = Counter()
    for d in os.listdir(target):
        if d.startswith("place="):
            for f in os.listdir(f"{target}/{d}"):
                if f.startswith("part-"):
                    with open(f"{target}/{d}/{f}", encoding="utf-8") as fh:
                        written.update(fh.read().split("\n")[:-1])
    assert written == Counter(f"{u},{p or ''}" for u, p in rows)
