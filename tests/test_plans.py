"""Physical plan shapes: partial aggregation, group limits, pruned scans, no row-wise Python."""

from __future__ import annotations

import pytest

from linewise.plans import tables, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["word_file_frequency", "approx_heavy_words", "score_average_exact", "number_summary"])
def test_text_aggregates_are_partial(spark, odd_dir, name):
    plan = plan_of(getattr(text, name)(spark, odd_dir))
    assert "partial_" in plan


@pytest.mark.parametrize(
    "mod, name",
    [(tables, "top_users_per_place"), (tables, "top_phones_per_region"),
     (text, "top_words_per_file"), (text, "pair_top_seconds")],
)
def test_top_n_limits_rows_before_the_shuffle(spark, odd_dir, mod, name):
    plan = plan_of(getattr(mod, name)(spark, odd_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_order_steps_share_one_shuffle(spark, odd_dir):
    plan = plan_of(tables.top3_items_per_order(spark, odd_dir))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, odd_dir):
    plan = plan_of(tables.top_phones_per_region(spark, odd_dir))
    assert "ReadSchema: struct<phone:bigint,flow:bigint>" in plan
    assert "PushedFilters: [IsNotNull(phone)]" in plan


def test_no_python_evaluation_in_builtin_queries(spark, odd_dir):
    for mod in (text, tables):
        for name in dir(mod):
            fn = getattr(mod, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != mod.__name__:
                continue
            if name in ("word_count_normalized", "login_upsert_latest"):
                continue
            plan = plan_of(fn(spark, odd_dir))
            assert "EvalPython" not in plan, name
    assert "ArrowEvalPython" in plan_of(text.word_count_normalized(spark, odd_dir))
