from __future__ import annotations

from linewise.session import SCALE_DEFAULTS, apply_scale_defaults
from linewise.sources.scratch import new_run_dir, scratch_root


def test_scale_defaults_keep_explicit_settings(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "32m")
    try:
        apply_scale_defaults(spark)
        assert spark.conf.get(key) == "32m"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == SCALE_DEFAULTS["spark.sql.adaptive.skewJoin.enabled"]
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def test_run_folders_are_new_and_below_the_shared_root(spark):
    root = scratch_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
