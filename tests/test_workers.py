"""Pandas steps must run where Python workers cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_pandas_steps_run_without_the_package_on_workers(odd_dir):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        from linewise.plans import text
        print("rows", text.word_count_normalized(spark, {odd_dir!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="linewise-elsewhere-"),
                         env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout and int(out.stdout.split("rows ")[1].split()[0]) > 0
