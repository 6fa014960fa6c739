from __future__ import annotations

import os

from linewise.cli import main


def test_word_count_command(spark, workdir):
    os.makedirs(f"{workdir}/in/_temporary")
    with open(f"{workdir}/in/part-0.txt", "w", newline="") as fh:
        fh.write("b a\r\na")
    with open(f"{workdir}/in/_temporary/x.txt", "w") as fh:
        fh.write("stale")
    main(["word-count", "--input", f"{workdir}/in", "--output", f"{workdir}/out"])
    got = sorted(r.value for r in spark.read.text(f"{workdir}/out").collect())
    assert got == ["a\t2", "b\t1"]


def test_query_command(spark, odd_dir, workdir):
    main(["query", "order_totals", "--data", odd_dir, "--output", f"{workdir}/q"])
    assert spark.read.parquet(f"{workdir}/q").count() > 0
