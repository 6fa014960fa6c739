"""Command line: run a file-to-file job on text folders, or a query on a dataset folder.

    python -m linewise word-count   --input corpus/  --output out/wc
    python -m linewise score-average --input scores/ --output out/avg
    python -m linewise max-value    --input numbers/ --output out/max
    python -m linewise student-clean --input students/ --output out/clean
    python -m linewise pair-sort    --input pairs/   --output out/pairs
    python -m linewise logins-by-country --input logins/ --output out/by_place
    python -m linewise top-item-per-order --input items/ --output out/top
    python -m linewise import-order-lines --input lines/ --output tables/order_lines
    python -m linewise query logins_per_place --data dataset/ --output out/places

Jobs read every data file below ``--input`` (names starting with ``_`` or
``.`` are skipped) and write text; ``import-`` commands and ``query`` write Parquet.
Jobs on logins and orders import their text first; lines that do not fit are
kept below ``<output>-import/quarantine``.
The master and all other settings come from ``spark-submit`` or the
defaults of the environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from linewise.plans import jobs, tables, text
from linewise.session import apply_scale_defaults
from linewise.sources import records
from linewise.sources.files import read_numbered_lines, read_text_lines
from linewise.sources.writers import guard_output

# Jobs that report line numbers, jobs that need none, and jobs on records.
NUMBERED_JOBS = {
    "score-average": jobs.run_score_average_on_lines,
    "max-value": jobs.run_max_value_on_lines,
    "pair-sort": jobs.run_pair_sort_on_lines,
}
LINE_JOBS = {
    "word-count": jobs.run_word_count_on_lines,
    "student-clean": jobs.run_student_clean_on_lines,
}


RECORD_JOBS = {
    "logins-by-country": (records.LOGINS, jobs.run_logins_by_country),
    "top-item-per-order": (records.ORDER_ITEMS, jobs.run_top_item_per_order),
    "top3-lines-per-order": (records.ORDER_LINES, jobs.run_top3_lines_per_order),
}
IMPORTS = {
    "import-logins": records.LOGINS,
    "import-order-lines": records.ORDER_LINES,
    "import-order-items": records.ORDER_ITEMS,
    "import-phone-flows": records.PHONE_FLOWS,
}


def query_functions() -> dict:
    """Every ``(spark, data_dir)`` query of the plans modules, by name."""
    out = {}
    for mod in (jobs, text, tables):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linewise")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in [*NUMBERED_JOBS, *LINE_JOBS, *RECORD_JOBS, *IMPORTS]:
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(query_functions()))
    q.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    q.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = apply_scale_defaults(SparkSession.builder.appName(f"linewise-{args.command}").getOrCreate())
    if args.command in NUMBERED_JOBS:
        NUMBERED_JOBS[args.command](read_numbered_lines(spark, args.input), args.output, [args.input]).count()
    elif args.command in LINE_JOBS:
        LINE_JOBS[args.command](read_text_lines(spark, args.input), args.output, [args.input]).count()
    elif args.command in IMPORTS:
        jobs.run_import(spark, args.input, args.output, IMPORTS[args.command])
    elif args.command in RECORD_JOBS:
        form, job = RECORD_JOBS[args.command]
        guard_output(args.output, inputs=[args.input])
        job(jobs.run_import(spark, args.input, f"{args.output.rstrip('/')}-import", form), args.output, inputs=[args.input])
    else:
        df = query_functions()[args.name](spark, args.data)
        guard_output(args.output, df, [args.data])
        df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
