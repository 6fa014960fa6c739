"""Queries over a dataset folder: each function takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``<name>.parquet``).  The
functions load what they need and return a lazy DataFrame; the jobs in
:mod:`linewise.plans.jobs` also write their text output first.
"""
