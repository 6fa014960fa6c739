"""linewise: line-oriented batch and streaming jobs on Spark DataFrames.

The library turns directories of delimited text (or tables that hold whole
files as rows) into typed DataFrames and runs the classic batch jobs over
them: word counts, per-key averages, global maxima, record cleaning with a
reject count, multi-key sorts, top rows per group, phone-region labelling and
partitioned text output; plus the login, order and traffic analytics built on
the same primitives.  Every operator is a plain function from DataFrame to
DataFrame built from Spark's own column expressions, so Catalyst can prune,
push down and fuse them.
"""

__version__ = "0.1.0"
