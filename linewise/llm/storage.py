"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linewise.sources.scratch import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Writes inside have Spark delete their shuffle files as soon as they end, not at some later garbage collection."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class RunFolder:
    """A fresh folder below the shared checkpoint folder, for the tables of one run.

    ``keep`` writes a DataFrame there and reads it back.  That cuts the lineage
    in shared storage, so a lost executor costs a retry of its own tasks only.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self._made: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame, compression: str | None = None) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path, compression=compression)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that :meth:`keep` wrote in this run and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
