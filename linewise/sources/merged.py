"""Tables kept current by batches: each batch adds a small folder, readers merge.

A table is a folder of ``<writer>/<first>-<last>-<id>`` folders, each holding what
the batches ``first`` to ``last`` of one writer added.  Rows of different
folders are brought together by the table's merge function, for example a
sum per key.  A folder counts once Spark's ``_SUCCESS`` marker is in it, so a
crashed write is redone and a replayed batch changes nothing.  Every
``FAN`` folders become one wider folder, so a row is written again only as
often as the number of batches gains a digit, and readers meet few folders.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

FAN = 8

#: Folders that this process wrote, the only ones it may delete.
_written: set[str] = set()


class Part(NamedTuple):
    first: int
    last: int
    path: str


def _folders(spark: SparkSession, path: str) -> list[str]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()] if fs.exists(jpath) else []


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


class MergedTable:
    """A table in ``path`` whose batches are brought together by ``merge``.

    ``merge`` takes rows of any number of batches and returns rows of the same
    columns.  Merging merged rows again must give what merging all at once gives.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge

    def _committed(self, writer: str) -> list[Part]:
        """Finished folders of a writer, by first batch, wider ones first."""
        parts = []
        for name in _folders(self.spark, f"{self.path}/{writer}"):
            first, last, _ = name.split("-")
            if _exists(self.spark, f"{self.path}/{writer}/{name}/_SUCCESS"):
                parts.append(Part(int(first), int(last), f"{self.path}/{writer}/{name}"))
        return sorted(parts, key=lambda p: (p.first, -p.last, p.path))

    def parts(self, writer: str) -> list[Part]:
        """The folders that readers use: each batch once, in the widest folder that holds it."""
        live: list[Part] = []
        for part in self._committed(writer):
            if not live or part.first > live[-1].last:
                live.append(part)
        return live

    def stored(self) -> DataFrame | None:
        """What the batches added, not brought together; None before the first batch."""
        live = [p.path for writer in _folders(self.spark, self.path) for p in self.parts(writer)]
        return self.spark.read.parquet(*live) if live else None

    def read(self) -> DataFrame | None:
        """The table's current rows; None before the first batch."""
        rows = self.stored()
        return None if rows is None else self.merge(rows)

    def add(self, batch: int, rows: DataFrame, writer: str = "rows") -> bool:
        """Add ``rows`` as batch number ``batch`` of ``writer``; False if that is done already.

        Each writer counts its own batches, upwards.
        """
        new = not any(p.first <= batch <= p.last for p in self.parts(writer))
        if new:
            self._write(writer, batch, batch, rows)
        width = FAN
        while (batch + 1) % width == 0:
            self._compact(writer, batch + 1 - width, batch)
            width *= FAN
        return new

    def _write(self, writer: str, first: int, last: int, rows: DataFrame) -> None:
        run = self.spark._jvm.java.util.UUID.randomUUID().toString().replace("-", "")
        path = f"{self.path}/{writer}/{first:012d}-{last:012d}-{run}"
        self.merge(rows).write.parquet(path)
        _written.add(path)

    def _compact(self, writer: str, first: int, last: int) -> None:
        """Put the folders of ``first`` to ``last`` into one.

        The folders it replaces stay until the next call, for readers that have
        listed them; those that earlier calls replaced go.  Only folders
        of this process are deleted.
        """
        live = self.parts(writer)
        inside = [p.path for p in live if p.first >= first]
        if len(inside) < 2:
            return
        self._write(writer, first, last, self.spark.read.parquet(*inside))
        kept = {p.path for p in live}
        for part in self._committed(writer):
            if part.last < first and part.path not in kept and part.path in _written:
                jpath = self.spark._jvm.org.apache.hadoop.fs.Path(part.path)
                jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jpath, True)
                _written.discard(part.path)
