"""How text filters overlap: what each removes, alone and behind the others, in every order.

Documents are counted by part and by which filters they fail, so that a part
is a table of 2 x 2 x 2 x 2 x 2 counts whatever its size.  Selecting pass, fail
or all along each axis and adding up answers every question about every order
of the filters, without reading a document again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import load_table

FILTERS = "ABCDE"
#: What is counted: all documents, those of good quality, toxic ones.
COUNTS = ("docs", "good", "toxic")

# Rows that select along an axis of (passes, fails).
ALL, PASS, FAIL = range(3)
SELECT = np.array([[1, 1], [1, 0], [0, 1]])

AUDIT_SCHEMA = pa.schema([
    ("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
    *((name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))])


def text_filters(text: Column) -> dict[str, Column]:
    """Failure of the filters that look at one text: too short, repetitive, capitals, symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``part``, ``failed`` (one bit per filter, A the highest), ``good`` and ``toxic``.

    The last filter fails copies: texts that a smaller ``doc_id`` has too.  Only
    digests are compared.  The first document of each text is found by a minimum
    per digest and looked up by its id, so a text with very many copies is never gathered.
    Null texts are empty, null languages the part "".  Documents without id are
    never copies.  Labels repeated for a document count if any row sets them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    first = docs.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    bits = sum((fails.cast("int") * (1 << (4 - i)) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest, bits.alias("bits"))
    joined = own.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return joined.select("part", (F.col("bits") + copy.cast("int")).alias("failed"), *(
        F.coalesce(c, F.lit(False)).cast("long").alias(c) for c in COUNTS[1:]))


def steps() -> tuple[list[str], np.ndarray]:
    """All orders of the filters, and for each of their steps what to select along every axis."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    chosen = np.full((len(orders), len(FILTERS), len(FILTERS)), ALL)
    for i, order in enumerate(orders):
        for step, name in enumerate(order):
            chosen[i, step, [FILTERS.index(f) for f in order[:step]]] = PASS
            chosen[i, step, FILTERS.index(name)] = FAIL
    return orders, chosen


def audit_part(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of every order and step, from counts of shape ``(3, 2, 2, 2, 2, 2)``."""
    sums = np.einsum("zabcde,ia,jb,kc,ld,me->zijklm", counts, *[SELECT] * 5)
    orders, removal = steps()
    own = np.array([[FILTERS.index(f) for f in order] for order in orders])
    after = np.where(removal == FAIL, PASS, removal)
    failing = np.where(np.eye(5, dtype=int), FAIL, ALL)[own]
    alone = np.where(np.eye(5, dtype=int), FAIL, PASS)[own]
    docs, good, toxic = (lambda at, z=z: sums[z][tuple(np.moveaxis(at, -1, 0))] for z in range(3))
    removed = docs(removal)
    shares = np.array([removed[own == f].sum() for f in range(5)])
    return {"kept": docs(after), "removed": removed, "redundant": docs(failing) - removed, "unique_fails": docs(alone),
            "good_lost": good(removal), "toxic_lost": toxic(removal), "shapley": shares[own]}


def audit_filters(failed: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included; see :func:`failures` for the input.

    Beside what the step keeps and removes: documents that fail its filter but
    were gone before, documents that fail only this filter, good and toxic documents
    removed here, and what the filter removes over all orders together.
    No documents give no rows.
    """
    cells = failed.groupBy("part", "failed").agg(F.count("*").alias("docs"), *(F.sum(c).alias(c) for c in COUNTS[1:]))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))  # at most 32 cells

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, _ = steps()
        for batch in batches:
            for part, own in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                counts = np.zeros((3, 32), np.int64)
                for cell in own:
                    counts[:, cell["failed"]] = [cell[c] for c in COUNTS]
                figures = audit_part(counts.reshape(3, 2, 2, 2, 2, 2))
                yield pa.record_batch([
                    pa.array([part] * (5 * len(orders)), pa.string()), pa.array([o for o in orders for _ in o]),
                    pa.array(np.tile(np.arange(1, 6, dtype=np.int32), len(orders))), *(pa.array(f.ravel()) for f in figures.values()),
                ], schema=AUDIT_SCHEMA)

    return parts.mapInArrow(audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                   "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    return audit_filters(failures(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")))
