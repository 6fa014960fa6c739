"""Document fingerprints that tell which paragraphs changed between two versions.

Each paragraph is digested in runs of up to ``RUN`` words.  The digests of a text
go into an invertible Bloom lookup sketch: cells that hold a count, the
exclusive-or of digests and that of their checksums.  Subtracting the cells of two versions
cancels what they share; peeling the rest recovers the digests that differ, and
their number gives the likeness of the versions.  Versions whose peeling gets stuck
are compared again with larger sketches.

A sketch is a group of rows, one per cell that is in use, so that Spark's hash
aggregation builds, subtracts and peels the sketches of all documents together.
All rows of a document stay in one partition from the first step to the last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

RUN = 16
#: Fewest cells in each of a sketch's three tables, and how much larger each retry makes them.
CELLS, GROWTH = 16, 8
#: Peeling steps; each removes all digests that stand alone in a cell of one table.
STEPS = 7
#: Most ranges of ids that the search for neighbours makes, and rows it wants in each.
RANGES, RANGE_ROWS = 1 << 18, 256
#: Limits between ranges are quantiles of the ids, in LIMITS groups of as many.
LIMITS = 32
#: The fingerprint of a text without words.
EMPTY = "0" * 32


def digests(text: Column) -> Column:
    """The distinct digests of the word runs of each paragraph."""
    runs = F.regexp_extract_all(text, F.lit(r"(?:\S++[^\S\n]*+){1,%d}+" % RUN), F.lit(0))
    return F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run)))


def _cell(digest: Column, table: int, cells: Column, attempt: int) -> Column:
    """The cell of a digest in one of the three tables; the remainder by 3 tells the table."""
    return F.pmod(F.xxhash64(digest, F.lit(2 + 3 * attempt + table)), cells) * 3 + table


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def _added_up(entries: DataFrame) -> DataFrame:
    """Cells in use: the entries of each cell put together."""
    return entries.groupBy("row", "sketch", "cells", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check")
    ).where("n <> 0 OR key <> 0 OR check <> 0")


def sketches(lists: DataFrame, attempt: int = 0) -> DataFrame:
    """Cells of the sketches of ``lists(row, sketch, size, n, digests)``.

    Lists of one row and sketch go into the same cells, each ``n`` times: with 1
    and -1 the cells hold the difference of two lists.  ``size`` is how many
    digests the sketch should have room for.
    """
    cells = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("size"), F.lit(CELLS))))).cast("long") * GROWTH**attempt
    single = lists.select("row", "sketch", cells.alias("cells"), "n", F.explode("digests").alias("key"))
    return _added_up(single.select(
        "row", "sketch", "cells", "n", "key", _check(F.col("key")).alias("check"),
        F.explode(F.array(*(_cell(F.col("key"), t, F.col("cells"), attempt) for t in range(3)))).alias("cell")))


def peel(cells: DataFrame, attempt: int = 0) -> DataFrame:
    """``(row, sketch, apart, left)``: digests recovered from subtracted sketches, and cells that stay in use.

    Sketches without cells in use have no row.  Recovered digests are counted in cell -1.
    """
    def entry(cell: Column, n: Column, key: Column, check: Column) -> Column:
        return F.struct(cell.cast("long").alias("cell"), n.cast("long").alias("n"), key.alias("key"), check.alias("check"))

    n, key, check, zero = F.col("n"), F.col("key"), F.col("check"), F.lit(0).cast("long")
    for step in range(STEPS):
        table = step % 3
        alone = (F.col("cell") >= 0) & (F.col("cell") % 3 == table) & (F.abs(n) == 1) & (_check(key) == check)
        others = [entry(_cell(key, t, F.col("cells"), attempt), -n, key, check) for t in range(3) if t != table]
        cells = _added_up(cells.select("row", "sketch", "cells", F.inline(
            F.when(alone, F.array(entry(F.lit(-1), F.lit(1), zero, zero), *others)).otherwise(F.array(entry(F.col("cell"), n, key, check))))))
    return cells.groupBy("row", "sketch").agg(
        F.coalesce(F.sum(F.when(F.col("cell") < 0, n)), zero).alias("apart"), F.count_if(F.col("cell") >= 0).alias("left"))


def fingerprints(lists: DataFrame) -> DataFrame:
    """``(row, sketch, fingerprint)``: a digest of all cells of each sketch, equal for equal texts."""
    halves = [F.lpad(F.hex(F.bit_xor(F.xxhash64("cells", "cell", "n", "key", F.lit(i)))), 16, "0") for i in (1, 2)]
    return sketches(lists).groupBy("row", "sketch").agg(F.concat(*halves).alias("fingerprint"))


def _lists(rows: DataFrame, *sides: tuple[str, str, int, Column]) -> DataFrame:
    """One row per side: sketch name, column of digests, sign and size."""
    return rows.select("row", F.inline(F.array(*(F.struct(
        F.lit(name).alias("sketch"), size.alias("size"), F.lit(n).cast("long").alias("n"), F.col(column).alias("digests"))
        for name, column, n, size in sides))))


def differences(rows: DataFrame, folder: RunFolder) -> DataFrame:
    """``(row, sketch, apart)``: how many digests of ``rows(row, own, edited, next)`` differ from ``own``.

    Equal lists have no row.
    """
    found, attempts = None, count()
    while True:
        attempt = next(attempts)
        sides = []
        for name in ("edited", "next"):
            size = F.size("own") + F.size(name)
            sides += [(name, "own", 1, size), (name, name, -1, size)]
        lists = _lists(rows, *sides)
        if attempt:
            lists = lists.join(stuck, ["row", "sketch"], "left_semi")
        peeled = folder.keep(f"peeled-{attempt}", peel(sketches(lists.repartition("row"), attempt), attempt))
        done = peeled.where("left = 0").select("row", "sketch", "apart")
        found = found.union(done) if found else done
        stuck = peeled.where("left > 0")
        if stuck.isEmpty():
            return found


def id_ranges(docs: DataFrame) -> Column | None:
    """The number of the range that ``doc_id`` lies in, rising with it; None if no row has an id.

    Quantiles of the ids are the limits of up to ``LIMITS * LIMITS`` ranges, so that each
    holds about as many rows however the ids are spread.  In large tables each of
    these is cut further, into ranges of equal width.
    """
    steps = [i / LIMITS**2 for i in range(LIMITS**2)] + [1.0]
    found = docs.agg(F.count("doc_id").alias("n"), F.percentile_approx("doc_id", steps, 10 * LIMITS**2).alias("limits")).first()
    if not found.n:
        return None
    wanted = -(-found.n // RANGE_ROWS)
    limits = found.limits[:-1:max(1, LIMITS**2 // wanted)]
    groups = [limits[i : i + LIMITS] for i in range(0, len(limits), LIMITS)]

    def last_below(places: Column) -> Column:
        """How many limits after the first are not above the id."""
        return F.size(F.filter(places, lambda low: low <= F.col("doc_id"))) - 1

    def longs(values: list[int]) -> Column:
        return F.array(*(F.lit(v).cast("long") for v in values))

    group = F.greatest(last_below(longs([g[0] for g in groups])), F.lit(0))
    place = F.greatest(last_below(F.get(F.array(*(longs(g) for g in groups)), group)), F.lit(0))
    number = F.when(F.col("doc_id").isNotNull(), (group * LIMITS + place).cast("long"))
    cuts = min(RANGES // LIMITS**2, wanted // len(limits))
    if cuts < 2:
        return number
    ends = longs([*limits[1:], found.limits[-1] + 1])
    low, high = (F.get(x, number.cast("int")).cast("decimal(20,0)") for x in (longs(limits), ends))
    inside = F.floor((F.col("doc_id") - low) * cuts / F.greatest(high - low, F.lit(1))).cast("long")
    return F.when(number.isNotNull(), number * cuts + F.least(F.greatest(inside, F.lit(0)), F.lit(cuts - 1)))


def with_next(docs: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """Add to each row of ``docs`` a struct ``next``: ``columns`` of the row with the next smaller ``doc_id``.

    After the smallest id comes the largest.  Rows without id have no next row.  The
    ids are cut into ranges; the first row of each is also sent to the range
    before it, so one shuffle brings all neighbours together.  Columns ``added`` to
    ``docs`` are worked out after it and so need not be shuffled.
    """
    part = id_ranges(docs)
    if part is None:
        docs = docs.withColumns(added)
        kind = docs.select(F.struct(*columns)).schema[0].dataType
        return docs.withColumn("next", F.lit(None).cast(kind))
    tops = docs.where("doc_id IS NOT NULL").groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id"))
    above = F.lead("part").over(Window.orderBy("part"))  # at most RANGES rows
    lowest = F.min("part").over(Window.orderBy("part"))
    tops = tops.select("doc_id", F.coalesce(above, lowest).alias("also"))
    places = F.array_compact(F.array(F.struct(F.coalesce(part, -1 - F.pmod(F.xxhash64("text"), F.lit(RANGES))).alias("part"), F.lit(False).alias("guest")),
                                     F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("part"), F.lit(True).alias("guest")))))
    dealt = docs.join(F.broadcast(tops), "doc_id", "left").withColumn("place", F.explode(places)).repartition("place.part").withColumns(added)
    order = Window.partitionBy("place.part").orderBy("place.guest", F.desc("doc_id"))
    following = F.lead(F.struct(*columns)).over(order)
    return dealt.withColumn("next", F.when(F.col("doc_id").isNotNull(), following)).where("NOT place.guest").drop("place", "also")


def edited_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of an edited version of it.

    The edited version ends in the start of the next document, in descending order
    of ``doc_id``, in place of the last third of its own characters.  Null texts
    count as empty; rows without id lose their last third.  Two texts without
    words are alike in full.
    """
    folder = RunFolder(docs.sparkSession, "fingerprints")
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = with_next(own, ["text", "digests"], digests=digests(F.col("text")))
    size = F.char_length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), cut))
    rows = folder.keep("versions", own.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.col("digests").alias("own"), digests(edited).alias("edited"), F.coalesce("next.digests", F.array().cast("array<long>")).alias("next")))

    prints = fingerprints(_lists(rows, ("own", "own", 1, F.size("own")), ("edited", "edited", 1, F.size("edited"))).repartition("row"))
    prints = prints.groupBy("row").agg(*(F.max(F.when(F.col("sketch") == s, F.col("fingerprint"))).alias(f"{s}_print") for s in ("own", "edited")))
    apart = differences(rows, folder).groupBy("row").agg(
        *(F.max(F.when(F.col("sketch") == s, F.col("apart"))).alias(f"{s}_apart") for s in ("edited", "next")))

    def likeness(name: str) -> Column:
        total, n = F.size("own") + F.size(name), F.coalesce(f"{name}_apart", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - n) / (total + n)).alias(f"near_{name}")

    return rows.join(prints, "row", "left").join(apart, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("own_print", F.lit(EMPTY)).alias("fingerprint"),
        F.coalesce("edited_print", F.lit(EMPTY)).alias("edited_fingerprint"), likeness("edited"), likeness("next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited version and with the next document."""
    return edited_versions(load_table(spark, data_dir, "documents"))
