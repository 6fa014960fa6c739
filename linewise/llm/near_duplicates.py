"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets ``TREES`` short MinHash signatures.  Each
tree sorts the sets by its signature; sets with a long common prefix stand
next to each other and become candidates.  A region of the order that holds
many sets is cut at a deeper prefix, so that dense neighbourhoods are compared
at the depth they need.  In dense regions every set is also compared with the
region's most typical member, the text that edited copies come from.  All
candidates are confirmed on the full shingle sets, and confirmed links are
closed to components.

That joins most of a crowded region, but not every pair in it has met.  Sets of
regions that still hold several components are therefore joined exactly: two
similar sets must share one of their rarest shingles.  Only pairs that would
join two components are compared.

Equal sets are one node from the start: thousands of exact copies cost one
signature comparison, not thousands.  Groups are never gathered whole.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.components import connected_components
from linewise.llm.shingles import mix, shingle_set, window_hashes
from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

TREES = 16
DEPTHS = (2, 4, 6)
#: A region of up to this many sets is not cut deeper.
REGION = 64
#: Sets that follow in a region's order and are compared with each set.
NEIGHBOURS = 6
#: Shingles are counted in 2^20 buckets by their first bits, to tell rare ones from common ones.
BUCKET_SHIFT = np.uint64(44)

_MULTIPLIERS = mix(np.arange(1, TREES * DEPTHS[-1] + 1, dtype=np.uint64)) | np.uint64(1)
_SET_SCHEMA = "doc_id long, n_shingles long, set_id string, k2 array<long>, k4 array<long>, k6 array<long>"


def forest_keys(shingles: np.ndarray) -> list[np.ndarray]:
    """For each depth, one key per tree: the hashed prefix of the tree's signature."""
    low = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[None, i : i + 2048] * _MULTIPLIERS[:, None]).min(axis=1))
    trees = low.reshape(TREES, DEPTHS[-1])
    salt = np.arange(TREES, dtype=np.uint64)[:, None]
    return [window_hashes_2d(np.hstack([trees[:, :d], salt + np.uint64(d * 1000)])) for d in DEPTHS]


def window_hashes_2d(rows: np.ndarray) -> np.ndarray:
    return np.array([window_hashes(r, len(r))[0] for r in rows], np.uint64).view(np.int64)


def _signatures(words: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(t, words) for t in part.column(1).to_pylist()]
                keys = [forest_keys(s) if len(s) else [None] * 3 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
                     *(pa.array([k[i] for k in keys], pa.list_(pa.int64())) for i in range(3))],
                    names=["doc_id", "n_shingles", "set_id", "k2", "k4", "k6"])
    return step


def _confirm(words: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough; sets of hubs are kept for reuse."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()

        def known(doc: int, text: str) -> np.ndarray:
            if doc in recent:
                recent.move_to_end(doc)
            else:
                recent[doc] = shingle_set(text, words)
                if len(recent) > 1000:
                    recent.popitem(last=False)
            return recent[doc]

        for batch in batches:
            a, b, left, right = batch.columns
            keep = []
            for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist(), strict=True)):
                s, t = known(x, left[i].as_py()), known(y, right[i].as_py())
                common = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * common >= percent * (len(s) + len(t) - common))
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return step


def _common_buckets(words: int):
    """How many shingles fall into each bucket; buckets with hardly any are left out."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 20, np.int64)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                shingles = np.concatenate([shingle_set(t, words) for t in part["text"].to_pylist()])
                total += np.bincount((shingles >> BUCKET_SHIFT).astype(np.int64), minlength=len(total))
        common = np.flatnonzero(total > 3)
        yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(total[common])], names=["bucket", "n"])
    return step


def _rare_shingles(words: int, percent: int, counts):
    """The rarest shingles of each set: as many as must include one of any similar set.

    ``place`` counts from the rarest; ``first`` marks those that suffice when
    the other set is at least as large.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rare, sizes, firsts = [], [], []
                for text in part["text"].to_pylist():
                    s = shingle_set(text, words)
                    n = len(s)
                    s = s[np.lexsort((s, counts.value[s >> BUCKET_SHIFT]))]
                    rare.append(s[: n + 1 - -(-percent * n // 100)])
                    sizes.append(n)
                    firsts.append(n + 1 - -(-2 * percent * n // (100 + percent)))
                lengths = [len(x) for x in rare]
                place = np.concatenate([np.arange(n) for n in lengths])
                rows = pa.array(np.repeat(np.arange(part.num_rows), lengths))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(rows), part["component"].take(rows), pa.array(np.repeat(sizes, lengths)), pa.array(place),
                     pa.array(place < np.repeat(firsts, lengths)), pa.array(np.concatenate(rare).view(np.int64))],
                    names=["doc_id", "component", "n", "place", "first", "shingle"])
    return step


def _sized(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add to each row how many rows share its ``key``."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias(name)), key)


def forest_regions(sets: DataFrame, folder: RunFolder) -> DataFrame:
    """One row per set and tree where its region holds other sets, with the region's size at each depth."""
    rows = sets.select("doc_id", "n_shingles", F.expr("inline(arrays_zip(k2, k4, k6))"))
    shared = rows.groupBy("k2").agg(F.count("*").alias("n2")).where("n2 > 1")
    forest = folder.keep("forest", rows.join(shared, "k2"))
    return folder.keep("regions", _sized(_sized(forest, "k4", "n4"), "k6", "n6"))


def candidate_pairs(forest: DataFrame, percent: int) -> DataFrame:
    """``(a, b, trees)``: pairs of sets near each other in the forest, and in how many comparisons."""
    typical = forest.groupBy("doc_id").agg(F.sum(F.log2("n6")).alias("typical"))

    chunk = F.pmod(F.xxhash64("doc_id", "k6"), F.ceil(F.col("n6") / REGION))
    region = (F.when(F.col("n2") <= REGION, F.col("k2")).when(F.col("n4") <= REGION, F.col("k4"))
              .otherwise(F.xxhash64("k6", chunk)))
    member = F.struct("k4", "k6", F.xxhash64("doc_id", "k2").alias("tie"), "doc_id", "n_shingles")
    ordered = forest.groupBy(region.alias("region")).agg(F.sort_array(F.collect_list(member)).alias("m"))
    near = (ordered.where("size(m) > 1").select("m", F.posexplode("m").alias("i", "x"))
            .select("x", F.explode(F.slice("m", F.col("i") + 2, F.lit(NEIGHBOURS))).alias("y"))
            .select(F.col("x.doc_id").alias("p"), F.col("x.n_shingles").alias("np"),
                    F.col("y.doc_id").alias("q"), F.col("y.n_shingles").alias("nq")))

    crowded = forest.where(F.col("n2") > NEIGHBOURS).join(typical, "doc_id").select(
        "doc_id", "n_shingles", "typical", F.explode(F.array_distinct(F.array(
            "k2", F.when(F.col("n4") > NEIGHBOURS, F.col("k4")), F.when(F.col("n6") > NEIGHBOURS, F.col("k6"))))
        ).alias("region")).where("region IS NOT NULL")
    hubs = crowded.groupBy("region").agg(F.max(F.struct("typical", (-F.col("doc_id")).alias("d"), "n_shingles")).alias("h"))
    to_hub = crowded.join(hubs, "region").select(
        F.col("doc_id").alias("p"), F.col("n_shingles").alias("np"), (-F.col("h.d")).alias("q"), F.col("h.n_shingles").alias("nq"))

    close = F.expr(f"p <> q AND 100 * least(np, nq) >= {percent} * greatest(np, nq)")
    return near.union(to_hub).where(close).groupBy(
        F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).agg(F.count("*").alias("trees"))


def unsettled_sets(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """``(doc_id, component)`` of the sets in regions that hold several components and pairs that never met."""
    rows = forest.where(F.col("n2") > NEIGHBOURS + 1).select("doc_id", "k2").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy("k2").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return rows.join(mixed, "k2", "left_semi").select("doc_id", "component").distinct()


def joining_pairs(sets: DataFrame, folder: RunFolder, words: int, percent: int) -> DataFrame:
    """``(a, b)``: all pairs of ``sets(doc_id, component, text)`` of two components that can be similar enough."""
    counts = np.zeros(1 << 20, np.int64)
    common = sets.select("text").mapInArrow(_common_buckets(words), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[common["bucket"].to_numpy()] = common["n"].to_numpy()
    step = _rare_shingles(words, percent, sets.sparkSession.sparkContext.broadcast(counts))
    rare = folder.keep("rare", sets.mapInArrow(step, "doc_id long, component long, n long, place long, first boolean, shingle long"))
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rare = folder.keep("rare-shared", rare.join(mixed, "shingle", "left_semi"))
    a, b = (rare.select("shingle", "first", *(F.col(c).alias(c + x) for c in ("doc_id", "component", "n", "place"))) for x in "ab")
    # From their first common shingle on, both sets must have enough left to share.
    possible = F.expr(f"""componenta <> componentb AND (na < nb OR na = nb AND doc_ida < doc_idb) AND 100 * na >= {percent} * nb
        AND {100 + percent} * least(na - placea, nb - placeb) >= {percent} * (na + nb)""")
    return a.where("first").drop("first").join(b.drop("first"), "shingle").where(possible).select(
        F.col("doc_ida").alias("a"), F.col("doc_idb").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of distinct ``words``-word shingles
    have ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest ``doc_id`` reachable over links, and that document is ``kept``.
    A text of fewer words is one shingle.  Null, empty and blank texts have an
    empty set, link to nothing and are kept.  Rows that repeat a ``doc_id`` are
    judged by their own text; rows without ``doc_id`` link to nothing, have no
    component and are kept.  Other columns are ignored.
    """
    folder = RunFolder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = folder.keep("sets", texts.mapInArrow(_signatures(words), _SET_SCHEMA))
    named = sets.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = folder.keep("classes", named.groupBy("set_id").agg(F.min("doc_id").alias("class_id")))
    one = named.join(classes.select(F.col("class_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"]).dropDuplicates(["doc_id"])
    forest = forest_regions(one, folder)
    pairs = folder.keep("pairs", candidate_pairs(forest, percent))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = folder.keep("members", texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    def confirmed(some: DataFrame, name: str, members: DataFrame = members) -> DataFrame:
        a = members.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
        b = members.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
        both = some.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "left", "right")
        return folder.keep(name, both.mapInArrow(_confirm(words, percent), "a long, b long"))

    # First each set with its likeliest partner; then only pairs that would still join two components.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("x"), "a", "b", "trees")
    best = ends.groupBy("x").agg(F.max_by(F.struct("a", "b"), F.struct("trees", -F.col("a"), -F.col("b"))).alias("e"))
    first = confirmed(best.select("e.*").distinct(), "first-links")
    groups = connected_components(first, folder, "first")
    left, right = (groups.select(F.col("node").alias(x), F.col("component").alias(f"c{x}")) for x in "ab")
    open_pairs = (pairs.join(best.select("e.*").distinct(), ["a", "b"], "left_anti").join(left, "a", "left").join(right, "b", "left")
                  .where("coalesce(ca, a) <> coalesce(cb, b)"))
    links = first.union(confirmed(open_pairs, "more-links"))
    groups = connected_components(links, folder, "all")

    unsettled = folder.keep("unsettled", texts.join(unsettled_sets(forest, groups), "doc_id").dropDuplicates(["doc_id"]))
    last = confirmed(joining_pairs(unsettled, folder, words, percent), "last-links", unsettled)
    if not last.isEmpty():
        groups = connected_components(links.union(last), folder, "exact")
    groups = groups.withColumnRenamed("node", "class_id")

    ids = classes.join(groups, "class_id", "left").select("set_id", F.coalesce("component", "class_id").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component.isNull() | (component == F.col("doc_id"))).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))
