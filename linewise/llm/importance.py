"""Resampling a corpus towards a target: documents drawn by how much their word runs resemble it.

Every run of words falls into one of a fixed number of buckets by its checksum.
What a bucket gains is the logarithm of its share in the target over its share
in the corpus; a document weighs the sum over its runs.  Adding
reproducible Gumbel noise and taking the highest scores draws documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

BUCKETS = 10_000
#: Lengths of the runs of words that are counted, from and to.
SIZES = (1, 1)
MIN_WORDS = 20
SEED = 2024
PERCENT = 10

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def run_patterns(sizes: tuple[int, int]) -> list[regex.Pattern]:
    """One pattern per length: that many words between single spaces, from one word's start to another's end."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1)) for n in range(sizes[0], sizes[1] + 1)]


def run_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text``, and the bucket of every run of words, repeats included."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    line = b" ".join(words)
    spans = (crc32(m[0]) for p in patterns for m in p.finditer(line, overlapped=True))
    return len(words), (np.fromiter(spans, np.uint32) % buckets).astype(np.int32)


def with_buckets(docs: DataFrame, sizes: tuple[int, int] = SIZES, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the array ``buckets`` of every row's runs; null texts have no words."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(sizes)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [run_buckets(t.as_py(), patterns, buckets) for t in part.column("text")]
                ends = np.cumsum([0, *(len(b) for _, b in found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([b for _, b in found])))
                yield pa.record_batch([part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), lists], ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(features, "doc_id long, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs fall into each bucket; at most ``buckets`` rows reach the driver."""
    counts = np.zeros(buckets, np.int64)
    for row in features.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[row["b"]] = row["count"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    n, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``features`` with ``weight``, the sum of the gains of a row's buckets, in place of the buckets."""
    def weights(lists: pa.Array) -> pa.Array:
        sums = np.append(0, np.cumsum(gain[lists.flatten().to_numpy()]))
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return features.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), F.arrow_udf(weights, "long")("buckets").alias("weight"))


def with_noise(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """``rows`` with ``score``, the weight plus Gumbel noise that ``seed`` and ``doc_id`` fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(unit))))


def draw_highest(scored: DataFrame, folder: RunFolder, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with ``rank`` 1, 2, 3 ... for the highest ``percent`` of rows with ``min_words`` words, else null.

    Ties go to the smaller ``doc_id``.  Rows are sorted in ranges and numbered within
    each; the sizes of the ranges before its own complete a row's rank, so no task sees more than a range.
    """
    fits = F.col("n_words") >= min_words
    order = [F.col("fits").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranged = scored.withColumn("fits", fits).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = folder.keep("sorted", ranged.withColumn("place", F.monotonically_increasing_id()))
    in_range = F.shiftright("place", 33)
    sizes = placed.groupBy(in_range.alias("range")).agg(F.count("*").alias("rows"), F.count_if("fits").alias("fits")).orderBy("range").collect()
    draws, before, starts = sum(r.fits for r in sizes) * percent // 100, 0, []
    for r in sizes:
        starts.append((r.range, before))
        before += r.rows
    starts = scored.sparkSession.createDataFrame(starts, "range long, before long")  # one row per range
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("range", in_range).join(F.broadcast(starts), "range").withColumn("rank", F.when(rank <= draws, rank)).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, folder: RunFolder, sizes: tuple[int, int] = SIZES, percent: int = PERCENT) -> DataFrame:
    """Draw ``percent`` of ``docs(doc_id, text)`` towards the texts of ``target``.

    Every row comes back with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, null if not
    drawn.  Null and empty texts have weight 0 and are never drawn; repeated rows are
    drawn each for itself.
    """
    features = folder.keep("features", with_buckets(docs, sizes))
    aim = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"), sizes)
    gain = gains(bucket_counts(features), bucket_counts(aim))
    return draw_highest(with_noise(weighed(features, gain)), folder, percent)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words; all rows with their scores."""
    drawn = resample(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"), RunFolder(spark, "resampling"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
