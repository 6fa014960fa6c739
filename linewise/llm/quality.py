"""Document quality from supervised subword embeddings.

Every word and every run of three and four bytes has a learned vector, found
by hashing.  A document is the average of its vectors, and a softmax layer over
that average gives the probability of good quality.  Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of
labelled documents.  Scoring needs one number per vector, so it costs one
table lookup per word and byte run, and the whole text counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.labelled import labelled_sample, remainder, scored_columns
from linewise.llm.shingles import mix, word_hashes
from linewise.sources.tables import load_table

BUCKETS = 1 << 17
DIMENSIONS = 8
#: Most labelled documents that training reads.
TRAINING_ROWS = 6000
FOLDS = 5
THRESHOLD = 0.3


def subwords(text: str | None) -> np.ndarray:
    """Vector numbers of all words and all three- and four-byte runs of ``text``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    found = [word_hashes(data.split())]
    for size in (3, 4):
        runs = np.full(max(0, len(raw) - size + 1), np.uint64(size))
        for i in range(size):
            runs = runs * np.uint64(257) + raw[i : i + len(runs)]
        found.append(mix(runs))
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)


def train(texts: Iterable[str | None], labels: list[int], epochs: int = 8, rate: float = 4.0) -> np.ndarray:
    """The margin (log-odds share) of every vector, the last entry being the constant.

    Without examples of both labels every score is 0.5.
    """
    labels = np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS + 1)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    docs = []
    for text in texts:
        ids, counts = np.unique(subwords(text.as_py() if isinstance(text, pa.Scalar) else text), return_counts=True)
        docs.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            ids, weight = docs[i]
            mean = weight @ vectors[ids]
            z = mean @ layer + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            step = rate * (1 - done / steps)
            back = layer @ error
            layer -= 0.1 * step * np.outer(mean, error)
            bias -= 0.02 * step * error
            vectors[ids] -= step * weight[:, None] * back
            done += 1
    difference = layer[:, 1] - layer[:, 0]
    return np.append(vectors @ difference, bias[1] - bias[0])


def score(text: str | None, margins: np.ndarray) -> float:
    ids = subwords(text)
    z = margins[-1] + (margins[ids].mean() if len(ids) else 0.0)
    return float(1 / (1 + np.exp(-z)))


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 for every row, in place of any such column.

    ``labels(doc_id, quality)`` names good (1) and bad (0) documents; those of the
    held-out fold and those beyond ``training_rows`` are not learned from.  Null
    texts count as empty, which score what the labels say on average.
    """
    sample = labelled_sample(docs, labels, "quality", remainder(FOLDS) != 0, training_rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        yield pa.record_batch([pa.array([train(rows["text"], rows["label"].to_pylist()).tobytes()])], ["margins"])

    # One task learns from the bounded sample; the driver only passes the margins on.
    learned = sample.orderBy(F.xxhash64("doc_id"), "doc_id").select(F.col("text").cast("string"), "label").coalesce(1).mapInArrow(learn, "margins binary")
    found = learned.first()
    margins = docs.sparkSession.sparkContext.broadcast(np.frombuffer(found[0]) if found else train([], []))

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([score(t.as_py(), margins.value) for t in texts], pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(scores, "double")(F.col("text").cast("string")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: its fold, its score and whether it passes."""
    scored = quality_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return scored.select(*scored_columns(F.col("quality_score"), remainder(FOLDS) == 0, THRESHOLD))
