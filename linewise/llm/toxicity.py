"""Toxicity from gradient-boosted trees over a few dense features of the text.

The features are densities of a lexicon, closeness of its words to the second
person, capitals, punctuation and obfuscated spellings.  The lexicon is mined
from the labelled training documents: words that toxic documents hold and
clean ones hardly ever do, in any language.  Isotonic regression on documents
that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.labelled import labelled_sample, remainder, scored_columns
from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

#: Most labelled documents that training reads, and most words the lexicon holds.
TRAINING_ROWS = 20_000
LEXICON_WORDS = 1000
FOLDS = 3
THRESHOLD = 0.7

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos usted ustedes ti tus vosotros".split())
# Digits and signs often written for letters.
OBFUSCATION = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0134578@$!*][^\W\d_]+[\w@$!*]*|(?:[^\W\d_][.\-_*]){3,}[^\W\d_]")


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of a whole text; an empty text has zeros only."""
    text = text or ""
    found = _WORD.findall(text.lower())
    n = max(1, len(found))
    hits = [i for i, w in enumerate(found) if w in lexicon]
    near = sum(any(w in SECOND_PERSON for w in found[max(0, i - 4) : i + 5]) for i in hits)
    disguised = _DISGUISED.findall(text)
    plain = sum(re.sub(r"[.\-_*]", "", w.lower().translate(OBFUSCATION)) in lexicon for w in disguised)
    size = max(1, len(text))
    return [
        len(hits) / n, float(len(hits)), float(len({found[i] for i in hits})), near / n,
        sum(map(str.isupper, text)) / size, (text.count("!") + text.count("?")) / size,
        len(re.findall(r"[^\w\s]", text)) / size, len(disguised) / n, plain / n,
    ]


@dataclass
class BoostedTrees:
    """Trees of fixed depth fitted to the gradient of the log loss, with an isotonic map on top."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.2
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    base: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows ``x`` and labels ``y``; every fourth row is kept for the calibration."""
        last = np.arange(len(y)) % 4 == 3
        if len(set(y[~last])) == 2 and last.any():
            self._boost(x[~last], y[~last])
            self.steps = isotonic(self.margin(x[last]), y[last])
        elif len(y):
            self.steps = np.array([0.0]), np.array([y.mean()])
        return self

    def _boost(self, x: np.ndarray, y: np.ndarray) -> None:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[:-1])) for c in x.T]
        self.base = float(np.log(y.mean() / (1 - y.mean())))
        z = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-z))
            g, h = y - p, p * (1 - p)
            column, cut = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            node = np.zeros(len(y), int)
            for at in range(2**self.depth - 1):
                rows = np.flatnonzero(node == at)
                best = 1e-3
                for c, edges in enumerate(cuts):
                    place = np.searchsorted(edges, x[rows, c], "left")  # > edge goes right
                    gs, hs = (np.bincount(place, v[rows], len(edges) + 1) for v in (g, h))
                    gl, hl = gs.cumsum()[:-1], hs.cumsum()[:-1]
                    gr, hr = gs.sum() - gl, hs.sum() - hl
                    gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - gs.sum() ** 2 / (hs.sum() + 1)
                    if len(gain) and gain.max() > best:
                        best, column[at], cut[at] = gain.max(), c, edges[gain.argmax()]
                node[rows] = 2 * at + 1 + (x[rows, column[at]] > cut[at])
            leaf = node - (2**self.depth - 1)
            value = self.rate * np.bincount(leaf, g, 2**self.depth) / (np.bincount(leaf, h, 2**self.depth) + 1)
            self.trees.append((column, cut, value))
            z += value[leaf]

    def margin(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for column, cut, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
            z += value[node - len(column)]
        return z

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, share = self.steps
        return np.interp(self.margin(x), at, share)


def isotonic(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of ``z`` closest to ``y``, as points to interpolate between."""
    at, first = np.unique(z, return_inverse=True)
    blocks: list[list[float]] = []  # sum, rows, points
    for total, rows in zip(np.bincount(first, y), np.bincount(first), strict=True):
        blocks.append([total, rows, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top, strict=True)]
    return at, np.concatenate([np.full(int(k), s / n) for s, n, k in blocks])


def mine_lexicon(sample: DataFrame, words: int = LEXICON_WORDS) -> frozenset[str]:
    """Words that at least four toxic documents hold and, as a share, almost no clean ones."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                own = list(distinct_words(text))
                yield pa.RecordBatch.from_pydict({"word": pa.array(own, pa.string()), "toxic": pa.array([label] * len(own), pa.int32())})

    counted = sample.select("text", "label").mapInArrow(pairs, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
    top = counted.where("toxic >= 4 AND toxic >= 0.8 * docs").orderBy(F.desc("toxic"), "word").limit(words)
    return frozenset(r.word for r in top.collect())


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a column ``toxicity_score`` from 0 to 1 for every row, in place of any such column.

    ``labels(doc_id, toxic)`` names toxic (1) and clean (0) documents; those of the
    held-out fold and those beyond ``training_rows`` are not learned from.  Null
    texts count as empty.  Without labels every score is 0.5.
    """
    folder = RunFolder(docs.sparkSession, "toxicity")
    sample = folder.keep("sample", labelled_sample(docs, labels, "toxic", remainder(FOLDS) != 1, training_rows))
    # Half of the documents give the lexicon, the other half the trees: on its own half each word looks too good.
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    lexicon = mine_lexicon(sample.where(half == 0))

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py(), lexicon) for t in texts], pa.list_(pa.float64()))

    rows = sample.where(half == 1).select("doc_id", "label", F.arrow_udf(measured, "array<double>")("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows.x.tolist() or np.empty((0, 1)), float)
    model = BoostedTrees().fit(x, rows.label.to_numpy(float))

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([features(t.as_py(), lexicon) for t in texts], float)
            yield pa.array(model.predict(x) if len(x) else [], pa.float64())

    return docs.withColumn("toxicity_score", F.arrow_udf(scores, "double")(F.col("text").cast("string")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: its fold, its score and whether it counts as toxic."""
    scored = toxicity_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    return scored.select(*scored_columns(F.col("toxicity_score"), remainder(FOLDS) == 1, THRESHOLD))
