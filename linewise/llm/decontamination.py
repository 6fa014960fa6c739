"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, capitalised names and units become
typed placeholders.  Names are known by their capitals, so a second template
without names stands for copies in other case.  Runs of ``WINDOW`` words of both
are hashed and joined with those of the benchmark; runs of mostly placeholders
count by their own words.  For each document and item that meet, the words behind
the placeholders are compared: a question whose values were changed throughout
still counts, chance runs whose values contradict each other do not.  Runs that
many different items share, such as a common instruction, tell nothing about any of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.shingles import window_hashes
from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

WINDOW = 8
#: Items of fewer words are too general to tell anything amid a text; they count where they fill a line.
SHORTEST = 4
#: A run that more than this many different items have is left out, unless an item has no other.
SHARED = 10
#: Matching runs that settle an item: this many, or half of a short item's.
ENOUGH = 6

# Units of measure that a changed question may swap.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres g kg mg lb lbs oz gram grams "
    "pound pounds ounce ounces s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "l ml liter liters litre litres gallon gallons dollar dollars cent cents euro euros usd eur percent degrees".split())
_TOKEN = re.compile(r"[^\W_]+")
#: Whether a word can hold each byte of UTF-8: ASCII letters and digits, and all beyond ASCII.
_IN_WORDS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Bytes of text that are hashed together.
GROUP = 1 << 22


def canonical(token: str) -> str:
    """The template word for ``token``: a placeholder ``<number>``, ``<name>`` or ``<unit>``, or its lower case."""
    if token[0].isdigit():
        return "<number>"
    if token[0].isupper() and len(token) > 1 and not token.isupper():
        return "<name>"
    return "<unit>" if token in UNITS else token.lower()


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) & ~1 | (word[0] != "<")


class _Hashes(dict):
    """Hashes of each token's template word, with and without regard to case (odd for literal words, even for placeholders), and of its lower case."""

    def __missing__(self, token: str) -> tuple[int, int, int]:
        value = _hash(canonical(token)), _hash(canonical(token.lower())), _hash(token.lower())
        if len(self) > 300_000:
            self.clear()
        self[token] = value
        return value


_known = _Hashes()


def _literal_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; 0 if fewer than half of them are literal."""
    literal = np.concatenate([[0], np.cumsum(hashes & np.uint64(1)).astype(int)])
    return np.where(2 * (literal[size:] - literal[:-size]) >= size, window_hashes(hashes, size), np.uint64(0))


def _token_hashes(tokens: list[str]) -> np.ndarray:
    """A row of hashes for each of the three kinds in :class:`_Hashes`."""
    return np.fromiter(chain.from_iterable(map(_known.__getitem__, tokens)), np.uint64, 3 * len(tokens)).reshape(-1, 3).T.copy()


def _hashed_runs(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`template_runs`, from the hashes of the words."""
    if hashes.shape[1] < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    caseless = _literal_runs(hashes[1], size)
    return _literal_runs(hashes[0], size), np.where(caseless == 0, window_hashes(hashes[2], size), caseless)


def template_runs(tokens: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each run of ``size`` words: of its template (0 if mostly placeholders), and of one that case does not change.

    The second is that of the words themselves where its template would be mostly placeholders.
    """
    return _hashed_runs(_token_hashes(tokens), size)


def run_keys(tokens: list[str], size: int) -> np.ndarray:
    """All hashes that :func:`template_runs` gives, without those that are the same in both."""
    named, caseless = template_runs(tokens, size)
    return np.concatenate([named[(named != caseless) & (named != 0)], caseless])


def _text_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all ``texts`` in a row, and the number of the text that each word is from.

    Texts are cut at the ASCII characters that no word holds, and each distinct stretch between them is looked up once.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.empty((3, 0), np.uint64), np.empty(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = _IN_WORDS[data]
    cut = np.append(inside[1:] != inside[:-1], True)  # whether a stretch ends with each byte
    cut[ends[ends > 0] - 1] = True
    stops = np.flatnonzero(cut) + 1
    starts = np.append(0, stops[:-1])
    words = inside[starts]
    starts, stops = starts[words], stops[words]
    bounds = np.append(0, np.cumsum(stops - starts))
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]).dictionary_encode()
    found, which, text = coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(ends, starts, "right") - 1
    # Beyond ASCII a stretch may hold several words or none.
    sizes = np.ones(len(found), np.int64)
    for i in np.flatnonzero(~pc.string_is_ascii(coded.dictionary).to_numpy(zero_copy_only=False)).tolist():
        own = _TOKEN.findall(found[i])
        if own != [found[i]]:
            found[i], sizes[i] = "\n".join(own), len(own)
    if (sizes != 1).any():
        found = [word for words in found if words for word in words.split("\n")]
        lengths = sizes[which]
        text = np.repeat(text, lengths)
        which = np.repeat((np.cumsum(sizes) - sizes)[which] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return _token_hashes(found).take(which, axis=1), text


def text_keys(texts: pa.Array, sizes: list[int]) -> pa.ListArray:
    """For each text what :func:`run_keys` gives for all ``sizes`` of runs; size 0 stands for :func:`short_line_keys`."""
    hashes, text = _text_hashes(texts)
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for size in sizes:
        if size:
            named, caseless = _hashed_runs(hashes, size)
            whole = text[: len(named)] == text[size - 1 :][: len(named)]  # not across two texts
            kept = np.stack([whole & (named != caseless) & (named != 0), whole], 1).ravel()
            keys.append(np.stack([named, caseless], 1).ravel()[kept])
            owners.append(np.repeat(text[: len(named)], 2)[kept])
        else:
            short = [short_line_keys(t.splitlines()) for t in texts.to_pylist()]
            keys += short
            owners.append(np.repeat(np.arange(len(short)), [len(k) for k in short]))
    key, owner = np.concatenate(keys).view(np.int64), np.concatenate(owners)
    if len(sizes) > 1:
        key = key[np.argsort(owner, kind="stable")]
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(key))


def window_size(tokens: list[str]) -> int:
    """Run length for an item: shorter items are one run."""
    return min(WINDOW, len(tokens))


def short_line_keys(lines: list[str]) -> np.ndarray:
    """One hash for each line of fewer than ``SHORTEST`` words, whatever their case."""
    found = (_TOKEN.findall(line.lower()) for line in lines if len(line) < 200)
    return np.array([xxhash.xxh3_64_intdigest("\n".join(tokens)) for tokens in found if 0 < len(tokens) < SHORTEST], np.uint64)


def _enough(found: int, total: int) -> bool:
    return found > 0 and 2 * min(found, ENOUGH) >= min(total, 2 * ENOUGH)


def shared_windows(text: str, item: str, shared: list[int] | None = None) -> tuple[int, int, bool, bool]:
    """Runs of ``item`` found in ``text`` with consistent values, runs of ``item``, whether values were changed, and whether the item is held.

    Values are consistent if each value behind a placeholder of the item stands
    for one value of the text throughout; runs that contradict those before
    them are not counted.  Enough runs of either kind, or of those with names
    replaced alone, settle that the text holds the item.  Runs whose hash is in
    ``shared`` are left out.
    """
    own, other = _TOKEN.findall(item), _TOKEN.findall(text)
    if len(own) < SHORTEST:
        return 1, 1, False, bool(np.isin(short_line_keys([item]), short_line_keys(text.splitlines())).any())
    size = window_size(own)
    # Copies of the item in the text start at different distances; each is judged by itself.
    copies: dict[int, dict[int, bool]] = {}  # distance, place in the item, whether the template with names matches
    wanted = template_runs(own, size)
    if shared:
        wanted = tuple(np.where(np.isin(runs, np.array(shared).view(np.uint64)), np.uint64(0), runs) for runs in wanted)
    for named, runs, there in zip((False, True), wanted[::-1], template_runs(other, size)[::-1], strict=True):
        found: dict[int, list[int]] = {}
        for i in np.flatnonzero(np.isin(there, runs[runs != 0])).tolist():
            found.setdefault(int(there[i]), []).append(i)
        for p, h in enumerate(runs.tolist()):
            for i in found.get(h, ()):
                copies.setdefault(i - p, {})[p] = named
    total, templates = int(np.count_nonzero(wanted[0] | wanted[1])), int(np.count_nonzero(wanted[0]))
    best = (False, 0, False)
    for distance, runs in copies.items():
        values: dict[str, str] = {}
        good = good_named = 0
        for p, named in sorted(runs.items()):
            pairs = [(a.lower(), b.lower()) for a, b in zip(own[p : p + size], other[p + distance : p + distance + size], strict=True)
                     if canonical(a)[0] == "<"]
            if all(values.get(a, b) == b for a, b in pairs) and len({*pairs}) == len({a for a, _ in pairs}):
                values.update(pairs)
                good += 1
                good_named += named
        held = _enough(good, total) or _enough(good_named, templates)
        if (held, good) > best[:2]:
            best = held, good, any(a != b for a, b in values.items())
    return best[1], total, best[2], best[0]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, windows, share, changed)`` for each document that holds a benchmark item.

    ``windows`` runs of the item are in the document, ``share`` of all its runs that few
    other items have; ``changed`` tells that its numbers, names or units differ.  An item of
    fewer than ``SHORTEST`` words is held by documents in which it fills a line.  Documents and
    items without id or words never match.  Rows that repeat an id count as one document.
    """
    folder = RunFolder(docs.sparkSession, "decontamination")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        "item_id", F.col("text").cast("string").alias("item"), F.xxhash64(F.col("text").cast("string")).alias("version")).distinct()

    def item_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for item in batch:
                tokens = _TOKEN.findall(item.as_py())
                short = len(tokens) < SHORTEST
                hashes = short_line_keys([item.as_py()]) if short else run_keys(tokens, window_size(tokens))
                out.append({"size": 0 if short else window_size(tokens), "h": np.unique(hashes).view(np.int64).tolist()})
            yield pa.array(out, pa.struct([("size", pa.int32()), ("h", pa.list_(pa.int64()))]))

    known = folder.keep("items", items.select("item_id", "version", F.arrow_udf(item_windows, "struct<size:int,h:array<long>>")("item").alias("w"))
                        .select("item_id", "version", "w.size", F.explode("w.h").alias("h")))
    frequent = known.groupBy("h").agg(F.countDistinct("version").alias("n")).where(F.col("n") > SHARED).select("h", F.lit(True).alias("shared"))
    marked = known.join(frequent, "h", "left").withColumn("shared", F.coalesce("shared", F.lit(False)))
    telling = F.min("shared").over(Window.partitionBy("item_id", "version"))  # false if some run is the item's own
    marked = folder.keep("marked", marked.withColumn("shared", F.col("shared") & ~telling))
    left_out = marked.where("shared").groupBy("item_id", "version").agg(F.collect_list("h").alias("shared"))  # runs of one item
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # at most WINDOW numbers

    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            group = np.cumsum(pc.binary_length(batch).to_numpy().astype(np.int64)) // GROUP
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            yield pa.concat_arrays([text_keys(batch[a:b], sizes) for a, b in zip(cuts, cuts[1:])])

    runs = texts.select("doc_id", F.explode(F.arrow_udf(windows, "array<long>")("text")).alias("h"))
    met = folder.keep("met", runs.join(marked.where("NOT shared").select("h", "item_id", "version"), "h").select("doc_id", "item_id", "version").distinct())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared_windows(*pair) for pair in zip(*(batch[c].to_pylist() for c in ("text", "item", "shared")), strict=True)]
            n, total, changed, held = (pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.bool_(), pa.bool_())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], n, total, changed], names=["doc_id", "item_id", "windows", "total", "changed"]).filter(held)

    compared = items.join(left_out, ["item_id", "version"], "left")
    pairs = texts.join(met, "doc_id").join(compared, ["item_id", "version"]).select("doc_id", "item_id", "text", "item", "shared")
    judged = pairs.mapInArrow(judge, "doc_id long, item_id long, windows long, total long, changed boolean")
    return judged.groupBy("doc_id", "item_id").agg(
        F.max("windows").alias("windows"), F.max(F.col("windows") / F.col("total")).alias("share"), F.min("changed").alias("changed"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the ``benchmark`` table, one row per document and item."""
    return contaminated_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
