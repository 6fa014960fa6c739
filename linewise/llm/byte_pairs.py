"""Byte-level BPE encoding and decoding of whole corpora.

The frequent words of the corpus are compiled with their ids into a
shared-suffix automaton that every worker maps into memory.  Only words that
the automaton does not hold are merged pair by pair, in exact rank order.  The
vocabulary is read from a tokenizer's JSON file; nothing is trained.
"""

from __future__ import annotations

import heapq
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.lexicon import Lexicon, compile_lexicon
from linewise.llm.storage import RunFolder
from linewise.llm.workers import PerWorker, coded_digests, look_up, share_file, shared_path
from linewise.sources.tables import load_table

#: Frequent words that the automaton holds, and words a worker remembers besides.
LEXICON_WORDS = 1 << 16
REMEMBERED = 200_000

#: Texts that are encoded together.
GROUP = 1000
NEVER = 1 << 40

# How byte-level BPE cuts a text before merging.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte whether one of ``ranges``, ends included, holds it."""
    return np.logical_or.reduce([(np.arange(256) >= low) & (np.arange(256) <= high) for low, high in ranges])


SPACE = _bytes_in((9, 13), (32, 32))
ASCII_WORD = _bytes_in((0x21, 0x7E))
# First bytes of characters of two, three and four bytes, without those that white space starts with.
LEAD_2, LEAD_3, LEAD_4 = _bytes_in((0xC3, 0xDF)), _bytes_in((0xE0, 0xE0), (0xE4, 0xEF)), _bytes_in((0xF0, 0xF4))
LEADS, FOLLOWS = ASCII_WORD | LEAD_2 | LEAD_3 | LEAD_4, _bytes_in((0x80, 0xBF))


def token_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Places in UTF-8 ``data`` where a token starts because of white space; ``edges`` are the ends of texts.

    A token starts at the first character of white space after a word, at the
    last one before a word, and behind that one unless it is a plain space.  Places next to
    rare characters may be left out.
    """
    at = np.flatnonzero(SPACE[data])
    last = data[at - 1]
    after_word = ASCII_WORD[last] | FOLLOWS[last] & (LEAD_2[data[at - 2]] | LEAD_3[data[at - 3]] | LEAD_4[data[at - 4]])
    ends_text = np.zeros(len(data) + 1, bool)
    ends_text[edges] = True
    before_word = LEADS[data[np.minimum(at + 1, len(data) - 1)]] & ~ends_text[at + 1]
    ends_text[at[after_word | before_word]] = True
    ends_text[at[before_word & (data[at] != 32)] + 1] = True
    return np.flatnonzero(ends_text)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary, with an optional lexicon of frequent words."""

    def __init__(self, config: str, lexicon: str | None = None):
        data = json.loads(config)
        if data["pre_tokenizer"]["type"] != "ByteLevel" or data["model"]["type"] != "BPE" or data.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        letters, vocab = byte_letters(), data["model"]["vocab"]
        self.single = [0] * 256
        for letter, byte in letters.items():
            self.single[byte] = vocab[letter]
        self.merges = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pieces |= {i: text.encode() for text, i in self.special.items()}
        self.pieces = pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.binary())
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lexicon = Lexicon(shared_path(lexicon)) if lexicon else None
        self.known: dict[str, list[int]] = {text: [i] for text, i in self.special.items()}
        self.singles = np.array(self.single)
        order = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items())
        self.pairs, self.pair_ranks = np.array(order, np.int64).reshape(-1, 2).T.copy()
        self.made = np.array([new for _, new in sorted(self.merges.values())])

    def merge(self, token: bytes) -> list[int]:
        """Merge neighbouring symbols, lowest rank and then leftmost first, until none can merge."""
        ids = [self.single[b] for b in token]
        merges = self.merges
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, new, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < len(ids) and (ids[left], ids[right]) in merges:
                    found = ids[left], ids[right]
                    heapq.heappush(queue, (*merges[found], left, found))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or ``NEVER``."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge_all(self, tokens: list[bytes]) -> list[list[int]]:
        """:meth:`merge` for many tokens at once: each round merges the best pair of every token."""
        done: list[list[int]] = [[] for _ in tokens]
        which = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        ids = self.singles[np.frombuffer(b"".join(tokens), np.uint8)]
        ranks = np.append(np.where(which[1:] == which[:-1], self._ranks(ids[:-1], ids[1:]), NEVER), NEVER)[: len(ids)]
        while len(ids):
            starts = np.flatnonzero(np.diff(which, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(best, sizes)
            over = lowest == NEVER
            if over.any():
                left = ids[over].tolist()
                at = 0
                for i, n in zip(which[starts[best == NEVER]].tolist(), sizes[best == NEVER].tolist()):
                    done[i] = left[at : at + n]
                    at += n
                ids, which, ranks, lowest = ids[~over], which[~over], ranks[~over], lowest[~over]
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                break
            # In a run such as "aaaa" every second place starts a pair.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.made[ranks[at]]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            place = np.cumsum(stay)[at] - 1
            ids, which, ranks = ids[stay], which[stay], ranks[stay]
            for i in (place, place[place > 0] - 1):
                follows = np.minimum(i + 1, len(ids) - 1)
                ranks[i] = np.where((which[follows] == which[i]) & (follows > i), self._ranks(ids[i], ids[follows]), NEVER)
        return done

    def _learn(self, stretches: set[str]) -> None:
        """Find the ids of stretches that are not known yet: in the lexicon, else by merging their tokens."""
        find, known, cut = self.lexicon.find if self.lexicon else lambda _: None, self.known, {}
        for text in stretches:
            ids = find(text.encode())
            if ids is None:
                cut[text] = PATTERN.findall(text)
            else:
                known[text] = ids
        tokens = list({t for own in cut.values() for t in own if t not in known})
        raw = [t.encode() for t in tokens]
        short = [i for i, t in enumerate(raw) if len(t) <= 64]
        known.update(zip(map(tokens.__getitem__, short), self.merge_all([raw[i] for i in short])))
        known.update((tokens[i], self.merge(t)) for i, t in enumerate(raw) if len(t) > 64)
        for text, own in cut.items():
            known[text] = known[own[0]] if len(own) == 1 else [i for t in own for i in known[t]]

    def _find(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        self._learn(set(stretches).difference(self.known))
        lists = list(map(self.known.__getitem__, stretches))
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), sizes

    def _encode_special(self, text: str) -> list[int]:
        """Ids of a text in which special tokens are written out."""
        parts = [p for p in self.cut.split(text) if p]
        self._learn({p for p in parts if p not in self.special and p not in self.known})
        return [i for p in parts for i in self.known[p]]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text; special tokens written out in a text become their own ids.

        Texts are cut where white space makes a token start, equal stretches are
        looked up once, and their ids are copied to all their places together.
        """
        if len(self.known) > REMEMBERED:
            self.known = {text: [i] for text, i in self.special.items()}
        texts = texts.cast(pa.large_string()).fill_null("")
        special = np.zeros(len(texts), bool)
        for text in self.special:
            special |= pc.match_substring(texts, text).to_numpy(zero_copy_only=False)
        if special.any():
            own = [self._encode_special(t) if s else None for t, s in zip(texts.to_pylist(), special.tolist())]
            others = self.encode_all(texts.filter(pa.array(~special)))
            plain = iter(others)
            return pa.array([next(plain).values if ids is None else ids for ids in own], pa.list_(pa.int32()))

        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or ends[-1] == ends[0]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        return look_up(data, token_starts(data, ends), ends, self._find)

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
        lists = lists.fill_null(pa.scalar([], lists.type))
        pieces = pa.ListArray.from_arrays(lists.offsets, self.pieces.take(lists.values))
        raw = pc.binary_join(pieces, b"")
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([r.as_py().decode("utf-8", "replace") for r in raw], pa.string())


def read_config(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def frequent_words(docs: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The commonest space-led words of all texts, ``words`` at most.

    A histogram of their counts tells from which count on they are few enough, so
    only the chosen words reach the driver.
    """
    counted = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    level = F.floor(16 * F.log2("n")).cast("int")
    folder = RunFolder(docs.sparkSession, "frequent-words")
    counted = folder.keep("counts", counted.where("n > 1 AND length(word) BETWEEN 1 AND 40").withColumn("level", level))
    lowest, left = 1 << 30, words
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row.level
    chosen = [" " + r.word for r in counted.where(F.col("level") >= lowest).select("word").collect() if not r.word[0].isspace()]
    folder.drop("counts")
    return chosen


def coder(docs: DataFrame, config: str, lexicon_words: int = LEXICON_WORDS) -> PerWorker:
    """A coder for ``docs``; with ``lexicon_words`` 0 every word is merged when a worker first meets it.

    Executors get the lexicon as one file each, which all their workers map.
    """
    spark, lexicon = docs.sparkSession, None
    words = frequent_words(docs, lexicon_words) if lexicon_words else []
    if words:
        ids = BytePairs(config).encode_all(pa.array(words, pa.string())).to_pylist()
        lexicon = share_file(spark, "lexicon", compile_lexicon((w.encode(), own) for w, own in zip(words, ids)))
    return PerWorker(spark, BytePairs, config, lexicon)


def encode_texts(docs: DataFrame, pairs: PerWorker) -> DataFrame:
    """``docs`` with an array column ``token_ids`` for every row; null and empty texts have no tokens."""
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pairs.get().encode_all(texts[i : i + GROUP]) for i in range(0, max(1, len(texts)), GROUP)])

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col("text").cast("string")))


def decode_tokens(rows: DataFrame, pairs: PerWorker) -> DataFrame:
    """``rows`` with a string column ``decoded``, the text of ``token_ids``."""
    return rows.withColumn("decoded", F.arrow_udf(lambda lists: pairs.get().decode_all(lists), "string")("token_ids"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    def named(ids: pa.ListArray) -> list[bytes]:
        names = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
        return pc.binary_join(names, ",").cast(pa.binary()).to_pylist()

    return coded_digests(docs, coder(docs, read_config(tokenizer)), named, GROUP)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return token_digests(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
