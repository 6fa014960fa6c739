"""Encoding and decoding with merge-type SentencePiece vocabularies, by backtracking.

Merging pairs step by step gives a sequence of pieces in which every two
neighbours, merged again on their own, come out as the same two.  No other
sequence has that property, so it can be built from left to right: take the
longest piece that goes with the one before, try shorter ones, and step back where none
fits.  A flag per position remembers where no sequence can go on.
"""

from __future__ import annotations

import codecs
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from linewise.llm.shingles import mix
from linewise.llm.workers import PerWorker, coded_digests, look_up
from linewise.sources.tables import load_table

#: How the vocabulary writes a space.
SPACE = "▁"
#: Pairs of pieces that a worker remembers, texts that are encoded together, and characters that are split together.
REMEMBERED = 1 << 20
GROUP = 2000
CHARACTERS = 1 << 19
NEVER = 1 << 30

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Each byte that is not UTF-8 becomes a replacement character of its own.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_pieces(path: str) -> list[tuple[str, float, int]]:
    """Text, score and kind of every piece of a model file, in the order of their ids."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal, trainer = model.normalizer_spec, model.trainer_spec
    kinds = {p.type for p in model.pieces}
    if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or normal.precompiled_charsmap
            or not normal.add_dummy_prefix or normal.remove_extra_whitespaces or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}):
        raise ValueError("only merge-type vocabularies with byte fallback, a leading space and unchanged texts are supported")
    return [(p.piece, p.score, p.type) for p in model.pieces]


class Prefixes:
    """Finds the longest of many words that starts at each character of a text, for all characters at once.

    Each beginning of a word has a row of cells, one per character that can follow.  The
    rows lie over each other in one table; ``owner`` tells whose a cell is.
    """

    def __init__(self, words: dict[str, int]):
        code = {c: i for i, c in enumerate(sorted({c for word in words for c in word}), 1)}
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(c) for c in code]] = list(code.values())
        follow: dict[str, list[str]] = {"": []}
        for begun in {word[:n] for word in words for n in range(1, len(word) + 1)}:
            follow.setdefault(begun[:-1], []).append(begun)

        size = 1 << (4 * sum(map(len, follow.values())) + len(code) + 1).bit_length()
        used, starts, rng = bytearray(size + len(code) + 1), {}, random.Random(1)
        taken: set[int] = set()
        for begun, longer in sorted(follow.items(), key=lambda f: (-len(f[1]), f[0])):
            own = [code[b[-1]] for b in longer]
            start = rng.randrange(size)
            while start in taken or any(used[start + c] for c in own):
                start = rng.randrange(size)
            taken.add(start)
            starts[begun] = start
            for c in own:
                used[start + c] = 1
        self.first = starts[""]
        self.owner, self.next, self.word = (np.full(len(used), -1, np.int32) for _ in range(3))
        for begun, longer in follow.items():
            for b in longer:
                cell = starts[begun] + code[b[-1]]
                self.owner[cell], self.next[cell], self.word[cell] = starts[begun], starts.get(b, -1), words.get(b, -1)

    def longest(self, letters: np.ndarray, none: int) -> np.ndarray:
        """The number of the longest word at each of ``letters``, ``none`` where no word starts."""
        codes, found = np.append(self.codes[letters], 0), np.full(len(letters), none)
        for begin in range(0, len(letters), 1 << 15):
            at = np.arange(begin, min(begin + (1 << 15), len(letters)))
            row, last = np.full(len(at), self.first, np.int32), at
            while len(at):
                cell = row + codes[last]
                on = np.flatnonzero(self.owner[cell] == row)
                at, last, cell = at[on], last[on] + 1, cell[on]
                word, row = self.word[cell], self.next[cell]
                ends = np.flatnonzero(word >= 0)
                found[at[ends]] = word[ends]
                on = np.flatnonzero(row >= 0)
                at, last, row = at[on], last[on], row[on]
        return found


class PiecePairs:
    """Encoder and decoder for one vocabulary.

    Symbols are pieces, numbered by their ids, and behind them the characters that occur in
    pieces without being one.  All other characters count as one last symbol.
    """

    def __init__(self, pieces: list[tuple[str, float, int]]):
        normal = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        extra = sorted({c for piece in normal for c in piece}.difference(normal))
        symbols = normal | {c: len(pieces) + i for i, c in enumerate(extra)}
        self.n_pieces, self.alone = len(pieces), len(pieces) + len(extra)
        self.gap = next(c for c in map(chr, range(1 << 16)) if c not in symbols)

        self.finder = Prefixes(symbols)
        self.sizes, self.prefixes = np.zeros(self.alone + 1, np.int64), np.full(self.alone + 1, -1)
        self.sizes[self.alone] = 1
        for text, i in symbols.items():
            self.sizes[i] = len(text)
            self.prefixes[i] = next((symbols[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in symbols), -1)
        inside = {ord(a) << 21 | ord(b) for piece in normal for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(inside), np.int64)
        self.cuts_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in normal)

        # What two symbols merge into, and how early; equal scores merge from left to right.
        turn = {score: i for i, score in enumerate(sorted({pieces[i][1] for i in normal.values()}, reverse=True))}
        joins = sorted((symbols[piece[:n]] * (self.alone + 1) + symbols[piece[n:]], turn[pieces[i][1]], i)
                       for piece, i in normal.items() for n in range(1, len(piece)) if piece[:n] in symbols and piece[n:] in symbols)
        self.join_pairs, self.join_turns, self.joined = np.array(joins, np.int64).reshape(-1, 3).T.copy()
        by_id = sorted((i, text) for text, i in symbols.items())
        self.letters = np.array([symbols[c] for _, text in by_id for c in text], np.int64)
        self.letters_at = np.zeros(self.alone + 1, np.int64)
        self.letters_at[[i for i, _ in by_id]] = np.cumsum([0, *(len(text) for _, text in by_id)])[:-1]
        # Pairs whose compatibility is known, each at a place that follows from the pair.
        self.seen, self.fitting = np.full(REMEMBERED, -1, np.int64), np.zeros(REMEMBERED, bool)

        self.bytes = np.array([i for i, (_, _, kind) in enumerate(pieces) if kind == BYTE])
        self.begin, self.end = ([i for i, (piece, _, _) in enumerate(pieces) if piece == name][0] for name in ("<s>", "</s>"))
        shown = {NORMAL: lambda p, _: p.replace(SPACE, " ").encode(), UNKNOWN: lambda p, _: " ⁇ ".encode(), CONTROL: lambda p, _: b"",
                 BYTE: lambda p, i: bytes([i - self.bytes[0]])}
        self.shown = pa.array([shown[kind](piece, i) for i, (piece, _, kind) in enumerate(pieces)], pa.binary())
        self.hidden = np.array([kind == CONTROL for _, _, kind in pieces])
        self.leads_space = np.array([kind == NORMAL and piece.startswith(SPACE) for piece, _, kind in pieces])

    def merge_again(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two symbols, merged from their characters on, come out as the same two.

        Behind a lone character, or where a text begins, only ``right`` has to come out.
        """
        two = np.stack([left, right], 1).ravel()
        sizes = np.where(two == self.alone, 0, self.sizes[two])
        at = np.repeat(self.letters_at[two] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids, which = self.letters[at], np.repeat(np.arange(len(two)) // 2, sizes)
        same = np.zeros(len(left), bool)
        while len(ids):
            pairs = ids[:-1] * (self.alone + 1) + ids[1:]
            join = np.minimum(np.searchsorted(self.join_pairs, pairs), len(self.join_pairs) - 1)
            can = (self.join_pairs[join] == pairs) & (which[1:] == which[:-1])
            first = np.flatnonzero(np.diff(which, prepend=-1))
            order = np.append(np.where(can, self.join_turns[join], NEVER) * len(ids) + np.arange(len(ids) - 1), NEVER * len(ids))
            best = np.minimum.reduceat(order, first)
            over = best >= NEVER * len(ids)
            last = np.append(first[1:], len(ids)) - 1
            own = which[first[over]]
            same[own] = (last - first == (left[which[first]] != self.alone))[over] & (ids[last[over]] == right[own])
            at = best[~over] % len(ids)
            ids[at] = self.joined[join[at]]
            stay = np.repeat(~over, last - first + 1)
            stay[at + 1] = False
            ids, which = ids[stay], which[stay]
        return same

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each of ``right`` can follow its symbol of ``left``."""
        pairs = left * (self.alone + 1) + right
        place = (mix(pairs.astype(np.uint64)) % np.uint64(REMEMBERED)).astype(np.int64)
        fitting, new = self.fitting[place], self.seen[place] != pairs
        if new.any():
            _, at, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = self.merge_again(left[new][at], right[new][at])
            fitting[new] = found[back]
            self.seen[place[new][at]], self.fitting[place[new][at]] = pairs[new][at], found
        return fitting | (right == self.alone)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has.

        Characters that are neighbours in no piece never share one, so each stretch between
        such places is split for itself, all stretches together step by step.
        """
        text = self.gap.join([*texts, ""])
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        longest = np.append(self.finder.longest(letters, self.alone), -1)
        pairs = letters[:-1] << 21 | letters[1:]
        inside = self.neighbours[np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)] == pairs
        at = np.append(0, np.flatnonzero(~inside) + 1)[: len(letters)]
        first, stop = at.copy(), np.append(at[1:], len(letters))

        chosen, before = np.full(len(letters), -1), np.zeros(len(letters) + 1, np.int64)
        failed = np.zeros(len(letters) + 1, bool)
        left, symbol = np.full(len(at), self.alone), longest[at]
        while len(at):
            stuck = symbol < 0
            if stuck.any():
                failed[at[stuck]] = True
                at[stuck] = back = before[at[stuck]]
                symbol[stuck] = self.prefixes[chosen[back]]
                chosen[back] = -1
                left[stuck] = np.where(back == first[stuck], self.alone, chosen[before[back]])
            go = np.flatnonzero(symbol >= 0)
            after = at[go] + self.sizes[symbol[go]]
            good = ~failed[after]
            good[good] = self.fits(left[go[good]], symbol[go[good]])
            symbol[go[~good]] = self.prefixes[symbol[go[~good]]]
            go, after = go[good], after[good]
            chosen[at[go]], before[after] = symbol[go], at[go]
            at[go], left[go], symbol[go] = after, symbol[go], longest[after]
            on = at < stop
            if not on.all():
                at, first, stop, left, symbol = at[on], first[on], stop[on], left[on], symbol[on]

        # Characters without a piece become the ids of their bytes.
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        chosen[ends - 1] = -1
        at = np.flatnonzero(chosen >= 0)
        ids = chosen[at]
        lone = ids >= self.n_pieces
        code = letters[at[lone]]
        sizes = np.ones(len(ids), np.int64)
        sizes[lone] = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(ids, sizes)
        ids[np.repeat(lone, sizes)] = self.bytes[np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        until = np.append(0, np.cumsum(sizes))[np.searchsorted(at, np.append(0, ends))]
        return ids, np.diff(until)

    def split_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`split`, but a part of the texts at a time, so that memory does not follow their number."""
        group = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))) // CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        ids, sizes = zip(*(self.split(texts[a:b]) for a, b in zip(cuts, cuts[1:])))
        return np.concatenate([i.astype(np.int32) for i in ids]), np.concatenate(sizes)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text, between the ids that begin and end a text.

        No piece goes on behind a space unless it holds spaces only up to there, so
        texts are cut before spaces that follow other characters, and equal stretches are split once.
        """
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), " ", SPACE)
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), texts, pa.scalar("", pa.large_string())))
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        found = pa.ListArray.from_arrays(pa.array([0] * (len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
        if len(texts) and ends[-1] > ends[0]:
            data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
            ends = ends - ends[0]
            cut = np.zeros(len(data) + 1, bool)
            if self.cuts_at_spaces:
                first, second, third = SPACE.encode()
                spaces = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
                cut[spaces] = np.diff(spaces, prepend=-3) != 3
            cut[ends] = True
            found = look_up(data, np.flatnonzero(cut), ends, self.split_all)
        ends = found.offsets.to_numpy()
        ids = np.insert(found.values.to_numpy(), np.repeat(ends, 2)[1:-1], np.tile([self.begin, self.end], len(texts)))
        return pa.ListArray.from_arrays(pa.array(ends + 2 * np.arange(len(ends), dtype=np.int32)), pa.array(ids.astype(np.int32)))

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts in front."""
        lists = lists.fill_null(pa.scalar([], lists.type))
        raw = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, self.shown.take(lists.values)), b"").to_pylist()
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        out = []
        for text, start, end in zip(raw, ends[:-1].tolist(), ends[1:].tolist()):
            while start < end and self.hidden[ids[start]]:
                start += 1
            text = text.decode("utf-8", "each_byte")
            out.append(text[1:] if start < end and self.leads_space[ids[start]] else text)
        return pa.array(out, pa.string())


def coder(spark: SparkSession, model: str) -> PerWorker:
    """The coder of the vocabulary in the file ``model``, for the functions below."""
    return PerWorker(spark, PiecePairs, read_pieces(model))


def encode_texts(docs: DataFrame, pieces: PerWorker) -> DataFrame:
    """``docs`` with an array column ``token_ids`` for every row; null and empty texts have only the two outer ids."""
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pieces.get().encode_all(texts[i : i + GROUP]) for i in range(0, max(1, len(texts)), GROUP)])

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(F.col("text").cast("string")))


def decode_tokens(rows: DataFrame, pieces: PerWorker) -> DataFrame:
    """``rows`` with a string column ``decoded``, the text of ``token_ids``."""
    return rows.withColumn("decoded", F.arrow_udf(lambda lists: pieces.get().decode_all(lists), "string")("token_ids"))


def token_digests(docs: DataFrame, pieces: PerWorker) -> DataFrame:
    """Per document: number of ids, digest of the ids as 32-bit integers, digest of the text decoded from them."""
    def packed(ids: pa.ListArray) -> list[memoryview]:
        raw, ends = memoryview(ids.values.to_numpy().astype("<u4")), ids.offsets.to_pylist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]

    return coded_digests(docs, pieces, packed, GROUP)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the SentencePiece vocabulary in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(load_table(spark, data_dir, "documents"), coder(spark, model))
