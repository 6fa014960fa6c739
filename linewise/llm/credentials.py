"""Secrets in texts: fixed patterns, plus credential formats learned as automata.

For each kind of credential a probabilistic automaton is inferred from labelled
examples.  The examples form a prefix tree; states whose continuations are
statistically compatible are merged, which generalises the format: parts that
repeat become loops.  Every
token that could be a credential is then scored by how likely each automaton
writes it, against writing the same characters at random.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import load_table

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
BASE_KINDS = ("assign", "access", "hex")

LETTERS = string.ascii_letters + string.digits
MORE = LETTERS + "_-"
# Published shapes of service credentials: kind, possible starts, what stands between the parts, and for each
# part its own start, further characters, and how many of them at least and at most.
FORMATS = (
    ("code_host", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "", (("", LETTERS, 36, 36),)),
    ("code_host", ("github_pat_",), "_", (("", LETTERS, 22, 22), ("", LETTERS, 59, 59))),
    ("code_host", ("glpat-",), "", (("", MORE, 20, 20),)),
    ("chat_bot", ("xoxb-", "xoxp-", "xoxa-", "xoxs-"), "-", (("", string.digits, 10, 13), ("", string.digits, 10, 13), ("", LETTERS, 24, 32))),
    ("chat_bot", ("xoxb-",), "", (("", string.digits, 24, 24),)),
    ("payment", ("sk_live_", "sk_test_", "rk_live_", "rk_test_"), "", (("", LETTERS, 24, 24),)),
    ("payment", ("sk_live_", "sk_test_"), "", (("", LETTERS, 99, 99),)),
    ("maps", ("AIza",), "", (("", MORE, 35, 35),)),
    ("package", ("npm_",), "", (("", LETTERS, 36, 36),)),
    ("signed", ("",), ".", (("eyJ", MORE, 17, 60), ("eyJ", MORE, 17, 90), ("", MORE, 43, 86))),
    ("signed", ("",), ".", (("eyJ", MORE, 17, 60),)),
)
_END = ""


def labelled_credentials(examples: int = 400, seed: int = 11) -> dict[str, list[str]]:
    """Made-up credentials, ``examples`` of each published format, to learn from."""
    rng = random.Random(seed)
    made = defaultdict(list)
    for kind, starts, between, parts in FORMATS:
        made[kind] += [rng.choice(starts) + between.join(
            start + "".join(rng.choices(chars, k=rng.randint(least, most))) for start, chars, least, most in parts) for _ in range(examples)]
    return dict(made)


class FormatAutomaton:
    """A probabilistic automaton inferred by merging compatible prefix-tree states.

    States of different depths merge too, so parts that repeat become loops and
    tokens may be longer than all examples.  A format whose examples have
    few lengths keeps them.  Characters at the start are told apart as long as the examples
    have few different starts; later ones count as letter, capital, digit or sign.
    """

    def __init__(self, examples: list[str], tolerance: float = 0.001):
        next_: list[dict[str, int]] = [{}]
        count: list[dict[str, int]] = [defaultdict(int)]
        self.next, self.count = next_, count
        starts = (len({t[:n] for t in examples}) for n in range(1, 13))
        self.exact = sum(1 for _ in takewhile(lambda n: 30 * n <= len(examples), starts))
        self.characters = frozenset(LETTERS).union(*examples)
        self.bound = math.sqrt(0.5 * math.log(2 / tolerance))
        for token in examples:
            at = 0
            for s in [*map(self._symbol, range(len(token)), token), _END]:
                count[at][s] += 1
                if s != _END:
                    if s not in next_[at]:
                        next_[at][s] = len(next_)
                        next_.append({})
                        count.append(defaultdict(int))
                    at = next_[at][s]
        states = self._merge_states()
        place = {state: i for i, state in enumerate(states)}
        #: For each state and symbol, its log-probability and the state after it.
        self.steps = [{s: (math.log(n / sum(count[state].values())), place[next_[state][s]] if s != _END else 0)
                       for s, n in count[state].items()} for state in states]
        del self.next, self.count
        lengths = {len(t) for t in examples}
        self.least = min(lengths, default=1)
        self.lengths = lengths if 30 * len(lengths) <= len(examples) else None
        self.threshold = -math.inf
        self.threshold = min((self.find(t, 0)[0] for t in examples), default=0.0) - 0.2

    def _symbol(self, place: int, c: str) -> str:
        if place < self.exact:
            return f"{place}{c}"
        return "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "_" if c in "_-" else c

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states continue alike, by the Hoeffding bound, and so do the states behind them."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = sum(self.count[a].values()), sum(self.count[b].values())
            if not na or not nb:
                continue
            limit = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            for s in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(s, 0) / na - self.count[b].get(s, 0) / nb) > limit:
                    return False
                if s in self.next[a] and s in self.next[b]:
                    todo.append((self.next[a][s], self.next[b][s]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to ``into``."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            for s, n in self.count[b].items():
                self.count[a][s] += n
            for s, target in self.next[b].items():
                if s in self.next[a]:
                    todo.append((self.next[a][s], target))
                else:
                    self.next[a][s] = target

    def _merge_states(self) -> list[int]:
        """Fold states, the most frequent first, into compatible ones found before; return those that stay.

        States within the exact start of a token stay as they are.
        """
        level, states = [0], [0]
        for _ in range(self.exact - 1):
            level = [t for state in level for t in self.next[state].values()]
            states += level
        fixed, known = len(states), set(states)
        while True:
            edges = [(sum(self.count[t].values()), state, s) for state in states for s, t in self.next[state].items() if t not in known]
            if not edges:
                return states
            _, state, s = max(edges)
            target = self.next[state][s]
            same = next((r for r in states[fixed:] if self._compatible(r, target)), None)
            if same is None:
                states.append(target)
                known.add(target)
            else:
                self.next[state][s] = same
                self._fold(same, target)

    def find(self, text: str, start: int) -> tuple[float, int]:
        """The longest token at ``start``: by how much its score passes the threshold, and its end.

        The score is the mean log-probability of a symbol.  Minus infinity if there is no token.
        """
        at, total, found = 0, 0.0, (-math.inf, start)
        for i in range(start, len(text) + 1):
            c = text[i : i + 1]
            inside = c != "" and c in self.characters
            if (not inside or c == ".") and i > start and text[i - 1] != "." and _END in self.steps[at] and i - start >= self.least and (
                    self.lengths is None or i - start in self.lengths):
                score = (total + self.steps[at][_END][0]) / (i - start + 1)
                if score >= self.threshold:
                    found = (score - self.threshold if self.threshold > -math.inf else score), i
            step = self.steps[at].get(self._symbol(i - start, c)) if inside else None
            if step is None:
                break
            total, at = total + step[0], step[1]
        return found


class Formats:
    """An automaton for each kind of credential, and a pattern for the places where one may start."""

    def __init__(self, examples: dict[str, list[str]]):
        self.automata = {kind: FormatAutomaton(tokens) for kind, tokens in examples.items() if any(tokens)}
        tokens = [t for own in examples.values() for t in own if t]
        first, inside = ("".join(map(re.escape, sorted(chars))) for chars in ({t[0] for t in tokens}, {*LETTERS}.union(*tokens)))
        # Starts with a random character may be any of the kind.
        if len({t[0] for t in tokens}) > 20:
            first = inside
        self.start = re.compile(f"(?<![A-Za-z0-9_-])[{first}](?=[{inside}]{{{min(map(len, tokens)) - 1}}})") if tokens else re.compile(r"(?!)")


def learn_formats(examples: dict[str, list[str]] | None = None) -> Formats:
    return Formats(labelled_credentials() if examples is None else examples)


def find_secrets(text: str | None, formats: Formats) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind; offsets are code points."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    done = 0
    for m in formats.start.finditer(text):
        if m.start() >= done:
            score, end, kind = max(((*a.find(text, m.start()), kind) for kind, a in formats.automata.items()), default=(-1, 0, ""))
            if score >= 0:
                spans.append((kind, m.start(), end))
                done = end
    order = {kind: i for i, kind in enumerate([*BASE_KINDS, *formats.automata])}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch covered by spans replaced by the kind of its first span."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, examples: dict[str, list[str]] | None = None) -> DataFrame:
    """``docs`` with a struct column ``secrets``: counts, spans and the redacted text of every row.

    Null texts count as empty and have no secrets; their redacted text is null.
    ``examples`` are labelled credentials by kind, by default made-up ones of
    published formats.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(examples))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                text = value.as_py()
                spans = find_secrets(text, formats.value)
                base = [s for s in spans if s[0] in BASE_KINDS]
                rows.append({
                    **{f"n_{k}": sum(s[0] == k for s in base) for k in BASE_KINDS},
                    "base_sha256": hashlib.sha256(joined(base).encode()).hexdigest(), "spans": joined(spans),
                    "redacted": redact(text, spans) if spans else text})
            yield pa.array(rows, pa.struct([*((f"n_{k}", pa.int64()) for k in BASE_KINDS), *((k, pa.string()) for k in ("base_sha256", "spans", "redacted"))]))

    kind = "struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string,redacted:string>"
    return docs.withColumn("secrets", F.arrow_udf(scan, kind)(F.col("text").cast("string")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each fixed pattern, and all spans."""
    found = scan_secrets(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex", "secrets.base_sha256", "secrets.spans")
