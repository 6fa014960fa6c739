"""A memory-mapped word lexicon: a minimal acyclic automaton with a list of ids per word.

Words that share an ending share the states for it.  Every transition carries
how many words sort before those behind it, so that the transitions of a
word add up to its number, and the number finds its ids.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable
from itertools import accumulate


def compile_lexicon(words: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The automaton for ``words`` with their ids, as one block of bytes."""
    known = sorted(dict(words).items())
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word, ((byte, target), ...))

    def freeze(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # the states of the latest word, not yet shared
    last = b""
    for word, _ in known:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > common + 1:
            done = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        done = freeze(path.pop())
        path[-1][1].append((last[len(path) - 1], done))
    root = freeze(path[0])

    behind: list[int] = []  # words that end in or behind each state; targets come first
    first, labels, targets, before = array("i"), bytearray(), array("i"), array("i")
    for is_word, edges in states:
        first.append(len(labels))
        total = int(is_word)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(total)
            total += behind[target]
        behind.append(total)
    first.append(len(labels))
    ends = array("i", accumulate((len(ids) for _, ids in known), initial=0))
    ids = array("i", (i for _, own in known for i in own))
    head = array("i", [root, len(states), len(labels), len(known), len(ids)])
    final = bytes(int(s[0]) for s in states)
    return b"".join(map(bytes, (head, first, targets, before, ends, ids, final, labels)))


class Lexicon:
    """Reads a compiled lexicon from a file that all processes of a machine map together."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        self.root, states, edges, words, ids = view[:20].cast("i")
        at = 20
        parts = []
        for n in (states + 1, edges, edges, words + 1, ids):
            parts.append(view[at : at + 4 * n].cast("i"))
            at += 4 * n
        self.first, self.targets, self.before, self.ends, self.ids = parts
        self.final, self.labels = view[at : at + states], at + states

    def find(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if the lexicon does not hold it."""
        state, number, labels, find = self.root, 0, self.labels, self.map.find
        for i in range(len(word)):
            edge = find(word[i : i + 1], labels + self.first[state], labels + self.first[state + 1])
            if edge < 0:
                return None
            number += self.before[edge - labels]
            state = self.targets[edge - labels]
        if not self.final[state]:
            return None
        return self.ids[self.ends[number] : self.ends[number + 1]].tolist()
