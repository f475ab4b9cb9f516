"""Token counts by greedy longest match, in time linear in the text's length.

The vocabulary is a trie. Each node has a failure link and the number of tokens
that following the link completes, so a word is read once, byte by byte, and
its pieces are counted without being built.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm import text

#: Words whose count a task remembers.
REMEMBERED = 300_000


@dataclass
class PieceCounter:
    """Counts the vocabulary pieces of words; build it once per vocabulary."""

    pieces: list[bytes]

    def __post_init__(self) -> None:
        """Build the trie, then links and popped counts from short prefixes to long ones."""
        self.step: dict[tuple[int, int], int] = {}
        whole = [False]
        for piece in self.pieces:
            node = 0
            for byte in piece:
                following = self.step.get((node, byte))
                if following is None:
                    following = self.step[node, byte] = len(whole)
                    whole.append(False)
                node = following
            whole[node] = bool(piece)
        # -1: no way to cover what was read, so the word is unknown.
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        level = {0: 0}
        below: dict[int, list[tuple[int, int]]] = {}
        for (parent, byte), child in self.step.items():
            below.setdefault(parent, []).append((byte, child))
        while level:
            deeper = {}
            for parent in level:
                for byte, child in below.get(parent, ()):
                    deeper[child] = parent
                    if whole[child]:
                        self.link[child], self.popped[child] = 0, 1
                        continue
                    node, count = self.link[parent], self.popped[parent]
                    while node >= 0 and (node, byte) not in self.step:
                        count += self.popped[node]
                        node = self.link[node]
                    if node >= 0:
                        self.link[child], self.popped[child] = self.step[node, byte], count
            level = deeper
        self.remembered: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of a word by greedy longest match; a word they can't cover is one unknown token."""
        step, link, popped = self.step, self.link, self.popped
        node = total = 0
        for byte in word:
            following = step.get((node, byte))
            while following is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
                following = step.get((node, byte))
            node = following
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total

    def count_text(self, value: bytes | None) -> tuple[int, int]:
        """Words and tokens of a text; words lie between ASCII white space and begin with a space."""
        known, words, total = self.remembered, value.split() if value else [], 0
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.count(b" " + word)
                if len(word) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            total += found
        return len(words), total


def _counts(pieces: list[bytes], column: pa.Array) -> tuple:
    counter = _counters.get(id(pieces))
    if counter is None:
        _counters.clear()
        counter = _counters[id(pieces)] = PieceCounter(pieces)
    found = [counter.count_text(value) for value in column.cast(pa.binary()).to_pylist()]
    return tuple(zip(*found))


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, pieces: list[bytes], text_col: str = "text") -> DataFrame:
    """Add n_words and n_tokens to every row, counted over the whole text.

    `pieces` are the vocabulary's tokens as bytes, those that begin a word with
    a leading space. A null or empty text has none. Existing columns of these
    names are replaced.
    """
    return text.with_results(docs, text_col, pieces, _counts, {"n_words": "long", "n_tokens": "long"})
