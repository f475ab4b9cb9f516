"""Byte-level BPE: texts to token ids and back, exactly as the vocabulary's own library does.

Within a pre-token, a segment tree holds the merge rank of every adjacent pair.
Its root gives the leftmost pair of the lowest rank; a merge changes three
leaves, so a pre-token of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wattline.llm import text

#: Contractions, then runs of letters, of digits and of other signs, each with a space before it, then white space.
PRETOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space between white space on both sides, or before the end, belongs to a longer run.
LONGER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Words whose ids a task remembers, twice over, each of at most LONGEST_REMEMBERED characters.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id, merges as (left id, right id) -> (rank, merged id), and special tokens by their text."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a tokenizer file with a byte-level BPE model without prefix space."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, alphabet = content["model"], byte_alphabet()
        specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = model["vocab"]
        tokens = [b""] * (1 + max([*ids.values(), *specials.values()]))
        for token, number in ids.items():
            if token not in specials:
                tokens[number] = bytes(alphabet[c] for c in token)
        for token, number in specials.items():
            tokens[number] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(tokens, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}, specials)


class _Remembered(dict):
    """Ids of words, computed when first met; of the words not met lately, half are forgotten at a time."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        single = {t[0]: i for i, t in reversed([*enumerate(vocabulary.tokens)]) if len(t) == 1}
        self.byte_ids = [single.get(byte, 0) for byte in range(256)]
        self.merged = [merged for _, merged in sorted(vocabulary.merges.values())]
        self.pretoken = regex.compile(PRETOKEN)
        special = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.after_space = _Remembered(lambda word: self._pieces(" " + word))

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        ids = [*map(self.byte_ids.__getitem__, data)]
        count = len(ids)
        if count < 2:
            return ids
        rank_of, merged = self.vocabulary.merges.get, self.merged
        # A leaf holds rank * count + place, so the smallest is the leftmost pair of the lowest rank.
        none = (len(merged) + 1) * count
        size = 1 << (count - 1).bit_length()
        tree = [none] * (2 * size)
        for place, pair in enumerate(zip(ids, ids[1:])):
            found = rank_of(pair)
            if found:
                tree[size + place] = found[0] * count + place
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        lowest = tree[1]
        while lowest != none:
            rank, place = divmod(lowest, count)
            gone = after[place]
            following, previous = after[gone], before[place]
            own = ids[place] = merged[rank]
            ids[gone] = -1
            after[place] = following
            changes = [(gone, none)]
            found = None
            if following < count:
                before[following] = place
                found = rank_of((own, ids[following]))
            changes.append((place, found[0] * count + place if found else none))
            if previous >= 0:
                found = rank_of((ids[previous], own))
                changes.append((previous, found[0] * count + previous if found else none))
            for leaf, value in changes:
                node = size + leaf
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
                    if tree[node] == value:
                        break
                    tree[node] = value
            lowest = tree[1]
        return [i for i in ids if i >= 0]

    def _pieces(self, value: str) -> bytes:
        pieces = self.pretoken.findall(value)
        if len(pieces) == 1:
            ids = self.merge(value.encode())
            return struct.pack(f"<{len(ids)}I", *ids)
        known = self.after_space
        return b"".join(known[p[1:]] if len(p) > 1 and p[0] == " " else self._pieces(p) for p in pieces)

    def _ordinary(self, value: str) -> bytes:
        """Ids of a text without special tokens.

        A space always begins a pre-token, unless it stands inside a longer run
        of white space; so the parts between spaces can be looked up one by one.
        """
        if LONGER_SPACE.search(value):
            return self._pieces(value)
        first, *rest = value.split(" ")
        return self._pieces(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, value: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers; special tokens' texts become their ids."""
        if not self.special or not self.special.search(value):
            return np.frombuffer(self._ordinary(value), "<u4")
        parts, end = [], 0
        for match in self.special.finditer(value):
            parts.append(self._ordinary(value[end : match.start()]))
            parts.append(np.array([self.vocabulary.specials[match[0]]], "<u4").tobytes())
            end = match.end()
        return np.frombuffer(b"".join([*parts, self._ordinary(value[end:])]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _codec(vocabulary: Vocabulary) -> Codec:
    """One codec per task and vocabulary, so that its remembered pre-tokens are used for every batch."""
    if not hasattr(vocabulary, "codec"):
        vocabulary.codec = Codec(vocabulary)
    return vocabulary.codec


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add token_ids (array of int) to every row; a null or empty text has no tokens."""

    def apply(value: Vocabulary, column: pa.Array) -> tuple[pa.Array]:
        found = [_codec(value).encode(t or "") for t in column.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
        return (pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).astype(np.int32))),)

    return text.with_results(docs, text_col, vocabulary, apply, {"token_ids": "array<int>"})


def round_trips(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Encode and decode every text; add n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 is the digest of the ids as little-endian unsigned 32-bit
    integers, decoded_sha256 that of the decoded text in UTF-8, both in lower-case
    hex. A null text counts as empty. Existing columns of these names are
    replaced.
    """

    def apply(value: Vocabulary, column: pa.Array) -> tuple[list, list, list]:
        codec, rows = _codec(value), []
        for own in column.to_pylist():
            ids = codec.encode(own or "")
            decoded = codec.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return tuple(zip(*rows))

    return text.with_results(
        docs, text_col, vocabulary, apply, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    )
