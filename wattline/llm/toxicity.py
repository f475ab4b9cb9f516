"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt or inflected insult lands near the known one. The vectors of a short
passage's words are averaged and classified; embeddings and classifier are
trained jointly. A text is as toxic as its worst passages.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm import text
from wattline.llm.sampling import labelled_sample

BUCKETS = 1 << 16
DIMENSIONS = 8
#: Words per passage; passages overlap by half.
PASSAGE = 8
NGRAMS = (3, 4, 5, 6)
#: Passages of the training texts that the first round of training takes, chosen at random.
FIRST_PASSAGES = 150_000
#: Words whose value a task remembers.
REMEMBERED = 300_000

#: Bytes of a word; longer ones, such as sentences of scripts without spaces, are cut between characters.
LONGEST_WORD = 60

_PIECE = re.compile(rb".{1,%d}[\x80-\xbf]{0,3}" % (LONGEST_WORD - 3), re.DOTALL)
_SEPARATORS = bytes(
    32 if byte < 128 and not chr(byte).isalnum() else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)
)


def split_words(value: bytes | None) -> list[bytes]:
    """UTF-8 words of ASCII letters, digits and non-ASCII characters, ASCII capitals made small; long ones in pieces."""
    found = value.translate(_SEPARATORS).split() if value else []
    if found and max(map(len, found)) > LONGEST_WORD:
        return [piece for word in found for piece in (_PIECE.findall(word) if len(word) > LONGEST_WORD else (word,))]
    return found


def subwords(word: bytes) -> list[int]:
    """Buckets of the word's character n-grams, its edges marked, and of the word itself."""
    marked = b"<" + word + b">"
    grams = {marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)} | {marked}
    return [crc32(g) % BUCKETS for g in grams]


class _WordValues(dict):
    """Each word's share of the toxic logit, computed when first met."""

    def __init__(self, values: list[float]) -> None:
        super().__init__()
        self.values_by_bucket = values

    def __missing__(self, word: bytes) -> float:
        buckets = subwords(word)
        found = sum(map(self.values_by_bucket.__getitem__, buckets)) / len(buckets)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Toxic-against-clean logit of each subword bucket, the passage offset, and the text-level calibration."""

    buckets: np.ndarray
    slope: float
    offset: float

    def worst(self, column: pa.Array) -> np.ndarray:
        """Mean of the two highest passage logits of every text; -inf for a text without a word."""
        if not hasattr(self, "_words"):
            self._words = _WordValues(self.buckets.tolist())
        out = np.full(len(column), -np.inf)
        for row, value in enumerate(column.cast(pa.binary()).to_pylist()):
            found = split_words(value)
            if found:
                means = passage_means(np.fromiter(map(self._words.__getitem__, found), np.float64, len(found)))
                out[row] = np.sort(means)[-2:].mean()
        return out

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A text without words stays below all others, and counts as they do where the slope is 0.
        logits = self.slope * np.maximum(self.worst(column), -1e9) + self.offset
        scores = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
        return scores, (scores >= 0.5).astype(np.int32)


def passage_starts(count: int) -> np.ndarray:
    """First words of the passages of a text of `count` words."""
    if count <= PASSAGE:
        return np.zeros(min(count, 1), np.int64)
    return np.minimum(np.arange(0, count - PASSAGE // 2, PASSAGE // 2), count - PASSAGE)


def passage_means(values: np.ndarray) -> np.ndarray:
    """Means over passages of PASSAGE words that start every PASSAGE / 2 words; a short text is one passage."""
    if len(values) <= PASSAGE:
        return values.mean(keepdims=True)
    sums = np.concatenate([[0], np.cumsum(values)])
    starts = passage_starts(len(values))
    return (sums[starts + PASSAGE] - sums[starts]) / PASSAGE


def train(texts: list[str], toxic: list[int], share: float = 0.5, epochs: int = 4, seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax on passages labelled by their text, then on each text's worst passages.

    `share` is the share of toxic texts to expect when texts are scored.
    """
    random = np.random.default_rng(seed)
    labels = np.array(toxic, np.float32)
    if len(set(toxic)) < 2:
        known = 8.0 if toxic and toxic[0] else -8.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, known)
    vocabulary: dict[bytes, int] = {}
    joined, bounds = array("i"), [0]
    for value in texts:
        joined.extend(vocabulary.setdefault(w, len(vocabulary)) for w in split_words(value.encode()))
        bounds.append(len(joined))
    words = np.frombuffer(joined, np.int32) if joined else np.zeros(0, np.int32)
    flat_grams, counted = array("i"), array("i")
    for word in vocabulary:
        found = subwords(word)
        flat_grams.extend(found)
        counted.append(len(found))
    flat, gram_counts = np.frombuffer(flat_grams, np.int32), np.frombuffer(counted, np.int32)
    gram_starts = np.cumsum(gram_counts) - gram_counts
    own = [passage_starts(stop - start) + start for start, stop in zip(bounds[:-1], bounds[1:])]
    starts, owners = np.concatenate(own), np.repeat(np.arange(len(texts)), [len(o) for o in own])
    sizes = np.minimum(PASSAGE, np.diff(bounds)[owners])

    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_table, seen_weights = np.full((BUCKETS, 1), 1e-8, np.float32), np.full_like(weights, 1e-8)

    def learn(chosen: np.ndarray) -> None:
        nonlocal bias
        for start in range(0, len(chosen), 512):
            part = chosen[start : start + 512]
            lengths = sizes[part]
            first = np.cumsum(lengths) - lengths
            places = np.repeat(starts[part] - first, lengths) + np.arange(lengths.sum())
            met, inverse = np.unique(words[places], return_inverse=True)
            counts = gram_counts[met]
            begin = np.cumsum(counts) - counts
            buckets = flat[np.repeat(gram_starts[met] - begin, counts) + np.arange(counts.sum())]
            vectors = np.add.reduceat(table[buckets], begin, axis=0) / counts[:, None]
            means = np.add.reduceat(vectors[inverse], first, axis=0) / lengths[:, None]
            logits = means @ weights + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[owners[part]].astype(int)] -= 1
            slope = means.T @ error / len(part)
            back = np.repeat((error @ weights.T) / lengths[:, None], lengths, axis=0)
            per_word = np.stack([np.bincount(inverse, b, len(met)) for b in back.T], 1) / counts[:, None]
            touched, place = np.unique(buckets, return_inverse=True)
            spread = np.repeat(per_word, counts, axis=0)
            change = np.stack([np.bincount(place, s, len(touched)) for s in spread.T], 1).astype(np.float32)
            seen_table[touched] += (change**2).mean(1, keepdims=True)
            table[touched] -= 0.3 * change / np.sqrt(seen_table[touched])
            seen_weights[...] += slope**2
            weights[...] -= 0.1 * slope / np.sqrt(seen_weights)
            bias = bias - 0.1 * error.mean(0)

    def word_values() -> np.ndarray:
        values = (table @ (weights[:, 1] - weights[:, 0]))[flat]
        return np.add.reduceat(values, gram_starts) / gram_counts

    for epoch in range(epochs):
        if epoch == 0:
            chosen = np.flatnonzero(random.random(len(starts)) < min(1, FIRST_PASSAGES / len(starts)))
        else:
            # A toxic text need not be toxic throughout: learn from its highest passages only.
            sums = np.concatenate([[0], np.cumsum(word_values()[words])])
            scores = (sums[starts + sizes] - sums[starts]) / sizes
            order = np.lexsort((-scores, owners))
            rank = np.arange(len(order)) - np.searchsorted(owners[order], owners[order])
            toxic_text = labels[owners[order]] == 1
            chosen = order[np.where(toxic_text, rank < 2, (rank < 4) | (random.random(len(order)) < 0.05))]
        learn(random.permutation(chosen))

    model = ToxicityModel((table @ (weights[:, 1] - weights[:, 0])).astype(np.float32), 1.0, 0.0)
    return _calibrated(model, model.worst(pa.array(texts, pa.string())), labels, share)


def _calibrated(model: ToxicityModel, scores: np.ndarray, labels: np.ndarray, share: float) -> ToxicityModel:
    """Logistic regression from a text's highest passages to its label, by Newton steps."""
    some = np.isfinite(scores)
    centre, width = scores[some].mean(), scores[some].std() + 1e-9
    x = np.stack([(scores[some] - centre) / width, np.ones(some.sum())], 1)
    weight = np.where(labels[some] == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    fit = np.zeros(2)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (weight * guess * (1 - guess))[:, None]).T @ x + 1e-2 * np.eye(2)
        fit -= np.linalg.solve(curve, x.T @ (weight * (guess - labels[some])) + 1e-2 * fit)
    slope = max(fit[0], 1e-6) / width
    return ToxicityModel(model.buckets, slope, fit[1] - slope * centre)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = 2000
) -> ToxicityModel:
    """Train on about per_label documents of each label (0 or 1), chosen by a hash of their ids.

    The ids are chosen before any text is read, so no text is shuffled. Labels
    of unknown ids, null labels and null texts teach nothing.
    """
    ids = labels.select(F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = [(r["text"], r["label"]) for r in labelled_sample(ids, "label", "id", per_label)]
    share = ids.agg(F.avg("label")).first()[0]
    # About twice per_label short rows, whatever the input.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen, "id string, label int"))
    rows = (
        docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
        .where("text is not null")
        .join(wanted, "id")
        .orderBy("id", "label")
        .collect()
    )
    return train([r["text"] for r in rows], [r["label"] for r in rows], min(max(share or 0.5, 0.001), 0.999))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on) to every row.

    Null and empty texts, and texts without a word, get score 0 or the score of
    the only label known. Whole texts count. Existing columns of these names
    are replaced.
    """
    return text.with_results(docs, text_col, model, ToxicityModel.predict, {"score": "double", "predicted": "int"})
