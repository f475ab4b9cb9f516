"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows; each
filter's largest response in a window feeds a softmax over the languages. The
network is trained here with numpy and applied to all windows of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from wattline.llm import text
from wattline.llm.sampling import labelled_sample

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that one matrix holds while texts are scored.
BATCH = 2048
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Byte to symbol: 0 for anything that is no letter, case of ASCII letters ignored."""
    out = np.zeros(256, np.uint8)
    out[97:123] = np.arange(1, 27)
    out[65:91] = out[97:123]
    out[128:] = np.arange(27, 155)
    return out


SYMBOLS = 155
_SYMBOL = _symbols()


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into windows of symbols: the windows, their texts' rows and their letter counts.

    The last window of a text reaches back to the text's end; a shorter text is
    padded with spaces. Windows without a letter are left out.
    """
    data, bounds = text.utf8(column)
    symbols = np.concatenate([_SYMBOL[data], np.zeros(WINDOW, np.uint8)])
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[rows] + np.minimum(number * WINDOW, np.maximum(0, sizes[rows] - WINDOW))
    out = symbols[starts[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= sizes[rows][:, None]] = 0
    letters = (out > 0).sum(1)
    return out[letters > 0], rows[letters > 0], letters[letters > 0]


@dataclass
class LanguageModel:
    """Filter weights by width, place and symbol, and the softmax layer over all filters."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def pooled(self, symbols: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each window (windows x filters)."""
        symbols = symbols.astype(np.int64)
        pairs = symbols[:, :-1] * SYMBOLS + symbols[:, 1:]
        pairs, single = np.ascontiguousarray(pairs.T), np.ascontiguousarray(symbols.T)
        two = {w: (t[0][:, None] + t[1][None]).reshape(-1, FILTERS) for w, t in self.filters.items()}
        rest = (self.filters[4][2][:, None] + self.filters[4][3][None]).reshape(-1, FILTERS)
        best = [np.full((len(symbols), FILTERS), -np.inf, np.float32) for _ in WIDTHS]
        for at in range(WINDOW - max(WIDTHS) + 1):
            here = pairs[at]
            np.maximum(best[0], two[2].take(here, 0), out=best[0])
            found = two[3].take(here, 0)
            found += self.filters[3][2].take(single[at + 2], 0)
            np.maximum(best[1], found, out=best[1])
            found = two[4].take(here, 0)
            found += rest.take(pairs[at + 2], 0)
            np.maximum(best[2], found, out=best[2])
        return np.maximum(np.concatenate(best, 1) + self.bias, 0)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        parts = [self.pooled(symbols[i : i + BATCH]) for i in range(0, len(symbols), BATCH)]
        return _softmax(np.concatenate(parts) @ self.weights + self.offsets)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the mean of its windows' probabilities, weighted by letters."""
        symbols, rows, letters = windows(column)
        if not len(rows) or not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        shares = self.probabilities(symbols)
        totals = np.bincount(rows, letters, len(column))
        sums = np.stack([np.bincount(rows, letters * share, len(column)) for share in shares.T], 1)
        means = sums / np.maximum(totals, 1)[:, None]
        best = means.argmax(1)
        # Signs beyond ASCII count in windows, but only a real letter makes a language.
        known = (totals > 0) & pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        names = [self.languages[k] if own else UNKNOWN for k, own in zip(best, known)]
        return names, np.where(known, np.clip(means[np.arange(len(best)), best], 0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 12, windows_per_text: int = 3, seed: int = 5) -> LanguageModel:
    """Fit the network by Adam on a few random windows of each text."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    chosen = [np.zeros((0, WINDOW), np.uint8)]
    answers = []
    for value, label in zip(texts, labels):
        own = windows(pa.array([value], pa.string()))[0]
        own = own[random.permutation(len(own))[:windows_per_text]]
        chosen.append(own)
        answers += [languages.index(label)] * len(own)
    x, y = np.concatenate(chosen), np.array(answers, np.int64)

    values = {f"f{w}": random.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS}
    values |= {
        "bias": np.zeros(FILTERS * len(WIDTHS), np.float32),
        "weights": random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        "offsets": np.zeros(len(languages), np.float32),
    }
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}
    step = 0
    for _ in range(epochs if len(languages) > 1 else 0):
        shuffled = random.permutation(len(x))
        for start in range(0, len(x), 128):
            part = shuffled[start : start + 128]
            slopes = _slopes(values, x[part].astype(np.int64), y[part])
            step += 1
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                values[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-6)
    return LanguageModel(languages, {w: values[f"f{w}"] for w in WIDTHS}, values["bias"], values["weights"], values["offsets"])


def _slopes(values: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy; each filter learns from the place of its largest response."""
    places, tops = [], []
    for width in WIDTHS:
        table = values[f"f{width}"]
        length = WINDOW - max(WIDTHS) + 1
        response = sum(table[k][x[:, k : k + length]] for k in range(width))
        places.append(response.argmax(1))
        tops.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
    hidden = np.maximum(np.concatenate(tops, 1) + values["bias"], 0)
    error = _softmax(hidden @ values["weights"] + values["offsets"])
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ values["weights"].T) * (hidden > 0)
    out = {"weights": hidden.T @ error, "offsets": error.sum(0), "bias": back.sum(0)}
    for number, width in enumerate(WIDTHS):
        slope = np.zeros((width, SYMBOLS, FILTERS), np.float32)
        own = back[:, number * FILTERS : (number + 1) * FILTERS]
        for k in range(width):
            symbol = np.take_along_axis(x, places[number] + k, 1)
            np.add.at(slope[k], (symbol, np.arange(FILTERS)), own)
        out[f"f{width}"] = slope
    return out


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Train on at most about per_language distinct texts of each language, chosen by hash.

    Rows with a null text or label teach nothing; without any labelled row the
    model answers `und` for everything.
    """
    rows = labelled_sample(docs.withColumn(label_col, F.col(label_col).cast("string")), label_col, text_col, per_language)
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row; existing columns of these names are replaced.

    A null or empty text, or one without a letter, is `und` with score 0.
    All windows of a text count, however long it is.
    """
    return text.with_results(docs, text_col, model, LanguageModel.predict, {"lang_pred": "string", "score": "double"})
