"""Vectorised reading of Arrow text columns: bounded slices, words and n-grams as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once; the working arrays take about 60 times as much.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x + _STEP
    x ^= x >> np.uint64(30)
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    """Random 64-bit code per byte: 0 for separators, ASCII capitals as their small letters."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    for byte in range(128):
        if not chr(byte).isalnum():
            codes[byte] = 0
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of the text column, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a text column; returns the hashes and each row's offsets in them.

    A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
    case is ignored.
    """
    data, bounds = utf8(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    codes = _CODES[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(codes, 0, out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    codes *= _power_table(_BASE, len(data))[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    hashes = sums[ends + 1] - sums[starts]
    hashes *= _power_table(_BASE_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of n words within its row; a row of fewer words has one n-gram of all of them."""
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    grams = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        grams *= np.uint64(_BASE)
        grams += np.where(at + k < ends, padded[k : k + len(hashes)], np.uint64(0))
    kept = (at + n <= ends) | (at == np.repeat(bounds[:-1], counts))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(grams[kept]), np.concatenate([[0], np.cumsum(sizes)])


def with_results(
    docs: DataFrame, text_col: str, value: object, apply: Callable[[object, pa.Array], tuple], results: dict[str, str]
) -> DataFrame:
    """Add columns computed from a text column by Arrow batches; columns of the same names are replaced.

    `apply(value, texts)` returns one sequence per entry of `results` (name to
    SQL type). The value is broadcast, so its size must be bounded. The other
    columns pass through unchanged.
    """
    kept = docs.drop(*results)
    names = [f"c{k}" for k in range(len(kept.columns))]
    own = names[kept.columns.index(text_col)]
    schema = ", ".join(
        [f"{name} {field.dataType.simpleString()}" for name, field in zip(names, kept.schema)]
        + [f"r{k} {kind}" for k, kind in enumerate(results.values())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(value)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, own):
            found = [pa.array(column) for column in apply(shared.value, batch.column(own))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *found], [*batch.schema.names, *(f"r{k}" for k in range(len(found)))]
            )

    return kept.toDF(*names).mapInArrow(compute, schema).toDF(*kept.columns, *results)
