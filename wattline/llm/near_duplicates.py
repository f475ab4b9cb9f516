"""Join documents whose word n-gram sets have a high Jaccard similarity.

1. Each document gets a digest of its n-gram set and MinHash values grouped in
   bands. Documents with equal sets are one class of copies, handled once.
2. Band hashes are shuffled; documents that meet in a band are linked to the
   smallest of them, and connected links form candidate groups.
3. Each group's texts come together once, in blocks when the group is large,
   and every pair in it is verified on the full n-gram sets. Only counts and a
   spanning forest leave a block, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm import text
from wattline.llm.components import connected_components
from wattline.llm.storage import stored

#: Documents and n-grams of a group that one block may hold.
BLOCK_DOCUMENTS = 768
BLOCK_NGRAMS = 1_000_000


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice within a number of hashes.

    A pair at the threshold meets in some band with at least the given recall.
    """
    best = (1, 1)
    for rows in range(1, hashes + 1):
        hit = threshold**rows
        bands = 1 if hit >= recall else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _sets(column: pa.Array, n: int) -> tuple[list[np.ndarray], np.ndarray]:
    grams, bounds = text.ngrams(*text.words(column), n)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return sets, np.array([len(s) for s in sets], np.int64)


def _signer(n: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = text.mix(np.arange(bands * rows, dtype=np.uint64)) | np.uint64(1)
        band_seeds = text.mix(np.arange(bands, dtype=np.uint64))
        for batch in text.slices(batches, "text"):
            sets, sizes = _sets(batch.column("text"), n)
            full = np.flatnonzero(sizes)
            low, high = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            keys = np.zeros((len(sets), bands), np.uint64)
            if len(full):
                grams = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                low[full] = np.add.reduceat(grams, starts)
                high[full] = np.add.reduceat(text.mix(grams), starts)
                product = np.empty_like(grams)
                for band in range(bands):
                    key = np.full(len(full), band_seeds[band])
                    for row in range(rows):
                        np.multiply(grams, factors[band * rows + row], out=product)
                        key = text.mix(key ^ np.minimum.reduceat(product, starts))
                    keys[full, band] = key
            bounds = np.arange(0, len(sets) * bands + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "ngrams", "low", "high", "bands"],
            )

    return sign


def _incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(columns)), np.float32)
    for row, grams in zip(out, sets):
        if len(grams) > len(columns):
            row[:] = np.isin(columns, grams, assume_unique=True)
        else:
            at = np.minimum(np.searchsorted(columns, grams), len(columns) - 1)
            row[at[columns[at] == grams]] = 1
    return out


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if left is right:
        grams, times = np.unique(np.concatenate(left), return_counts=True)
        common = grams[times > 1]
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(256, (1 << 22) // max(len(left), len(right)))
    for start in range(0, len(common), width):
        columns = common[start : start + width]
        a = _incidence(left, columns)
        out += a @ (a if left is right else _incidence(right, columns)).T
    return out


def _verifier(n: int, threshold: float):
    def verify(key: tuple, table: pa.Table) -> pa.Table:
        _, first, second = (k.as_py() for k in key)
        ids, once = np.unique(table.column("id").to_numpy(), return_index=True)
        if len(once) < table.num_rows:
            table = table.take(once)
        else:
            ids = table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets: list[np.ndarray] = []
        for batch in text.slices(table.select(["text"]).to_batches(), "text"):
            sets += _sets(batch.column(0), n)[0]
        rows = [order[block[order] == first], order[block[order] == second]]
        left = [sets[i] for i in rows[0]]
        right = left if first == second else [sets[i] for i in rows[1]]
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        if left and right:
            shared = _shared(left, right)
            sizes = [np.array([len(s) for s in side], np.float64) for side in (left, right)]
            # Whole numbers: shared / union >= threshold without a rounded quotient.
            linked = shared * (1 + threshold) >= threshold * (sizes[0][:, None] + sizes[1][None, :]) - 1e-6
            if first == second:
                np.fill_diagonal(linked, False)
            links[rows[0]] = linked @ copies[rows[1]]
            if first != second:
                links[rows[1]] = linked.T @ copies[rows[0]]
            last = np.iinfo(np.int64).max
            while True:
                before = roots.copy()
                roots[rows[0]] = np.minimum(roots[rows[0]], np.where(linked, roots[rows[1]][None, :], last).min(1))
                roots[rows[1]] = np.minimum(roots[rows[1]], np.where(linked, roots[rows[0]][:, None], last).min(0))
                if (before == roots).all():
                    break
        some = links > 0
        return pa.table({"id": ids[some], "root": roots[some], "links": links[some]})

    return verify


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    hashes: int = 240,
) -> DataFrame:
    """One row per document: id, class_id, links and copies.

    Two documents are linked when the Jaccard similarity of their sets of n
    consecutive words reaches the threshold. class_id is the smallest id among
    the documents connected by links, links the number of other documents the
    row is linked to, copies how many of those have exactly the same set.

    Null and empty texts, and texts without a word, have no n-grams: they are
    linked to nothing and form a class of their own. A text of fewer than n
    words has one n-gram of all its words. Rows that repeat an id and its text
    count as copies of each other. A row without an id counts as a copy of those
    with the same set, and is linked to no others. Other columns are ignored. A pair at the threshold is found with the given
    recall; pairs that are found are verified exactly.
    """
    bands, rows = choose_bands(threshold, recall, hashes)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col)).alias("text"))
    signed = stored(
        source.mapInArrow(_signer(n, bands, rows), "id long, ngrams long, low long, high long, bands array<long>"),
        "signed",
    )
    sets = ["ngrams", "low", "high"]
    classes = stored(
        signed.where("ngrams > 0").groupBy(*sets).agg(F.min("id").alias("head"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("head", F.explode("bands").alias("band"))
    meeting = stored(
        banded.groupBy("band").agg(F.min("head").alias("b"), F.max("head").alias("other")).where("b < other").select("band", "b"),
        "meeting",
    )
    candidates = connected_components(
        banded.join(meeting, "band").where("head <> b").select(F.col("head").alias("a"), "b").distinct()
    )
    members = stored(
        candidates.join(classes.select(F.col("head").alias("node"), "copies", "ngrams"), "node"), "members"
    )
    blocks = stored(
        members.groupBy("component").agg(
            F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("ngrams") / BLOCK_NGRAMS)).cast("int").alias("blocks")
        ),
        "blocks",
    )
    placed = stored(
        members.join(blocks, "component").select(
            F.col("node").alias("id"), "component", "copies", "blocks", F.expr("pmod(xxhash64(node), blocks)").cast("int").alias("block")
        ),
        "placed",
    )
    verified = stored(
        source.join(placed, "id")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("id", "text", "copies", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
        .groupBy("component", "first", "second")
        .applyInArrow(_verifier(n, threshold), "id long, root long, links long"),
        "verified",
    )
    linked = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b"))).join(
        verified.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node"
    )
    heads = stored(
        classes.join(linked, F.col("head") == F.col("node"), "left").select(
            *sets, F.coalesce("component", "head").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies"
        ),
        "heads",
    )
    found = signed.where("ngrams > 0").join(heads, sets).select(
        F.col("id").alias(id_col), "class_id", (F.col("links") + F.col("copies") - 1).alias("links"), (F.col("copies") - 1).alias("copies")
    )
    alone = signed.where("ngrams = 0").select(
        F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(0).cast("long").alias("copies")
    )
    return found.unionByName(alone)


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    repeated = near_duplicates(docs, id_col, text_col, **options).where(F.col(id_col) != F.col("class_id"))
    return docs.join(repeated.select(id_col), id_col, "left_anti").select(docs.columns)
