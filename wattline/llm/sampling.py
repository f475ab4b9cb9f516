"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F


def labelled_sample(docs: DataFrame, label_col: str, text_col: str, per_label: int, classes: int = 1000) -> list[Row]:
    """About per_label rows (label, text) of every label, chosen by a hash of the text.

    Rows without a label or a text are left out. Equal texts of a label count
    once, so copies can't crowd out the rest. The labels must be few; more than
    `classes` raise a ValueError.
    """
    rows = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    )
    counts = rows.groupBy("label").agg(F.approx_count_distinct("hash").alias("n")).limit(classes + 1).collect()
    if len(counts) > classes:
        raise ValueError(f"more than {classes} labels")
    if not counts:
        return []
    # A hash below the label's share of the hash range selects about per_label texts.
    shares = F.create_map(*[F.lit(x) for c in counts for x in (c["label"], min(1.0, per_label / max(1, c["n"])))])
    chosen = rows.where((F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))) < shares[F.col("label")])
    return sorted(chosen.dropDuplicates(["label", "hash"]).collect(), key=lambda r: (r["hash"], str(r["label"])))
