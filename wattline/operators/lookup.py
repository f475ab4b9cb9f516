"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Lookups above this many rows are joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job over the lookup; larger lookups are left to
    the planner, which shuffles both sides.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def left_lookup(facts: DataFrame, lookup: DataFrame, on, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left equi-join keeping every fact row, with the lookup broadcast when small."""
    return facts.join(bounded(lookup, max_rows), on=on, how="left")
