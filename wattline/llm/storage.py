"""Intermediate tables in the shared folder, which survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wattline.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below the session's checkpoint folder and read it back.

    The stored table has no lineage and no partitioning, so a join on it
    shuffles both sides and adaptive execution can split a hot key.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
