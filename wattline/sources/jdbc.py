"""Copy newly loaded fact rows into a relational database.

Rows go first to a staging table, written by Spark in pages of 1,000 rows
from many tasks; one ``INSERT ... SELECT ... WHERE NOT EXISTS`` statement then
moves the rows whose key is absent into the target table and commits once per
dataset. Keys already in the target are skipped, so a rerun inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PAGE_ROWS = 1000


def _properties(properties: dict | None) -> dict:
    props = {"batchsize": str(PAGE_ROWS)}
    props.update(properties or {})
    return props


def export_new_rows(rows: DataFrame, url: str, table: str, key: list[str], properties: dict | None = None) -> int:
    """Insert rows of ``rows`` whose ``key`` is not yet in ``table``; returns rows inserted."""
    spark = rows.sparkSession
    props = _properties(properties)
    staging = f"{table}_staging"
    # Creates the target with the rows' columns if it does not exist yet.
    rows.limit(0).write.mode("append").jdbc(url, table, properties=props)
    rows.write.mode("overwrite").jdbc(url, staging, properties=props)
    cols = ", ".join(rows.columns)
    match = " AND ".join(f"t.{k} = s.{k}" for k in key)
    statement = (
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})"
    )
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        inserted = stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return int(inserted)
