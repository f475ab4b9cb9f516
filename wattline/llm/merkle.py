"""A Merkle manifest of a dataset: one root digest, and a short proof for every row.

Rows form one tree per group, and the roots of these trees form the top tree.
A node is the SHA-256 of its two children's digests, or of the only one, in
lower-case hex throughout.

Only every eighth level is stored. A proof needs the siblings on all levels:
the missing ones are computed again from the stored nodes below them, within
one aligned subtree of at most 256 nodes, and dropped once the proof has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wattline.llm.ordering import numbered

#: Levels between two stored ones.
STEP = 8
NODE = ["tree", "place", "size", "hash"]


def leaf_hash(columns: list[str]) -> Column:
    """Digest of a row: each value as byte count, colon and text, a null as a hyphen."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _subtrees(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Aligned runs of 256 nodes in order, with all levels up to the next stored one.

    `levels` starts with the nodes' own digests and ends with that of the run's root.
    """
    runs = nodes.groupBy("tree", "size", F.shiftright("place", STEP).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", *payload))).alias("nodes")
    )
    # The levels left in the tree: the bits of the last node's place.
    height = F.when(F.col("size") > 1, F.least(F.length(F.bin(F.col("size") - 1)), F.lit(STEP))).otherwise(0)
    parents = """
        transform(sequence(0, (size(last) - 1) div 2), i ->
            sha2(concat(last[int(2 * i)], coalesce(get(last, int(2 * i + 1)), '')), 256))
    """.replace("last", "element_at(levels, -1)")
    levels = f"aggregate(slice(sequence(1, {STEP}), 1, height), array(nodes.hash), (levels, _) -> concat(levels, array({parents})))"
    return runs.withColumn("height", height.cast("int")).selectExpr("*", f"explode(array({levels})) as levels")


def _next_level(nodes: DataFrame) -> DataFrame:
    size = F.ceil(F.col("size") / (1 << STEP)).cast("long")
    return _subtrees(nodes, []).select("tree", F.col("run").alias("place"), size.alias("size"), F.expr("element_at(levels, -1)[0]").alias("hash"))


def _write_tree(spark: SparkSession, leaves: DataFrame, path: str) -> DataFrame:
    """Store every eighth level of the trees over `leaves` below `path`; returns the roots."""
    leaves.write.parquet(f"{path}/level=0")
    level, nodes = 0, spark.read.parquet(f"{path}/level=0")
    while not nodes.where("size > 1").isEmpty():
        level += 1
        _next_level(nodes.select(NODE)).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
    return nodes.select("tree", "hash")


def _levels(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max("level")).first()[0] or 0


def write_manifest(rows: DataFrame, path: str, group_col: str, key_col: str, columns: list[str]) -> None:
    """Write the manifest of `rows` to the new folder `path`.

    `columns` are those that digests cover. Leaves of a group ascend by key,
    those with equal keys by digest; nulls come first. Groups are ordered alike.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), leaf_hash(columns).alias("hash"))
    ordered = numbered(leaves, "group", "key", "hash")
    # A tree is named by the number of its first leaf, so trees are in order of their groups.
    groups = ordered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    placed = ordered.alias("o").join(groups.alias("g"), F.col("o.group").eqNullSafe(F.col("g.group")))
    subroots = _write_tree(
        spark, placed.select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", "hash", "o.group", "key"), f"{path}/groups"
    )
    top = numbered(subroots, "tree", name="place").withColumnRenamed("tree", "subtree")
    _write_tree(spark, top.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(top.count()).alias("size"), "hash", "subtree"), f"{path}/top")


def _with_steps(nodes: DataFrame, above: DataFrame | None, payload: list[str]) -> DataFrame:
    """Nodes of a stored level with their steps to the root, given those of the next stored level.

    A step says which digests stand before and after the node's own in its parent.
    """
    subtrees = _subtrees(nodes, payload)
    if above is None:
        subtrees = subtrees.withColumn("above", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
    else:
        parents = above.select("tree", F.col("place").alias("run"), F.col("steps").alias("above"))
        subtrees = subtrees.join(parents, ["tree", "run"])
    step = """named_struct(
        'before', if(shiftright(i, level) % 2 = 1, levels[level][shiftright(i, level) - 1], ''),
        'after', if(shiftright(i, level) % 2 = 0, coalesce(get(levels[level], shiftright(i, level) + 1), ''), ''))"""
    steps = f"concat(transform(slice(sequence(0, {STEP - 1}), 1, height), level -> {step}), above)"
    fields = ", ".join(f"'{c}', node.{c}" for c in ["place", "hash", *payload])
    return subtrees.selectExpr("tree", f"inline(transform(nodes, (node, i) -> named_struct({fields}, 'steps', {steps})))")


def _proven(spark: SparkSession, path: str, leaves: DataFrame | None, payload: list[str], above: DataFrame | None = None) -> DataFrame:
    """Leaves of the trees below `path` with their steps to the root, continued by `above`, the steps of the trees' roots."""
    for level in range(_levels(spark, path), -1, -1):
        nodes = leaves if level == 0 and leaves is not None else spark.read.parquet(f"{path}/level={level}")
        above = _with_steps(nodes, above, payload if level == 0 else [])
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its steps; null for a null leaf."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _copies(rows: DataFrame) -> DataFrame:
    """Number the rows of equal group and key in order of their digests."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("group", "key").orderBy("hash")))


def verify(rows: DataFrame, path: str, group_col: str, key_col: str, columns: list[str]) -> DataFrame:
    """Check rows against the manifest in `path`, each by its own proof.

    Returns one row per leaf of the manifest: group, key, leaf, subroot, root,
    siblings (the proof's digests joined from the leaf upwards), folded_root
    (what the given row and the proof lead to) and verified. Given rows are
    found by group and key, repeated ones in order of their digests. A row that
    is missing now has a null folded_root and isn't verified; rows that the
    manifest doesn't know are left out.
    """
    spark = rows.sparkSession
    given = _copies(rows.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), leaf_hash(columns).alias("hash"))).alias("now")
    known = _copies(spark.read.parquet(f"{path}/groups/level=0")).alias("then")
    same = [F.col(f"then.{c}").eqNullSafe(F.col(f"now.{c}")) for c in ("group", "key", "copy")]
    leaves = known.join(given, same, "left").select("then.*", F.col("now.hash").alias("given"))
    top = _proven(spark, f"{path}/top", None, ["subtree"])
    subroots = top.select(F.col("subtree").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "steps")
    proven = _proven(spark, f"{path}/groups", leaves, ["group", "key", "given"], subroots.select("tree", "place", "steps"))
    found = proven.join(subroots.select("tree", "subroot", fold(F.col("subroot"), F.col("steps")).alias("root")), "tree")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select("group", "key", F.col("hash").alias("leaf"), "subroot", "root", siblings.alias("siblings"), fold(F.col("given"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
