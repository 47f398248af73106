"""A Merkle manifest of a data set: one digest per row, per group and for the whole.

Every eight neighbours of a group hash to a parent, level by level, until one node is left: the group's
subroot. The subroots hash to the root in the same way. A level is one window over the numbered nodes:
seven lag and seven lead columns at fixed offsets, masked by the node's slot in its run and by the length
of the run, supply its siblings, and the first child of each run hashes the parent. Runs never cross the
blocks that the windows are partitioned by, so a group of any size is spread over many tasks.

The siblings along a row's way to the root are its proof: whoever holds the row and the proof can
recompute the root and needs nothing else of the data set.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.operators.ranges import sums_before
from hourglass.session import new_work_dir
from hourglass.sources.tables import table_path

#: Children of a node.
FAN_OUT = 8
#: Nodes that one window sorts; a multiple of FAN_OUT.
BLOCK = FAN_OUT * 512
#: The columns of a document that its leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts one after the other, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: dict[str, Column]) -> Column:
    """Digest of a row: each value after its length in bytes, or '-' for null, so no two rows read alike."""
    texts = [value.cast("string") for value in values.values()]
    return digest(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda node, level: digest(level.left, node, level.right))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.left, level.right)), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, i of n, node) with the digests left and right of each in its run."""
    run = Window.partitionBy("tree", F.expr(f"i div {BLOCK}")).orderBy("i")
    slot = F.col("i") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("i") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(run)) for k in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(run)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _levels(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """All levels of all trees, leaves first, each written once. A tree ends at the level where n is 1."""
    spark, levels = nodes.sparkSession, []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        path = os.path.join(folder, str(len(levels)))
        _with_siblings(nodes).write.parquet(path)
        levels.append(spark.read.parquet(path))
        if most <= 1:
            return levels
        most = -(-most // FAN_OUT)
        nodes = levels[-1].where(f"n > 1 and i % {FAN_OUT} = 0").select(
            "tree", F.expr(f"i div {FAN_OUT}").alias("i"), F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"),
            digest(F.col("node"), F.col("right")).alias("node"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("n = 1").select("tree", F.col("node").alias("top")) for level in levels])


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their tree in ``tops``, whose ``path`` goes on from the tree's top node."""
    given = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        found = level.where("n = 1").join(tops, "tree")
        if above is not None:
            upper = above.select("tree", F.col("i").alias("_parent"), *given, "path")
            siblings = F.array(F.struct("left", "right")).cast(_PATH)
            found = found.unionByName(
                level.where("n > 1").withColumn("_parent", F.expr(f"i div {FAN_OUT}")).join(upper, ["tree", "_parent"])
                .withColumn("path", F.concat(siblings, "path")).drop("_parent"))
        above = found
    return above.drop("tree", "i", "n", "left", "right")


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``leaves`` with subroot, root and ``path``: per level, the digests left and right of the row's node.

    ``leaf`` holds the rows' digests. Groups follow each other by UTF-8 bytes, null first; rows of a group
    ascend by ``order`` (null first), and by digest where it ties. Equal rows are leaves of their own. An
    empty table gives an empty manifest. Columns named tree, i, n, node, left, right, path, top, subroot or
    root must not be among those of ``leaves``.
    """
    folder = new_work_dir(leaves.sparkSession, "manifest")
    leaves.write.parquet(f"{folder}/rows")
    rows = leaves.sparkSession.read.parquet(f"{folder}/rows")
    placed = sums_before(rows, [group], [F.col(order).asc_nulls_first(), F.col(leaf)], {"i": F.lit(1)})
    # One short row per group.
    trees = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("n")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("_group").asc_nulls_first())).cast("bigint"))
    nodes = placed.join(trees, placed[group].eqNullSafe(trees["_group"])).drop("_group").withColumn("node", F.col(leaf))
    levels = _levels(nodes, f"{folder}/groups")
    subroots = _tops(levels).withColumn("subroot", F.col("top"))
    count = trees.agg(F.count("*").alias("n"))
    top_nodes = subroots.crossJoin(F.broadcast(count)).select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("i"), "n", F.col("top").alias("node"),
        F.col("tree").alias("_of"), "subroot")
    top_levels = _levels(top_nodes, f"{folder}/root")
    ends = _tops(top_levels).select("tree", F.col("top").alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _with_paths(top_levels, ends).select(F.col("_of").alias("tree"), "subroot", "root", "path")
    return _with_paths(levels, tops).drop("node")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the documents table and a check that it notices altered texts.

    Per document: leaf, subroot of its language, root, digest of its proof, and the root folded from a copy
    whose text lost its capitals where 3 divides the checksum of the id; ``verified`` tells whether that is
    still the manifest's root. Null values, empty texts and documents without an id or language are hashed
    like any others; a text without capitals is the same after the change, so it stays verified.
    """
    documents = spark.read.parquet(table_path(root, "documents")).select(*LEAF_COLUMNS)
    values = {c: F.col(c) for c in LEAF_COLUMNS}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = leaf_digest(values | {"text": F.translate("text", capitals, capitals.lower())})
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = documents.select("doc_id", "lang", leaf_digest(values).alias("leaf"), F.when(picked, changed).alias("altered"))
    proven = with_proofs(leaves, "lang", "doc_id", "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
