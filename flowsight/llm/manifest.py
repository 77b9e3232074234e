"""Merkle manifest: a hash tree over the rows of a dataset, with proofs and versions.

Rows are leaves.  Every group of rows has a tree of its own, and the roots of these trees
are the leaves of one more tree, whose root stands for the whole dataset.  Each node is
the hash of up to ``FAN`` consecutive nodes below it.

The tree is persistent.  A changed row doesn't change it but makes a version: copies of
the row's ancestors up to a new root, while every other node is shared with the tree as it
was.  Tasks work on aligned blocks of ``BLOCK`` leaves.  A block copies the ancestors
within it, then carries on with the nodes above it, which reach the block as one path.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

FAN = 16
#: Leaves of one block; a power of ``FAN``.
BLOCK = FAN ** 2
#: Row count up to which a table of short rows is sent to every executor.
BROADCAST_ROWS = 1_000_000

_PATH = "array<struct<left:string,right:string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of the columns: each as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", changed: str = "changed") -> DataFrame:
    """Prove every row against the root of the dataset, and make a version for every changed row.

    ``leaf`` holds the hash of a row and ``changed`` its hash after a change, or null where
    nothing changed.  Leaves stand in ``order`` within their ``group`` (nulls first, equal
    ones by hash); groups stand in byte order, a null group first.

    Returns ``group``, ``order``, ``leaf`` and ``changed`` with ``subroot`` (root of the
    group's tree), ``root``, ``proof_sha256`` (hash of all siblings on the way to the root),
    ``folded_root`` (what the row as it is now, changed or not, and its siblings hash to) and
    ``copies`` (hashes of the ancestors that the row's version copied, from the bottom to
    its new root; null if nothing changed, and the changed leaf alone in a tree of one).
    Repeated rows are leaves of their own, other columns are ignored, and an empty table
    gives an empty result.
    """
    prepare_workers(rows.sparkSession)
    # "-" sorts before "=", so a null group comes first and an empty one keeps its place
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
                        F.col(order).alias("key"), F.col(leaf).alias("digest"), F.col(changed).alias("changed"))
    leaves = _placed(cut_lineage(named, "leaves"), ["key", "digest"])
    levels = _climb(leaves)
    subroots = levels[-1].select("tree", "digest")
    top = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    top_levels = _climb(top)
    root = top_levels[-1].select("digest").first()
    paths = top_levels[-1].select("tree", "position", F.array().cast(_PATH).alias("path"))
    for level in reversed(top_levels[:-1]):
        paths = _descend(level, paths)
    names = top.select(F.col("position").alias("place"), "group")
    paths = cut_lineage(paths.withColumnRenamed("position", "place").join(names, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path"), "paths")
    for level in reversed(levels[1:-1]):
        paths = cut_lineage(_descend(level, paths), "paths")
    proved = _prove(leaves, paths)
    of_group = _small(subroots.withColumnRenamed("digest", "subroot"))
    return proved.join(of_group, "tree").select(
        F.when(F.col("tree") != "-", F.substr("tree", F.lit(2))).cast(rows.schema[group].dataType).alias(group),
        F.col("key").alias(order), F.col("digest").alias(leaf), F.col("changed").alias(changed),
        "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof_sha256", "folded_root", "copies")


def _small(df: DataFrame) -> DataFrame:
    """``df``, sent to every executor if it has few rows; larger tables are shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` within the tree and ``size`` of the tree.

    Rows are sorted in ranges over all trees, so a tree with most rows is spread over many
    tasks.  Positions are counted within each range; the ranges' sizes give the rest.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    placed = cut_lineage(in_order.withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)
    ranges = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row for each range of a tree
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(ranges.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                                       F.sum("n").over(tree).alias("size")), "ranges")
    return placed.withColumn("part", part).join(_small(starts), ["tree", "part"]).withColumn(
        "position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, level by level; ``size`` nodes of the whole tree are on the first."""
    levels, width = [digests], BLOCK
    while size > 1 and width > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i: i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        size, width = -(-size // FAN), width // FAN
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """On each level but the last, the run that holds the node above ``place``: what is left and right of it."""
    path = []
    for level in levels[:-1]:
        first = place - place % FAN
        path.append(("".join(level[first: place]), "".join(level[place + 1: first + FAN])))
        place //= FAN
    return path


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of the blocks of these, and so on up to one root a tree."""
    def reduce(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        return pa.table({"tree": block["tree"][:1], "position": [block["position"][0].as_py() // BLOCK], "size": [-(-size // BLOCK)],
                         "digest": [_levels(block["digest"].to_pylist(), size)[-1][0]]})

    levels = [leaves]
    while True:
        nodes = levels[-1].select("tree", "position", "size", "digest")
        above = nodes.groupBy("tree", F.expr(f"position div {BLOCK}")).applyInArrow(
            reduce, "tree string, position long, size long, digest string")
        levels.append(cut_lineage(above, "nodes"))
        if levels[-1].filter("size > 1").isEmpty():
            return levels


def _with_path(nodes: DataFrame, paths: DataFrame):
    """Blocks of ``nodes``, each with the path from its root to the top."""
    return nodes.groupBy("tree", F.expr(f"position div {BLOCK}")).cogroup(paths.groupBy("tree", "position"))


def _descend(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The path of every node to the top: siblings within its block, then those of the block's root."""
    schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _levels(block["digest"].to_pylist(), block["size"][0].as_py())
        upper = above["path"][0].as_py()
        path = [[{"left": a, "right": b} for a, b in _siblings(levels, i)] + upper for i in range(len(block))]
        return pa.table([block["tree"], block["position"], pa.array(path, schema.field("path").type)], schema=schema)

    return _with_path(nodes.select("tree", "position", "size", "digest"), paths).applyInArrow(
        extend, f"tree string, position long, path {_PATH}")


def _prove(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """Hash every leaf's siblings, fold every leaf with them up to a root, and keep the ancestors of changed leaves as copies."""
    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _levels(block["digest"].to_pylist(), block["size"][0].as_py())
        upper = [(s["left"], s["right"]) for s in above["path"][0].as_py()]
        shared = "".join(a + b for a, b in upper).encode()
        proofs, roots, versions = [], [], []
        for place, (digest, changed) in enumerate(zip(block["digest"].to_pylist(), block["changed"].to_pylist(), strict=True)):
            path = _siblings(levels, place)
            proofs.append(sha256("".join(a + b for a, b in path).encode() + shared).hexdigest())
            nodes = [digest if changed is None else changed]
            for left, right in path + upper:
                nodes.append(sha256((left + nodes[-1] + right).encode()).hexdigest())
            roots.append(nodes[-1])
            versions.append(None if changed is None else nodes[1:] or nodes)
        return block.select(["tree", "key", "digest", "changed"]).append_column("proof_sha256", pa.array(proofs)).append_column(
            "folded_root", pa.array(roots)).append_column("copies", pa.array(versions, pa.list_(pa.string())))

    kind = leaves.schema["key"].dataType.simpleString()
    return _with_path(leaves.select("tree", "position", "size", "key", "digest", "changed"), paths).applyInArrow(
        prove, f"tree string, key {kind}, digest string, changed string, proof_sha256 string, folded_root string, copies array<string>")
