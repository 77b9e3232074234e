"""Near duplicates by chosen paths: random trees whose branches are minwise tokens.

A minwise token of a document is the shingle that comes first in a random order; two
documents share one with a probability equal to their Jaccard similarity.  A tree sends
every document down the branches of a few selected tokens, so similar documents tend to
share a path while others part soon.  Several independent trees together miss next to no
pair.

1. **First branches.**  Every document joins the nodes of its first tokens.  Nodes with the
   same members count once, and copies take part once.
2. **Small nodes** are compared exhaustively on full shingle sets.  Larger ones are compared
   in blocks, each with the node's most central member, which joins up big groups of copies.
3. **Large nodes** whose members are not all linked by then branch again, down to ``DEPTH``.
   Branches don't part near copies.  So where a group of them is much of a node, or a node
   stays large, the members outside its largest group meet all others in blocks.

A task never holds more than two blocks, whatever the size of a node or group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components
from flowsight.llm.shingles import mix, shingle_sets
from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

#: Documents that are compared with one another in one task.
BLOCK = 512
#: Levels at which nodes branch.
DEPTH = 3
#: Minwise tokens from which the branches below the first level are selected.
TOKENS = 32
#: Row count up to which a table of document hashes is sent to every executor.
BROADCAST_ROWS = 5_000_000

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def first_tokens(similarity: float, recall: float) -> int:
    """Tokens selected at the roots, over all trees, to find a pair of ``similarity`` with probability ``recall``.

    A node selects 1 / ``similarity`` tokens on average, so one branch on average holds
    both documents of such a pair: one token always, a second one now and then.
    """
    survival, second = 1.0, 1 / similarity - 1
    for _ in range(DEPTH):
        survival = 1 - (1 - similarity * survival) * (1 - second * similarity * survival)
    trees = math.ceil(math.log(1 - recall) / math.log(1 - survival)) if survival < 1 else 1
    return min(len(_FACTORS) - TOKENS, math.ceil(trees / similarity))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85,
                    recall: float = 0.99999) -> DataFrame:
    """Group documents whose ``words``-word shingle sets are alike.

    Two documents link when 100 * |intersection| >= ``percent`` * |union|; every link is
    confirmed on full sets, and one at the threshold is found with probability ``recall``.
    Returns one row per input row: ``key``, ``n_shingles`` (size of its set), ``component_id``
    (smallest key reachable by links, its own included) and ``kept`` (whether that is its own).

    A text shorter than ``words`` words is one shingle.  A null, empty or blank text has no
    shingles and links with nothing.  Repeated rows share a component and are all kept or
    all dropped.  A row with a null key gets the component of its text, and null if no row
    in its group has a key; ``kept`` is then true.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("name"))
    marks = cut_lineage(_marks(docs, words, first_tokens(percent / 100, recall)), "minwise-tokens")
    nodes = cut_lineage(_nodes(marks.select("sig", F.posexplode("tokens").alias("tree", "token")).select(
        "tree", F.xxhash64("tree", "token").alias("node"), "sig").distinct()), "nodes")
    texts = _texts(docs, marks, nodes, words)
    # a pair shares one of so many first tokens with the asked probability, if it needs no further branches
    enough = math.ceil(math.log(1 - recall) / math.log(1 - min(percent / 100, 0.999)))
    links = cut_lineage(_compare(_blocks(nodes.filter((F.col("size") <= BLOCK) | (F.col("tree") < enough))), texts, words, percent), "links")
    groups = cut_lineage(connected_components(links), "groups")
    rest = _branches(nodes.filter(F.col("size") > BLOCK), texts, groups, 100 / percent - 1, enough)
    if rest is not None:
        links = links.unionByName(cut_lineage(_compare(rest, texts, words, percent), "links"))
        groups = connected_components(links)
    return _smallest_keys(marks, groups).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("component_id") == F.col("id"), F.col("component_id").isNull()).alias("kept"))


def _zero() -> Column:
    return F.lit(0).cast("long")


def _small(df: DataFrame) -> DataFrame:
    """``df``, stored, and sent to every executor if it is small; larger tables are shuffled."""
    df = cut_lineage(df, "rows")
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _minwise(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minwise token of a shingle set under every factor, as its smallest 32-bit hash."""
    least = np.full(len(factors), 2 ** 64 - 1, np.uint64)
    for start in range(0, len(own), 4096):  # bounds the memory of very long texts
        np.minimum(least, (own[start: start + 4096, None] * factors).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _marks(docs: DataFrame, words: int, tokens: int) -> DataFrame:
    """(id, name, n, sig, tokens): size and hash of every document's shingle set, and its tokens at the roots."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _FACTORS[TOKENS: TOKENS + tokens]
        for batch in batches:
            sizes, sigs, found = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                sigs.append(mix(own).sum() if len(own) else np.uint64(0))
                found.append(_minwise(own, factors) if len(own) else None)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "name": batch.column("name"), "n": pa.array(sizes, pa.int64()),
                "sig": np.array(sigs, np.uint64).view(np.int64), "tokens": pa.array(found, pa.list_(pa.int32()))})

    return docs.mapInArrow(mark, "id long, name long, n long, sig long, tokens array<int>")


def _nodes(members: DataFrame) -> DataFrame:
    """Add ``size`` to the members of every node with two or more; nodes with equal members count once."""
    sizes = members.groupBy("tree", "node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("sig")).alias("members")).filter("size > 1")
    once = sizes.groupBy("size", "members").agg(F.min(F.struct("tree", "node")).alias("first")).select("first.node", "size")
    return members.join(_small(once), "node")


def _texts(docs: DataFrame, marks: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(sig, text, tokens) of one document for each shingle set that shares a node."""
    holders = (marks.filter("n > 0").groupBy("sig").agg(F.min("name").alias("name"))
               .join(_small(nodes.select("sig").distinct()), "sig", "left_semi"))
    once = docs.select("name", "text").join(_small(holders), "name").dropDuplicates(["sig"]).select("sig", "text")

    def add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_minwise(own, _FACTORS[:TOKENS]) for own in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_pydict({"sig": batch.column("sig"), "text": batch.column("text"),
                                              "tokens": pa.array(found, pa.list_(pa.int32()))})

    return cut_lineage(once.mapInArrow(add_tokens, "sig long, text string, tokens array<int>"), "shared-texts")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(node, i, j, sig): nodes cut into blocks, each with the member that shares most with the others."""
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = nodes.select("node", _zero().alias("i"), F.pmod(F.xxhash64("sig"), blocks).alias("j"), "sig")
    large = nodes.filter(F.col("size") > BLOCK)
    weight = nodes.join(_small(large.select("sig").distinct()), "sig", "left_semi").groupBy("sig").agg(F.sum("size").alias("weight"))
    center = large.join(weight, "sig").groupBy("node", "size").agg(F.max(F.struct("weight", "sig")).alias("top"))
    centers = center.select("node", _zero().alias("i"), F.explode(F.sequence(_zero(), blocks - 1)).alias("j"), "top.sig")
    return placed.unionByName(centers).distinct()


def _compare(blocks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join up all documents of a block that are linked, directly or by others in it."""
    def compare(block: pa.Table) -> pa.Table:
        sig = block["sig"].to_numpy()
        sets = list(shingle_sets(block["text"].combine_chunks(), words))
        sizes = np.array([len(s) for s in sets])
        _, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)[times[places] > 1]
        column = (np.cumsum(times > 1) - 1)[places[times[places] > 1]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            begin, end = np.searchsorted(column, [first, first + 4096])
            held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), np.float32)
            held[row[begin:end], column[begin:end] - first] = 1
            both += held @ held.T
        linked = (100 * both >= percent * (sizes[:, None] + sizes - both)) | np.eye(len(sets), dtype=bool)
        group, before = np.where(linked, sig, sig.max()).min(axis=1), None
        while before is None or (group != before).any():
            before, group = group, np.where(linked, group, sig.max()).min(axis=1)
        return pa.table({"a": sig[group != sig], "b": group[group != sig]})

    rows = texts.select("sig", "text").join(_small(blocks), "sig").select("node", "i", "j", "sig", "text")
    return rows.groupBy("node", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _branches(nodes: DataFrame, texts: DataFrame, groups: DataFrame, second: float, enough: int) -> DataFrame | None:
    """Blocks (node, i, j, sig) for the pairs of large ``nodes`` that may still lack a link; None if there are none.

    A node selects one token, and another one with probability ``second``.
    """
    groups = groups.select(F.col("node").alias("sig"), F.col("component").alias("found"))
    members = nodes.select("tree", "node", "sig").join(groups, "sig", "left").select("tree", "node", "sig", F.coalesce("found", "sig").alias("group"))
    found = []
    for level in range(1, DEPTH + 1):
        counts = members.groupBy("tree", "node", "group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("sig")).alias("members"))
        kept = counts.groupBy("tree", "node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("top"), F.bit_xor("members").alias("members"))
        once = kept.filter("size > top.n").groupBy("size", "members").agg(F.min(F.struct("tree", "node", "top")).alias("first")).select(
            "first.node", "size", F.col("first.top.n").alias("most"), F.col("first.top.group").alias("largest"))
        members = cut_lineage(members.join(_small(once), "node"), "branches")
        large = members.filter(F.col("size") > BLOCK)
        if level > 1:
            found.append(members.filter(F.col("size") <= BLOCK).select("node", _zero().alias("i"), _zero().alias("j"), "sig"))
        dense = F.lit(level == DEPTH) | (F.col("most") * 4 > F.col("size"))
        found.append(_against_all(large.filter(dense & (F.col("tree") < enough) if level == 1 < DEPTH else dense)))
        sparse = large.filter(~dense)
        if sparse.isEmpty():
            break
        chosen = F.array(_token("first"), F.when(F.pmod(F.xxhash64("node"), F.lit(1000)) < 1000 * second, _token("second")))
        members = (texts.select("sig", "tokens").join(_small(sparse.select("tree", "node", "sig", "group")), "sig")
                   .select("tree", "node", "sig", "group", F.explode(chosen).alias("token")).filter("token is not null")
                   .select("tree", F.xxhash64("node", "token").alias("node"), "sig", "group").distinct())
    rest = found[0]
    for part in found[1:]:
        rest = rest.unionByName(part)
    rest = cut_lineage(rest, "blocks")
    return None if rest.isEmpty() else rest


def _token(name: str) -> Column:
    """The token that a node selects; its place goes with it, as equal values of other places mean nothing."""
    place = F.pmod(F.xxhash64("node", F.lit(name)), F.lit(TOKENS)).cast("int")
    return F.xxhash64(place, F.get("tokens", place))


def _against_all(members: DataFrame) -> DataFrame:
    """Blocks in which every member outside a node's largest group meets all members."""
    askers, blocks = F.ceil((F.col("size") - F.col("most")) / BLOCK), F.ceil(F.col("size") / BLOCK)
    asking = members.filter(F.col("group") != F.col("largest")).select(
        "node", F.pmod(F.xxhash64("sig"), askers).alias("i"), F.explode(F.sequence(_zero(), blocks - 1)).alias("j"), "sig")
    held = members.select("node", F.explode(F.sequence(_zero(), askers - 1)).alias("i"), F.pmod(F.xxhash64("sig"), blocks).alias("j"), "sig")
    return asking.unionByName(held).distinct()


def _smallest_keys(marks: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id in each document's group."""
    sets = (marks.filter("n > 0").groupBy("sig").agg(F.min("id").alias("least"))
            .join(groups.withColumnRenamed("node", "sig"), "sig", "left")
            .select("sig", "least", F.coalesce("component", "sig").alias("component")))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    found = sets.join(least, "component").select("sig", "component_id")
    return marks.select("id", "n", "sig").join(found, "sig", "left").withColumn("component_id", F.coalesce("component_id", "id"))
