"""Exact Jaccard self-join of documents by pivots and regions.

Jaccard distance is a metric, so a pivot document prunes by the triangle
inequality.  Most documents share nothing with one another, so the join first
sets aside every document that cannot have a partner, then builds regions:

1. **Screen.**  Two linked documents share several of their smallest shingle
   hashes.  Documents whose smallest hashes are hardly shared by any other text
   have no partner and leave the join.
2. **Regions.**  Shingles are ordered from rare to common.  Linked documents
   share one of the rarest few of each.  Every such shingle belongs to the region
   of one pivot, the most typical document that holds it, and a document is
   copied into each region that it borders, so every possible pair meets.
3. **Pivot links.**  Each member is compared with its region's pivot.  Members
   near the pivot are linked with it, and so need no comparison among themselves.
4. **Rest.**  Members further off are compared with the region's other members in
   bounded blocks, skipping pairs that sizes or the triangle inequality rule out.

Links feed connected components.  No link between different texts is lost, and
equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components
from flowsight.llm.shingles import mix, shingle_sets
from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

#: Row count up to which a table of document ids is sent to every executor (about 100 MB).
BROADCAST_IDS = 5_000_000
#: Members of one block of a region.
BLOCK = 256


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``words``-word shingle sets are alike.

    Two documents link when 100 * |intersection| >= ``percent`` * |union|.
    Returns one row per input row: ``key``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest key reachable by links, its own included).

    A text shorter than ``words`` words is one shingle.  A null, empty or blank
    text has no shingles and links with nothing.  Repeated rows share a
    component.  Rows with a null key link like others; a component of such rows
    alone has a null ``component_id``.  Other columns are ignored.  An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = cut_lineage(_with_sets(docs, _with_partners(docs, words, percent), words), "shingle-sets")
    unique = _once_each(sets)
    regions = cut_lineage(_regions(unique, percent), "regions")
    involved = regions.select("sig").union(regions.select("pivot")).distinct()
    unique = cut_lineage(unique.join(_small(involved), "sig", "left_semi"), "region-sets")
    members = cut_lineage(_near_pivots(regions, unique, percent), "pivot-distances")
    links = members.filter("linked").select(F.col("pivot").alias("a"), F.col("sig").alias("b")).unionByName(
        _far_links(members, unique, percent))
    labels = connected_components(links)
    groups = (sets.filter("shingles is not null").groupBy("sig").agg(F.min("id").alias("least"))
              .join(labels.withColumnRenamed("node", "sig"), "sig", "left")
              .select("sig", "least", F.coalesce("component", "sig").alias("component")))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(least, "component").select("sig", "component_id")
    return sets.select("id", "n", "sig").join(found, "sig", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, stored, and sent to every executor if it is small; larger tables are shuffled."""
    df = cut_lineage(df, "ids")
    return F.broadcast(df) if df.count() <= BROADCAST_IDS else df


def _once_each(sets: DataFrame) -> DataFrame:
    """(sig, n, shingles) of the first document with each set; rows that repeat its id may stay."""
    held = sets.filter("shingles is not null").withColumn("id", F.coalesce("id", F.lit(-1)))
    first = held.groupBy("sig").agg(F.min("id").alias("id"))
    return held.join(_small(first), ["sig", "id"], "left_semi").select("sig", "n", "shingles")


def _share(n, percent: int):
    """Smallest intersection that a set of ``n`` shingles needs with any partner."""
    return -(-percent * n // 100)


def _needed(n, percent: int):
    """Shared smallest hashes asked of a partner of ``n`` or more shingles."""
    return 1 + n // 8


def _with_partners(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Ids of the documents that may have a partner or a copy.

    With ``a`` the least intersection, the |x| - a + l smallest hashes of two
    linked sets have at least l in common; l is taken from the smaller set.
    """
    def smallest(with_ids: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts, sizes, need = [], [], []
                for own in shingle_sets(batch.column("text"), words):
                    n = len(own)
                    parts.append(own[: n - _share(n, percent) + _needed(n, percent)])
                    sizes.append(len(parts[-1]))
                    need.append(_needed(_share(n, percent), percent))
                hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
                columns = {"hash": pa.array(hashes.view(np.int64))}
                if with_ids:
                    columns["id"] = batch.column("id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                    columns["need"] = pa.array(np.repeat(np.array(need, np.int32), sizes))
                yield pa.RecordBatch.from_pydict(columns)
        return run

    shared = (docs.select("text").mapInArrow(smallest(False), "hash long")
              .groupBy("hash").count().filter("count > 1").select("hash"))
    return (docs.mapInArrow(smallest(True), "hash long, id long, need int").join(shared, "hash", "left_semi")
            .groupBy("id").agg(F.count("*").alias("common"), F.min("need").alias("need"))
            .filter("common >= need").select("id"))


def _with_sets(docs: DataFrame, active: DataFrame, words: int) -> DataFrame:
    """Every document's set size and a hash of its set; the set itself where it may have a partner."""
    found = _small(active.select(F.col("id").alias("found"), F.lit(True).alias("active")))
    joined = docs.join(found, F.col("id").eqNullSafe(F.col("found")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = batch.column("active").to_pylist()
            sizes, sigs, sets = [], [], []
            for i, own in enumerate(shingle_sets(batch.column("text"), words)):
                sizes.append(len(own))
                sigs.append(mix(own * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(own))).sum() if len(own) else 0)
                sets.append(own.view(np.int64) if keep[i] and len(own) else None)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()),
                "sig": pa.array(np.array(sigs, np.uint64).view(np.int64)),
                "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return joined.select("id", "text", "active").mapInArrow(run, "id long, n long, sig long, shingles array<long>")


def _regions(unique: DataFrame, percent: int) -> DataFrame:
    """(pivot, sig): every region's members other than its pivot."""
    held = unique.select("sig", "n", F.explode("shingles").alias("hash"))
    common = held.groupBy("hash").agg(F.count("*").alias("df")).filter("df > 1")
    rare = (held.join(common, "hash").groupBy("sig", "n")
            .agg(F.sort_array(F.collect_list(F.struct("df", "hash"))).alias("common"))
            .withColumn("shared", F.size("common"))
            # hashes held by no other text come first in the order and pair with nothing
            .withColumn("take", F.expr(f"shared + 1 - cast(ceil({percent} * n / 100) as int)"))
            .filter("take > 0")
            .select("sig", (F.col("shared") / F.col("n")).alias("typical"),
                    F.explode(F.expr("slice(common, 1, take).hash")).alias("hash")))
    rare = cut_lineage(rare, "rare-shingles")
    pivots = (rare.groupBy("hash").agg(F.max(F.struct("typical", "sig")).alias("top"), F.count("*").alias("size"))
              .filter("size > 1").select("hash", F.col("top.sig").alias("pivot")))
    return rare.join(pivots, "hash").filter("sig <> pivot").select("pivot", "sig").distinct()


def _near_pivots(regions: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """Add each member's distance to its pivot, and whether the two link."""
    pivot = unique.select(F.col("sig").alias("pivot"), F.col("n").alias("pivot_n"), F.col("shingles").alias("center"))
    both = regions.join(unique, "sig").join(pivot, "pivot").select(
        "pivot", "sig", "n", "pivot_n", F.size(F.array_intersect("shingles", "center")).cast("long").alias("both"))
    return both.select("pivot", "sig", (1 - F.expr("both / (n + pivot_n - both)")).alias("distance"),
                       F.expr(f"100 * both >= {percent} * (n + pivot_n - both)").alias("linked"))


def _far_links(members: DataFrame, unique: DataFrame, percent: int) -> DataFrame:
    """Links of members that are not linked with their region's pivot.

    They meet the other members block by block; a block pair holds at most about
    ``2 * BLOCK`` sets, whatever the size of the region.
    """
    regions = (members.groupBy("pivot").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("far"))
               .filter("size > 1 and far > 0")
               .select("pivot", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    placed = members.join(regions, "pivot").withColumn("own", F.expr("cast(pmod(xxhash64(sig), blocks) as int)"))
    others = F.explode(F.expr("sequence(0, blocks - 1)"))
    asked = placed.filter(~F.col("linked")).select("*", F.col("own").alias("i"), others.alias("j"), F.lit(True).alias("asks"))
    held = placed.select("*", others.alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"))
    rows = asked.unionByName(held).select("pivot", "i", "j", "asks", "sig", "distance", "linked").join(unique, "sig")
    radius = 1 - percent / 100 + 1e-9

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        queries, others = block[asks], block[~asks]
        out: list[tuple[int, int]] = []
        sig, n = others["sig"].to_numpy(), others["n"].to_numpy()
        far, sets = others["distance"].to_numpy(), others["shingles"].to_numpy()
        linked = others["linked"].to_numpy(bool)
        for own, size, away, mine in zip(queries["sig"], queries["n"], queries["distance"], queries["shingles"], strict=True):
            fits = ((linked | (sig > own)) & (abs(far - away) <= radius)
                    & (100 * np.minimum(n, size) >= percent * np.maximum(n, size)))
            for i in np.flatnonzero(fits):
                both = len(np.intersect1d(mine, sets[i], assume_unique=True))
                if 100 * both >= percent * (size + n[i] - both):
                    out.append((own, sig[i]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return rows.groupBy("pivot", "i", "j").applyInPandas(compare, "a long, b long")
