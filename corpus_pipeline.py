"""Corpus pipeline: from raw documents to a sharded training mixture.

Each stage takes (spark, docs, folder) and returns the documents it keeps.  ``run``
applies all of them; between stages the documents are a table in the shared folder, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm import jobs, leaks, mixing, quality, sharding, similarity_join
from flowsight.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; a text that is null counts as empty."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select(F.struct("*").alias("row"), model.score(quality.text_statistics("text")).alias("score"))
    return scored.filter(F.col("score") >= jobs.THRESHOLD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of each row that repeats.

    Documents are told apart by id and text together, so null and repeated ids do no harm.
    Which document of a group stays depends on its content, not on the order of rows.
    """
    named = _named(docs)
    groups = cut_lineage(similarity_join.jaccard_components(named.select("name", "row.text"), key="name"), "groups")
    kept = _without(named, groups.filter("component_id <> name"))
    again = cut_lineage(groups.filter("component_id = name").groupBy("name").count().filter("count > 1").select("name"), "repeated")
    if not again.isEmpty():
        again = _small(again)
        once = kept.join(again, "name", "left_semi").groupBy("name").agg(F.first("row").alias("row"))
        kept = kept.join(again, "name", "left_anti").unionByName(once)
    return kept.select("row.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    named = _named(docs)
    found = leaks.find_leaks(named.select("name", "row.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), key="name")
    return _without(named, found.filter("contaminated")).select("row.*")


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target weights."""
    named = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang", mixing.content_kind(F.col("text")).alias("topic"))
    drawn = mixing.keep_probabilities(named, jobs.MIXTURE, jobs.MIXTURE_SHARE)
    return drawn.filter("kept").select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return sharding.assign_shards(docs, ["doc_id"], jobs.SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("mixture", draw_mixture),
    ("sharding", place_on_shards),
]


def _named(docs: DataFrame) -> DataFrame:
    """(name, row): a number for each id and text, and the whole row, whose columns may have any name."""
    return docs.select(F.xxhash64("doc_id", "text").alias("name"), F.struct("*").alias("row"))


def _without(named: DataFrame, dropped: DataFrame) -> DataFrame:
    return named.join(_small(cut_lineage(dropped.select("name").distinct(), "dropped")), "name", "left_anti")


def _small(names: DataFrame) -> DataFrame:
    """``names``, sent to every executor if there are few; more of them are shuffled."""
    return F.broadcast(names) if names.count() <= jobs.BROADCAST_LABELS else names


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
