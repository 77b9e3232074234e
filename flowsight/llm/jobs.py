"""The training-corpus operators applied to whole tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm import (chat, chosen_paths, leaks, manifest, mixing, quality, repeats, secrets, sharding, similarity_join, sketches,
                           toxicity, vector_codes)
from flowsight.session import cut_lineage

#: Labels up to which their table is sent to every executor.
BROADCAST_LABELS = 5_000_000
#: Scores from here on count as label 1.
THRESHOLD = 0.3
#: Tempering exponents of the mixture, and the part of all tokens it keeps.
MIXTURE = {"source": 0.7, "lang": 0.7, "topic": 0.9}
MIXTURE_SHARE = 0.8
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(modulus: int, rest: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus == rest


def with_labels(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``docs`` with a ``label`` from ``labels``, null where there is none; repeated labels count once."""
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(column).alias("label"))
    if labels.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    return docs.drop("label").join(known, "doc_id", "left")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.RuleModel:
    """Rules learnt from labelled documents outside the held-out fifth."""
    return quality.train_rules(with_labels(docs, labels.filter(~_held_out(5, 0)), "quality").filter("label is not null"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, and flag the documents held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.text_statistics("text").alias("statistics")).select(
        "doc_id", model.score(F.col("statistics")).alias("score"))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, and flag the documents held out from training."""
    labels = _table(spark, folder, "labels").filter(~_held_out(4, 2))
    scored = toxicity.score_toxicity(with_labels(_table(spark, folder, "documents").select("doc_id", "text"), labels, "toxic"))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id"), ["doc_id"], SHARDS)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and read them back: turns, learnt text and their digests."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def strip_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that no other place in the corpus repeats in runs of 400 bytes."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), length=400, keep="none")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compare ``text`` with ``edited`` and ``next``."""
    rows = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next")
    return sketches.compare_texts(rows, "text", ["edited", "next"], printed=["text", "edited"]).withColumnRenamed("text_fingerprint", "fingerprint")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document in the mixture, and whether it is drawn."""
    docs = _table(spark, folder, "documents").withColumn("topic", mixing.content_kind(F.col("text")))
    return mixing.keep_probabilities(docs, MIXTURE, MIXTURE_SHARE).select(
        "doc_id", "source", "lang", "topic", "keep_probability", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 80 % or more."""
    return similarity_join.jaccard_components(_table(spark, folder, "documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with their errors and the errors of each label."""
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.train_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = cut_lineage(vector_codes.encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "codes")
    by_label = cut_lineage(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Check documents against the manifest of their dataset.

    ``leaf`` holds each document's hash when the manifest was made, ``changed`` its present
    hash where that may differ.  Every document is folded with its siblings, and verified if
    that gives the root.
    """
    found = manifest.build_manifest(docs, group="source", order="doc_id")
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 % or more, and the one of each that stays."""
    return chosen_paths.near_duplicates(_table(spark, folder, "documents"), words=5, percent=85)
