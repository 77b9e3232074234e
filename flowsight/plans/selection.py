"""Correlation-based feature selection over the clean training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.operators import encode
from flowsight.operators.correlation import kendall_tau, kendall_tau_target, pearson_matrix
from flowsight.plans.inputs import clean_attacks, clean_table
from flowsight.plans.sql_fragments import (CLEAN_WHERE, kendall_pairs_sql, pearson_pairs_sql,
                                           wide_numeric_cte)
from flowsight.schema import (BINARY_SELECTION_THRESHOLD, CANDIDATE_FEATURES,
                              MULTICLASS_SELECTION_THRESHOLD)


def with_attack_code(attacks: DataFrame, out: str = "attack_code") -> DataFrame:
    """Add the alphabetical index of the trimmed attack name (a K-row lookup)."""
    codes = encode.label_encode(attacks, "attack").select("attack", F.col("class_index").alias(out))
    return attacks.join(F.broadcast(codes), "attack")


def target_correlation(df: DataFrame, target: str, features: list[str] = CANDIDATE_FEATURES) -> DataFrame:
    """(position, feature, tau) of each candidate against the target."""
    tau = kendall_tau_target(df, features, target)
    return tau.select((F.col("pid") + 1).cast("int").alias("position"), F.col("a").alias("feature"), "tau")


def kendall_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Kendall tau-b of each of the 57 candidate features with the attack label."""
    return target_correlation(clean_table(spark, folder, "train_flows"), "label")


def matrix_pairs(columns: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def kendall_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Kendall tau-b of every pair of the 57 candidates and the label (1,653 pairs)."""
    pairs = matrix_pairs(CANDIDATE_FEATURES + ["label"])
    return kendall_tau(clean_table(spark, folder, "train_flows"), pairs).select("a", "b", "tau")


def pearson_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every pair of the 57 candidates and the label (1,653 pairs)."""
    return pearson_matrix(clean_table(spark, folder, "train_flows"), CANDIDATE_FEATURES + ["label"])


def select_by_correlation(corr: DataFrame, threshold: float) -> DataFrame:
    """Features whose |tau| is strictly above ``threshold``, ranked by score
    ascending (ties by position) as in the selection report."""
    kept = corr.where(F.abs("tau") > threshold).select("position", "feature", F.abs("tau").alias("score"))
    w = Window.orderBy("score", "position")  # over the kept candidates only
    return kept.withColumn("report_rank", F.row_number().over(w).cast("int"))


def select_binary_features(spark: SparkSession, folder: str,
                           threshold: float = BINARY_SELECTION_THRESHOLD) -> DataFrame:
    """Candidates whose |Kendall tau| with the attack label exceeds the binary threshold."""
    return select_by_correlation(kendall_target_correlation(spark, folder), threshold)


def multiclass_correlation(spark: SparkSession, folder: str) -> DataFrame:
    attacks = with_attack_code(clean_attacks(spark, folder, "train_flows"))
    return target_correlation(attacks, "attack_code")


def select_multiclass_features(spark: SparkSession, folder: str,
                               threshold: float = MULTICLASS_SELECTION_THRESHOLD) -> DataFrame:
    """Every candidate scored by |Kendall tau| with the alphabetical attack code,
    flagged when above the multiclass threshold.

    The code has no natural order; the score follows the model study's practice.
    """
    corr = multiclass_correlation(spark, folder)
    score = F.abs("tau")
    return corr.select("position", "feature", score.alias("score"),
                       F.coalesce(score > threshold, F.lit(False)).alias("selected"))


# ---- reference SQL (brute force over all row pairs) ---------------------------------

_MATRIX_COLUMNS = CANDIDATE_FEATURES + ["label"]
_CLEAN_TRAIN = f"train_flows WHERE {CLEAN_WHERE}"
_TARGET_CTES = kendall_pairs_sql(wide_numeric_cte("w", _CLEAN_TRAIN, _MATRIX_COLUMNS), _MATRIX_COLUMNS,
                                 [(f, "label") for f in CANDIDATE_FEATURES])

KENDALL_TARGET_CORRELATION_SQL = _TARGET_CTES + """
SELECT CAST(k AS INTEGER) AS position, a AS feature, tau FROM res"""

SELECT_BINARY_FEATURES_SQL = _TARGET_CTES + f""",
kept AS (SELECT CAST(k AS INTEGER) AS position, a AS feature, abs(tau) AS score FROM res
    WHERE abs(tau) > {BINARY_SELECTION_THRESHOLD})
SELECT position, feature, score,
    CAST(row_number() OVER (ORDER BY score, position) AS INTEGER) AS report_rank FROM kept"""

KENDALL_FEATURE_MATRIX_SQL = kendall_pairs_sql(
    wide_numeric_cte("w", _CLEAN_TRAIN, _MATRIX_COLUMNS), _MATRIX_COLUMNS,
    matrix_pairs(_MATRIX_COLUMNS)) + """
SELECT a, b, tau FROM res"""

PEARSON_FEATURE_MATRIX_SQL = pearson_pairs_sql(
    wide_numeric_cte("w", _CLEAN_TRAIN, _MATRIX_COLUMNS), _MATRIX_COLUMNS,
    matrix_pairs(_MATRIX_COLUMNS)) + """
SELECT a, b, r FROM res"""
