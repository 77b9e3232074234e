"""Batch scoring of clean flows with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions.columns import verdict_columns
from flowsight.operators.linear import logistic
from flowsight.operators.trees import TreeModel
from flowsight.plans.inputs import clean_table, linear_model, tree_model
from flowsight.plans.sql_fragments import (LINEAR_TERMS_CTE, argmax_sql, clean_cte, feature_long_cte,
                                           tree_leaf_ctes)


def with_tree_verdicts(df: DataFrame, binary: TreeModel, multi: TreeModel) -> DataFrame:
    """Add ``predictions`` (binary tree) and ``predictions_multi`` (attack tree)."""
    return df.withColumns({
        "predictions": TreeModel.predicted(binary.probabilities()),
        "predictions_multi": TreeModel.predicted(multi.probabilities()),
    })


def score_test_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Score clean test flows with the stored binary and attack-type trees and
    name each verdict: YES/NO and the attack type ('-' when normal)."""
    binary = tree_model(spark, folder, "binary", "DT")
    multi = tree_model(spark, folder, "multiclass", "DT")
    scored = with_tree_verdicts(clean_table(spark, folder, "test_flows"), binary, multi)
    return scored.select("id", "predictions", "predictions_multi",
                         *[c.alias(n) for n, c in verdict_columns(F.col("predictions"),
                                                                  F.col("predictions_multi")).items()])


def verdict_counts_of_test_flows(spark: SparkSession, folder: str) -> DataFrame:
    """How many clean test flows are normal, and how many fall in each attack type."""
    return (score_test_flows(spark, folder).groupBy("is_anomaly", "type")
            .agg(F.count(F.lit(1)).alias("n")))


def score_binary_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Score clean test flows with the stored three-tree binary forest: mean
    attack probability and the verdict of the larger mean class probability."""
    forest = tree_model(spark, folder, "binary", "RF")
    probs = forest.probabilities()
    return (clean_table(spark, folder, "test_flows").withColumn("_p", probs)
            .select("id", F.col("_p")[1].alias("probability"),
                    F.when(F.col("_p")[1] > F.col("_p")[0], 1.0).otherwise(0.0).alias("predictions")))


def score_logistic_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Score clean test flows with the stored binary logistic model."""
    model = linear_model(spark, folder, "binary")
    cls = max(model.classes)
    return (clean_table(spark, folder, "test_flows")
            .withColumn("margin", model.margin(cls))
            .select("id", "margin", logistic(F.col("margin")).alias("probability"),
                    F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("predictions")))


def slice_predicted_vs_actual(spark: SparkSession, folder: str, start: int = 100,
                              stop: int = 200) -> DataFrame:
    """Rows ``start`` to ``stop - 1`` of the clean test flows ordered by id, with
    the actual label beside the stored binary tree's prediction.

    ``orderBy().limit()`` plans as a top-k: each partition keeps its first
    ``stop`` rows, so only ``stop x partitions`` rows reach the final merge.
    """
    binary = tree_model(spark, folder, "binary", "DT")
    rows = clean_table(spark, folder, "test_flows")
    # identical repeats are adjacent and interchangeable; the hash only fixes an order
    head = (rows.withColumn("_tie", F.xxhash64(*[F.col(c) for c in rows.columns]))
            .orderBy("id", "_tie").limit(stop)
            .withColumn("predicted", TreeModel.predicted(binary.probabilities())))
    w = Window.orderBy("id", "_tie")  # over at most ``stop`` rows
    return (head.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("position") >= start)
            .select("position", "id", F.col("label").alias("actual"), "predicted"))



# ---- reference SQL -----------------------------------------------------------------

_NAMES = "['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic','Reconnaissance','Worms']"

SCORE_TEST_FLOWS_SQL = f"""WITH RECURSIVE {clean_cte('test_flows', 'c')},
    {tree_leaf_ctes('c', 'binary', 'DT', 'b')},
    {tree_leaf_ctes('c', 'multiclass', 'DT', 'm')},
    p AS (SELECT c.id, {argmax_sql('b_leaf.leaf_value')} AS pb, {argmax_sql('m_leaf.leaf_value')} AS pm
          FROM c JOIN b_leaf USING (rid) JOIN m_leaf USING (rid))
SELECT id, CAST(pb AS DOUBLE) AS predictions, CAST(pm AS DOUBLE) AS predictions_multi,
    CASE WHEN pb = 1 THEN 'YES' ELSE 'NO' END AS is_anomaly,
    CASE WHEN pb = 1 THEN {_NAMES}[pm + 1] ELSE '-' END AS type FROM p"""

SCORE_BINARY_FOREST_SQL = f"""WITH RECURSIVE {clean_cte('test_flows', 'c')},
    {tree_leaf_ctes('c', 'binary', 'RF', 'f')},
    p AS (SELECT rid, avg(leaf_value[1]) AS p0, avg(leaf_value[2]) AS p1 FROM f_leaf GROUP BY rid)
SELECT c.id, p1 AS probability, CASE WHEN p1 > p0 THEN 1.0 ELSE 0.0 END AS predictions
FROM c JOIN p USING (rid)"""

_LOGISTIC = f"""WITH {clean_cte('test_flows', 'c')}, {feature_long_cte('c', 'l')}, {LINEAR_TERMS_CTE},
    m AS (SELECT l.rid, first(t.intercept) + sum(t.coefficient * l.val) AS margin
          FROM l JOIN terms t ON t.feature = l.feature
          WHERE t.task = 'binary' AND t.family = 'LogR' AND t.class_index = 1 GROUP BY l.rid),
    s AS (SELECT c.id, c.label, m.margin, 1 / (1 + exp(-m.margin)) AS score FROM c JOIN m USING (rid))"""

SCORE_LOGISTIC_BINARY_SQL = _LOGISTIC + """
SELECT id, margin, score AS probability, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS predictions FROM s"""

ROC_AUC_SQL = _LOGISTIC + """
SELECT CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE p.score > q.score)
    + 0.5 * count(*) FILTER (WHERE p.score = q.score)) / count(*) END AS auc
FROM s p JOIN s q ON p.label = 1 AND q.label = 0"""

ROC_CURVE_POINTS_SQL = _LOGISTIC + """,
    t AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM s)
SELECT d.score AS threshold,
    (SELECT count(*) FROM s WHERE s.label = 0 AND s.score >= d.score) / t.n0 AS fpr,
    (SELECT count(*) FROM s WHERE s.label = 1 AND s.score >= d.score) / t.n1 AS tpr
FROM (SELECT DISTINCT score FROM s) d, t"""

SLICE_PREDICTED_VS_ACTUAL_SQL = f"""WITH RECURSIVE {clean_cte('test_flows', 'c')},
    {tree_leaf_ctes('c', 'binary', 'DT', 'b')},
    o AS (SELECT c.id, c.label, {argmax_sql('b_leaf.leaf_value')} AS pb,
          row_number() OVER (ORDER BY c.id) - 1 AS position FROM c JOIN b_leaf USING (rid))
SELECT CAST(position AS INTEGER) AS position, id, label AS actual, CAST(pb AS DOUBLE) AS predicted
FROM o WHERE position BETWEEN 100 AND 199"""
