"""Evaluation of the stored tree and logistic models on the clean test flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators import metrics as M
from flowsight.operators.linear import logistic
from flowsight.operators.trees import TreeModel
from flowsight.plans.inputs import clean_table, linear_model, served_attack_rows, tree_model
from flowsight.plans.sql_fragments import argmax_sql, clean_cte, tree_leaf_ctes
from flowsight.schema import ATTACK_NAMES


def _binary_scored(spark: SparkSession, folder: str) -> DataFrame:
    model = tree_model(spark, folder, "binary", "DT")
    return (clean_table(spark, folder, "test_flows")
            .withColumn("predicted", TreeModel.predicted(model.probabilities()).cast("int")))


def _multiclass_scored(spark: SparkSession, folder: str) -> DataFrame:
    model = tree_model(spark, folder, "multiclass", "DT")
    return (served_attack_rows(spark, folder, "test_flows")
            .withColumn("predicted", TreeModel.predicted(model.probabilities()).cast("int")))


def confusion_matrix_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the stored binary tree against the label, all 4 cells."""
    return M.confusion_matrix(_binary_scored(spark, folder), "label", "predicted", 2)


def confusion_matrix_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the stored attack-type tree on served attack classes, all 64 cells."""
    return M.confusion_matrix(_multiclass_scored(spark, folder), "actual", "predicted",
                              len(ATTACK_NAMES))


def _names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(ATTACK_NAMES)],
                                 "class_index int, attack_cat string")


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per attack class: tp, fp, fn, tn, tpr, fpr, accuracy, precision, f1."""
    per = M.per_class_metrics(confusion_matrix_multiclass(spark, folder))
    return (per.join(F.broadcast(_names(spark)), "class_index")
            .select("class_index", "attack_cat", "tp", "fp", "fn", "tn", "tpr", "fpr",
                    "accuracy", "precision", "f1"))


def macro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean over the eight attack classes of each rate, in percent."""
    return M.macro_metrics(M.per_class_metrics(confusion_matrix_multiclass(spark, folder)))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the attack class, for the binary tree."""
    return M.binary_metrics(_binary_scored(spark, folder), "label", "predicted")


def _logistic_scored(spark: SparkSession, folder: str) -> DataFrame:
    model = linear_model(spark, folder, "binary")
    return (clean_table(spark, folder, "test_flows")
            .withColumn("score", logistic(model.margin(max(model.classes)))))


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the stored logistic model's attack probability."""
    return M.roc_curve(_logistic_scored(spark, folder), "label", "score")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the stored logistic model's attack probability."""
    return M.roc_auc(_logistic_scored(spark, folder), "label", "score")


def _report_rows(task: str, confusion: DataFrame) -> DataFrame:
    per = M.per_class_metrics(confusion)
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))
    agg = per.agg(
        F.try_divide(F.sum("tp").cast("double"), F.max(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))).alias("accuracy"),
        F.avg(z("precision")).alias("precision_macro"),
        F.avg(z("tpr")).alias("recall_macro"),
        F.avg(z("f1")).alias("f1_macro"),
        F.avg(z("fpr")).alias("fpr_macro"),
        F.max(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("double").alias("rows"))
    return agg.select(F.lit(task).alias("task"), F.expr(
        "stack(6, 'accuracy', accuracy, 'precision_macro', precision_macro, "
        "'recall_macro', recall_macro, 'f1_macro', f1_macro, 'fpr_macro', fpr_macro, "
        "'rows', rows) as (metric, value)"))


def test_set_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, macro precision/recall/F1/FPR and row counts of both stored trees."""
    return _report_rows("binary", confusion_matrix_binary(spark, folder)).unionByName(
        _report_rows("multiclass", confusion_matrix_multiclass(spark, folder)))


# ---- reference SQL -----------------------------------------------------------------


_BINARY_PRED = f"""WITH RECURSIVE {clean_cte('test_flows', 'c')},
    {tree_leaf_ctes('c', 'binary', 'DT', 'b')},
    pred AS (SELECT c.rid, c.label AS actual, {argmax_sql('b_leaf.leaf_value')} AS predicted
             FROM c JOIN b_leaf ON b_leaf.rid = c.rid)"""

_MULTI_PRED = f"""WITH RECURSIVE {clean_cte('test_flows', 'c0')},
    c AS (SELECT *, list_position(['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic',
          'Reconnaissance','Worms'], trim(attack_cat)) - 1 AS actual_idx FROM c0
          WHERE label = 1 AND trim(attack_cat) IN ('Analysis','Backdoor','DoS','Exploits',
          'Fuzzers','Generic','Reconnaissance','Worms')),
    {tree_leaf_ctes('c', 'multiclass', 'DT', 'm')},
    pred AS (SELECT c.rid, c.actual_idx AS actual, {argmax_sql('m_leaf.leaf_value')} AS predicted
             FROM c JOIN m_leaf ON m_leaf.rid = c.rid)"""

CONFUSION_MATRIX_BINARY_SQL = _BINARY_PRED + """
SELECT a.i AS actual, p.i AS predicted, count(pred.rid) AS n
FROM range(2) a(i) CROSS JOIN range(2) p(i)
LEFT JOIN pred ON pred.actual = a.i AND pred.predicted = p.i
GROUP BY a.i, p.i"""

CONFUSION_MATRIX_MULTICLASS_SQL = _MULTI_PRED + """
SELECT a.i AS actual, p.i AS predicted, count(pred.rid) AS n
FROM range(8) a(i) CROSS JOIN range(8) p(i)
LEFT JOIN pred ON pred.actual = a.i AND pred.predicted = p.i
GROUP BY a.i, p.i"""

_PER_CLASS = """,
    tot AS (SELECT count(*) AS rows FROM pred),
    k AS (SELECT i, ['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic',
          'Reconnaissance','Worms'][i + 1] AS attack_cat FROM range(8) t(i)),
    cnt AS (SELECT k.i, k.attack_cat,
        count(*) FILTER (WHERE pred.actual = k.i AND pred.predicted = k.i) AS tp,
        count(*) FILTER (WHERE pred.actual <> k.i AND pred.predicted = k.i) AS fp,
        count(*) FILTER (WHERE pred.actual = k.i AND pred.predicted <> k.i) AS fn,
        count(*) FILTER (WHERE pred.actual <> k.i AND pred.predicted <> k.i) AS tn
        FROM k LEFT JOIN pred ON true GROUP BY k.i, k.attack_cat),
    rates AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr,
        CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
        CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM cnt),
    full_rates AS (SELECT *, CASE WHEN precision + tpr > 0 THEN 2 * precision * tpr / (precision + tpr) END AS f1
        FROM rates)"""

PER_CLASS_METRICS_SQL = _MULTI_PRED + _PER_CLASS + """
SELECT i AS class_index, attack_cat, tp, fp, fn, tn, tpr, fpr, accuracy, precision, f1 FROM full_rates"""

MACRO_METRICS_SQL = _MULTI_PRED + _PER_CLASS + """
SELECT 100 * avg(coalesce(tpr, 0)) AS tpr, 100 * avg(coalesce(fpr, 0)) AS fpr,
       100 * avg(coalesce(accuracy, 0)) AS accuracy, 100 * avg(coalesce(precision, 0)) AS precision,
       100 * avg(coalesce(f1, 0)) AS f1 FROM full_rates"""

BINARY_METRICS_SQL = _BINARY_PRED + """,
    cnt AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM pred),
    r AS (SELECT *, coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS p,
        coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS rc FROM cnt)
SELECT coalesce(CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END, 0) AS accuracy,
       p AS precision, rc AS recall, coalesce(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) END, 0) AS f1,
       tp + fp + fn + tn AS rows FROM r"""


def _report_sql(pred: str, task: str, k: int) -> str:
    return pred + f""",
    cls AS (SELECT i FROM range({k}) t(i)),
    cnt AS (SELECT cls.i,
        count(pred.rid) FILTER (WHERE pred.actual = cls.i AND pred.predicted = cls.i) AS tp,
        count(pred.rid) FILTER (WHERE pred.actual <> cls.i AND pred.predicted = cls.i) AS fp,
        count(pred.rid) FILTER (WHERE pred.actual = cls.i AND pred.predicted <> cls.i) AS fn,
        count(pred.rid) FILTER (WHERE pred.actual <> cls.i AND pred.predicted <> cls.i) AS tn
        FROM cls LEFT JOIN pred ON true GROUP BY cls.i),
    r AS (SELECT coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS p,
        coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS rc,
        coalesce(CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END, 0) AS fpr FROM cnt),
    r2 AS (SELECT *, coalesce(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) END, 0) AS f1 FROM r),
    tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS ok FROM pred)
SELECT '{task}' AS task, 'accuracy' AS metric, CASE WHEN n > 0 THEN ok / n END AS value FROM tot
UNION ALL SELECT '{task}', 'precision_macro', avg(p) FROM r2
UNION ALL SELECT '{task}', 'recall_macro', avg(rc) FROM r2
UNION ALL SELECT '{task}', 'f1_macro', avg(f1) FROM r2
UNION ALL SELECT '{task}', 'fpr_macro', avg(fpr) FROM r2
UNION ALL SELECT '{task}', 'rows', CAST(n AS DOUBLE) FROM tot"""


TEST_SET_REPORT_SQL = ("SELECT * FROM (" + _report_sql(_BINARY_PRED, "binary", 2) + ") "
                       "UNION ALL SELECT * FROM (" + _report_sql(_MULTI_PRED, "multiclass", 8) + ")")
