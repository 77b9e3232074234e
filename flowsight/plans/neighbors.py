"""Nearest-neighbour classification of clean flows, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.session import cut_lineage

from flowsight.operators import encode
from flowsight.operators.neighbors import approximate_neighbours, nearest_neighbours
from flowsight.operators.ranking import row_positions
from flowsight.plans.inputs import clean_attacks, clean_table
from flowsight.plans.sql_fragments import CLEAN_WHERE
from flowsight.schema import BINARY_UNBALANCED_FEATURES, MULTICLASS_FEATURES

K = 5


def keyed(df: DataFrame, out: str = "rk") -> DataFrame:
    """Give every row a distinct key; identical repeats stay separate rows."""
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return row_positions(df.withColumn("_tie", tie), ["id", "_tie"], out=out).drop("_tie")


def binary_vote(neighbours: DataFrame, keys: list[str], label: str = "nb_label") -> DataFrame:
    """Majority label and attack share among each query's neighbours."""
    return (neighbours.groupBy(*keys).agg(F.avg(F.col(label).cast("double")).alias("attack_share"))
            .withColumn("predictions", F.when(F.col("attack_share") > 0.5, 1.0).otherwise(0.0)))


def knn_binary(train: DataFrame, test: DataFrame, k: int = K,
               features: list[str] = BINARY_UNBALANCED_FEATURES, exact: bool = True) -> DataFrame:
    ref, qry = cut_lineage(keyed(train)), cut_lineage(keyed(test, "qk"))
    find = nearest_neighbours if exact else approximate_neighbours
    nb = find(qry, ref, features, k, ["qk"], ["id", "rk", "label"])
    votes = binary_vote(nb, ["qk"])
    return qry.join(votes, "qk").select("id", "predictions", "attack_share")


def knn_classify_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Attack or normal for every clean test flow by the vote of its five
    nearest clean training flows (unscaled Euclidean, ties by smaller id)."""
    return knn_binary(clean_table(spark, folder, "train_flows"), clean_table(spark, folder, "test_flows"))


def knn_classify_approximate(spark: SparkSession, folder: str, rows_per_bucket: int = 2048) -> DataFrame:
    """The five-neighbour vote over approximate neighbours from random-projection
    ranges; every vote uses five real training rows."""
    train = clean_table(spark, folder, "train_flows")
    test = clean_table(spark, folder, "test_flows")
    ref, qry = cut_lineage(keyed(train)), cut_lineage(keyed(test, "qk"))
    nb = approximate_neighbours(qry, ref, BINARY_UNBALANCED_FEATURES, K, ["qk"], ["id", "rk", "label"],
                                rows_per_bucket=rows_per_bucket)
    votes = binary_vote(nb, ["qk"])
    return qry.join(votes, "qk").select("id", "predictions", "attack_share")


def knn_classify_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Attack type of every clean test attack flow by the vote of its five
    nearest clean training attack flows; vote ties go to the lower class index."""
    train = clean_attacks(spark, folder, "train_flows")
    names = encode.label_encode(train, "attack").select(F.col("attack").alias("attack_cat"), "class_index")
    ref = cut_lineage(keyed(train).join(F.broadcast(names.withColumnRenamed("attack_cat", "attack")), "attack"))
    qry = cut_lineage(keyed(clean_table(spark, folder, "test_flows").where(F.col("label") == 1), "qk"))
    nb = nearest_neighbours(qry, ref, MULTICLASS_FEATURES, K, ["qk"], ["id", "rk", "class_index"])
    votes = (nb.groupBy("qk", "nb_class_index").agg(F.count(F.lit(1)).alias("v"))
             .groupBy("qk").agg(F.min_by("nb_class_index", F.struct(-F.col("v"), F.col("nb_class_index")))
                                .alias("class_index")))
    return (qry.select("qk", "id").join(votes, "qk").join(F.broadcast(names), "class_index")
            .select("id", F.col("class_index").cast("int"), "attack_cat"))


# ---- reference SQL (all query x reference pairs) ---------------------------------------

def _distance_sql(features: list[str]) -> str:
    return " + ".join(f"(q.{f} - r.{f}) * (q.{f} - r.{f})" for f in features)


_BIN_COLS = ", ".join(
    f"CAST(coalesce(state = '{f[6:]}', false) AS DOUBLE) AS {f}" if f.startswith("state_")
    else f"CAST({f} AS DOUBLE) AS {f}" for f in BINARY_UNBALANCED_FEATURES)

KNN_CLASSIFY_BINARY_SQL = f"""WITH r AS (SELECT id, label, {_BIN_COLS} FROM train_flows WHERE {CLEAN_WHERE}),
q AS (SELECT row_number() OVER () AS qk, id, {_BIN_COLS} FROM test_flows WHERE {CLEAN_WHERE}),
d AS (SELECT q.qk, q.id, r.label, row_number() OVER (PARTITION BY q.qk
      ORDER BY {_distance_sql(BINARY_UNBALANCED_FEATURES)}, r.id) AS rn FROM q, r)
SELECT id, CASE WHEN avg(label) > 0.5 THEN 1.0 ELSE 0.0 END AS predictions,
       avg(CAST(label AS DOUBLE)) AS attack_share FROM d WHERE rn <= 5 GROUP BY qk, id"""

_MULTI_COLS = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MULTICLASS_FEATURES)

KNN_CLASSIFY_MULTICLASS_SQL = f"""WITH r0 AS (SELECT id, trim(attack_cat) AS attack, {_MULTI_COLS}
    FROM train_flows WHERE {CLEAN_WHERE} AND label = 1),
names AS (SELECT attack, CAST(row_number() OVER (ORDER BY attack) - 1 AS INTEGER) AS class_index
    FROM (SELECT DISTINCT attack FROM r0)),
r AS (SELECT * FROM r0 JOIN names USING (attack)),
q AS (SELECT row_number() OVER () AS qk, id, {_MULTI_COLS} FROM test_flows WHERE {CLEAN_WHERE} AND label = 1),
d AS (SELECT q.qk, q.id, r.class_index, row_number() OVER (PARTITION BY q.qk
      ORDER BY {_distance_sql(MULTICLASS_FEATURES)}, r.id) AS rn FROM q, r),
v AS (SELECT qk, id, class_index, count(*) AS n FROM d WHERE rn <= 5 GROUP BY ALL),
best AS (SELECT qk, id, class_index, row_number() OVER (PARTITION BY qk ORDER BY n DESC, class_index) AS b FROM v)
SELECT id, class_index, attack AS attack_cat FROM best JOIN names USING (class_index) WHERE b = 1"""
