"""Model-ready matrices of labelled flows that share one learned vocabulary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import indicator
from flowsight.operators import encode
from flowsight.plans.inputs import clean_table
from flowsight.plans.sql_fragments import CLEAN_WHERE
from flowsight.schema import NUMERIC_FIELDS, STRING_FIELDS
from flowsight.session import cut_lineage, work_path

NUMBERS = [c for c in NUMERIC_FIELDS if c != "id"]


def encode_with(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``id``, labels, ``numeric``, ``indicators`` (one 0/1 entry for each vocabulary value)
    and ``unseen``, the number of the row's text values that the vocabulary lacks."""
    values = vocabulary.orderBy("position").collect()
    flags = F.array(*[indicator(v.source_column, v.category) for v in values]).cast("array<int>")
    return (rows.select("id", "attack_cat", "label", F.array(*[F.col(c).cast("double") for c in NUMBERS]).alias("numeric"), flags.alias("indicators"))
            .withColumn("unseen", (F.lit(len(STRING_FIELDS)) - F.aggregate("indicators", F.lit(0), lambda n, x: n + x)).cast("int")))


def encode_flow_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encode clean training and test flows with the vocabulary of the training flows.

    The matrices are also written below ``out`` as tables ``train`` and ``test`` with one column
    for each number and indicator (``proto_tcp``) and without the text columns.
    """
    tables = {"train": clean_table(spark, folder, "train_flows"), "test": clean_table(spark, folder, "test_flows")}
    vocabulary = cut_lineage(encode.learn_vocabulary(tables["train"], STRING_FIELDS), "vocabulary")
    base = out or work_path(spark, "flow-matrix")
    for name, rows in tables.items():
        encode.one_hot_learned(rows, STRING_FIELDS, vocabulary).write.parquet(f"{base}/{name}")
    return reduce(DataFrame.unionByName, [encode_with(rows, vocabulary).select(F.lit(name).alias("source"), "*") for name, rows in tables.items()])


ENCODE_FLOW_MATRIX_SQL = f"""WITH t AS (SELECT 'train' AS source, * FROM train_flows WHERE {CLEAN_WHERE}
    UNION ALL SELECT 'test', * FROM test_flows WHERE {CLEAN_WHERE}),
v AS (SELECT list(k || '_' || x ORDER BY k = 'state', k = 'service', x) AS names FROM (
    SELECT DISTINCT 'proto' AS k, proto AS x FROM t WHERE source = 'train' UNION SELECT DISTINCT 'service', service FROM t
    WHERE source = 'train' UNION SELECT DISTINCT 'state', state FROM t WHERE source = 'train')),
e AS (SELECT source, id, attack_cat, label, [{", ".join(f"CAST({c} AS DOUBLE)" for c in NUMBERS)}] AS "numeric",
    list_transform(names, lambda n: CAST(n IN ('proto_' || proto, 'service_' || service, 'state_' || state) AS INTEGER)) AS indicators FROM t, v)
SELECT *, CAST(3 - list_sum(indicators) AS INTEGER) AS unseen FROM e"""
