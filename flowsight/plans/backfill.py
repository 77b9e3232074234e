"""Re-scoring the result topic, so that verdicts of different scorers compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import decode_flow, encode_json, indicator_columns, verdict_columns
from flowsight.functions.messages import parse_scored
from flowsight.operators.linear import LinearModel
from flowsight.operators.prepare import tag_models
from flowsight.plans.inputs import linear_model
from flowsight.session import cut_lineage, work_path
from flowsight.sources.tables import read_table
from flowsight.streaming.scoring import SCORED_VALUE_COLUMNS, with_verdict


def rescore(messages: DataFrame, binary: LinearModel, multi: LinearModel) -> DataFrame:
    """Every scored record with new verdicts, the old and new attack type, and its new key and value."""
    old = parse_scored(F.col("value"))
    flows = (messages.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), decode_flow(F.col("value")).alias("r"), old.alias("s"))
             .select("topic", "partition", "offset", "key", "r.*",
                     verdict_columns(F.col("s.predictions"), F.col("s.predictions_multi"))["type"].alias("old_type")).withColumns(indicator_columns()))
    scored = tag_models(with_verdict(with_verdict(flows, binary, "predictions"), multi, "predictions_multi"), binary.family, multi.family)
    return scored.select("topic", "partition", "offset", "predictions", "predictions_multi", "old_type",
                         verdict_columns(F.col("predictions"), F.col("predictions_multi"))["type"].alias("new_type"),
                         "key", encode_json(SCORED_VALUE_COLUMNS).alias("value"))


def backfill_verdicts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Re-score the whole result topic with the stored logistic models, and tell which verdicts change.

    The re-scored records are written to ``out`` as key and JSON value, ready to be published.
    """
    found = cut_lineage(rescore(read_table(spark, folder, "scored_messages"), linear_model(spark, folder, "binary"),
                                linear_model(spark, folder, "multiclass")), "rescored")
    found.select("key", "value").write.parquet(out or work_path(spark, "backfill"))
    return found.drop("key", "value").withColumn("changed", ~F.col("old_type").eqNullSafe(F.col("new_type")))


BACKFILL_VERDICTS_SQL = """WITH s AS (SELECT topic, "partition", "offset", decode(value) AS j FROM scored_messages),
m AS (SELECT topic, "partition", "offset", task, class_index, any_value(intercept) + sum(coefficient * CASE WHEN feature = 'state_INT'
    THEN CAST(json_extract_string(j, '$.state') = 'INT' AS DOUBLE) ELSE CAST(json_extract(j, '$.' || feature) AS DOUBLE) END) AS margin
    FROM (SELECT DISTINCT * FROM s), linear_terms WHERE family = 'LogR' GROUP BY ALL),
b AS (SELECT topic, "partition", "offset", CASE WHEN margin > 0 THEN 1.0::DOUBLE ELSE 0 END AS predictions FROM m WHERE task = 'binary'),
c AS (SELECT topic, "partition", "offset", CAST(arg_max(class_index, (margin, -class_index)) AS DOUBLE) AS predictions_multi
    FROM m WHERE task = 'multiclass' GROUP BY ALL),
n AS (SELECT ['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic','Reconnaissance','Worms'] AS names),
r AS (SELECT topic, "partition", "offset", predictions, predictions_multi,
    CASE WHEN CAST(json_extract(j, '$.predictions') AS DOUBLE) = 1 THEN names[CAST(CAST(json_extract(j, '$.predictions_multi') AS DOUBLE) AS BIGINT) + 1] ELSE '-' END AS old_type,
    CASE WHEN predictions = 1 THEN names[CAST(predictions_multi AS BIGINT) + 1] ELSE '-' END AS new_type
    FROM s JOIN b USING (topic, "partition", "offset") JOIN c USING (topic, "partition", "offset"), n)
SELECT *, old_type IS DISTINCT FROM new_type AS changed FROM r"""
