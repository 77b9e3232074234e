"""Verdicts for flow messages that validation drops although the models could read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import decode_flow, encode_json, indicator_columns, verdict_columns
from flowsight.functions.messages import with_rejection
from flowsight.operators.linear import LinearModel
from flowsight.operators.prepare import tag_models
from flowsight.plans.inputs import linear_model
from flowsight.schema import INDICATORS, INTEGER_FIELDS
from flowsight.session import cut_lineage, work_path
from flowsight.sources.kafka import TableTopic
from flowsight.sources.tables import read_table
from flowsight.streaming.scoring import SCORED_VALUE_COLUMNS, with_verdict

#: Text of a number, as JSON writes it.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
POSITION = ["topic", "partition", "offset"]
_SOURCES = {name: column for name, column, _ in INDICATORS}


def _all(tests: list[Column]) -> Column:
    return reduce(Column.__and__, tests, F.lit(True))


def rescue(messages: DataFrame, binary: LinearModel, multi: LinearModel) -> DataFrame:
    """Score every message that is a JSON object but no valid flow, as far as its features can be read.

    A numeric feature can be read if its field is a finite number, or text of one; an
    indicator, if its field is text.  ``unreadable`` lists the other features of the two
    models.  ``predictions`` is null if the binary model lacks a feature, ``type`` also if
    the attack-type model does.  ``key`` and ``value`` are the scored record: numbers
    written as text are numbers there, and fields without a usable value are left out.
    """
    features = sorted({*binary.features, *multi.features})
    fields = sorted({_SOURCES.get(f, f) for f in features})
    texts = {_SOURCES[f] for f in features if f in _SOURCES}
    dropped = with_rejection(messages.select(*POSITION, "value")).where("reason <> 'not_json'")
    # read as text, a field keeps what was written, whether or not it was quoted
    written = F.from_json(F.col("value").cast("string"), ", ".join(f"`{f}` {'variant' if f in texts else 'string'}" for f in fields))
    rows = dropped.select(*POSITION, decode_flow(F.col("value")).alias("r"), written.alias("w")).select(*POSITION, "r.*", "w")

    def number(field: str) -> Column:
        value = F.when(F.col(f"w.{field}").rlike(NUMBER), F.col(f"w.{field}").try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    read = rows.withColumns({f"_{f}": F.when(F.schema_of_variant(f"w.{f}") == "STRING", F.try_variant_get(F.col(f"w.{f}"), "$", "string"))
                             if f in texts else number(f) for f in fields}).drop("w")
    readable = {f: F.col(f"_{_SOURCES.get(f, f)}").isNotNull() for f in features}
    flows = (read.withColumn("unreadable", F.array_compact(F.array(*[F.when(~readable[f], F.lit(f)) for f in features])))
             .withColumns({f"_{m.task}": _all([readable[f] for f in m.features]) for m in (binary, multi)})
             .withColumns({f: F.col(f"_{f}") for f in fields}).withColumns(indicator_columns()))
    scored = with_verdict(with_verdict(flows, binary, "predictions"), multi, "predictions_multi")
    scored = tag_models(scored, binary.family, multi.family).withColumns({
        "predictions": F.when(F.col(f"_{binary.task}"), F.col("predictions")),
        "predictions_multi": F.when(F.col(f"_{multi.task}"), F.col("predictions_multi"))})
    kind = F.when(F.col("predictions").isNotNull(), verdict_columns(F.col("predictions"), F.col("predictions_multi"))["type"])
    whole = {f: F.when(F.col(f) == F.floor(f), F.col(f).try_cast("long")) for f in fields if f in INTEGER_FIELDS}
    return scored.withColumn("type", kind).withColumns(whole).select(
        *POSITION, "unreadable", "predictions", "type", F.col("id").cast("string").alias("key"), encode_json(SCORED_VALUE_COLUMNS).alias("value"))


def score_dropped_flows(spark: SparkSession, folder: str, result_topic=None) -> DataFrame:
    """Give dropped flow messages a verdict where the stored logistic models can read their features.

    The scored records go to ``result_topic``, by default a file-backed topic in the shared folder.
    """
    found = cut_lineage(rescue(read_table(spark, folder, "flow_messages"), linear_model(spark, folder, "binary"),
                               linear_model(spark, folder, "multiclass")), "rescued")
    topic = result_topic or TableTopic(work_path(spark, "rescued-topic"))
    topic.publish(found.where(F.col("predictions").isNotNull()).select("key", "value"), 0)
    return found.drop("key", "value")
