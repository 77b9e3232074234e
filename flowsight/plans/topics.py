"""Jobs over the broker topics: raw flow messages, scored results and
explanation requests."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions.columns import as_class_index, decode_flow, verdict_columns
from flowsight.functions.messages import parse_scored, with_rejection
from flowsight.operators.linear import linear_attributions_by_class, load_linear_model
from flowsight.operators.ranking import positions_across
from flowsight.operators.trees import load_tree_model, tree_attributions
from flowsight.plans.inputs import training_means
from flowsight.schema import FLOW_COLUMNS
from flowsight.session import cut_lineage, work_path
from flowsight.sources.tables import read_table

log = logging.getLogger(__name__)

RECORD_KEYS = ["partition", "offset"]
ATTRIBUTIONS = ("partition int, offset bigint, task string, class_index int, feature string, "
                "value double, phi double, base double")
UNEXPLAINED = "partition int, offset bigint, task string, family string, class_index int, reason string"


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Typed flow columns beside topic position and broker time."""
    return (messages.select("partition", "offset", "timestamp", decode_flow(F.col("value")).alias("r"))
            .select("partition", "offset", "timestamp", *[F.col(f"r.{c}").alias(c) for c in FLOW_COLUMNS]))


def decode_flow_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every raw flow message into the 43 typed flow fields."""
    return decode_payloads(read_table(spark, folder, "flow_messages"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid flow messages with the first reason they fail validation."""
    return (with_rejection(messages.select("partition", "offset", "value"))
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", F.col("value").cast("string").alias("value")))


def quarantine_flow_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write raw flow messages that fail validation, each with its reason, to a
    table of their own (``out``, a folder that does not exist yet) and return it."""
    table = out or work_path(spark, "quarantine")
    quarantine(read_table(spark, folder, "flow_messages")).write.parquet(table)
    return spark.read.parquet(table)


def with_scored(messages: DataFrame) -> DataFrame:
    """Add ``s``, the parsed scored record, to result-topic messages."""
    return messages.withColumn("s", parse_scored(F.col("value")))


def decode_verdicts_of(messages: DataFrame) -> DataFrame:
    scored = with_scored(messages)
    v = verdict_columns(F.col("s.predictions"), F.col("s.predictions_multi"))
    return scored.select("partition", "offset", v["is_anomaly"].alias("is_anomaly"), v["type"].alias("type"))


def decode_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each result-topic record as a readable verdict: YES/NO and the attack type."""
    return decode_verdicts_of(read_table(spark, folder, "scored_messages"))


def verdicts_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Result-topic verdicts counted by the model tags that produced them,
    with the first and last broker time of each group."""
    scored = with_scored(read_table(spark, folder, "scored_messages"))
    v = verdict_columns(F.col("s.predictions"), F.col("s.predictions_multi"))
    return (scored.groupBy(F.col("s.model_bin").alias("model_bin"), F.col("s.model_mult").alias("model_mult"),
                           v["is_anomaly"].alias("is_anomaly"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def attack_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and scorer tags, how anomalous verdicts split over attack
    types: count and share of the day's anomalies under those tags.  A shift in
    shares right after a tag change points at the new model."""
    scored = with_scored(read_table(spark, folder, "scored_messages"))
    v = verdict_columns(F.col("s.predictions"), F.col("s.predictions_multi"))
    counts = (scored.where(v["is_anomaly"] == "YES")
              .groupBy(F.to_date("timestamp").alias("day"), F.col("s.model_bin").alias("model_bin"),
                       F.col("s.model_mult").alias("model_mult"), v["type"].alias("type"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("day", "model_bin", "model_mult")  # over aggregated counts only
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def lookup_requested_records(spark: SparkSession, folder: str) -> DataFrame:
    """Logged scored records that explanation requests ask for, with their
    gap-free log id, request count and first request time."""
    scored = read_table(spark, folder, "scored_messages").select("topic", "partition", "offset", "value")
    requests = (read_table(spark, folder, "explain_requests")
                .groupBy("topic", "partition", "offset")
                .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")))
    # every record counts for the ids, but only requested ones carry their payload along
    marked = (scored.join(requests, ["topic", "partition", "offset"], "left")
              .withColumn("value", F.when(F.col("requests").isNotNull(), F.col("value").cast("string"))))
    return (positions_across(marked, "partition", ["offset"], out="log_id").where(F.col("requests").isNotNull())
            .select("topic", "partition", "offset", "log_id", "value", "requests", "first_requested_at"))


class StoredModels:
    """Every stored tree and logistic model, with training means for the
    logistic background, loaded once (all model-sized).

    ``malformed`` names the models whose node table is corrupt; see
    :func:`unexplained_verdicts` for the records that need them."""

    def __init__(self, spark: SparkSession, folder: str):
        nodes = read_table(spark, folder, "tree_nodes")
        terms = read_table(spark, folder, "linear_terms")
        self.trees, self.malformed = {}, []
        for r in nodes.select("task", "family").distinct().collect():
            try:
                self.trees[(r.task, r.family)] = load_tree_model(nodes, r.task, r.family)
            except ValueError as error:
                log.warning("%s", error)
                self.malformed.append((r.task, r.family))
        self.linear = {(r.task, r.family): load_linear_model(terms, r.task, r.family)
                       for r in terms.select("task", "family").distinct().collect()}
        feats = sorted({f for m in self.linear.values() for f in m.features})
        self.means = training_means(spark, folder, feats) if feats else {}

    def classes(self) -> dict[tuple[str, str], list[int]]:
        """The classes that each model can explain."""
        known = {name: list(range(model.n_classes)) for name, model in self.trees.items()}
        for name, model in self.linear.items():
            known[name] = [0, 1] if set(model.classes) == {1} else sorted(model.classes)
        return known


def unexplained_verdicts(records: DataFrame, models: StoredModels) -> DataFrame:
    """The verdicts that :func:`explain_records` has no attributions for, one row
    each, with the model and class they name and the reason: ``model_missing``,
    ``model_malformed`` or ``class_unknown``."""
    s = F.col("s")

    def verdict(task: str, family: Column, index: Column) -> Column:
        return F.struct(F.lit(task).alias("task"), family.alias("family"), as_class_index(index).cast("int").alias("class_index"))

    binary = verdict("binary", s["model_bin"], s["predictions"])
    attack = verdict("multiclass", s["model_mult"], s["predictions_multi"])
    asked = records.select("partition", "offset", F.inline(
        F.when(as_class_index(s["predictions"]) == 1, F.array(binary, attack)).otherwise(F.array(binary))))

    def names(task: str, family: str) -> Column:
        return (F.col("task") == task) & (F.col("family") == family)

    reason = F.when(F.col("family").isNull(), F.lit("model_missing"))
    for name in models.malformed:
        reason = reason.when(names(*name), F.lit("model_malformed"))
    for name, classes in models.classes().items():
        reason = (reason.when(names(*name) & F.col("class_index").isin(classes), F.lit(None))
                  .when(names(*name), F.lit("class_unknown")))
    return asked.withColumn("reason", reason.otherwise(F.lit("model_missing"))).where(F.col("reason").isNotNull())


def warn_of_unexplained(unexplained: DataFrame, table: str) -> None:
    """Log how many verdicts in ``table`` were left without attributions, by reason."""
    for r in unexplained.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect():
        log.warning("%d verdicts have no attributions: %s (listed in %s)", r.n, r.reason, table)


def explain_records(records: DataFrame, models: StoredModels) -> DataFrame:
    """Attributions for scored records, from the stored model each record's tags
    name: always the binary verdict, and the attack class for anomalies.

    ``records`` holds ``partition``, ``offset`` and the parsed record ``s``.
    Records are split by tag with filters, explained per model family, and
    the parts are unioned: every step is narrow, no shuffle.
    """
    flat = records.select("partition", "offset", "s.*")
    classes = models.classes()
    parts = []
    for (task, family), model in list(models.trees.items()) + list(models.linear.items()):
        if task == "binary":
            sel = flat.where(F.col("model_bin") == family)
            cls = F.col("predictions")
        else:
            sel = flat.where((F.col("model_mult") == family) & (F.col("predictions").cast("long") == 1))
            cls = F.col("predictions_multi")
        sel = (sel.withColumn("_cls", as_class_index(cls).cast("int"))
               .where(F.col("_cls").isin(classes[(task, family)])))
        if (task, family) in models.trees:
            part = tree_attributions(sel, model, RECORD_KEYS, class_col="_cls")
        else:
            part = linear_attributions_by_class(sel, model, F.col("_cls"), models.means, RECORD_KEYS)
        parts.append(part.select("partition", "offset", F.lit(task).alias("task"), "class_index",
                                 "feature", "value", "phi", "base"))
    if not parts:
        return records.sparkSession.createDataFrame([], ATTRIBUTIONS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explain_requested_verdicts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Attributions of each requested scored record's verdicts, ranked by
    absolute size within (record, task).

    Verdicts that no stored model can explain are written with their reason to the
    table ``unexplained`` below ``out``, and counted in the log.
    """
    scored = read_table(spark, folder, "scored_messages")
    requests = read_table(spark, folder, "explain_requests").select("topic", "partition", "offset")
    asked = (scored.join(requests.distinct(), ["topic", "partition", "offset"], "left_semi")
             .select("partition", "offset", "value").distinct())
    records = cut_lineage(with_scored(asked).drop("value"), "requested-records")
    models = StoredModels(spark, folder)
    table = f"{out or work_path(spark, 'explain-requested')}/unexplained"
    unexplained_verdicts(records, models).write.parquet(table)
    warn_of_unexplained(spark.read.parquet(table), table)
    phi = explain_records(records, models)
    w = Window.partitionBy("partition", "offset", "task").orderBy(F.desc(F.abs("phi")), "feature")
    return phi.withColumn("rank", F.row_number().over(w).cast("int"))


def explain_force_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested record and task, its attributions in rank order with
    the running total from the base value: the path a force plot draws from the
    expected output to the record's output (``cumulative`` of the last row)."""
    phi = explain_requested_verdicts(spark, folder)
    w = (Window.partitionBy("partition", "offset", "task").orderBy("rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))  # a record's features only
    return phi.select("partition", "offset", "task", "class_index", "rank", "feature", "value", "phi",
                      "base", (F.col("base") + F.sum("phi").over(w)).alias("cumulative"))


# ---- reference SQL -----------------------------------------------------------------

DECODE_VERDICTS_SQL = """WITH s AS (SELECT "partition", "offset",
    TRY_CAST(TRY_CAST(json_extract(decode(value), '$.predictions') AS DOUBLE) AS BIGINT) AS p,
    TRY_CAST(TRY_CAST(json_extract(decode(value), '$.predictions_multi') AS DOUBLE) AS BIGINT) AS m
    FROM scored_messages)
SELECT "partition", "offset", CASE WHEN p = 1 THEN 'YES' ELSE 'NO' END AS is_anomaly,
    CASE WHEN p = 1 THEN ['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic','Reconnaissance',
    'Worms'][m + 1] ELSE '-' END AS type FROM s"""

VERDICTS_BY_MODEL_SQL = """WITH s AS (SELECT "timestamp",
    json_extract_string(decode(value), '$.model_bin') AS model_bin,
    json_extract_string(decode(value), '$.model_mult') AS model_mult,
    TRY_CAST(TRY_CAST(json_extract(decode(value), '$.predictions') AS DOUBLE) AS BIGINT) AS p
    FROM scored_messages)
SELECT model_bin, model_mult, CASE WHEN p = 1 THEN 'YES' ELSE 'NO' END AS is_anomaly, count(*) AS n,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen FROM s GROUP BY ALL"""

LOOKUP_REQUESTED_RECORDS_SQL = """WITH l AS (SELECT topic, "partition", "offset", decode(value) AS value,
    row_number() OVER (ORDER BY "partition", "offset") - 1 AS log_id FROM scored_messages),
r AS (SELECT topic, "partition", "offset", count(*) AS requests, min(requested_at) AS first_requested_at
    FROM explain_requests GROUP BY ALL)
SELECT topic, "partition", "offset", log_id, value, requests, first_requested_at
FROM l JOIN r USING (topic, "partition", "offset")"""

ATTACK_TYPE_DRIFT_SQL = """WITH s AS (SELECT CAST("timestamp" AS DATE) AS day,
    json_extract_string(decode(value), '$.model_bin') AS model_bin,
    json_extract_string(decode(value), '$.model_mult') AS model_mult,
    TRY_CAST(TRY_CAST(json_extract(decode(value), '$.predictions') AS DOUBLE) AS BIGINT) AS p,
    TRY_CAST(TRY_CAST(json_extract(decode(value), '$.predictions_multi') AS DOUBLE) AS BIGINT) AS m
    FROM scored_messages),
c AS (SELECT day, model_bin, model_mult, ['Analysis','Backdoor','DoS','Exploits','Fuzzers','Generic',
    'Reconnaissance','Worms'][m + 1] AS type, count(*) AS n FROM s WHERE p = 1 GROUP BY ALL)
SELECT day, model_bin, model_mult, type, n, n / sum(n) OVER (PARTITION BY day, model_bin, model_mult) AS share
FROM c"""
