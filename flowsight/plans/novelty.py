"""Live flows that are unlike anything in the training data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import decode_flow, resolve_feature
from flowsight.functions.messages import with_rejection
from flowsight.operators.neighbors import nearest_neighbours
from flowsight.operators.ranking import row_positions
from flowsight.plans.inputs import clean_table
from flowsight.schema import BINARY_FEATURES
from flowsight.session import cut_lineage
from flowsight.sources.tables import read_table

K = 5
#: Share of the known flows that count as familiar.
FAMILIAR = 0.99


def _reach(queries: DataFrame, known: DataFrame, columns: list[str], exclude: str | None = None) -> DataFrame:
    """(_key, distance) to the K-th nearest known flow; null where there are fewer."""
    near = nearest_neighbours(queries, known, columns, K, ["_key"], ["_id"], ref_id="_id", exclude_equal=exclude)
    return near.groupBy("_key").agg(F.sqrt(F.max(F.when(F.col("rank") == K, F.col("dist2")))).alias("distance"))


def unfamiliar(live: DataFrame, known: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` of every live flow with its ``distance`` to the known flows, and whether it is ``unfamiliar``.

    Features are scaled so that the known flows span 0 to 1; constant ones are left out.
    A flow is unfamiliar if it is further from its fifth nearest known flow than 99 % of the
    known flows are from theirs.  Both are null where fewer than five flows are known.
    """
    known = known.distinct()
    known = cut_lineage(known.select(F.xxhash64(*known.columns).alias("_id"), *[resolve_feature(known, f).cast("double").alias(f) for f in features]), "known-flows")
    spans = known.agg(*[F.min(f).alias(f"lo_{f}") for f in features], *[F.max(f).alias(f"hi_{f}") for f in features]).first().asDict()
    used = [f for f in features if spans[f"lo_{f}"] != spans[f"hi_{f}"]]

    def scaled(df: DataFrame) -> list:
        return [((resolve_feature(df, f).cast("double") - spans[f"lo_{f}"]) / (spans[f"hi_{f}"] - spans[f"lo_{f}"])).alias(f"_s{i}") for i, f in enumerate(used)]

    columns = [f"_s{i}" for i in range(len(used))]
    if not used:
        return live.select(*keep, F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("unfamiliar"))
    known = cut_lineage(known.select("_id", F.col("_id").alias("_key"), *scaled(known)), "scaled-flows")
    own = cut_lineage(_reach(known, known, columns, exclude="_key").where(F.col("distance").isNotNull()), "known-distances")
    last = math.ceil(FAMILIAR * own.count()) - 1
    limit = row_positions(own, ["distance", "_key"], out="_pos").where(F.col("_pos") == last).first()
    # flows with equal features are searched once
    asked = cut_lineage(live.select(*keep, *scaled(live)).withColumn("_key", F.xxhash64(*columns)), "live-flows")
    found = _reach(asked.select("_key", *columns).dropDuplicates(["_key"]), known, columns)
    return asked.join(found, "_key", "left").select(*keep, "distance", (F.col("distance") > F.lit(limit and limit.distance).cast("double")).alias("unfamiliar"))


def flag_unfamiliar_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flag valid live messages whose flow no model's verdict can be trusted on."""
    position = ["topic", "partition", "offset"]
    valid = with_rejection(read_table(spark, folder, "flow_messages").select(*position, "value")).where(F.col("reason").isNull())
    live = valid.select(*position, decode_flow(F.col("value")).alias("r")).select(*position, "r.*")
    return unfamiliar(live, clean_table(spark, folder, "train_flows"), BINARY_FEATURES, position)
