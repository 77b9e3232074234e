"""Attack episodes: the attacks that a sensor sees without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions.columns import decode_flow, indicator_columns
from flowsight.functions.messages import with_rejection
from flowsight.plans.inputs import linear_model
from flowsight.schema import ATTACK_NAMES
from flowsight.sources.tables import read_table
from flowsight.streaming.scoring import Model, with_verdict

PAUSE_MINUTES = 15


def attacks_of(messages: DataFrame, binary: Model, multi: Model) -> DataFrame:
    """(sensor, seen, attack) for each different attack flow among the valid messages.

    Messages with equal key and value are one flow, first seen at their earliest time.
    Only attacks are shuffled, and of their payloads only a digest.
    """
    valid = with_rejection(messages.select("key", "value", "timestamp")).where(F.col("reason").isNull())
    flows = (valid.select("key", "timestamp", F.sha2("value", 256).alias("_digest"), decode_flow(F.col("value")).alias("r"))
             .select("key", "timestamp", "_digest", "r.*").withColumns(indicator_columns()))
    attacks = with_verdict(with_verdict(flows, binary, "_attack").where("_attack = 1"), multi, "attack")
    return (attacks.groupBy("key", "_digest", "attack").agg(F.min("timestamp").alias("seen"))
            .select(F.col("key").cast("string").alias("sensor"), "seen", F.col("attack").cast("int").alias("attack")))


def episodes(attacks: DataFrame, names: list[str] = ATTACK_NAMES, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per episode of each sensor: first and last attack, attacks, and the most frequent type.

    A new episode starts after a pause of more than ``pause_minutes``.  Two attacks in the
    same slot of that length belong together whatever lies between them, so attacks are
    summed by slot first.  What is then ordered by sensor grows with the time covered, not
    with the number of attacks, however busy a sensor is.  ``names`` are in alphabetical
    order; the first one wins ties.  Attacks without a sensor share the sensor null.
    """
    pause = pause_minutes * 60_000_000
    micros = F.unix_micros("seen")
    counts = [F.count_if(F.col("attack") == i).alias(f"_n{i}") for i in range(len(names))]
    slots = attacks.groupBy("sensor", (micros - F.pmod(micros, F.lit(pause))).alias("_slot")).agg(
        F.min("seen").alias("started"), F.max("seen").alias("ended"), *counts)
    by_time = Window.partitionBy("sensor").orderBy("_slot")
    parted = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(by_time)) > pause
    numbered = slots.withColumn("_new", F.coalesce(parted, F.lit(False)).cast("long")).withColumn("_episode", F.sum("_new").over(by_time))
    sums = F.array(*[F.sum(f"_n{i}") for i in range(len(names))])
    found = numbered.groupBy("sensor", "_episode").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), sums.alias("_sums"))
    total: Column = F.aggregate("_sums", F.lit(0).cast("long"), lambda a, n: a + n)
    top = F.get(F.array(*[F.lit(n) for n in names]), (F.array_position("_sums", F.array_max("_sums")) - 1).cast("int"))
    return found.select("sensor", "started", "ended", total.alias("flows"), top.alias("top_type"))


def attack_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the attacks among the raw flow messages into episodes that an analyst can work through."""
    return episodes(attacks_of(read_table(spark, folder, "flow_messages"), linear_model(spark, folder, "binary"),
                               linear_model(spark, folder, "multiclass")))
