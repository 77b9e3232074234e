"""How far live traffic has moved from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import decode_flow
from flowsight.functions.messages import with_rejection
from flowsight.operators.ranking import running_sums
from flowsight.plans.inputs import clean_table
from flowsight.schema import FLOW_COLUMNS, NUMERIC_FIELDS, STRING_FIELDS
from flowsight.session import cut_lineage
from flowsight.sources.tables import read_table


def distances(train: DataFrame, live: DataFrame) -> DataFrame:
    """Distance of every flow field but ``id`` between two tables of complete flows.

    A number's distance is the largest gap between the shares of rows up to any value
    (Kolmogorov-Smirnov), a text's is half the summed gaps between the shares of each value.
    Values are counted before anything is shuffled.  Null when a table is empty.
    """
    def counted(names: list[str], kind: str) -> DataFrame:
        def long(df: DataFrame, own: int) -> DataFrame:
            pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast(kind).alias("x")) for n in names])
            return df.select(F.inline(pairs), F.lit(1 - own).alias("t"), F.lit(own).alias("l"))
        return long(train, 0).unionByName(long(live, 1)).groupBy("feature", "x").agg(F.sum("t").alias("t"), F.sum("l").alias("l"))

    sizes = train.agg(F.count("*").alias("train_rows")).crossJoin(live.agg(F.count("*").alias("live_rows")))  # one row each

    def gap(t: str, l: str):
        return F.abs(F.try_divide(F.col(t), F.col("train_rows")) - F.try_divide(F.col(l), F.col("live_rows")))

    numbers = running_sums(cut_lineage(counted([c for c in NUMERIC_FIELDS if c != "id"], "double"), "value-counts"),
                           ["x"], {"below_t": F.col("t"), "below_l": F.col("l")}, ["feature"])
    found = (numbers.crossJoin(F.broadcast(sizes)).groupBy("feature").agg(F.max(gap("below_t", "below_l")).alias("distance"))
             .unionByName(counted(STRING_FIELDS, "string").crossJoin(F.broadcast(sizes)).groupBy("feature").agg(
                 (F.sum(gap("t", "l")) / 2).alias("distance"))))
    fields = train.sparkSession.createDataFrame([(c,) for c in FLOW_COLUMNS if c != "id"], "feature string")
    return fields.crossJoin(F.broadcast(sizes)).join(F.broadcast(found), "feature", "left").select(
        "feature", "train_rows", "live_rows", "distance")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every flow field between clean training flows and valid live messages."""
    valid = with_rejection(read_table(spark, folder, "flow_messages").select("value")).where(F.col("reason").isNull())
    live = cut_lineage(valid.select(decode_flow(F.col("value")).alias("r")).select("r.*"), "live-flows")
    return distances(clean_table(spark, folder, "train_flows").select(*FLOW_COLUMNS), live)
