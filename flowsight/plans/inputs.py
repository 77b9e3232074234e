"""Shared inputs of the jobs: clean flow tables, attack rows, stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators.linear import LinearModel, feature_means, load_linear_model
from flowsight.operators.models import Model, load_model
from flowsight.operators.prepare import clean_flows, trimmed_attack
from flowsight.operators.trees import TreeModel, load_tree_model
from flowsight.schema import ATTACK_NAMES
from flowsight.sources.tables import read_table


def clean_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Clean rows of a labelled flow table (see :func:`clean_flows`)."""
    return clean_flows(read_table(spark, folder, name))


def clean_attacks(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Clean attack rows (label 1) with ``attack`` = trimmed attack category."""
    return (clean_table(spark, folder, name).where(F.col("label") == 1)
            .withColumn("attack", trimmed_attack()))


def served_attack_index(column: str = "attack"):
    """Index of a trimmed attack name in the served class list; null if absent."""
    return F.array_position(F.array(*[F.lit(n) for n in ATTACK_NAMES]), F.col(column)) - 1


def served_attack_rows(spark: SparkSession, folder: str, name: str = "test_flows") -> DataFrame:
    """Clean attack rows whose trimmed category is a served class, with ``actual``."""
    return (clean_attacks(spark, folder, name)
            .withColumn("actual", served_attack_index().cast("int"))
            .where(F.col("actual") >= 0))


def tree_model(spark: SparkSession, folder: str, task: str, family: str) -> TreeModel:
    return load_tree_model(read_table(spark, folder, "tree_nodes"), task, family)


def linear_model(spark: SparkSession, folder: str, task: str) -> LinearModel:
    return load_linear_model(read_table(spark, folder, "linear_terms"), task)


def record_serving(spark: SparkSession, root: str, task: str, contender: str) -> None:
    """Let the ``retrained`` or the ``stored`` model of ``task`` serve from now on.  Earlier records stay."""
    entry = spark.createDataFrame([(task, contender)], "task string, contender string").withColumn("since", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{root}/serving")


def promoted_model(spark: SparkSession, root: str, task: str) -> LinearModel | Model:
    """The model of ``task`` that the last record below ``root`` lets serve."""
    last = spark.read.parquet(f"{root}/serving").where(F.col("task") == task).orderBy(F.desc("since")).first()
    if last is None:
        raise ValueError(f"no record of a serving model for task={task}")
    return load_model(spark, root, task, "RF") if last.contender == "retrained" else load_linear_model(spark.read.parquet(f"{root}/stored"), task)


def served_model(spark: SparkSession, folder: str, task: str, family: str,
                 models: str | None = None) -> TreeModel | LinearModel | Model:
    """A model to score flows with: a trained one from the store ``models``, or else
    the one that the tables of ``folder`` hold.  The family ``promoted`` names the one
    that retraining lets serve."""
    if models is not None and family == "promoted":
        return promoted_model(spark, models, task)
    if models is not None:
        return load_model(spark, models, task, family)
    return linear_model(spark, folder, task) if family == "LogR" else tree_model(spark, folder, task, family)


def training_means(spark: SparkSession, folder: str, features: list[str],
                   attacks_only: bool = False) -> dict[str, float]:
    """Background means over clean training rows (repeats counted)."""
    df = clean_table(spark, folder, "train_flows")
    if attacks_only:
        df = df.where(F.col("label") == 1)
    return feature_means(df, features)
