"""Partial dependence: how a model's attack probability answers to one feature at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import resolve_feature
from flowsight.operators.linear import LinearModel
from flowsight.operators.ranking import running_sums
from flowsight.operators.trees import TreeModel
from flowsight.plans.inputs import clean_table, linear_model, tree_model
from flowsight.session import cut_lineage, ship_package

STEPS = 10

Predict = Callable[[np.ndarray], np.ndarray]


def cut_points(rows: DataFrame, features: list[str], steps: int = STEPS) -> dict[str, list[float]]:
    """The different quantiles of each feature: smallest values with at least q / ``steps`` of the rows at or below.

    Exact, from running counts over the distinct values.  At most ``steps`` + 1 values a feature.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), resolve_feature(rows, f).cast("double").alias("value")) for f in features]))
    counts = cut_lineage(rows.select(pairs).groupBy("feature", "value").agg(F.count("*").alias("n")), "value-counts")
    below = running_sums(counts, ["value"], {"upto": F.col("n")}, ["feature"])
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    reached = below.join(F.broadcast(totals), "feature").select(
        "feature", "value", F.explode(F.sequence(F.lit(0), F.floor(F.col("upto") * steps / F.col("total")).cast("int"))).alias("q"))
    lowest = reached.groupBy("feature", "q").agg(F.min("value").alias("value"))
    found: dict[str, list[float]] = {f: [] for f in features}
    for r in lowest.select("feature", "value").distinct().orderBy("feature", "value").collect():
        found[r.feature].append(r.value)
    return found


def _logistic(model: LinearModel) -> Predict:
    intercept, terms = model.classes[1]
    weights = dict(terms)
    coefficients = np.array([weights[f] for f in model.features])

    def predict(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(intercept + x @ coefficients, -700, 700)))
    return predict


def _forest(model: TreeModel) -> Predict:
    trees = []
    for tree in model.trees:
        place, nodes = {n: i for i, n in enumerate(tree)}, list(tree.values())
        trees.append((place[0], np.array([-1 if n.is_leaf else model.features.index(n.feature) for n in nodes]),
                      np.array([0.0 if n.is_leaf else n.threshold for n in nodes]),
                      np.array([[i, i] if n.is_leaf else [place[n.left], place[n.right]] for i, n in enumerate(nodes)]),
                      np.array([n.value[1] if n.is_leaf else 0.0 for n in nodes])))

    def predict(x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root, asked, limit, below, value in trees:
            at = np.full(len(x), root)
            while (asked[at] >= 0).any():
                at = below[at, (x[rows, asked[at]] > limit[at]).astype(int)]
            total += value[at]
        return total / len(trees)
    return predict


def responses(rows: DataFrame, model: LinearModel | TreeModel, cuts: dict[str, list[float]]) -> DataFrame:
    """Mean attack probability of ``rows`` with one feature set to each of its ``cuts``, the others left as they are.

    Every batch of rows gives one partial sum per cut point, so only those sums are shuffled.
    """
    ship_package(rows.sparkSession)
    predict = _forest(model) if isinstance(model, TreeModel) else _logistic(model)
    features = model.features

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, found = batch.to_numpy(float), []
            for i, feature in enumerate(features):
                own = x[:, i].copy()
                for value in cuts[feature]:
                    x[:, i] = value
                    found.append((feature, value, float(predict(x).sum()), len(x)))
                x[:, i] = own
            yield pd.DataFrame(found, columns=["feature", "value", "total", "n"])

    inputs = rows.select(*[resolve_feature(rows, f).cast("double").alias(f) for f in features])
    parts = inputs.mapInPandas(sums, "feature string, value double, total double, n long")
    return parts.groupBy("feature", "value").agg((F.sum("total") / F.sum("n")).alias("probability")).select(
        F.lit(model.family).alias("family"), "feature", "value", "probability")


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """How the attack probability of each stored binary model answers to each of its features.

    A family whose stored model is missing or malformed has no rows.
    """
    models = []
    for family in ("LogR", "DT", "RF"):
        try:
            models.append(linear_model(spark, folder, "binary") if family == "LogR" else tree_model(spark, folder, "binary", family))
        except ValueError:
            continue
    rows = clean_table(spark, folder, "test_flows")
    cuts = cut_points(rows, sorted({f for m in models for f in m.features})) if models else {}
    found = spark.createDataFrame([], "family string, feature string, value double, probability double")
    for model in models:
        found = found.unionByName(responses(rows, model, cuts))
    return found
