"""Trained models of every kind: what they say, and why, against plain enumeration."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsight.operators.models import load_model, train
from flowsight.operators.trees import TreeModel, tree_attributions

FEATURES = ["dur", "rate", "sload", "dload"]


@pytest.fixture(scope="module")
def points(spark):
    """Made-up rows of three classes that overlap."""
    rng = np.random.default_rng(4)
    rows = [(i, int(c), *map(float, rng.normal(c, 1.2, 4).round(2))) for i, c in enumerate(rng.integers(0, 3, 300))]
    return spark.createDataFrame(rows, f"id long, y int, {', '.join(f + ' double' for f in FEATURES)}").persist()


def _stored(spark, points, tmp_path, task, family, **params):
    classes = ["0", "1"] if task == "binary" else ["a", "b", "c"]
    rows = points.where("y < 2") if task == "binary" else points
    train(rows, FEATURES, "y", task, family, classes, **params).save(str(tmp_path))
    return load_model(spark, str(tmp_path), task, family), rows


def _shapley(value, m):
    """Shapley values by the sum over all subsets."""
    phi = []
    for j in range(m):
        rest = [i for i in range(m) if i != j]
        phi.append(sum(factorial(n) * factorial(m - n - 1) / factorial(m) * (value({*s, j}) - value(set(s)))
                       for n in range(m) for s in combinations(rest, n)))
    return phi


@pytest.mark.parametrize("task", ["binary", "multiclass"])
def test_boosted_trees_explain_their_log_odds(spark, points, tmp_path, task):
    model, rows = _stored(spark, points, tmp_path, task, "XGB", rounds=4, max_depth=3)
    trees = model.boosted_trees(spark, str(tmp_path))
    phi = tree_attributions(rows, trees, ["id"]).groupBy("id", "class_index").agg((F.first("base") + F.sum("phi")).alias("sum"))
    said = model.margins(rows, ["id"]).select("id", F.posexplode("_m").alias("class_index", "margin"))
    both = phi.join(said, ["id", "class_index"])
    assert both.count() == rows.count() * len(model.classes)
    assert both.agg(F.max(F.abs(F.col("sum") - F.col("margin")))).first()[0] < 1e-9


def test_deep_trees_and_large_forests(spark):
    """A made-up forest of 50 chains, 25 splits deep, gives what a walk in Python gives."""
    rows, depth = [], 25
    for t in range(50):
        for i in range(depth):
            rows.append({"tree_id": t, "node_id": 2 * i, "feature": FEATURES[(i + t) % 4], "threshold": (i * 7 + t) % 11 / 10, "cover": 1.0,
                         "left_child": 2 * i + 1, "right_child": 2 * i + 2, "leaf_value": None})
            rows.append({"tree_id": t, "node_id": 2 * i + 1, "feature": None, "threshold": None, "cover": 1.0, "left_child": None, "right_child": None,
                         "leaf_value": [i / depth, 1 - i / depth]})
        rows.append({**rows[-1], "node_id": 2 * depth, "leaf_value": [1.0, 0.0]})
    model = TreeModel.from_rows("binary", "RF", rows)
    flows = spark.range(2000).select("id", *[((F.col("id") * (i + 3)) % 13 / 10).alias(f) for i, f in enumerate(FEATURES)])

    def walk(tree, row):
        node = tree[0]
        while not node.is_leaf:
            node = tree[node.left if row[node.feature] <= node.threshold else node.right]
        return node.value[1]

    for r in flows.withColumns({"both": model.probabilities(), "one": model.probability_of(1)}).collect():
        want = sum(walk(t, r) for t in model.trees) / 50
        assert r.both[1] == pytest.approx(want) == r.one and r.both[0] == pytest.approx(1 - want)
