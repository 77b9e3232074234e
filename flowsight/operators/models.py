"""Trained classifiers with a model store: MLlib families and nearest neighbours.

A stored model is a folder ``<root>/<task>/<family>/`` holding the fitted
``PipelineModel``, or the table of neighbours, and a one-row metadata table with
the ordered feature list and class names.  Features are bound by name: scoring derives indicators from
the raw columns when needed and ignores the input's column order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.columns import resolve_feature
from flowsight.operators.neighbors import nearest_neighbours
from flowsight.operators.trees import TreeModel
from flowsight.session import cut_lineage, work_path

#: Boosted log-odds are twice the weighted sum of the trees.
LOG_ODDS = 2.0
#: One-vs-rest models that are fitted at the same time; a single one rarely keeps a cluster busy.
PARALLEL_CLASSES = 16
#: Training rows times trees that are fitted at once: the trees of a fit are held in the
#: driver's memory, and a deep tree may have about as many nodes as rows.
FOREST_ROWS = 7_000_000


class Scorer:
    """Scoring shared by all trained models, which give class probabilities as ``_p``."""

    features: list[str]
    classes: list[str]

    def _inputs(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*[F.col(c) for c in keep],
                         *[resolve_feature(df, f).cast("double").alias(f"_f{i}")
                           for i, f in enumerate(self.features)])

    def probabilities(self, df: DataFrame, keep: list[str]) -> DataFrame:
        raise NotImplementedError

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` plus predictions (index of the largest probability, lowest on
        ties) and the probability of that class (binary: of class 1)."""
        p = self.probabilities(df, keep)
        pred = (F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1).cast("double")
        prob = F.col("_p")[1] if len(self.classes) == 2 else F.array_max(F.col("_p"))
        return p.select(*keep, pred.alias("predictions"), prob.alias("probability"))


def _write_meta(path: str, meta: dict) -> None:
    SparkSession.builder.getOrCreate().createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.json(f"{path}/meta")


@dataclass
class StoredModel(Scorer):
    task: str
    family: str
    features: list[str]
    classes: list[str]
    pipeline: PipelineModel
    one_vs_rest: bool = False
    raw_scale: float = 1.0  # margin multiplier before the logistic, per one-vs-rest model

    # ---- scoring -----------------------------------------------------------------

    def probabilities(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``_p``, the class probabilities as an array."""
        out = self.pipeline.transform(self._inputs(df, keep))
        if self.one_vs_rest:
            raw = vector_to_array("rawPrediction")
            p = F.transform(raw, lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(self.raw_scale) * m)))
            total = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
            probs = F.transform(p, lambda x: x / total)
        else:
            probs = vector_to_array("probability")
        return out.select(*keep, probs.alias("_p"))

    def margins(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``_m``: the log-odds of every class of a boosted model."""
        return self.pipeline.transform(self._inputs(df, keep)).select(
            *keep, F.transform(vector_to_array("rawPrediction"), lambda m: m * LOG_ODDS).alias("_m"))

    def network(self) -> Callable[[np.ndarray], np.ndarray]:
        """The fitted perceptron as a function from feature rows to class probabilities."""
        scaler, net = self.pipeline.stages[-2:]
        sizes, weights, layers = [len(self.features), *net.getLayers()[1:]], net.weights.toArray(), []
        for n, m in zip(sizes[:-1], sizes[1:], strict=True):
            layers.append((weights[: n * m].reshape(n, m), weights[n * m: n * m + m]))
            weights = weights[n * m + m:]
        mean, deviation = scaler.mean.toArray(), scaler.std.toArray()
        factor = np.where(deviation > 0, 1 / np.where(deviation > 0, deviation, 1), 0)

        def predict(rows: np.ndarray) -> np.ndarray:
            rows = (rows - mean) * factor
            for matrix, bias in layers[:-1]:
                rows = 1 / (1 + np.exp(-np.clip(rows @ matrix + bias, -700, 700)))
            rows = rows @ layers[-1][0] + layers[-1][1]
            rows = np.exp(rows - rows.max(axis=1, keepdims=True))
            return rows / rows.sum(axis=1, keepdims=True)
        return predict

    def boosted_trees(self, spark: SparkSession, root: str) -> TreeModel:
        """The stored trees of a boosted model; their mean is the log-odds of every class."""
        path, n = f"{root.rstrip('/')}/{self.task}/{self.family}/pipeline/stages", len(self.classes)
        models = [(f"{path}/*/model_{c}/data", c, m.treeWeights) for c, m in enumerate(self.pipeline.stages[-1].models)] \
            if self.one_vs_rest else [(f"{path}/*/data", 1, self.pipeline.stages[-1].treeWeights)]
        trees, rows = sum(len(w) for _, _, w in models), []
        for data, c, weights in models:
            for t in spark.read.parquet(data).select("treeID", "nodeData.*").collect():
                leaf, value = t.leftChild < 0, [0.0] * n
                value[c] = LOG_ODDS * weights[t.treeID] * t.prediction * trees
                if not self.one_vs_rest:
                    value[0] = -value[1]
                rows.append({"tree_id": c * trees + t.treeID, "node_id": t.id, "feature": None if leaf else self.features[t.split.featureIndex],
                             "threshold": None if leaf else t.split.leftCategoriesOrThreshold[0], "left_child": None if leaf else t.leftChild,
                             "right_child": None if leaf else t.rightChild, "cover": t.rawCount, "leaf_value": value if leaf else None})
        model = TreeModel.from_rows(self.task, self.family, rows)
        model.features = list(self.features)
        return model

    # ---- store -------------------------------------------------------------------

    def save(self, root: str) -> str:
        """Store under ``<root>/<task>/<family>``; an existing model there is kept
        and the save fails rather than replacing it."""
        path = f"{root.rstrip('/')}/{self.task}/{self.family}"
        self.pipeline.write().save(f"{path}/pipeline")
        _write_meta(path, {"task": self.task, "family": self.family, "features": self.features, "classes": self.classes,
                           "one_vs_rest": self.one_vs_rest, "raw_scale": self.raw_scale})
        return path

    @staticmethod
    def load(spark: SparkSession, root: str, task: str, family: str) -> "StoredModel":
        path = f"{root.rstrip('/')}/{task}/{family}"
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return StoredModel(meta["task"], meta["family"], meta["features"], meta["classes"],
                           PipelineModel.load(f"{path}/pipeline"), meta["one_vs_rest"], meta["raw_scale"])


@dataclass
class LargeForest(Scorer):
    """A random forest of more trees than the driver should hold at once.

    ``path`` holds a fitted pipeline for each group of trees; ``groups`` says how many
    trees each has.  Fitting, storing and scoring load one group at a time.
    """

    task: str
    features: list[str]
    classes: list[str]
    groups: list[int]
    path: str
    family: str = "RF"

    def probabilities(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``_p``, the mean class probabilities of all trees."""
        names = [f"_f{i}" for i in range(len(self.features))]
        rows = self._inputs(df, keep).withColumn("_p", F.array(*[F.lit(0.0)] * len(self.classes)))
        for i, trees in enumerate(self.groups):
            found = PipelineModel.load(f"{self.path}/{i}").transform(rows)
            part = F.transform(vector_to_array("probability"), lambda p: p * F.lit(trees / sum(self.groups)))
            share = F.zip_with("_p", part, lambda p, q: p + q)
            rows = cut_lineage(found.select(*[F.col(f"`{c}`") for c in keep], *names, share.alias("_p")), "forest-scores")
        return rows.drop(*names)

    def save(self, root: str) -> str:
        """Store under ``<root>/<task>/RF``; fails if a model is there."""
        path = f"{root.rstrip('/')}/{self.task}/{self.family}"
        for i in range(len(self.groups)):
            PipelineModel.load(f"{self.path}/{i}").write().save(f"{path}/groups/{i}")
        _write_meta(path, {"task": self.task, "family": self.family, "features": self.features, "classes": self.classes, "groups": self.groups})
        return path


@dataclass
class NeighbourModel(Scorer):
    """The vote of the ``k`` nearest training rows, by unscaled Euclidean distance.

    ``rows`` holds the training rows: ``_id``, class index ``_y`` and the features ``_f0``,
    ``_f1`` and so on.
    """

    task: str
    features: list[str]
    classes: list[str]
    rows: DataFrame
    k: int = 5
    family: str = "KNN"

    def probabilities(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``_p``, each class's share of the neighbours.

        Rows with equal features are searched once.
        """
        columns = [f"_f{i}" for i in range(len(self.features))]
        asked = df.select(*[F.col(f"`{c}`") for c in keep],
                          *[resolve_feature(df, f).cast("double").alias(c) for f, c in zip(self.features, columns, strict=True)]).withColumn("_q", F.xxhash64(*columns))
        near = nearest_neighbours(asked.select("_q", *columns).distinct(), self.rows, columns, self.k, ["_q"], ["_id", "_y"], ref_id="_id")
        shares = near.groupBy("_q").agg(F.array(*[F.count_if(F.col("nb__y") == c) / F.count("*") for c in range(len(self.classes))]).alias("_p"))
        return asked.join(shares, "_q").select(*[F.col(f"`{c}`") for c in keep], "_p")

    def save(self, root: str) -> str:
        """Store under ``<root>/<task>/KNN``; fails if a model is there."""
        path = f"{root.rstrip('/')}/{self.task}/{self.family}"
        self.rows.write.parquet(f"{path}/rows")
        _write_meta(path, {"task": self.task, "family": self.family, "features": self.features, "classes": self.classes, "k": self.k})
        return path


Model = StoredModel | LargeForest | NeighbourModel


def load_model(spark: SparkSession, root: str, task: str, family: str) -> Model:
    """A model of any family from the store."""
    path = f"{root.rstrip('/')}/{task}/{family}"
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    if "groups" in meta:
        return LargeForest(task, meta["features"], meta["classes"], meta["groups"], f"{path}/groups")
    if family != "KNN":
        return StoredModel.load(spark, root, task, family)
    return NeighbourModel(task, meta["features"], meta["classes"], spark.read.parquet(f"{path}/rows"), meta["k"])


def _estimator(family: str, n_classes: int, n_features: int, rows: int, params: dict):
    # deep trees: rows remember their node, else every step sends all trees grown so far from the driver
    if family == "DT":
        return DecisionTreeClassifier(cacheNodeIds=True, impurity=params.get("impurity", "gini"),
                                      maxDepth=params.get("max_depth", 25), maxBins=params.get("max_bins", 128),
                                      seed=params.get("seed", 123)), False, 1.0
    if family == "RF":
        return RandomForestClassifier(cacheNodeIds=True, numTrees=params.get("trees", 50), impurity=params.get("impurity", "gini"),
                                      featureSubsetStrategy="sqrt", maxDepth=params.get("max_depth", 20),
                                      maxBins=params.get("max_bins", 128), seed=params.get("seed", 123)), False, 1.0
    if family == "XGB":
        gbt = GBTClassifier(maxIter=params.get("rounds", 15), stepSize=params.get("step", 0.1),
                            maxDepth=params.get("max_depth", 5), maxBins=params.get("max_bins", 128),
                            seed=params.get("seed", 123))
        if n_classes == 2:
            return gbt, False, 1.0
        # boosted log-odds are twice the tree sum; one binary model per class
        return OneVsRest(classifier=gbt, parallelism=params.get("parallelism", PARALLEL_CLASSES)), True, 2.0
    if family == "LogR":
        # L1 with C = 1 on the summed loss equals regParam = 1 / (C n) on the mean loss
        c = params.get("C", 1.0)
        scheme = params.get("scheme", "one-vs-rest")
        lr = LogisticRegression(elasticNetParam=1.0 if params.get("penalty", "l1") == "l1" else 0.0,
                                regParam=1.0 / (c * max(rows, 1)), standardization=False,
                                maxIter=params.get("max_iter", 100),
                                family="multinomial" if scheme == "multinomial" else "auto")
        if n_classes == 2 or scheme == "multinomial":
            return lr, False, 1.0
        return OneVsRest(classifier=lr, parallelism=params.get("parallelism", PARALLEL_CLASSES)), True, 1.0
    if family == "MLP":
        hidden = list(params.get("hidden", (50, 50)))
        return MultilayerPerceptronClassifier(layers=[n_features, *hidden, n_classes],
                                              maxIter=params.get("max_iter", 200), seed=params.get("seed", 123),
                                              featuresCol="_scaled"), False, 1.0
    raise ValueError(f"unknown model family {family!r}")


def train(df: DataFrame, features: list[str], label: str, task: str, family: str,
          classes: list[str], **params) -> Model:
    """Fit one family on ``df`` (label: class index 0..K-1; KNN also reads ``id``) and return the stored form."""
    if family == "KNN":
        rows = df.select(F.col("id").alias("_id"), F.col(label).cast("int").alias("_y"),
                         *[resolve_feature(df, f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)])
        return NeighbourModel(task, list(features), list(classes), rows, params.get("k", 5))
    rows = df.count() if family in ("LogR", "RF") else 0
    est, ovr, scale = _estimator(family, len(classes), len(features), rows, params)
    staged = df.select(F.col(label).cast("double").alias("label"),
                       *[resolve_feature(df, f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)])
    stages = [VectorAssembler(inputCols=[f"_f{i}" for i in range(len(features))], outputCol="features")]
    if family == "MLP":
        stages.append(StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True))
    stages.append(est)
    if family == "RF" and rows * est.getNumTrees() > FOREST_ROWS:
        return _train_in_groups(staged, stages, math.ceil(rows * est.getNumTrees() / FOREST_ROWS), task, features, classes)
    model = Pipeline(stages=stages).fit(staged)
    return StoredModel(task, family, list(features), list(classes), model, ovr, scale)


def _train_in_groups(staged: DataFrame, stages: list, fits: int, task: str, features: list[str], classes: list[str]) -> LargeForest:
    """Fit the forest at the end of ``stages`` in so many fits of about as many trees each."""
    path, forest = work_path(staged.sparkSession, "forest"), stages[-1]
    trees, seed = forest.getNumTrees(), forest.getSeed()
    fits = min(fits, trees)
    groups = [trees // fits + (i < trees % fits) for i in range(fits)]
    for i, n in enumerate(groups):  # seeds far apart, as those of a fit's partitions follow one another
        part = forest.copy({forest.numTrees: n, forest.seed: seed + i * 1_000_003})
        Pipeline(stages=[*stages[:-1], part]).fit(staged).write().save(f"{path}/{i}")
    return LargeForest(task, list(features), list(classes), groups, path)


def class_column(labels: Column, classes: list[str]) -> Column:
    """Index of a class name in ``classes`` (-1 when unknown)."""
    return F.array_position(F.array(*[F.lit(c) for c in classes]), labels) - 1
