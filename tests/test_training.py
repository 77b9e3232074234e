"""Trainers, model store, studies and explainer background: quality laws,
round trips and brute-force checks."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowsight.operators import models
from flowsight.operators.models import StoredModel, _estimator, train
from flowsight.plans import training as T
from flowsight.plans.inputs import clean_table
from flowsight.schema import BINARY_FEATURES


def _majority_share(rows):
    vals = list(rows)
    return max(vals.count(v) for v in set(vals)) / len(vals)


@pytest.mark.parametrize("family", ["DT", "RF", "XGB", "LogR", "MLP"])
def test_binary_trainers(spark, small, tmp_path, family):
    root = str(tmp_path / "models")
    model = T.fit_binary(spark, small, family, root)
    test = clean_table(spark, small, "test_flows")
    out = {r.id: r for r in T.score_binary(model, test).collect()}
    labels = {r.id: r.label for r in test.select("id", "label").collect()}
    acc = sum(labels[i] == r.predictions for i, r in out.items()) / len(out)
    assert acc > _majority_share(labels.values())
    for r in out.values():
        assert 0.0 <= r.probability <= 1.0
        assert (r.predictions == 1.0) == (r.probability > 0.5)
    again = StoredModel.load(spark, root, "binary", family)
    assert again.features == BINARY_FEATURES
    shuffled = test.select(*reversed(test.columns))
    back = {r.id: (r.predictions, r.probability) for r in T.score_binary(again, shuffled).collect()}
    assert back == {i: (r.predictions, r.probability) for i, r in out.items()}


@pytest.mark.parametrize("family", ["DT", "RF"])
def test_growing_trees_are_not_sent_with_every_step(spark, family):
    rows = spark.range(40).selectExpr("double(id) x", "id % 2 y")
    model = train(rows, ["x"], "y", "binary", family, ["0", "1"], trees=2)
    assert model.pipeline.stages[-1].getCacheNodeIds()


def test_large_forests_are_fitted_and_scored_in_groups(spark, tmp_path, monkeypatch):
    """No fit grows more than a few trees when there are many rows, and the stored groups score as one forest."""
    rows = spark.range(300).selectExpr("id", "double(id % 50) x", "double(id % 7) z", "(int(id % 50 > 20) + int(id % 50 > 35) + int(hash(id) % 6 = 0)) % 3 y").localCheckpoint()
    monkeypatch.setattr(models, "FOREST_ROWS", 900)
    forest = train(rows, ["x", "z"], "y", "multiclass", "RF", ["a", "b", "c"], trees=8)
    assert forest.groups == [3, 3, 2]
    forest.save(str(tmp_path))
    again = models.load_model(spark, str(tmp_path), "multiclass", "RF")
    assert (again.groups, again.features, again.classes) == (forest.groups, forest.features, forest.classes)
    groups = [PipelineModel.load(f"{again.path}/{i}") for i in range(3)]
    trees = [t for g in groups for t in g.stages[-1].trees]
    assert len(trees) == 8 and len({t.toDebugString.split("\n", 1)[1] for t in trees}) > 3
    found = {r.id: list(r._p) for r in again.probabilities(rows, ["id"]).collect()}
    parts = [{r.id: r.probability.toArray() for r in g.transform(rows.selectExpr("id", "x _f0", "z _f1")).collect()} for g in groups]
    assert all(np.allclose(p, (3 * parts[0][i] + 3 * parts[1][i] + 2 * parts[2][i]) / 8) for i, p in found.items())
    scored = again.score(rows, ["id", "y"]).collect()
    assert len(scored) == 300 and sum(r.y == r.predictions for r in scored) > 225


@pytest.mark.parametrize("family", ["XGB", "LogR"])
def test_all_attack_types_are_fitted_at_once(spark, family):
    estimator, one_vs_rest, _ = _estimator(family, 9, 7, 100, {})
    assert one_vs_rest and estimator.getParallelism() >= 9


@pytest.mark.parametrize("family", ["DT", "RF", "MLP"])
def test_multiclass_trainers(spark, small, tmp_path, family):
    root = str(tmp_path / "models")
    model = T.fit_multiclass(spark, small, family, root)
    test = clean_table(spark, small, "test_flows").where("label = 1")
    out = T.score_multiclass(model, test).collect()
    truth = {r.id: r.attack_cat.strip() for r in test.select("id", "attack_cat").collect()}
    acc = sum(truth[r.id] == r.attack_cat for r in out) / len(out)
    assert acc > _majority_share(truth.values())
    probs = model.probabilities(test, ["id"]).collect()
    assert all(abs(sum(r._p) - 1.0) < 1e-9 for r in probs)
    again = StoredModel.load(spark, root, "multiclass", family)
    assert again.classes == model.classes
    assert sorted(map(tuple, T.score_multiclass(again, test).collect())) == sorted(map(tuple, out))


def test_linear_threshold_is_least_squares(spark, small):
    rows = clean_table(spark, small, "train_flows").collect()
    x = np.array([[r[f] if not f.startswith("state_") else float(r.state == f[6:]) for f in BINARY_FEATURES]
                  for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    test = clean_table(spark, small, "test_flows").collect()
    xt = np.array([[1.0] + [r[f] if not f.startswith("state_") else float(r.state == f[6:])
                            for f in BINARY_FEATURES] for r in test])
    expected = sorted(zip([r.id for r in test], (xt @ beta).round(6)))
    got = sorted((r.id, round(r.score, 6)) for r in T.train_linear_threshold(spark, small).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert np.allclose([g[1] for g in got], [e[1] for e in expected], atol=1e-5)
