"""Episodes, dropped flows, partial dependence and retraining against plain Python over the same tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowsight.plans import dependence, dropped, episodes
from flowsight.plans.inputs import clean_table
from flowsight.schema import ATTACK_NAMES, FLOW_FIELDS


def _valid(flow: dict) -> bool:
    kinds = {"integer": int, "float": (int, float), "string": str}
    return all(isinstance(flow.get(n), kinds[k]) and not isinstance(flow[n], bool) and flow[n] == flow[n] for n, k in FLOW_FIELDS) and flow["service"] not in ("-", "")


def _object(value: bytes) -> dict | None:
    try:
        found = json.loads(value)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _models(folder: str):
    terms = pd.read_parquet(f"{folder}/linear_terms.parquet").drop_duplicates()
    return {task: {c: (g.intercept.iloc[0], dict(zip(g.feature, g.coefficient, strict=True))) for c, g in t.groupby("class_index")} for task, t in terms.groupby("task")}


def _number(flow: dict, feature: str) -> float | None:
    if feature == "state_INT":
        return float(flow["state"] == "INT") if isinstance(flow.get("state"), str) else None
    value = flow.get(feature)
    if isinstance(value, str) and not re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", value) or isinstance(value, bool) or value is None:
        return None
    return float(value) if math.isfinite(float(value)) else None


def _margins(model: dict, x: dict) -> dict[int, float]:
    return {c: intercept + sum(w * x[f] for f, w in weights.items()) for c, (intercept, weights) in model.items()}


def _type(model: dict, x: dict) -> str:
    margins = _margins(model, x)
    return ATTACK_NAMES[min(margins, key=lambda c: (-margins[c], c))]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_episodes_equal_a_plain_walk(spark, folder):
    models, seen = _models(folder), {}
    features = {f for m in models.values() for _, w in m.values() for f in w}
    for key, value, at in pd.read_parquet(f"{folder}/flow_messages.parquet", columns=["key", "value", "timestamp"]).itertuples(index=False):
        flow = _object(value)
        if flow and _valid(flow):
            x = {f: _number(flow, f) for f in features}
            if _margins(models["binary"], x)[1] > 0:
                at, known = at.to_pydatetime().replace(tzinfo=None), seen.get((key, value))
                seen[key, value] = (min(at, known[0]) if known else at, _type(models["multiclass"], x))
    expected, open_ones = [], {}
    for (key, _), (at, kind) in sorted(seen.items(), key=lambda item: item[1][0]):
        last = open_ones.get(key)
        if last is None or at - last[1] > timedelta(minutes=15):
            last = open_ones[key] = [at, at, []]
            expected.append((key, last))
        last[1] = at
        last[2].append(kind)
    expected = {(key and key.decode(), e[0], e[1], len(e[2]), min(Counter(e[2]).items(), key=lambda n: (-n[1], n[0]))[0]) for key, e in expected}
    got = episodes.attack_episodes(spark, folder).withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("started", "ended")}).collect()
    assert len(got) == len(expected)
    assert {(r[0], datetime.fromisoformat(r[1]), datetime.fromisoformat(r[2]), r[3], r[4]) for r in got} == expected


def test_a_pause_of_exactly_the_limit_joins(spark):
    base = "2026-03-02 00:{}:00"
    rows = [("a", base.format("01"), 1), ("a", base.format("16"), 0), ("a", base.format("31") + ".000001", 3), (None, base.format("02"), 2), (None, base.format("02"), 2)]
    frame = spark.createDataFrame(rows, "sensor string, seen string, attack int").withColumn("seen", F.to_timestamp("seen"))
    assert sorted((str(r.sensor), r.flows, r.top_type) for r in episodes.episodes(frame).collect()) == [
        ("None", 2, "DoS"), ("a", 1, "Exploits"), ("a", 2, "Analysis")]
    assert episodes.episodes(frame.limit(0)).count() == 0


def test_partial_dependence_equals_one_row_at_a_time(spark, small):
    rows = clean_table(spark, small, "test_flows").toPandas().assign(state_INT=lambda d: (d.state == "INT").astype(float))
    nodes = pd.read_parquet(f"{small}/tree_nodes.parquet").query("task == 'binary'")
    intercept, weights = _models(small)["binary"][1]

    def tree(family, x):
        total, trees = 0.0, nodes[nodes.family == family].groupby("tree_id")
        for _, t in trees:
            table = {n.node_id: n for n in t.itertuples()}
            node = table[0]
            while node.feature is not None:
                node = table[node.left_child if x[node.feature] <= node.threshold else node.right_child]
            total += node.leaf_value[1]
        return total / len(trees)

    score = {"LogR": lambda x: 1 / (1 + math.exp(-intercept - sum(w * x[f] for f, w in weights.items()))), "DT": lambda x: tree("DT", x), "RF": lambda x: tree("RF", x)}
    names = {"LogR": set(weights), **{f: set(nodes[nodes.family == f].feature.dropna()) for f in ("DT", "RF")}}
    got = dependence.partial_dependence(spark, small).collect()
    cuts = {f: {sorted(rows[f])[max(math.ceil(q * len(rows) / 10), 1) - 1] for q in range(11)} for f in set.union(*names.values())}
    assert sorted((r.family, r.feature, r.value) for r in got) == sorted((m, f, v) for m, own in names.items() for f in own for v in cuts[f])
    records = rows[sorted(set.union(*names.values()))].to_dict("records")
    for r in got[::12]:
        assert r.probability == pytest.approx(sum(score[r.family]({**x, r.feature: r.value}) for x in records) / len(records), abs=1e-9)
