"""Stored tree models: scoring with native expressions and path-dependent
Shapley attributions.

A tree model arrives as a node table (one row per node: feature, threshold,
children, cover, leaf class probabilities).  It is model-sized, so it is
collected once and becomes constant arrays, through which rows walk level by level:
scoring stays in the JVM, whatever the depth of the trees.

Attributions follow the path-dependent tree explanation (Lundberg et al.,
2020).  For one leaf with path features D, the value of a coalition S is the
leaf value times the product, over features j in D, of o_j (the row follows
every split on j) when j is in S and z_j (the product of the cover shares of
those splits) otherwise.  That product game has a closed-form Shapley value,
summed over leaves; it is evaluated with NumPy over whole Arrow batches inside
``mapInPandas``, so Spark partitions the rows and broadcasts only the tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.columns import feature_column, resolve_feature
from flowsight.session import ship_package


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    cover: float
    value: list[float] | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None and self.left is None and self.right is None


def _literal(values: list, kind: str) -> Column:
    """A constant array; as one string it reaches the JVM in a single call."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def _depth(tree: dict[int, Node]) -> int:
    """Splits on the longest way from the root to a leaf."""
    deepest, level = -1, [0]
    while level:
        deepest, level = deepest + 1, [c for n in level if not tree[n].is_leaf for c in (tree[n].left, tree[n].right)]
    return deepest


@dataclass
class TreeModel:
    """One tree or an averaged ensemble of trees over named features."""

    task: str
    family: str
    trees: list[dict[int, Node]]
    n_classes: int
    features: list[str] = field(default_factory=list)

    @staticmethod
    def from_rows(task: str, family: str, rows) -> "TreeModel":
        by_tree: dict[int, dict[int, Node]] = {}
        for r in rows:
            node = Node(int(r["node_id"]), r["feature"],
                        None if r["threshold"] is None else float(r["threshold"]),
                        None if r["left_child"] is None else int(r["left_child"]),
                        None if r["right_child"] is None else int(r["right_child"]),
                        float(r["cover"]),
                        None if r["leaf_value"] is None else [float(v) for v in r["leaf_value"]])
            by_tree.setdefault(int(r["tree_id"]), {})[node.node_id] = node
        if not by_tree:
            raise ValueError(f"no stored tree model for task={task} family={family}")
        trees = [by_tree[t] for t in sorted(by_tree)]
        TreeModel._validate(task, family, trees)
        n_classes = max(len(n.value) for t in trees for n in t.values() if n.value is not None)
        feats: list[str] = []
        for t in trees:
            for nid in sorted(t):
                f = t[nid].feature
                if f is not None and f not in feats:
                    feats.append(f)
        return TreeModel(task, family, trees, n_classes, feats)

    @staticmethod
    def _validate(task: str, family: str, trees: list[dict[int, Node]]) -> None:
        """Reject a node table that does not describe complete binary trees."""
        problems = []
        for t_idx, tree in enumerate(trees):
            if 0 not in tree:
                problems.append(f"tree {t_idx} has no root node 0")
            for n in tree.values():
                internal = any(v is not None for v in (n.feature, n.left, n.right))
                if internal:
                    if n.feature is None or n.threshold is None or n.left is None or n.right is None:
                        problems.append(f"tree {t_idx} node {n.node_id} is an incomplete split")
                    elif n.left not in tree or n.right not in tree:
                        problems.append(f"tree {t_idx} node {n.node_id} names a missing child")
                elif not n.value:
                    problems.append(f"tree {t_idx} leaf {n.node_id} has no class probabilities")
        if problems:
            raise ValueError(f"stored tree model task={task} family={family} is corrupt: "
                             + "; ".join(problems))

    # ---- scoring -----------------------------------------------------------------

    def _over_leaves(self, columns: dict[str, Column] | None, body: Callable[[Column], Column]) -> Column:
        """``body`` of the array that holds, for each tree, the place of the leaf that a row reaches.

        A tree is five arrays over its nodes.  A row walks down one level at a time, so the
        expression is as small for a deep tree as for a flat one.
        """
        values = F.array(*[F.coalesce((columns or {}).get(f, feature_column(f)).cast("double"), F.lit(float("nan"))) for f in self.features])

        def leaf(tree: dict[int, Node], x: Column) -> Column:
            place = {n: i for i, n in enumerate(tree)}
            nodes = list(tree.values())
            asked = _literal([-1 if n.is_leaf else self.features.index(n.feature) for n in nodes], "int")
            limit = _literal([0.0 if n.is_leaf else n.threshold for n in nodes], "double")
            left, right = (_literal([0 if n.is_leaf else place[getattr(n, side)] for n in nodes], "int") for side in ("left", "right"))

            def step(at: Column, _: Column) -> Column:
                below = F.when(F.get(x, F.get(asked, at)) <= F.get(limit, at), F.get(left, at)).otherwise(F.get(right, at))
                return F.when(F.get(asked, at) < 0, at).otherwise(below)

            return F.aggregate(F.sequence(F.lit(0), F.lit(_depth(tree))), F.lit(place[0]), step)

        # one-element arrays compute the features once for all trees, and the leaves once for all classes
        leaves = F.element_at(F.transform(F.array(values), lambda x: F.array(*[leaf(t, x) for t in self.trees])), 1)
        return F.element_at(F.transform(F.array(leaves), body), 1)

    def _mean(self, class_index: int, leaves: Column) -> Column:
        parts = [F.get(_literal([n.value[class_index] if n.is_leaf else 0.0 for n in t.values()], "double"), F.get(leaves, F.lit(i)))
                 for i, t in enumerate(self.trees)]
        return reduce(lambda a, b: a + b, parts) / F.lit(float(len(parts)))

    def probability_of(self, class_index: int, columns: dict[str, Column] | None = None) -> Column:
        """Mean over trees of the leaf probability of one class, as a double."""
        return self._over_leaves(columns, lambda leaves: self._mean(class_index, leaves))

    def probabilities(self, columns: dict[str, Column] | None = None) -> Column:
        """Array of class probabilities averaged over the trees."""
        return self._over_leaves(columns, lambda leaves: F.array(*[self._mean(c, leaves) for c in range(self.n_classes)]))

    @staticmethod
    def predicted(probabilities: Column) -> Column:
        """Index of the largest probability, the lowest index on ties, as a double."""
        return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("double")

    # ---- attribution -------------------------------------------------------------

    def _leaf_paths(self):
        """Per tree, per leaf: value vector and, per distinct path feature, the
        list of (threshold, goes_left) conditions and the product of cover shares."""
        out = []
        for tree in self.trees:
            leaves = []
            stack = [(0, [])]
            while stack:
                nid, path = stack.pop()
                node = tree[nid]
                if node.is_leaf:
                    feats: dict[str, dict] = {}
                    for feat, thr, left, share in path:
                        d = feats.setdefault(feat, {"conds": [], "z": 1.0})
                        d["conds"].append((thr, left))
                        d["z"] *= share
                    leaves.append((np.asarray(node.value, dtype=float), feats))
                    continue
                parent = node.cover
                for child, left in ((node.left, True), (node.right, False)):
                    share = tree[child].cover / parent if parent else 0.0
                    stack.append((child, path + [(node.feature, node.threshold, left, share)]))
            out.append(leaves)
        return out

    def shap_arrays(self, x: dict[str, np.ndarray], n_rows: int):
        """Return (phi[class, feature, row], base[class], output[class, row])."""
        k, feats = self.n_classes, self.features
        fidx = {f: i for i, f in enumerate(feats)}
        phi = np.zeros((k, len(feats), n_rows))
        base = np.zeros(k)
        out = np.zeros((k, n_rows))
        for leaves in self._leaf_paths():
            for value, pf in leaves:
                names = list(pf)
                d = len(names)
                o = []
                z = []
                for f in names:
                    ok = np.ones(n_rows, dtype=bool)
                    for thr, left in pf[f]["conds"]:
                        ok &= (x[f] <= thr) if left else ~(x[f] <= thr)
                    o.append(ok.astype(float))
                    z.append(pf[f]["z"])
                reach = np.prod(o, axis=0) if d else np.ones(n_rows)
                out += value[:, None] * reach[None, :]
                base += value * (np.prod(z) if d else 1.0)
                w = [factorial(s) * factorial(d - 1 - s) / factorial(d) for s in range(d)]
                for i, f in enumerate(names):
                    # coefficients of prod_{j != i} (z_j + o_j t), over rows
                    coef = [np.ones(n_rows)]
                    for j in range(d):
                        if j == i:
                            continue
                        nxt = [c * z[j] for c in coef] + [np.zeros(n_rows)]
                        for s, c in enumerate(coef):
                            nxt[s + 1] = nxt[s + 1] + c * o[j]
                        coef = nxt
                    e = sum(w[s] * coef[s] for s in range(d))
                    phi[:, fidx[f], :] += value[:, None] * ((o[i] - z[i]) * e)[None, :]
        t = float(len(self.trees))
        return phi / t, base / t, out / t


def load_tree_model(nodes: DataFrame, task: str, family: str) -> TreeModel:
    """Collect one stored model from a node table (model-sized, filtered at the scan)."""
    rows = (nodes.where((F.col("task") == task) & (F.col("family") == family))
            .dropDuplicates(["task", "family", "tree_id", "node_id"]).collect())
    return TreeModel.from_rows(task, family, rows)


def tree_attributions(df: DataFrame, model: TreeModel, key_cols: list[str],
                      classes: list[int] | None = None, class_col: str | None = None,
                      class_out: str = "class_index") -> DataFrame:
    """Long attribution table: key columns, class, feature, value, phi, base.

    ``classes`` lists the classes to explain for every row; ``class_col`` instead
    names a column holding the one class to explain per row.
    """
    ship_package(df.sparkSession)
    feats = model.features
    sel = df.select(*[F.col(c) for c in key_cols],
                    *([F.col(class_col).cast("int").alias("_cls")] if class_col else []),
                    *[resolve_feature(df, f).cast("double").alias(f"_f{i}") for i, f in enumerate(feats)])
    key_fields = [f for f in sel.schema.fields if f.name in key_cols]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    schema += f", `{class_out}` int, feature string, value double, phi double, base double"
    wanted = list(range(model.n_classes)) if classes is None else list(classes)

    def explain(batches):
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            x = {f: pdf[f"_f{i}"].to_numpy(dtype=float) for i, f in enumerate(feats)}
            phi, base, _ = model.shap_arrays(x, n)
            frames = []
            cls_list = [None] if class_col else wanted
            for c in cls_list:
                if class_col:
                    cls = pdf["_cls"].to_numpy()
                    valid = (cls >= 0) & (cls < model.n_classes)
                    cidx = np.where(valid, cls, 0)
                for i, f in enumerate(feats):
                    part = {k: pdf[k].to_numpy() for k in key_cols}
                    if class_col:
                        part[class_out] = cls
                        part["phi"] = phi[cidx, i, np.arange(n)]
                        part["base"] = base[cidx]
                    else:
                        part[class_out] = np.full(n, c)
                        part["phi"] = phi[c, i, :]
                        part["base"] = np.full(n, base[c])
                    part["feature"] = np.full(n, f, dtype=object)
                    part["value"] = x[f]
                    frame = pd.DataFrame(part)
                    if class_col:
                        frame = frame[valid]
                    frames.append(frame)
            res = pd.concat(frames, ignore_index=True)
            res[class_out] = res[class_out].astype("int32")
            yield res[[f.name for f in key_fields] + [class_out, "feature", "value", "phi", "base"]]

    return sel.mapInPandas(explain, schema)


def base_values(model: TreeModel) -> list[float]:
    """Expected output per class: cover-weighted mean leaf value, averaged over trees."""
    _, base, _ = model.shap_arrays({f: np.zeros(1) for f in model.features}, 1)
    return [float(b) for b in base]
