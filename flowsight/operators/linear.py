"""Stored linear (logistic) models: margin, probability and attributions.

A model is a short list of (feature, coefficient) pairs per class plus an
intercept; it is collected once and compiled into a native expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.columns import feature_column, resolve_feature


@dataclass
class LinearModel:
    task: str
    family: str
    # class_index -> (intercept, [(feature, coefficient), ...] in position order)
    classes: dict[int, tuple[float, list[tuple[str, float]]]]

    @property
    def features(self) -> list[str]:
        seen: list[str] = []
        for _, terms in self.classes.values():
            for f, _ in terms:
                if f not in seen:
                    seen.append(f)
        return seen

    def margin(self, class_index: int, columns: dict[str, Column] | None = None) -> Column:
        intercept, terms = self.classes[class_index]
        expr = F.lit(intercept)
        for f, coef in terms:
            col = (columns or {}).get(f)
            expr = expr + F.lit(coef) * (col if col is not None else feature_column(f)).cast("double")
        return expr

    def base(self, class_index: int, means: dict[str, float]) -> float:
        intercept, terms = self.classes[class_index]
        return intercept + sum(coef * means[f] for f, coef in terms)


def load_linear_model(terms: DataFrame, task: str, family: str = "LogR") -> LinearModel:
    rows = (terms.where((F.col("task") == task) & (F.col("family") == family))
            .dropDuplicates(["task", "family", "class_index", "position"]).collect())
    if not rows:
        raise ValueError(f"no stored linear model for task={task} family={family}")
    classes: dict[int, tuple[float, list]] = {}
    for r in sorted(rows, key=lambda r: (r["class_index"], r["position"])):
        ci = int(r["class_index"])
        if ci not in classes:
            classes[ci] = (float(r["intercept"]), [])
        classes[ci][1].append((r["feature"], float(r["coefficient"])))
    return LinearModel(task, family, classes)


def logistic(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def feature_means(df: DataFrame, features: list[str]) -> dict[str, float]:
    """Background means of the features: one aggregate row, model-sized."""
    row = df.select(*[F.avg(feature_column(f).cast("double")).alias(f) for f in features]).first()
    return {f: float(row[f]) if row[f] is not None else 0.0 for f in features}


def linear_attributions(df: DataFrame, model: LinearModel, class_index: int,
                        means: dict[str, float], key_cols: list[str]) -> DataFrame:
    """phi = coefficient x (value - background mean); base = the background margin.

    One generator over a literal array of structs: no shuffle, no Python.
    """
    _, terms = model.classes[class_index]
    base = model.base(class_index, means)
    items = []
    for f, coef in terms:
        v = resolve_feature(df, f).cast("double")
        items.append(F.struct(F.lit(f).alias("feature"), v.alias("value"),
                              (F.lit(coef) * (v - F.lit(means[f]))).alias("phi")))
    return df.select(*[F.col(c) for c in key_cols],
                     F.lit(class_index).alias("class_index"),
                     F.inline(F.array(*items)), F.lit(base).alias("base"))


def linear_attributions_by_class(df: DataFrame, model: LinearModel, class_col: Column,
                                 means: dict[str, float], key_cols: list[str]) -> DataFrame:
    """Attributions for a per-row class, chosen by ``class_col``.

    A binary model that stores only the attack class explains class 0 with the
    negated margin, the log-odds of the normal class.
    """
    classes = dict(model.classes)
    if set(classes) == {1}:
        intercept, terms = classes[1]
        classes[0] = (-intercept, [(f, -c) for f, c in terms])
    cls = class_col.cast("int")

    def pick(values: dict[int, float]) -> Column:
        expr = None
        for c, v in values.items():
            expr = (F.when(cls == c, F.lit(v)) if expr is None
                    else expr.when(cls == c, F.lit(v)))
        return expr

    feats = model.features
    items = []
    for f in feats:
        coef = pick({c: dict(terms).get(f, 0.0) for c, (_, terms) in classes.items()})
        v = resolve_feature(df, f).cast("double")
        items.append(F.struct(F.lit(f).alias("feature"), v.alias("value"),
                              (coef * (v - F.lit(means[f]))).alias("phi")))
    bases = {c: inter + sum(coef * means[f] for f, coef in terms)
             for c, (inter, terms) in classes.items()}
    known = cls.isin(list(classes))
    return (df.where(known)
            .select(*[F.col(c) for c in key_cols], cls.alias("class_index"),
                    F.inline(F.array(*items)), pick(bases).alias("base")))
