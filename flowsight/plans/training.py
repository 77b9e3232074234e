"""Training jobs: fit each model family on clean training rows, store it, and
score the clean test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators import encode
from flowsight.operators.models import Model, class_column, train
from flowsight.operators.regression import fitted, least_squares
from flowsight.plans.inputs import clean_attacks, clean_table
from flowsight.schema import BINARY_FEATURES, MULTICLASS_FEATURES
from flowsight.session import work_path

BINARY_CLASSES = ["0", "1"]

# Model settings of each family per task.  Boosted trees stay shallow: each further level
# doubles the time of every round.
PRESETS = {
    ("binary", "DT"): {"max_depth": 25},
    ("binary", "RF"): {"trees": 50, "impurity": "entropy"},
    ("binary", "XGB"): {"rounds": 15, "step": 0.1, "max_depth": 6},
    ("binary", "LogR"): {"penalty": "l1", "C": 1.0},
    ("binary", "MLP"): {"hidden": (50, 50)},
    ("binary", "KNN"): {"k": 5},
    ("multiclass", "DT"): {"max_depth": 20},
    ("multiclass", "RF"): {"trees": 100, "impurity": "gini"},
    ("multiclass", "XGB"): {"rounds": 30, "step": 0.1, "max_depth": 5},
    ("multiclass", "LogR"): {"penalty": "l1", "C": 1.0},
    ("multiclass", "LogR_multinomial"): {"penalty": "l1", "C": 1.0, "scheme": "multinomial"},
    ("multiclass", "MLP"): {"hidden": (50, 50)},
    ("multiclass", "KNN"): {"k": 5},
}


def attack_classes(attacks: DataFrame) -> list[str]:
    """Alphabetical trimmed attack names of the training rows (K names)."""
    return [r["attack"] for r in encode.label_encode(attacks, "attack").orderBy("class_index").collect()]


def fit_binary(spark: SparkSession, folder: str, family: str, root: str | None = None) -> Model:
    train_rows = clean_table(spark, folder, "train_flows")
    model = train(train_rows, BINARY_FEATURES, "label", "binary", family, BINARY_CLASSES,
                  **PRESETS[("binary", family)])
    model.save(root or work_path(spark, "models"))
    return model


def fit_multiclass(spark: SparkSession, folder: str, family: str, root: str | None = None) -> Model:
    attacks = clean_attacks(spark, folder, "train_flows")
    classes = attack_classes(attacks)
    rows = attacks.withColumn("_y", class_column(F.col("attack"), classes))
    model = train(rows, MULTICLASS_FEATURES, "_y", "multiclass", family, classes,
                  **PRESETS[("multiclass", family)])
    model.save(root or work_path(spark, "models"))
    return model


def score_binary(model: Model, test: DataFrame) -> DataFrame:
    return model.score(test, ["id"]).select("id", "predictions", "probability")


def score_multiclass(model: Model, test: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(c) for c in model.classes])
    return (model.score(test, ["id"])
            .select("id", "predictions", F.get(names, F.col("predictions").cast("int")).alias("attack_cat"),
                    "probability"))


def _binary_job(family: str):
    def job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        model = fit_binary(spark, folder, family, root)
        return score_binary(model, clean_table(spark, folder, "test_flows"))
    job.__name__ = f"train_{family.lower()}_binary"
    job.__doc__ = (f"Fit the binary {family} model on clean training rows over the 12 served "
                   "features, store it, and score clean test flows: id, predictions, attack probability.")
    return job


def _multiclass_job(family: str):
    def job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        model = fit_multiclass(spark, folder, family, root)
        test = clean_table(spark, folder, "test_flows").where(F.col("label") == 1)
        return score_multiclass(model, test)
    job.__name__ = f"train_{family.lower()}_multiclass"
    job.__doc__ = (f"Fit the attack-type {family} model on clean training attack rows over the 7 "
                   "served features, store it, and score clean test attack flows.")
    return job


train_decision_tree_binary = _binary_job("DT")
train_random_forest_binary = _binary_job("RF")
train_boosted_binary = _binary_job("XGB")
train_logistic_binary = _binary_job("LogR")
train_mlp_binary = _binary_job("MLP")
train_decision_tree_multiclass = _multiclass_job("DT")
train_random_forest_multiclass = _multiclass_job("RF")
train_boosted_multiclass = _multiclass_job("XGB")
train_logistic_multiclass = _multiclass_job("LogR")
train_mlp_multiclass = _multiclass_job("MLP")


def train_linear_threshold(spark: SparkSession, folder: str, cut: float = 0.6) -> DataFrame:
    """Least squares of the attack label on the 12 served features; test flows
    whose fitted value exceeds ``cut`` are flagged."""
    intercept, coef = least_squares(clean_table(spark, folder, "train_flows"), BINARY_FEATURES, "label")
    test = clean_table(spark, folder, "test_flows")
    score = fitted(test, BINARY_FEATURES, intercept, coef)
    return test.select("id", score.alias("score")).withColumn(
        "verdict", F.when(F.col("score") > cut, 1).otherwise(0).cast("int"))
