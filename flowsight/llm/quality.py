"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of thresholds on
a text's statistics.  Logistic regression with a lasso penalty weighs the rules and
drops most of them.  What remains is compiled into one column expression, so scoring
needs no model object, only the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from flowsight.llm.shingles import chunks, mix, text_buffers, word_hashes
from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

#: Kinds of bytes whose share of a text is a statistic.
_BYTES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".?", "commas": b",;:",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~", "spaces": b" \t", "lines": b"\n",
}
STATISTICS = (*_BYTES, "word_length", "repeated_words", "distinct_words", "distinct_pairs", "words")

Condition = tuple[str, bool, float]  # statistic, at most (or else above), threshold


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The values of ``STATISTICS`` for a whole text, in that order; all 0 for a null or empty text."""
    tables = [np.isin(np.arange(256), list(members)) for members in _BYTES.values()]
    for texts in batches:
        raw, ends = text_buffers(texts)
        found = []
        for first, last in chunks(ends):
            part, bounds = raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
            size = np.maximum(np.diff(bounds), 1)
            values = [np.diff(np.append(0, np.cumsum(table[part]))[bounds]) / size for table in tables]
            words, offsets = word_hashes(part, bounds)
            pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
            more = np.zeros((last - first, 5))
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                if b > a:
                    own = words[a:b]
                    more[i] = (size[i] / (b - a), np.mean(own[1:] == own[:-1]) if b - a > 1 else 0, len(np.unique(own)) / (b - a),
                               len(np.unique(pairs[a: b - 1])) / (b - a - 1) if b - a > 1 else 1, b - a)
            found.append(np.column_stack([*values, more]))
        flat = np.concatenate(found) if found else np.zeros((0, len(STATISTICS)))
        yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(STATISTICS), pa.array(flat.ravel()))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` compiles them into a column expression."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, 0 to 1, from a column of ``text_statistics``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(statistics, conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(statistics: Column, conditions: tuple[Condition, ...]) -> Column:
    tests = []
    for name, at_most, threshold in conditions:
        value = F.get(statistics, STATISTICS.index(name))
        tests.append(value <= threshold if at_most else value > threshold)
    return reduce(Column.__and__, tests)


def train_rules(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
                most_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules on rows with a ``label`` of 1 (good) or 0.

    At most ``most_rows`` rows are used, those whose ``key`` hashes lowest, so the
    choice is stable; rows that share a key are taken or left together.  The keys are
    chosen before any text is read.  Rows with a null label are left out.  A table without rows, or
    with one class only, gives a model without rules that scores its share of 1s (1
    without rows).
    """
    prepare_workers(labelled.sparkSession)
    order = F.xxhash64(F.col(key))
    chosen = labelled.filter(F.col(label).isNotNull())
    first_left_out = chosen.select(order.alias("order")).orderBy("order").offset(most_rows).first()
    if first_left_out is not None:
        chosen = chosen.filter(order < first_left_out.order)
    chosen = chosen.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    sample = cut_lineage(chosen.repartition(8).select("label", text_statistics("text").alias("statistics")), "quality-sample")
    good, rows = sample.agg(F.sum("label"), F.count("*")).first()
    if not rows or good in (0, rows):
        return RuleModel(40.0 if not rows or good else -40.0, ())
    vectors = sample.select("label", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), ())})
    if not rules:
        return RuleModel(float(np.log(good / (rows - good))), ())
    flags = F.array(*[_holds(F.col("statistics"), rule).cast("double") for rule in rules])
    # rows that satisfy the same rules are one row with a weight
    cases = cut_lineage(sample.groupBy("label", flags.alias("flags")).agg(F.count("*").cast("double").alias("times")).coalesce(1), "rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50, weightCol="times").fit(
        cases.select("label", "times", array_to_vector("flags").alias("features")))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def _paths(node, above: tuple[Condition, ...]) -> Iterator[tuple[Condition, ...]]:
    """Every path from the root to a node below it, as sorted conditions."""
    if above:
        yield tuple(sorted(set(above)))
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        yield from _paths(node.leftChild(), (*above, (name, True, threshold)))
        yield from _paths(node.rightChild(), (*above, (name, False, threshold)))
