"""Correlation and selection jobs against brute-force SQL over all row pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowsight.operators.ranking import with_range_buckets
from flowsight.plans import selection as SE
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (SE.kendall_target_correlation, SE.KENDALL_TARGET_CORRELATION_SQL),
    (SE.select_binary_features, SE.SELECT_BINARY_FEATURES_SQL),
    (SE.pearson_feature_matrix, SE.PEARSON_FEATURE_MATRIX_SQL),
], ids=["kendall_target", "select_binary", "pearson_matrix"])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


def test_kendall_matrix_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(SE.kendall_feature_matrix(spark, folder), folder, SE.KENDALL_FEATURE_MATRIX_SQL)


@pytest.mark.parametrize("buckets", [2, 3, 8, 50])
def test_ranges_are_found_by_halving(spark, buckets):
    df = spark.createDataFrame([(i % 2, float(i % 7) if i % 2 else i / 3) for i in range(200)] + [(0, None), (0, float("nan"))], "k int, x double")
    placed = with_range_buckets(df, "x", ["k"], buckets)
    assert "aggregate(" in placed._jdf.queryExecution().analyzed().toString()  # not one comparison for every cut
    probs = [i / buckets for i in range(1, buckets)]
    cuts = {r.k: r.cuts for r in df.groupBy("k").agg(F.percentile_approx("x", probs, 10000).alias("cuts")).collect()}
    for r in placed.collect():
        above = [c for c in cuts[r.k] if r.x is not None and (c < r.x or (r.x != r.x and c == c))]
        assert r._bucket == len(above)


def test_multiclass_selection_flags(spark, small):
    rows = SE.select_multiclass_features(spark, small).collect()
    assert len(rows) == 57
    for r in rows:
        assert r.selected == (r.score is not None and r.score > 0.75)
