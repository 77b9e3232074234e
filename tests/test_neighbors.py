"""Nearest neighbours, folds and SMOTE against all-pairs SQL and brute force."""

import numpy as np
import pytest
from flowsight.plans import neighbors as N
from flowsight.plans.inputs import clean_table
from tests.compare import assert_same


def test_knn_odd_rows(spark, odd):
    assert_same(N.knn_classify_binary(spark, odd), odd, N.KNN_CLASSIFY_BINARY_SQL)


def test_approximate_agrees_with_exact(spark, small):
    train, test = clean_table(spark, small, "train_flows"), clean_table(spark, small, "test_flows")
    exact = {r.id: r.predictions for r in N.knn_binary(train, test).collect()}
    approx = N.knn_classify_approximate(spark, small, rows_per_bucket=64).collect()
    assert len(approx) == test.count()
    same = sum(exact[r.id] == r.predictions for r in approx)
    assert same >= 0.95 * len(approx)
    assert all(r.attack_share in (0.0, 0.2, 0.4, 0.6, 0.8, 1.0) for r in approx)
