"""Stored-model scoring and evaluation against reference SQL."""

import pytest

from flowsight.plans import evaluation as E
from flowsight.plans import scoring as S
from tests.compare import assert_same

CASES = [
    (E.confusion_matrix_binary, E.CONFUSION_MATRIX_BINARY_SQL),
    (E.confusion_matrix_multiclass, E.CONFUSION_MATRIX_MULTICLASS_SQL),
    (E.per_class_metrics, E.PER_CLASS_METRICS_SQL),
    (E.macro_metrics, E.MACRO_METRICS_SQL),
    (E.binary_metrics, E.BINARY_METRICS_SQL),
]


MULTICLASS = {E.confusion_matrix_multiclass, E.per_class_metrics, E.macro_metrics}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    if which == "odd" and job in MULTICLASS:
        # the odd copy holds a corrupt attack-type tree: the job must refuse it
        with pytest.raises(ValueError, match="corrupt"):
            job(spark, folder)
        return
    assert_same(job(spark, folder), folder, sql)


def test_score_test_flows_names_verdicts(spark, small):
    rows = S.score_test_flows(spark, small).collect()
    assert rows
    for r in rows:
        assert r.predictions in (0.0, 1.0)
        assert 0.0 <= r.predictions_multi <= 7.0
        assert (r.is_anomaly == "YES") == (r.predictions == 1.0)
        assert (r.type == "-") == (r.is_anomaly == "NO")


SCORING = [
    (S.score_test_flows, S.SCORE_TEST_FLOWS_SQL),
    (S.score_binary_forest, S.SCORE_BINARY_FOREST_SQL),
    (S.score_logistic_binary, S.SCORE_LOGISTIC_BINARY_SQL),
    (E.roc_auc, S.ROC_AUC_SQL),
    (E.roc_curve_points, S.ROC_CURVE_POINTS_SQL),
    (S.slice_predicted_vs_actual, S.SLICE_PREDICTED_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("job,sql", SCORING, ids=[c[0].__name__ for c in SCORING])
def test_scoring_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", SCORING[1:], ids=[c[0].__name__ for c in SCORING[1:]])
def test_scoring_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_test_set_report_matches_sql(spark, small):
    assert_same(E.test_set_report(spark, small), small, E.TEST_SET_REPORT_SQL)
