"""Profiling, encoding and file jobs against reference SQL and round trips."""

import os

import pytest
from pyspark.sql import functions as F
from flowsight.plans import profiling as P
from flowsight.schema import LABELLED_COLUMNS
from flowsight.sources.tables import read_table
from tests.compare import assert_same, normalise

CASES = [
    (P.clean_training_flows, P.CLEAN_TRAINING_FLOWS_SQL),
    (P.distinct_state_ttl_values, P.DISTINCT_STATE_TTL_VALUES_SQL),
    (P.attack_class_counts, P.ATTACK_CLASS_COUNTS_SQL),
    (P.attack_class_share, P.ATTACK_CLASS_SHARE_SQL),
    (P.strip_service_hyphens, P.STRIP_SERVICE_HYPHENS_SQL),
    (P.union_labelled_flows, P.UNION_LABELLED_FLOWS_SQL),
    (P.export_demo_sample, P.EXPORT_DEMO_SAMPLE_SQL),
    (P.learn_one_hot_vocabulary, P.LEARN_ONE_HOT_VOCABULARY_SQL),
    (P.label_encode_attacks, P.LABEL_ENCODE_ATTACKS_SQL),
    (P.attack_code_histogram, P.ATTACK_CODE_HISTOGRAM_SQL),
    (P.minmax_scale_floats, P.MINMAX_SCALE_FLOATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_profile_columns(spark, odd):
    df = read_table(spark, odd, "train_flows")
    rows = {r.column: r for r in P.profile_columns(spark, odd).collect()}
    assert len(rows) == 45
    n = df.count()
    for i, c in enumerate(LABELLED_COLUMNS):
        assert rows[c].position == i + 1
        assert rows[c].rows == n
        assert rows[c].non_null == df.where(F.col(c).isNotNull()).count()
    assert rows["dur"].type == "double" and rows["id"].type == "bigint" and rows["proto"].type == "string"


def test_split_columns_by_kind(spark, small):
    rows = P.split_columns_by_kind(spark, small).collect()
    assert len(rows) == 43
    kinds = {r.column: (r.kind, r.subkind) for r in rows}
    assert kinds["dur"] == ("numeric", "float")
    assert kinds["sbytes"] == ("numeric", "integer")
    assert kinds["state"] == ("categorical", "string")


def test_sample_rows_is_layout_independent(spark, odd):
    a = P.sample_rows(spark, odd).collect()
    clean = P.clean_training_flows(spark, odd)
    assert len(a) == min(1000, clean.count())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.sample_rows(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert normalise(a) == normalise(b)
    clean_rows = {tuple(r) for r in normalise(clean.collect())}
    assert all(r in clean_rows for r in normalise(a))


def test_validate_by_dictionary(spark, odd):
    rows = {r.position: r for r in P.validate_by_dictionary(spark, odd).collect()}
    label = [r for r in rows.values() if r.field_name == "Label"][0]
    assert label.matched is False and label.nulls is None
    dur = [r for r in rows.values() if r.field_name == "dur"][0]
    df = read_table(spark, odd, "train_flows")
    assert dur.kind == "float" and dur.violations == 0
    assert dur.nulls == df.where(F.col("dur").isNull()).count()
    ftp = [r for r in rows.values() if r.field_name == "is_ftp_login"][0]
    assert ftp.kind == "binary"
    assert ftp.violations == df.where(~F.col("is_ftp_login").isin(0, 1)).count()
