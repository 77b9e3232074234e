"""Drift, shared matrices and re-scored verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsight.plans import backfill, drift, matrices
from flowsight.schema import FLOW_SCHEMA, STRING_FIELDS
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matrix_equals_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    got = matrices.encode_flow_matrix(spark, path, out=str(tmp_path / "matrix"))
    assert_same(got, path, matrices.ENCODE_FLOW_MATRIX_SQL)
    assert got.where("source = 'train' and unseen > 0").isEmpty()
    table = spark.read.parquet(str(tmp_path / "matrix" / "test"))
    assert "proto_tcp" in table.columns and not set(STRING_FIELDS) & set(table.columns)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_backfill_equals_sql(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    got = backfill.backfill_verdicts(spark, path, out=str(tmp_path / "topic"))
    assert_same(got, path, backfill.BACKFILL_VERDICTS_SQL)
    values = spark.read.parquet(str(tmp_path / "topic"))
    assert values.count() == got.count() and values.where(~F.col("value").contains('"model_bin":"LogR"')).isEmpty()


def _flows(spark, rows):
    """Flows that differ in ``dur`` and ``proto`` only."""
    full = [tuple({"dur": d, "proto": p}.get(f.name, "x" if f.name in STRING_FIELDS else 1) for f in FLOW_SCHEMA) for d, p in rows]
    return spark.createDataFrame([tuple(float(v) if f.dataType.typeName() == "double" else v for f, v in zip(FLOW_SCHEMA, r, strict=True)) for r in full], FLOW_SCHEMA)


def test_drift_equals_brute_force(spark):
    train, live = [(i % 7, "tcp" if i % 3 else "udp") for i in range(40)], [(i % 9 + 1, "TCP" if i % 4 == 0 else "tcp") for i in range(25)]
    got = {r.feature: r for r in drift.distances(_flows(spark, train), _flows(spark, live)).collect()}

    def share(rows, test):
        return sum(map(test, rows)) / len(rows)

    dur = max(abs(share(train, lambda r: r[0] <= x) - share(live, lambda r: r[0] <= x)) for x in range(12))
    proto = sum(abs(share(train, lambda r: r[1] == p) - share(live, lambda r: r[1] == p)) for p in ("tcp", "udp", "TCP")) / 2
    assert len(got) == 42 and got["dur"].distance == pytest.approx(dur) and got["proto"].distance == pytest.approx(proto)
    assert got["sbytes"].distance == 0 and (got["dur"].train_rows, got["dur"].live_rows) == (40, 25)
    assert {r.distance for r in drift.distances(_flows(spark, train), _flows(spark, live).limit(0)).collect()} == {None}


def test_drift_of_live_messages(spark, small):
    got = drift.feature_drift(spark, small).collect()
    assert len(got) == 42 and all(0 <= r.distance <= 1 for r in got)
