"""Unfamiliar flows against full distance matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.plans import novelty


def test_unfamiliar_flows_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    table, queries = rng.normal(0, [1, 400], (300, 2)).round(3), rng.normal(0, [1.5, 500], (60, 2)).round(3)
    known = spark.createDataFrame([(i, float(a), float(b), 7.0) for i, (a, b) in enumerate(table)], "id long, dur double, rate double, sload double")
    live = spark.createDataFrame([(i, float(a), float(b), 9.0) for i, (a, b) in enumerate([*queries, queries[0]])], known.schema)
    got = {r.id: r for r in novelty.unfamiliar(live, known.union(known.limit(40)), ["dur", "rate", "sload"], ["id"]).collect()}
    low, high = table.min(axis=0), table.max(axis=0)
    table, queries = (table - low) / (high - low), (queries - low) / (high - low)

    def fifth(points, skip):
        return np.sort(np.sqrt(((points[:, None] - table) ** 2).sum(axis=2)), axis=1)[:, 4 + skip]

    limit = np.sort(fifth(table, 1))[math.ceil(0.99 * 300) - 1]
    assert len(got) == 61 and got[60].distance == got[0].distance
    for i, d in enumerate(fifth(queries, 0)):
        assert got[i].distance == pytest.approx(d) and got[i].unfamiliar == (d > limit)
    assert {r.unfamiliar for r in got.values()} == {True, False}
    few = novelty.unfamiliar(live, known.limit(3), ["dur", "rate"], ["id"])
    assert few.count() == 61 and few.where(F.col("distance").isNotNull()).isEmpty()


def test_every_valid_message_gets_a_distance(spark, small):
    got = novelty.flag_unfamiliar_flows(spark, small)
    assert got.count() > 0 and got.where(F.col("distance").isNull() | F.col("unfamiliar").isNull()).isEmpty()
