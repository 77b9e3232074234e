"""Topic jobs: decoding, validation, verdicts and requested explanations."""

import json
import re

import pytest
from pyspark.sql import functions as F

from flowsight.plans import topics as TP
from flowsight.schema import FLOW_FIELDS
from tests.compare import assert_same

CASES = [
    (TP.decode_verdicts, TP.DECODE_VERDICTS_SQL),
    (TP.verdicts_by_model, TP.VERDICTS_BY_MODEL_SQL),
    (TP.lookup_requested_records, TP.LOOKUP_REQUESTED_RECORDS_SQL),
    (TP.attack_type_drift, TP.ATTACK_TYPE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _flow(**over):
    # a made-up flow record for the test
    rec = {n: (1.5 if k == "float" else "tcp" if n == "proto" else "http" if n == "service"
               else "FIN" if n == "state" else 7) for n, k in FLOW_FIELDS}
    rec.update(over)
    return rec


def _messages(spark, payloads):
    rows = [(bytes(p, "utf-8"), 0, i) for i, p in enumerate(payloads)]
    return (spark.createDataFrame(rows, "value binary, partition int, offset bigint")
            .withColumn("timestamp", F.current_timestamp()))


def test_validation_reasons(spark):
    good = json.dumps(_flow(extra_note="x" * 50))
    no_field = _flow()
    del no_field["dur"]
    payloads = [
        good, "heartbeat", "", '{"id": 1', "[1, 2]",
        json.dumps(no_field),
        json.dumps(_flow(dur=None)),
        json.dumps(_flow(spkts=4.0)), json.dumps(_flow(spkts="4")), json.dumps(_flow(dur="1.5")),
        json.dumps(_flow(proto=6)),
        json.dumps(_flow(), allow_nan=True).replace('"dur": 1.5', '"dur": NaN'),
        json.dumps(_flow(service="-")), json.dumps(_flow(service="")),
        json.dumps(_flow(proto="TCP", sbytes=2 ** 40)),
        json.dumps(_flow(service="-", dur=None)),
    ]
    expected = [None, "not_json", "not_json", "not_json", "not_json", "missing_field", "null_field",
                "bad_type", "bad_type", "bad_type", "bad_type", "nan", "no_service", "no_service",
                None, "null_field"]
    got = {r.offset: r.reason for r in TP.quarantine(_messages(spark, payloads)).collect()}
    for i, want in enumerate(expected):
        assert got.get(i) == want, (i, payloads[i][:80], got.get(i))


def test_decode_keeps_nan_and_nulls_wrong_kinds(spark):
    payloads = [json.dumps(_flow(spkts=4.0, dur="2.5", proto="TCP")),
                json.dumps(_flow()).replace('"rate": 1.5', '"rate": NaN'), "heartbeat"]
    rows = {r.offset: r for r in TP.decode_payloads(_messages(spark, payloads)).collect()}
    assert rows[0].spkts is None and rows[0].dur is None and rows[0].proto == "TCP"
    assert rows[1].rate != rows[1].rate and rows[1].spkts == 7
    assert all(rows[2][n] is None for n, _ in FLOW_FIELDS)


def test_decode_nulls_text_fields_of_another_kind(spark):
    payloads = [json.dumps(_flow(proto=6, service={"name": "http"}, rate=2.5)), json.dumps(_flow(note='"proto": 6'))]
    rows = {r.offset: r for r in TP.decode_payloads(_messages(spark, payloads)).collect()}
    assert (rows[0].proto, rows[0].service, rows[0].state, rows[0].rate) == (None, None, "FIN", 2.5)
    assert (rows[1].proto, rows[1].service) == ("tcp", "http")


def test_positions_of_a_topic_with_one_partition(spark):
    """One partition spreads over many ranges, and ids follow partition and offset."""
    from flowsight.operators.ranking import positions_across, with_range_buckets
    one = spark.range(2000).select(F.lit(0).alias("partition"), (F.col("id") * 3).alias("offset"))
    assert with_range_buckets(one, "offset", ["partition"], 8).select("_bucket").distinct().count() == 8
    both = one.unionByName(spark.createDataFrame([(2, 5), (1, 9), (1, 9), (None, 1)], "partition int, offset bigint"))
    rows = positions_across(both, "partition", ["offset"]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(2004))
    keys = [(-1 if r.partition is None else r.partition, r.offset) for r in rows]
    assert keys == sorted(keys)


def test_every_requested_verdict_is_explained_or_reported(spark, odd, tmp_path):
    phi = TP.explain_requested_verdicts(spark, odd, out=str(tmp_path / "explained"))
    columns = ["partition", "offset", "task"]
    explained = {tuple(r) for r in phi.select(*columns).distinct().collect()}
    reported = spark.read.parquet(str(tmp_path / "explained" / "unexplained"))
    missing = {tuple(r) for r in reported.select(*columns).collect()}
    requests = TP.read_table(spark, odd, "explain_requests")
    asked = TP.with_scored(TP.read_table(spark, odd, "scored_messages").join(
        requests, ["topic", "partition", "offset"], "left_semi")).select("partition", "offset", "s.predictions").collect()
    wanted = {(r.partition, r.offset, "binary") for r in asked} | {
        (r.partition, r.offset, "multiclass") for r in asked if r.predictions == 1}
    assert explained | missing == wanted and not explained & missing
    assert "model_malformed" in {r.reason for r in reported.collect()}


def test_quarantine_and_valid_rows_partition_input(spark, odd):
    q = TP.quarantine_flow_messages(spark, odd).count()
    from flowsight.functions.messages import with_rejection
    from flowsight.sources.tables import read_table
    msgs = read_table(spark, odd, "flow_messages")
    valid = with_rejection(msgs).where(F.col("reason").isNull()).count()
    assert q + valid == msgs.count() and q > 0


def test_requested_explanations_add_up(spark, small):
    phi = TP.explain_requested_verdicts(spark, small)
    sums = phi.groupBy("partition", "offset", "task", "class_index").agg(
        (F.first("base") + F.sum("phi")).alias("total"), F.count(F.lit(1)).alias("k"),
        F.max("rank").alias("max_rank")).collect()
    assert sums
    for r in sums:
        assert r.max_rank == r.k
    records = TP.with_scored(TP.read_table(spark, small, "scored_messages")).select(
        "partition", "offset", "s.*").collect()
    by = {(r.partition, r.offset): r for r in records}
    models = TP.StoredModels(spark, small)
    for r in sums:
        rec = by[(r.partition, r.offset)]
        fam = rec.model_bin if r.task == "binary" else rec.model_mult
        if (r.task, fam) in models.linear:
            m = models.linear[(r.task, fam)]
            cls = r.class_index
            if cls in m.classes:
                inter, terms = m.classes[cls]
                out = inter + sum(c * rec[f] for f, c in terms)
            else:
                inter, terms = m.classes[1]
                out = -(inter + sum(c * rec[f] for f, c in terms))
            assert r.total == pytest.approx(out, abs=1e-9)
        else:
            assert 0.0 <= r.total <= 1.0 + 1e-9


def test_force_summary_ends_at_the_output(spark, small):
    rows = TP.explain_force_summary(spark, small).collect()
    by = {}
    for r in rows:
        by.setdefault((r.partition, r.offset, r.task), []).append(r)
    assert by
    for items in by.values():
        items.sort(key=lambda r: r.rank)
        total = items[0].base
        for r in items:
            total += r.phi
            assert r.cumulative == pytest.approx(total, abs=1e-9)
        assert all(abs(a.phi) >= abs(b.phi) for a, b in zip(items, items[1:]))


def test_nan_in_text_is_no_nan_number(spark, small):
    """A note that mentions NaN leaves a valid payload valid; a NaN number is still reported."""
    from flowsight.functions.messages import with_rejection
    valid = with_rejection(spark.read.parquet(f"{small}/flow_messages.parquet").select(F.col("value").cast("string").alias("value"))).filter(
        "reason is null and value not like '%capture_note%'").limit(1).first().value
    noted = valid[:-1] + ', "capture_note": "rate: NaN, \\"rate\\": NaN, retried"}'  # made up for the test
    broken = re.sub(r'"rate": *[^,}]+', '"rate": NaN', noted, count=1)
    rows = spark.createDataFrame([(noted, ), (broken, )], "value string")
    got = [r.reason for r in with_rejection(rows).collect()]
    assert got[0] is None and got[1] is not None and "json" not in got[1]


def test_reasons_of_odd_payloads(spark):
    """The first reason wins in the order of the checks; texts are never numbers, nor numbers texts."""
    from flowsight.functions.messages import with_rejection
    flow = {n: {"integer": 7, "float": 0.5, "string": "tcp"}[k] for n, k in FLOW_FIELDS}  # made up for the test, as are its variants
    without = {n: v for n, v in flow.items() if n != "dur"}
    wanted = [
        (flow, None), (flow | {"dur": 3, "rate": 1e300, "note": {"dur": None}}, None), (flow | {"proto": "", "state": "-"}, None),
        (without, "missing_field"), (without | {"DUR": 0.5, "id": None, "service": "-"}, "missing_field"),
        (flow | {"id": None, "rate": "x"}, "null_field"), (flow | {"id": 4.5}, "bad_type"), (flow | {"id": "7"}, "bad_type"),
        (flow | {"proto": 6}, "bad_type"), (flow | {"state": ["INT"]}, "bad_type"), (flow | {"dur": "0.5"}, "bad_type"),
        (flow | {"dur": True, "rate": float("nan")}, "bad_type"), (flow | {"rate": float("nan"), "service": ""}, "nan"),
        (flow | {"id": float("nan")}, "not_json"), (flow | {"service": ""}, "no_service"), (flow | {"service": "-"}, "no_service"),
        ([flow], "not_json"), (None, "not_json"), ({}, "missing_field")]
    rows = [(i, json.dumps(v)) for i, (v, _) in enumerate(wanted)] + [(100, None), (101, ""), (102, '{"id": 1, "id": 2}')]
    got = {r.i: r.reason for r in with_rejection(spark.createDataFrame(rows, "i int, value string")).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(wanted)} | {i: "not_json" for i in (100, 101, 102)}


def test_valid_messages_are_checked_without_searching_fields(spark):
    """A payload is parsed once by the strict parser, and its fields are read by position, not looked up in a map."""
    from flowsight.functions.messages import with_rejection
    valid = with_rejection(spark.createDataFrame([("{}",)], "value string").repartition(1)).where("reason is null").select("value")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # as it is, and with a bare NaN rewritten
    assert "transform_values" not in plan
