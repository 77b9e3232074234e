"""Every stage of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, name long, row string, score int, slot int"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up tables, and the texts of its documents: sixty words each, junk from id 100 on."""
    draw = random.Random(9)
    texts = {i: " ".join(f"{draw.choice(['tree', 'house', 'river'])}{draw.randrange(9999)}" for _ in range(60)) for i in range(40)}
    texts |= {i: "SPAM!! " * draw.randint(30, 60) for i in range(100, 140)}
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    passage = " ".join(texts[3].split(" ")[20:35])
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def _documents(spark, rows):  # the extra columns clash with names that stages use inside
    return spark.createDataFrame([(i, t, "web", None, 1, "x", 2, 3) for i, t in rows], COLUMNS)


def test_quality_drops_junk_only(spark, tables):
    folder, texts = tables
    docs = _documents(spark, texts.items())
    kept = STAGES["quality"](spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(40))


def test_one_of_each_group_stays(spark, tables):
    folder, texts = tables
    near = texts[0] + " end"
    rows = [(0, texts[0]), (1, texts[0]), (2, near), (None, texts[0]),  # one group
            (5, texts[5]), (5, texts[5]), (5, texts[6]),  # a repeated row, and its id with another text
            (None, texts[7]), (None, texts[8]), (9, None), (10, ""), (0, texts[9])]
    docs = _documents(spark, rows)
    kept = STAGES["near-duplicates"](spark, docs, folder)
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for _, t in got if t in (texts[0], near)]) == 1
    assert sorted((g for g in got if g[1] not in (texts[0], near)), key=str) == sorted(
        [(5, texts[5]), (5, texts[6]), (None, texts[7]), (None, texts[8]), (9, None), (10, ""), (0, texts[9])], key=str)


def test_leaked_documents_go(spark, tables):
    folder, texts = tables
    rows = [(3, texts[3]), (3, texts[4]), (None, texts[3].upper()), (None, texts[5]), (6, None)]
    kept = STAGES["decontamination"](spark, _documents(spark, rows), folder)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, texts[4]), (None, texts[5]), (6, None)], key=str)


def test_run_keeps_columns_and_adds_shards(spark, tables):
    folder, texts = tables
    _documents(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    made = corpus_pipeline.run(spark, folder)
    assert made.columns == [c.split(" ")[0] for c in COLUMNS.split(", ")] + ["shard"]
    ids = [r.doc_id for r in made.collect()]
    assert len(ids) == len(set(ids)) and 20 <= len(ids) and set(ids) <= set(range(40)) - {3}


def test_every_stage_takes_an_empty_table(spark, tables):
    folder, _ = tables
    for stage in STAGES.values():
        assert stage(spark, _documents(spark, [(1, "x")]).limit(0), folder).count() == 0
