"""Duplicates, repeats, leaks and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowsight.llm import leaks, repeats, similarity_join, sketches
from flowsight.llm.workers import prepare_workers

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choice("abcdeéñ") for _ in range(DRAW.randint(1, 6))) for _ in range(400)]


def _text(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def _edited(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[DRAW.randrange(len(words))] = "edit" + str(DRAW.randrange(9999))
    return " ".join(words)


def _corpus() -> list[tuple]:
    base, shared = [_text(120), _text(60), _text(300)], _text(70)
    texts = [_edited(b, e) for b in base for e in (0, 0, 1, 2, 3, 5, 8)]
    texts += [f"{_text(40)} {shared} {_text(5)}" for _ in range(6)]
    texts += [None, None, "", "  \n\t ", "one two", "ONE  two", "one", "a b c d e", "A B\nC D E", "ab " * 500]
    return [(i, t, "extra", i) for i, t in enumerate(texts)]


def _frame(spark, rows):  # the extra columns clash with names that operators use inside
    return spark.createDataFrame(rows, "doc_id long, text string, sig string, n long")


def test_jaccard_components_equal_brute_force(spark):
    rows = _corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.jaccard_components(_frame(spark, rows)).collect()}
    sets, root = {}, {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_jaccard_components_of_repeated_null_and_no_rows(spark):
    rows = [(1, _text(30)), (1, _text(30)), (None, "p q r s t u"), (2, "p q r s t u")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in similarity_join.jaccard_components(frame).collect()) == [
        (-1, 2), (1, 1), (1, 1), (2, 2)]
    assert similarity_join.jaccard_components(frame.limit(0)).count() == 0


def test_jaccard_components_link_near_copies_without_a_key(spark):
    words = _text(60).split(" ")
    chain = [" ".join(words[i:] + [f"new{k}" for k in range(i)]) for i in (0, 5, 10)]  # the ends link only through the middle
    rows = [(7, chain[0]), (None, chain[1]), (3, chain[2]), (None, _text(60)), (9, _text(60))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in similarity_join.jaccard_components(frame).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (7, 3), (9, 9)]


@pytest.mark.parametrize("keep", ["first", "none"])
def test_repeats_equal_brute_force(spark, keep):
    rows, length = _corpus(), 60
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(_frame(spark, rows), length=length, keep=keep).collect()}
    data = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    seen = set()
    for i, b in data.items():
        cut = bytearray(len(b))
        for k in range(len(b) - length + 1):
            part = b[k:k + length]
            if (part in seen) if keep == "first" else times[part] > 1:
                cut[k:k + length] = b"\1" * length
            seen.add(part)
        assert got[i] == (len(b), bytes(c for c, gone in zip(b, cut, strict=True) if not gone)), i


def test_leaks_equal_brute_force(spark):
    rows = _corpus()
    long_text = rows[0][1].split(" ")
    items = [("a", " ".join(long_text[5:30])), ("b", _text(20)), ("c", "One, two!"), ("d", None), ("e", "..."), ("c", "One, two!"),
             ("f", " ".join(long_text[20:34]).upper())]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in leaks.find_leaks(_frame(spark, rows), bench).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(10, len(parts))
            for p in range(len(parts) - size + 1 if size else 0):
                for k in range(len(own) - size + 1):
                    if own[k:k + size] == parts[p:p + size]:
                        hit |= set(range(k, k + size))
                        found.add(item)
        assert got[i] == (len(own), len(hit), sorted(found), bool(hit)), i


def test_fingerprints_estimate_similarity(spark):
    prepare_workers(spark)
    text = _text(2000)
    rows = [("same", text, text), ("half", text, text[: len(text) // 2]), ("other", text, _text(2000)), ("empty", None, ""),
            ("short", "ab", "cd")]
    frame = spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", sketches.fingerprint("a").alias("a"), sketches.fingerprint("b").alias("b"))
    got = {r.name: r for r in frame.select("*", sketches.likeness("a", "b").alias("like"), sketches.containment("a", "b").alias("part"),
                                           (sketches.merged(F.array("a", "b")) == F.col("a")).alias("within")).collect()}
    assert got["same"].like == 1 and got["empty"].like == 1 and got["short"].like == 0
    assert abs(got["half"].like - 0.5) < 0.12 and got["half"].part > 0.95 and got["half"].within
    assert got["other"].like < 0.05


def test_fingerprints_compare_short_texts(spark):
    prepare_workers(spark)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghij ", k=80)) for _ in range(200)]
    frame = spark.createDataFrame([(t, t[:55] + t[:25]) for t in texts], "a string, b string")
    got = frame.select("a", "b", sketches.likeness(sketches.fingerprint("a"), sketches.fingerprint("b")).alias("like")).collect()
    for r in got:
        a, b = ({t[i:i + 16] for i in range(len(t) - 15)} for t in (r.a, r.b))
        assert r.like > 0 and abs(r.like - len(a & b) / len(a | b)) < 0.3


def test_compared_texts_equal_fingerprint_columns(spark):
    long_text = _text(60_000)
    rows = [(i, t, u, "kept") for i, (t, u) in enumerate([(_text(50), _text(9)), (None, ""), ("", None), (long_text, long_text[9:]), ("ab", "ab"), ("ab", "ab")])]
    frame = spark.createDataFrame(rows, "doc_id long, a string, b string, sketch string")
    got = sketches.compare_texts(frame, "a", ["b"], printed=["a", "b"])
    want = frame.select("doc_id", "sketch", sketches.fingerprint("a").alias("a_fingerprint"), sketches.fingerprint("b").alias("b_fingerprint")).withColumn(
        "near_b", sketches.likeness("a_fingerprint", "b_fingerprint"))
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sketches.compare_texts(frame.limit(0), "a", ["b"], printed=[]).count() == 0
