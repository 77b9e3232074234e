"""Toxicity scores of small corpora made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowsight.llm import toxicity

# made up: words that only differ in characters of other scripts, in digits, or in signs
MARKS = {"cyrillic": ("жщюя", "бвгд"), "chinese": ("坏蛋笨猪", "天地花鸟"), "digits": ("1488 7213", "2690 3055"), "signs": ("#@%&!", "+*=~?")}


def _corpus(bad: str, good: str) -> list[tuple]:
    rng = random.Random(5)
    fill = ["ласка", "море", "and", "the", "river", "花", "日"]
    rows = []
    for i in range(400):
        words = [rng.choice(fill) for _ in range(12)]
        words[rng.randrange(12)] = bad if i % 2 else good
        rows.append((i, " ".join(words), i % 2 if i < 300 else None))
    return rows


@pytest.mark.parametrize("mark", MARKS)
def test_tells_texts_apart_in_any_script(spark, mark):
    docs = spark.createDataFrame(_corpus(*MARKS[mark]), "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(300, 400))


def test_joined_table_scores_like_a_broadcast_one(spark, monkeypatch):
    rows = [*_corpus(*MARKS["chinese"]), (None, None, None), (7, "", None), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")

    def scores():
        return sorted((r.doc_id or -1, round(r.score, 6)) for r in toxicity.score_toxicity(docs).collect())

    sent = scores()
    monkeypatch.setattr(toxicity, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "GROUP_ROWS", 30)
    assert len(sent) == len(rows) and scores() == sent


def test_models_equal_a_plain_kneser_ney_model(spark):
    rng = random.Random(8)
    texts = [("".join(rng.choices("abcd ", weights=weights, k=60)), kind) for kind, weights in
             (("toxic", (5, 1, 2, 1, 2)), ("ordinary", (1, 4, 1, 3, 2)), (None, (1, 1, 1, 1, 1))) for _ in range(8)]
    runs = {kind: Counter(t[i:i + 5] for t, k in texts if k == kind for i in range(56)) for kind in ("toxic", "ordinary", None)}
    words = {kind: Counter(w for t, k in texts if k == kind for w in t.split()) for kind in runs}
    ids: dict[str, int] = {}

    def code(part: str) -> int:
        return ids.setdefault(part, len(ids) + 1)

    every_run, every_word = (set().union(*counts.values()) for counts in (runs, words))
    rows = [(code(r), code(r[:4]), code(r[1:]), code(r[1:4]), runs["toxic"][r], runs["ordinary"][r]) for r in every_run]
    rows += [(code("word " + w), 0, 0, 0, words["toxic"][w], words["ordinary"][w]) for w in every_word]
    counts = spark.createDataFrame(rows, "code long, context long, suffix long, middle long, toxic long, ordinary long")
    got = {r.code: r.ratio for r in toxicity.compare_models(counts).collect()}

    def likelihood(seen: Counter, entry: str, context: str, shared: float) -> float:
        once, twice = (sum(n == times for n in seen.values()) for times in (1, 2))
        discount = once / (once + 2 * twice)
        after = [n for e, n in seen.items() if e.startswith(context) and n]
        if not after:
            return math.log(shared)
        return math.log((max(seen[entry] - discount, 0) + discount * len(after) * shared) / sum(after))

    want = {}
    for r in every_run:
        ends = Counter(e[1:] for e in every_run if e[1:4] == r[1:4])  # different characters before each ending
        shared = (ends[r[1:]] - 0.5 + 0.5 * len(ends) / 0x110000) / sum(ends.values())
        want[code(r)] = likelihood(runs["toxic"], r, r[:4], shared) - likelihood(runs["ordinary"], r, r[:4], shared)
    for w in set(words["toxic"]) | set(words["ordinary"]):
        want[code("word " + w)] = likelihood(words["toxic"], w, "", 1 / len(every_word)) - likelihood(words["ordinary"], w, "", 1 / len(every_word))
    assert set(got) <= set(want)
    assert all(abs(got.get(c, 0) - max(-127, min(127, value * toxicity.STEPS))) <= 0.5 + 1e-9 for c, value in want.items())


def test_parts_of_runs_get_their_codes_after_the_shuffle(spark):
    rows = [("Яблоко 花鸟 😀 ab", 1), ("яблоко   花鸟 😀 ab", 0), ("abcde abcde", 1), ("abcde abcde", 1), ("abcde", None), ("", 1), (None, 0)]  # made up
    counts = toxicity.count_entries(spark.createDataFrame(rows, "text string, label int").repartition(2))
    want: dict[tuple, Counter] = {}
    for text, label in rows:
        run = np.array([ord(c) for c in " " * 4 + " ".join((text or "").lower().split())], np.uint64)
        for i in range(len(run) - 4):
            parts = tuple(int(toxicity._run_codes(run[a:b], b - a)[0].view(np.int64)) for a, b in ((i, i + 5), (i, i + 4), (i + 1, i + 5), (i + 1, i + 4)))
            want.setdefault(parts, Counter())[label] += 1
    got = {(r.code, r.context, r.suffix, r.middle): (r.toxic, r.ordinary) for r in counts.filter("context <> 0").collect()}
    assert got == {parts: (n[1], n[0]) for parts, n in want.items()}
    assert sorted((r.toxic, r.ordinary) for r in counts.filter("context = 0").collect()) == [(1, 1)] * 4 + [(4, 0)]
    shuffled = next(line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line)
    assert "sum" in shuffled and "context" not in shuffled


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_entries_are_found_by_their_leading_bits(n):
    rng = np.random.default_rng(3)
    codes = np.unique(np.concatenate([rng.integers(0, 2 ** 64 - 1, n, np.uint64), np.arange(n // 10, dtype=np.uint64)]))  # some share all leading bits
    ratios = rng.integers(1, 127, len(codes)).astype(np.int8)
    order = rng.permutation(len(codes))
    entries = toxicity.Entries(pa.table({"code": codes[order].view(np.int64), "ratio": ratios[order]}))
    other = np.setdiff1d(np.concatenate([codes + np.uint64(1), np.array([0, 2 ** 63, 2 ** 64 - 1], np.uint64)]), codes)
    assert (entries.find(codes) == ratios).all() and not entries.find(other).any()


def test_equal_codes_stand_side_by_side():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2 ** 64 - 1, 300, np.uint64)[rng.integers(0, 300, 20_000)]
    places = np.flatnonzero(rng.random(20_000) < 0.7)
    grouped = toxicity._in_groups(codes, places)
    assert (np.sort(grouped) == places).all()
    assert (codes[grouped][1:] != codes[grouped][:-1]).sum() + 1 == len(np.unique(codes[places]))
