"""Near duplicates by chosen paths against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from flowsight.llm import chosen_paths

DRAW = random.Random(21)
WORDS = ["".join(DRAW.choice("abcdeéñ") for _ in range(DRAW.randint(2, 6))) for _ in range(500)]


def _text(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def _edited(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[DRAW.randrange(len(words))] = f"edit{DRAW.randrange(9999)}"
    return " ".join(words)


def _expected(rows, percent):
    sets, root = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def _found(spark, texts):
    frame = spark.createDataFrame([(i, t, "extra", i) for i, t in enumerate(texts)], "doc_id long, text string, sig string, node long")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in chosen_paths.near_duplicates(frame).collect()}


def _corpus():
    texts = [_edited(b, e) for b in (_text(90), _text(200), _text(400)) for e in (0, 0, 1, 1, 2, 3, 4, 6, 8)]
    shared = _text(60)
    texts += [f"{shared} {_text(20)}" for _ in range(12)]
    return texts + [None, None, "", " \n\t ", "one two", "ONE  two", "one", "a b c d e", "A B\nC D E", "ab " * 9000, _text(30_000)]


def test_near_duplicates_equal_brute_force(spark):
    texts = _corpus()
    assert _found(spark, texts) == _expected(enumerate(texts), 85)


@pytest.mark.parametrize("depth", [1, 3])
def test_large_nodes_equal_brute_force(spark, monkeypatch, depth):
    """Small blocks make most nodes large, so that they branch or meet in blocks."""
    monkeypatch.setattr(chosen_paths, "BLOCK", 6)
    monkeypatch.setattr(chosen_paths, "DEPTH", depth)
    base = _text(150)
    texts = _corpus() + [_edited(base, DRAW.randrange(1, 6)) for _ in range(60)]
    assert _found(spark, texts) == _expected(enumerate(texts), 85)


def test_repeated_null_and_no_rows(spark):
    rows = [(1, _text(30)), (None, "p q r s t u"), (2, "p q r s t u"), (None, "alone in its group")]
    frame = spark.createDataFrame([rows[0], *rows], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in chosen_paths.near_duplicates(frame).collect())
    assert got == [(-1, -1, True), (-1, 2, False), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert chosen_paths.near_duplicates(frame.limit(0)).count() == 0


def test_more_recall_takes_more_tokens():
    assert chosen_paths.first_tokens(0.85, 0.9) < chosen_paths.first_tokens(0.85, 0.99999) < chosen_paths.first_tokens(0.5, 0.99999)
