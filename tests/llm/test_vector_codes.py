"""Vector codes against a plain loop over integers."""

from __future__ import annotations

import math
import random

import pytest

from flowsight.llm import vector_codes

DRAW = random.Random(5)


def _plain(rows, parts, entries, rounds, scale):
    """Codebooks and {id: (code, error)}, by direct distances."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for _, v in kept:
                part = v[p * width:(p + 1) * width]
                held.setdefault(nearest(part, p)[1], []).append(part)
            books[p] = [[sum(c) // len(held[i]) for c in zip(*held[i], strict=True)] if i in held else e for i, e in enumerate(books[p])]
    found = {}
    for i, v in kept:
        best = [nearest(v[p * width:(p + 1) * width], p) for p in range(parts)]
        found[i] = ([b[1] for b in best], sum(b[0] for b in best))
    return books, found


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_plain_loop(spark, n):
    rows = [(i, [round(DRAW.gauss(0, 1), DRAW.choice([0, 3])) for _ in range(8)]) for i in range(n)]
    rows += [(n, rows[0][1]), (n + 1, None), (n + 2, []), (n + 3, [1.0, None] * 4), (n + 4, [math.nan] * 8), (n + 5, [math.inf] * 8)]
    frame = spark.createDataFrame([(*r, "kept", 1) for r in rows], "vec_id long, embedding array<double>, code string, label int")
    books = vector_codes.train_codebooks(frame, parts=4, entries=16, rounds=2, scale=20)
    want_books, want = _plain(rows, 4, 16, 2, 20)
    assert books.entries.tolist() == want_books
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(frame, books).collect()}
    assert got == want


def test_no_vectors_have_no_codes(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    books = vector_codes.train_codebooks(frame)
    assert books.text() == "" and vector_codes.encode_vectors(frame, books).count() == 0


def test_repeated_rows_and_null_ids_are_coded(spark):
    frame = spark.createDataFrame([(None, [0.5] * 16), (1, [0.25] * 16), (1, [0.25] * 16)], "vec_id long, embedding array<float>")
    books = vector_codes.train_codebooks(frame, rounds=0)
    assert books.entries[0].ravel().tolist() == [64, 64, 128]
    assert sorted(r.code[0] for r in vector_codes.encode_vectors(frame, books).collect()) == [0, 0, 2]


def test_other_lengths(spark):
    frame = spark.createDataFrame([(1, [0.5] * 16), (2, [0.5] * 32)], "vec_id long, embedding array<float>")
    books = vector_codes.train_codebooks(frame.limit(1))
    assert [r.vec_id for r in vector_codes.encode_vectors(frame, books).collect()] == [1]
    with pytest.raises(ValueError, match="one length"):
        vector_codes.train_codebooks(frame)
