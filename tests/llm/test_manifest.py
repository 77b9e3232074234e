"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from flowsight.llm import manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and every leaf's (left, right) siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place // 16 * 16
            paths[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 16])))
        nodes = [_hash(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return (nodes or [None])[0], paths


def _expected(rows):
    """{(group, key, leaf, changed): [(subroot, root, proof, folded)]}"""
    groups = {}
    for g, k, leaf, changed in rows:
        groups.setdefault(g, []).append((k is not None, k or 0, leaf, changed))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in order}
    root, tops = _tree([trees[g][0] for g in order])
    out = []
    for g, top in zip(order, tops, strict=True):
        for r, path in zip(sorted(groups[g], key=lambda r: r[:3]), trees[g][1], strict=True):
            folded = r[3] or r[2]
            for left, right in path + top:
                folded = _hash(left, folded, right)
            out.append((g, r[1] if r[0] else None, r[2], trees[g][0], root, _hash(*[x for s in path + top for x in s]), folded))
    return out


def _check(spark, rows):
    frame = spark.createDataFrame([(*r, "extra", 7) for r in rows], "source string, doc_id long, leaf string, changed string, digest string, size int")
    got = manifest.build_manifest(frame, "source", "doc_id").select(
        "source", "doc_id", "leaf", "subroot", "root", "proof_sha256", F.coalesce(F.element_at("copies", -1), "root")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 1, "": 3, "web": 700, "é": 257, "a": 256, "b": 17, "c": 16}
    rows = [(g, i, _hash(str(g), str(i)), _hash("new", str(i)) if i % 5 == 0 else None) for g, n in sizes.items() for i in range(n)]
    rows += [("web", 3, _hash("again"), None), ("web", None, _hash("no key"), _hash("other")), ("b", 5, _hash("b", "5"), _hash("new", "5"))]
    _check(spark, rows)


def test_many_groups(spark):
    _check(spark, [(f"site{i}", 1, _hash(str(i)), None) for i in range(300)])


def test_one_row_and_none(spark):
    _check(spark, [("a", 1, _hash("x"), _hash("y"))])
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string, changed string")
    assert manifest.build_manifest(empty, "source", "doc_id").count() == 0


def test_unchanged_rows_are_folded_with_their_siblings(spark):
    rows = [("a", i, _hash(str(i)), _hash("new", str(i)) if i == 7 else None) for i in range(40)]
    frame = spark.createDataFrame(rows, "source string, doc_id long, leaf string, changed string")
    got = manifest.build_manifest(frame, "source", "doc_id").select("doc_id", "folded_root").collect()
    assert sorted(map(tuple, got)) == sorted((r[1], r[6]) for r in _expected(rows))
    # a made-up sibling on the way to the root must show in rows that did not change
    leaves = frame.selectExpr("source tree", "doc_id key", "leaf digest", "changed", "doc_id position", "40L size")
    wrong = spark.createDataFrame([("a", 0, [("made up", "")])], "tree string, position long, path array<struct<left:string,right:string>>")
    root = _expected(rows)[0][4]
    assert all(r.folded_root not in (None, root) for r in manifest._prove(leaves, wrong).collect())


def test_row_hash_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "-", "é")], "a long, b string, c string, d string").select(
        manifest.row_hash(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert row[0] == _hash("2:12", "-", "1:-", "2:é")
