"""Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pegboard.llm import manifest

ROWS = [(i, "aé" * (i % 3), "x" if i < 30 else "") for i in range(41)] + [(5, "other", "x"), (None, None, "x"), (7, "a single one", None), (3, "", "x"), (3, "", "x")]


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Root of the tree over ``nodes``, and each leaf's siblings joined per level."""
    proofs: list[list[str]] = [[] for _ in nodes]
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, place):
            first = k - k % arity
            proof.append("".join(n for j, n in enumerate(nodes[first:first + arity], first) if j != k))
        place = [k // arity for k in place]
        nodes = [digest(*nodes[k:k + arity]) for k in range(0, len(nodes), arity)]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_equals_plain_tree(spark, arity):
    groups = {g: sorted((r for r in ROWS if r[2] == g), key=lambda r: (r[0] is not None, r[0], leaf(r))) for g in (None, "", "x")}
    trees = {g: grow([leaf(r) for r in rows], arity) for g, rows in groups.items()}
    root, upper = grow([trees[g][0] for g in groups], arity)
    expected = Counter(
        (r[0], leaf(r), trees[g][0], root, digest(*proof, *top)) for (g, rows), top in zip(groups.items(), upper) for r, proof in zip(rows, trees[g][1]))
    rows = spark.createDataFrame(ROWS, "id long, text string, part string").repartition(4)
    rows = rows.withColumn("digest", manifest.record_digest("id", "text", "part")).withColumn("root", F.lit("clash")).withColumn("tree", F.lit("clash"))
    built = manifest.build_manifest(rows, "digest", "part", "id", arity).withColumn("folded", manifest.fold_proof("digest", "proof"))
    assert built.where("folded <> root OR tree <> 'clash'").count() == 0
    found = built.select("id", *[manifest.as_text(c) for c in ("digest", "subroot", "root")], manifest.as_text(manifest.proof_digest("proof")))
    assert Counter(map(tuple, found.collect())) == expected


def test_changed_rows_do_not_prove(spark):
    rows = spark.createDataFrame([(1, "a", "x", "a"), (2, "b", "x", "c"), (3, None, "x", ""), (4, "d" * 1_000_000, "y", "d" * 1_000_000)],
                                 "id long, text string, part string, got string")
    checked = manifest.check_received(rows, ["id", "text", "part"], {"text": "got"}, "part", "id").collect()
    assert {r.id: r.verified for r in checked} == {1: True, 2: False, 3: False, 4: True}
    assert all((r.folded_root == r.root) == r.verified for r in checked)


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, "a", None)], "id long, text string, part string")
    only = manifest.check_received(rows, ["id"], {}, "part", "id").first()
    assert only.leaf == only.subroot == only.root == digest("1:1") and only.proof_sha256 == digest() and only.verified
    assert manifest.check_received(rows.limit(0), ["id"], {}, "part", "id").collect() == []
