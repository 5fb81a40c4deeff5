"""Manifests against a plain recursive tree, for whole tables and odd rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle

COLUMNS = ["doc_id", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes, fanout):
    """The root, and for each leaf the siblings beside its path as (left, right) per level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            run = at[i] // fanout * fanout
            proof.append((nodes[run : at[i]], nodes[at[i] + 1 : run + fanout]))
            at[i] //= fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: plain_tree([leaf for *_, leaf in sorted(trees[lang])], fanout) for lang in order}
    root, above = plain_tree([below[lang][0] for lang in order], fanout)
    found = []
    for lang, upper in zip(order, above, strict=True):
        for (known, doc_id, leaf), proof in zip(sorted(trees[lang]), below[lang][1], strict=True):
            siblings = "".join("".join(left + right) for left, right in proof + upper)
            found.append((doc_id if known else None, leaf, below[lang][0], root, digest(siblings)))
    return found


@pytest.mark.parametrize(("fanout", "levels"), [(2, 2), (3, 1), (2, 12)])
def test_equals_plain_tree(spark, fanout, levels, monkeypatch):
    monkeypatch.setattr(merkle.manifest, "__defaults__", ("lang", "doc_id", 2, levels))
    rng = random.Random(fanout)
    rows = [(i, rng.choice(["en"] * 6 + ["de", "", None, "ü"]), rng.choice([None, i]), "text é" * (i % 4)) for i in range(137)]
    rows += [(None, "en", 1, None), (None, None, 1, ""), (7, "en", 3, "same id"), (7, "en", 3, "same id"), (500, "alone", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, text string").withColumn("leaf", F.lit("clashes"))
    docs = docs.withColumn("came", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))).repartition(3)
    found = merkle.compare_received(docs, COLUMNS, {"n_chars": "came"}, fanout=fanout).collect()
    key = lambda row: tuple(str(v) for v in row)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(plain_manifest(rows, fanout), key=key)
    altered = {i for i, _, n, _ in rows if i is not None and i % 5 == 0 and n is not None}
    assert {r.doc_id for r in found if not r.verified} == altered
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, n_chars long, text string, came long")
    assert merkle.compare_received(docs, COLUMNS, {"n_chars": "came"}).collect() == []
