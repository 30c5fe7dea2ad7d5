"""Merkle manifests against a plain tree, on made-up rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS

from evident.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, tree string"


def _digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _tree(leaves):
    """The root, and the siblings of every leaf from below."""
    proofs, nodes, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            proofs[i] += nodes[at ^ 1 : (at ^ 1) + 1]
        nodes, of = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in of]
    return nodes[0], proofs


def _plain(rows):
    by_lang = {}
    for row in rows:
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row[0]))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([leaf for _, _, leaf, _ in sorted(by_lang[x], key=lambda r: r[:3])]) for x in langs]
    root, above = _tree([t[0] for t in trees])
    return sorted(
        (str(doc_id), leaf, subroot, root, "".join(own + up))
        for x, (subroot, proofs), up in zip(langs, trees, above) for (_, _, leaf, doc_id), own in zip(sorted(by_lang[x], key=lambda r: r[:3]), proofs)
    )


@pytest.mark.parametrize("levels", [manifest.LEVELS, 2])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    draw = random.Random(10)
    texts = ODD_TEXTS + ["".join(draw.choices("ab é", k=5)) for _ in range(150)]
    rows = [(i, draw.choice(["s", None]), draw.choice(["en", "fr", "é", None, ""]), draw.choice([None, i]), t, 1, "own") for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None, 1, "own"), (None, "s", "en", 1, "x", 1, "own"), (900, "s", "alone", 1, "x", 1, "own"), *rows[:3]]
    changed = manifest.leaf_digest(F.col("doc_id"), F.lit("other"), F.col("lang"), F.col("n_chars"), F.col("text"))
    found = manifest.with_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), changed=changed)
    got = found.withColumns({"text": manifest.proof_text(F.col("path")), "folded": manifest.folded_root(F.col("leaf"), F.col("path")),
                             "other": manifest.folded_root(F.col("changed"), F.col("path"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.text) for r in got) == _plain(rows)
    assert all(r.folded == r.root != r.other for r in got)


def test_some_leaves_are_proved_with_few_nodes(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), F.col("id").alias("place"), F.lit(1000).cast("long").alias("size"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    nodes = manifest.tree_nodes(leaves)
    root = nodes.where("size = 1").first().digest
    some = leaves.where("place in (0, 1, 5, 700, 999)")
    proofs = some.join(manifest.leaf_proofs(some, nodes), ["tree", "place"]).select(manifest.folded_root(F.col("digest"), F.col("path"))).collect()
    assert [r[0] for r in proofs] == [root] * 5


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.with_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
