"""Hash trees against a tree built row by row."""

import hashlib

from pyspark.sql import functions as F

from panelprop.llm import merkle
from tests.llm.texts import SCHEMA, odd_rows


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root, and each node's siblings from the bottom up ('' if there is none)."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            siblings[k].append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        nodes, at = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], siblings


def _expected(rows):
    groups = {}
    for key, group, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    out = []
    for g, above in zip(order, upper):
        for (*_, leaf), siblings in zip(sorted(groups[g]), trees[g][1]):
            out.append((leaf, trees[g][0], root, _hash(*siblings, *above)))
    return sorted(out)


def test_roots_and_proofs_equal_a_plain_tree(spark, monkeypatch):
    sizes = {None: 3, "": 1, "a": 8, "b": 37, "é": 2, "z": 5}
    rows = [(i * 3, g, _hash(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(0, "b", rows[-1][2]), (6, "a", _hash("twice")), (6, "a", _hash("twice")), (None, "a", _hash("no key"))]
    for levels in (2, 10):  # blocks of 4 nodes need several tables
        monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
        table = spark.createDataFrame(rows, "key long, lang string, leaf string").repartition(5).withColumn("path", F.lit("old"))
        proven = merkle.prove_rows(table, "leaf", "key", "lang").withColumn("folded", merkle.fold(F.col("leaf"), F.col("path")))
        found = proven.select("leaf", "subroot", "root", merkle.path_digest(F.col("path")), "folded").collect()
        assert sorted(tuple(r)[:4] for r in found) == _expected(rows)
        assert all(r.folded == r.root for r in found)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    digest = lambda *extra: merkle.row_digest([F.col("doc_id"), F.col("text"), F.col("source"), *extra])
    leaves = docs.withColumn("leaf", digest(F.col("score"))).withColumn("changed", digest(F.lit("new")))
    proven = merkle.prove_rows(leaves, "leaf", "doc_id", "source").collect()
    assert len(proven) == len(odd_rows()) and len({r.root for r in proven}) == 1
    again = merkle.prove_rows(leaves, "leaf", "doc_id", "source")
    folded = again.select((merkle.fold(F.col("changed"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert not any(r.same for r in folded)
    text = odd_rows()[5][1]
    want = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (5, text, odd_rows()[5][2], "old"))
    assert _hash(want) in {r.leaf for r in proven}
    assert merkle.prove_rows(leaves.limit(0), "leaf", "doc_id", "source").count() == 0
