"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from panelprop.llm import jaccard_join
from panelprop.llm.components import component_roots
from tests.llm.texts import SCHEMA, odd_rows


def _expected(rows, size=5):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _copies(seed: int, groups: int) -> list[tuple]:
    """Made-up texts: copies with changed words, and a passage in many texts."""
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(5000)}"
    passage, rows = " ".join(word() for _ in range(30)), []
    for _ in range(groups):
        base = [word() for _ in range(pick.choice([3, 6, 12, 40, 150]))]
        for _ in range(pick.choice([1, 1, 2, 5, 30])):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(words) // 25)):
                words[pick.randrange(len(words))] = word()
            text = " ".join(words) + (" " + passage if pick.random() < 0.3 else "")
            rows.append((len(rows) * 3 + 1, text.upper() if pick.random() < 0.1 else text))
    return rows


@pytest.mark.parametrize("seed, limits", [(1, {}), (2, {"COMMON": 8}), (3, {"PART_TEXTS": 7, "COMMON": 8}), (4, {"PART_SHINGLES": 500, "GROUP": 3})])
def test_equals_all_pairs(spark, monkeypatch, seed, limits):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = _copies(seed, 60)
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(rows) and len(got) == len(rows)


def test_comparisons_follow_the_shingles_not_the_keys(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 1000)
    met = spark.createDataFrame([(k, 2, 10) for k in range(500)] + [(900, 40, 2500)], "key long, texts long, shingles long")
    got = {r["key"]: r for r in jaccard_join.comparisons(met).collect()}
    assert len(got) == 501 and got[900].parts == 3 and got[900].batch == 900
    assert all(got[k].parts == 1 and -6 <= got[k].batch < 0 for k in range(500))


def test_counts_overlaps_of_many_texts_at_once():
    """Many texts of one make, few of which are linked: all are compared, none one by one."""
    pick = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([np.flatnonzero(pick.random(60) < pick.uniform(0.5, 1)), pick.integers(100, 10**9, 4)])) for _ in range(300)]
    first = np.cumsum([0, *map(len, sets)])
    calls, overlaps = [], jaccard_join._overlaps
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard_join, "_overlaps", lambda *a: calls.append(len(a[2])) or overlaps(*a))
        found = jaccard_join.linked(np.concatenate(sets), first, np.zeros(300, int), 80)
    root = list(range(300))
    for a, b in found:
        root = [root[a] if r == root[b] else r for r in root]
    for a in range(300):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            assert root[a] == root[b] or 100 * both < 80 * (len(sets[a]) + len(sets[b]) - both)
    assert found and sum(calls) <= 300 and len(calls) < 100


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    got = jaccard_join.similar_groups(docs).collect()
    want = _expected([(i, t) for i, t, *_ in odd_rows() if i is not None])
    assert len(got) == len(odd_rows())
    assert all((r.n_shingles, r.component_id) == want[r.doc_id] if r.doc_id is not None else r.component_id is None for r in got)
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_components(spark):
    pick = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in pick.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(1000, 1100)] + [(5, 5), (7, 8), (8, 7)]
    root = {n: n for e in edges for n in e}
    for _ in range(200):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    alone = {n for n in root if all(a == b for a, b in edges if n in (a, b))}
    assert {r.node: r.root for r in got} == {n: r for n, r in root.items() if n not in alone} and len(got) == len(root) - len(alone)
