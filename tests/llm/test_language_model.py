"""Language-model scores against plain counting, and the packed trie."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprop.llm import language_model
from panelprop.llm.elias_fano import Ascending, Trie
from tests.llm.texts import SCHEMA, odd_rows, prose


def test_ascending_values_are_kept():
    draw = np.random.default_rng(1)
    for n, top in ((0, 10), (1, 1), (5, 3), (100_000, 1 << 20), (70_000, 1 << 63)):
        values = np.sort(draw.integers(0, top, n, dtype=np.uint64))
        packed = Ascending(values)
        assert (packed.all() == values).all()
        distinct = np.unique(values)
        wanted = np.unique(np.concatenate([distinct[::3], draw.integers(0, top, 50, dtype=np.uint64)]))
        found = Ascending(distinct).find(wanted)
        assert ((found >= 0) == np.isin(wanted, distinct)).all() and (distinct[found[found >= 0]] == wanted[found >= 0]).all()


def test_trie_finds_values_by_word_and_context():
    trie = Trie.build(np.array([5, 9, 12], np.uint64), np.array([0, 0, 2]), np.array([3, 8, 3], np.uint64), np.array([-1.0, -2.5, -7.0]))
    got = trie.lookup(np.array([5, 5, 9, 10, 12], np.uint64), np.array([3, 4, 3, 3, 3], np.uint64))
    assert np.allclose(got, [-1.0, np.nan, np.nan, np.nan, -7.0], atol=1e-3, equal_nan=True)


@pytest.mark.parametrize("shard", [4_000_000, 5000, 900])
def test_scores_equal_plain_counting(spark, monkeypatch, shard):
    monkeypatch.setattr(language_model, "SHARD_WORDS", shard)
    rows = odd_rows() + [(100 + i, prose(i % 20, 60), "s", "old") for i in range(60)]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    single, pairs = Counter(), Counter()
    for i, t, *_ in rows:
        if i is not None and i % 3:
            words = tokens(t)
            single.update(words)
            pairs.update(zip([0, *words], words))
    total, mass = sum(single.values()), sum(single.values()) + 0.5 * (len(single) + 1)
    growth = math.log(len(single)) / math.log(total)
    weight = lambda v: max(10, single[v or None] ** growth)  # whether or not v is frequent
    got = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0).collect()
    texts = {i: t for i, t, *_ in rows}
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    for r in got:
        words = tokens(texts[r.doc_id])
        p = {w: (single[w] + 0.5) / mass for w in words}
        share = lambda v, w: pairs[v, w] + 10 * p[w] if pairs[v, w] else weight(v) * p[w]
        score = sum(math.log10(share(v, w) / (single[v or None] + weight(v))) for v, w in zip([0, *words], words))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(single[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10(p[w]) for w in words), rel=1e-6)
        assert r.score == pytest.approx(score, abs=1e-4 * len(words) + 1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_columns_with_names_of_inner_ones_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7)], "doc_id long, text string, key int, tokens int, copies int")
    row = language_model.score_texts(docs, F.lit(True)).first()
    assert (row.key, row.tokens, row.copies, row.n_tokens) == (5, 6, 7, 3)
