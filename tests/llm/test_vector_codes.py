"""Vector codes against a search of all entries in plain Python."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprop.llm import vector_codes


def _expected(rows, parts, entries, rounds):
    """(vec_id, code, error) and all codebook numbers."""
    whole = [(k, [int(np.floor(256 * float(x))) for x in v]) for k, v in rows]
    d = len(whole[0][1]) // parts
    cut = [(k, [tuple(v[p * d : (p + 1) * d]) for p in range(parts)]) for k, v in whole]
    books = [[v[p] for _, v in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)] for _, v in cut]
    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for (_, v), c in zip(cut, chosen) if c[p] == e]
                if own:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    chosen = assign()
    codes = [(k, "".join(f"{e:02x}" for e in c), sum(distance(v[p], books[p][c[p]]) for p in range(parts))) for (k, v), c in zip(cut, chosen)]
    return sorted(codes), [x for book in books for entry in book for x in entry]


def _rows(n, length, seed=0):
    pick = random.Random(seed)
    values = [0.0, 0.25, -0.25, 1 / 3, -1.5]  # few values, so that many distances tie
    return [(i * 7 % n, [pick.choice(values) if pick.random() < 0.7 else pick.gauss(0, 1) for _ in range(length)]) for i in range(n)]


@pytest.mark.parametrize("n, length, parts, entries", [(300, 8, 4, 16), (9, 12, 3, 64), (1, 2, 2, 1)])
def test_codes_equal_a_plain_search(spark, n, length, parts, entries):
    rows = _rows(n, length)
    bad = [(-1, None), (-2, [None] * length), (-3, [float("nan")] * length), (-4, [1.0] * (length - 1) + [float("-inf")])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(3).withColumn("error", F.lit("old"))
    coded = vector_codes.encode_vectors(table, parts=parts, entries=entries, rounds=2)
    want, numbers = _expected(rows, parts, entries, 2)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.rows.collect()) == want
    assert coded.digest == hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_nearest_equals_a_full_search():
    pick = np.random.default_rng(2)
    for entries, dimension in ((1, 1), (7, 1), (64, 4), (200, 6)):
        book, points = pick.integers(-20, 20, (entries, dimension)), pick.integers(-40, 40, (3000, dimension))
        all_distances = ((points[:, None] - book) ** 2).sum(2)
        found, distance = vector_codes.nearest(points, book)
        assert (found == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_group_errors_and_odd_tables(spark):
    rows = [(i, v, None if i % 3 == 0 else i % 3) for i, v in _rows(60, 4)]
    rows += [rows[0]] * 5 + [(None, rows[1][1], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    coded = vector_codes.encode_vectors(table, parts=2, entries=8).rows
    found = vector_codes.with_group_error(coded, "label", "label_error").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.label_error == sum(x.error for x in found if x.label == r.label)
    assert vector_codes.encode_vectors(table.limit(0)).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(table, parts=3)
