"""Properties checked against brute-force versions on rows built here."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from panelprop.operators import neighbours
from panelprop.operators.household import household_table
from panelprop.operators.neighbours import k_nearest
from panelprop.operators.preprocess import exact_medians
from panelprop.operators.ranking import prefix_sums
from panelprop.sources.batches import BronzeTable
from panelprop.sources.upsert import keyed_upsert
from panelprop.streaming.upsert_stream import StreamingUpsertTable


def _vectors(n, d, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[5] = x[3]  # an exact duplicate vector gives distance ties
    x[7] = x[3]
    return x


def test_k_nearest_equals_brute_force(spark):
    x = _vectors(60, 4, 1)
    df = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, features array<double>")
    got = k_nearest(df, df, 5, block_rows=16).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r.rank, r.nid))
    for q in range(len(x)):
        d2 = ((x - x[q]) ** 2).sum(axis=1)
        order = sorted((d2[j], j) for j in range(len(x)) if j != q)[:5]
        assert [n for _, n in sorted(by_q[q])] == [j for _, j in order]


def test_exact_medians_on_odd_values(spark):
    vals = [3.0, None, float("nan"), 1.0, 1.0, 8.0, -2.5, 1e9, 4.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = sorted(v for v in vals if v is not None and v == v)
    assert exact_medians(df, ["x"])["x"] == pytest.approx(float(np.median(clean)))
    assert exact_medians(df, ["x"], accuracy=2)["x"] == pytest.approx(float(np.median(clean)))
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_medians(empty, ["x"])["x"] is None


def test_prefix_sums_match_cumulative_sums(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 200), "x": rng.random(200).round(2), "v": rng.integers(0, 5, 200), "id": range(200)})
    pdf.loc[0, "x"] = 1.7  # outside the bucket range
    df = spark.createDataFrame(pdf)
    got = prefix_sums(df, ["g"], "x", ["v"], descending=True, tiebreak=["id"], buckets=7).toPandas().sort_values("id")
    exp = pdf.sort_values(["g", "x", "id"], ascending=[True, False, True])
    exp["cum_v"] = exp.groupby("g")["v"].cumsum()
    assert list(got["cum_v"]) == list(exp.sort_values("id")["cum_v"])


def _numpy_platt(s, y):
    P, N = y.sum(), (1 - y).sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
    a, b = 0.0, np.log((N + 1) / (P + 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a * s + b)))
        g = np.array([((p - t) * s).sum(), (p - t).sum()])
        w = p * (1 - p)
        h = np.array([[(w * s * s).sum(), (w * s).sum()], [(w * s).sum(), w.sum()]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
    return a, b


@pytest.mark.parametrize("exclude_self", [True, False])
def test_nearest_rows_around_pivots_equal_all_pairs(spark, exclude_self):
    """Clusters far apart, one vector that a third of the rows share, and an outlier."""
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 1.0, (60, 3)) for c in (0, 40, 80)] + [np.full((90, 3), 40.0), np.full((1, 3), 1e4)]).round(2)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None)], "vec_id long, features array<double>")
    got = {(r.qid, r["rank"]): r.nid for r in k_nearest(df, df, 4, exclude_self=exclude_self, block_rows=16).collect()}
    expected = {}
    for i, v in enumerate(x):
        d = ((x - v) ** 2).sum(1)
        order = [j for j in np.lexsort((np.arange(len(x)), d)) if j != i or not exclude_self]
        expected |= {(i, rank + 1): j for rank, j in enumerate(order[:4])}
    assert got == expected


def test_household_head_and_aggregates(spark):
    # made-up persons of two households
    rows = [
        ("p2", "h1", 1, 3, 0, 10, 30, 4, 5, 1.5),
        ("p1", "h1", 1, 2, 1, 6, 40, 4, 5, 1.5),
        ("p3", "h2", 1, 1, 0, 0, 20, 1, 2, 0.5),
    ]
    cols = "Id string, idhogar string, time_period int, Target int, parentesco1 int, escolari int, age int, hhsize int, rooms int, overcrowding double"
    df = spark.createDataFrame(rows, cols)
    for i in range(1, 10):
        df = df.withColumn(f"instlevel{i}", F.lit(1 if i == 2 else 0))
    for c in ["mobilephone", "v18q", "computer", "television"]:
        df = df.withColumn(c, F.lit(1))
    got = {r.idhogar: r for r in household_table(df).collect()}
    assert got["h1"].poverty_level == "moderate" and got["h1"].n_persons == 2 and got["h1"].age_sum == 70
    assert got["h2"].poverty_level == "extreme" and got["h2"].age_std is None


def test_bronze_batches_match_sequential_upserts(spark):
    root = tempfile.mkdtemp(prefix="run-bronze-")
    keys = ["Id", "idhogar", "time_period"]
    b1 = spark.createDataFrame([("a", "h", 1, 1), ("b", "h", 1, 2)], "Id string, idhogar string, time_period int, x int")
    b2 = spark.createDataFrame([("a", "h", 1, None, 5), ("c", "h", 2, 3, 6)], "Id string, idhogar string, time_period int, x int, q int")
    dup = spark.createDataFrame([("d", "h", 1, 1), ("d", "h", 1, 1)], "Id string, idhogar string, time_period int, x int")
    b3 = spark.createDataFrame([("b", "h", 1, 9)], "Id string, idhogar string, time_period int, x int")
    table = BronzeTable(spark, root, keys)
    results = table.apply_all([("b1", b1), ("b2", b2), ("dup", dup), ("b3", b3), ("b2", b2)])
    assert [r.status for r in results] == ["applied", "applied", "rejected", "applied", "skipped"]
    expected = keyed_upsert(keyed_upsert(keyed_upsert(b1, b2, keys), b3, keys).select("Id", "idhogar", "time_period", "x", "q"), b3.limit(0), keys)
    got = table.current().select("Id", "idhogar", "time_period", "x", "q")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    again = BronzeTable(spark, root, keys)
    assert [r.status for r in again.apply_all([("b1", b1)])] == ["skipped"]


def test_stream_restart_equals_single_run(spark):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    ts = dt.datetime(2024, 1, 1)
    parts = [
        [("a", 1, ts, 1), ("b", 1, ts, 2)],
        [("a", 1, ts + dt.timedelta(days=400), 7), ("b", 1, ts, 2)],  # a reload more than a year late
        [("a", 1, ts + dt.timedelta(days=1), 3), ("c", 2, ts, None)],
    ]
    schema = "k string, p int, load_ts timestamp, v int"
    for i, rows in enumerate(parts):
        table = pa.table(
            {
                "k": pa.array([r[0] for r in rows], pa.string()),
                "p": pa.array([r[1] for r in rows], pa.int32()),
                "load_ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
                "v": pa.array([r[3] for r in rows], pa.int32()),
            }
        )
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    full = StreamingUpsertTable(spark, os.path.join(scratch, "t1"), ["k", "p"], ["load_ts", "v"])
    full.run(src, spark.createDataFrame([], schema).schema, os.path.join(scratch, "c1"))
    expected = sorted(map(tuple, full.current().collect()))
    assert expected == [("a", 1, ts + dt.timedelta(days=400), 7), ("b", 1, ts, 2), ("c", 2, ts, None)]
    # a second table fed in two runs over the same checkpoint
    src2 = os.path.join(scratch, "src2")
    os.makedirs(src2)
    split = StreamingUpsertTable(spark, os.path.join(scratch, "t2"), ["k", "p"], ["load_ts", "v"])
    for i in range(3):
        os.link(os.path.join(src, f"part-{i}.parquet"), os.path.join(src2, f"part-{i}.parquet"))
        split.run(src2, spark.createDataFrame([], schema).schema, os.path.join(scratch, "c2"))
    assert sorted(map(tuple, split.current().collect())) == expected
    assert sorted(map(tuple, split.compact().collect())) == expected


def test_sorted_positions_with_heavy_ties(spark):
    from panelprop.operators.ranking import sorted_positions

    rows = [(g, float(i % 3 == 0), f"id{i:04d}") for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, s double, id string").repartition(6)
    got = sorted_positions(df, [F.col("s").desc(), F.col("id").asc()], ["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "s", "id"]).sort_values(["g", "s", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    merged = got.merge(pdf, on=["g", "s", "id"], suffixes=("", "_exp"))
    assert len(merged) == 600 and (merged["rank"] == merged["rank_exp"]).all()


def test_skew_safe_join_equals_plain_join(spark):
    from panelprop.operators.joins import hot_keys, skew_safe_join

    # one key holds most left rows; right has repeated keys and a NULL key
    left = spark.createDataFrame(
        [("hot", 1, i) for i in range(400)] + [("k%d" % i, 1, i) for i in range(50)] + [(None, 1, 999)], "k string, p int, v int"
    )
    right = spark.createDataFrame([("hot", 1, "a"), ("hot", 1, "b"), ("k3", 1, "c"), (None, 1, "z")], "k string, p int, w string")
    assert hot_keys(left, ["k", "p"], hot_share=0.3) == (found := [r[0] for r in left.where("k = 'hot'").selectExpr("xxhash64(k, p)").distinct().collect()])
    for how in ("left", "inner"):
        got = skew_safe_join(left, right, ["k", "p"], how, salts=8, hot=found)
        exp = left.join(right, ["k", "p"], how)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def test_neighbour_search_sends_rows_to_cells_not_to_each_group():
    rng = np.random.default_rng(4)
    pivots, x = rng.normal(size=(64, 8)), rng.normal(size=(20, 8))
    groups = neighbours._Groups(pivots, np.full(64, 9.0), np.arange(64, dtype=np.int32) // 16)
    rows = pa.RecordBatch.from_pydict({"id": np.arange(20), "vec": x.tolist(), "home": np.zeros(20, np.int32), "limit": np.full(20, 1.0)})
    sent = pa.Table.from_batches(neighbours._other_cells(groups)([rows])).to_pandas()
    assert sorted(zip(sent["id"], sent["cell"])) == [(i, cell) for i in range(20) for cell in (1, 2, 3)]


def test_k_nearest_leaves_out_vectors_with_missing_numbers(spark):
    x = _vectors(50, 3, 8).tolist()
    broken = [(100 + i, [1.0, odd, 0.0]) for i, odd in enumerate([None, float("nan"), float("inf")] * 8)]
    df = spark.createDataFrame([*enumerate(x), *broken], "vec_id long, features array<double>")
    whole = spark.createDataFrame([*enumerate(x)], "vec_id long, features array<double>")
    found = [sorted(map(tuple, k_nearest(rows, rows, 3, block_rows=8).collect())) for rows in (df, whole)]
    assert found[0] == found[1] and len(found[0]) == 150


def test_neighbour_search_rules_out_groups_of_correlated_vectors():
    rng = np.random.default_rng(6)
    mix = rng.normal(size=(4, 30))
    rows, x = (rng.normal(size=(n, 4)) @ mix for n in (40_000, 50))
    rows, x = np.vstack([rows, rows[:1]]), np.vstack([x, rows[:1]])
    axes = neighbours._Axes.of(rows[:5000])
    block = neighbours._Block(np.arange(len(rows)), rows, axes, 1.0)
    q, near, found = neighbours._closest(x, np.full(len(x), -1), np.full(len(x), np.inf), block, 5, True)
    distances = np.stack([((rows - one) ** 2).sum(1) for one in x])
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :5]
    assert near.reshape(-1, 5).tolist() == nearest.tolist()
    limit = found.reshape(-1, 5)[:, -1]
    assert (block.groups.least(x) <= block.groups.reach(x, limit)).mean() < 0.2
