"""Drift, stability and history jobs against plain computations."""

import math
import os
from collections import Counter, defaultdict

import pytest

from panelprop.functions.text import clean_category, trim_spaces
from panelprop.plans import monitoring
from tests.compare import data_root, diff, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poverty_mobility(spark, folder):
    d = os.path.join(data_root(), folder)
    assert diff(monitoring.poverty_mobility(spark, d), duck(d), monitoring.POVERTY_MOBILITY_SQL) is None


def test_member_segment_history(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/member_snapshots.parquet").select(trim_spaces("CIFIDNBR"), "EFF_BEG_DT", "LOAD_TS", clean_category("SEGMENT"), "EMBRTYP").collect()
    rank = lambda r: (r[2], *(x for v in r[3:] for x in (v is not None, (v or "").encode())))
    days = defaultdict(dict)
    for r in rows:
        if r[1] not in days[r[0]] or rank(r) > rank(days[r[0]][r[1]]):
            days[r[0]][r[1]] = r
    want = []
    for client, own in days.items():
        stretches = []
        for day in sorted(own):
            state = own[day][3:]
            if stretches and stretches[-1][1] == state:
                stretches[-1][2] += 1
            else:
                stretches.append([day, state, 1])
        ends = [s[0] for s in stretches[1:]] + [None]
        want += [(client, s[0], end, *s[1], s[2]) for s, end in zip(stretches, ends)]
    assert Counter(map(tuple, monitoring.member_segment_history(spark, sf_dir).collect())) == Counter(want)


def test_lift_stability(spark, sf_dir):
    rows = monitoring.lift_stability(spark, sf_dir).collect()
    keys = [(r.model_name, r.model_version, r.period_start, r.period_role, r.scope, r.segment) for r in rows]
    assert rows and len(set(keys)) == len(keys)
    scores = spark.read.parquet(f"{sf_dir}/score_history.parquet").where("responded in (0, 1) and score is not null").collect()

    def auc(picked):
        good, bad = ([s.score for s in picked if s.responded == y] for y in (1, 0))
        return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) if good and bad else None

    for r in [r for r in rows if r.scope == "period"][:3]:
        own = [s for s in scores if (s.model_name, s.model_version) == (r.model_name, r.model_version)]
        now, base = auc([s for s in own if (s.period_start, s.period_role) == (r.period_start, r.period_role)]), auc([s for s in own if s.period_role == "train"])
        assert r.roc_auc == pytest.approx(now) and r.auc_change == pytest.approx(now - base)
    by_period = Counter()
    for r in rows:
        by_period[r.model_name, r.model_version, r.period_start, r.period_role, r.scope] += r.rows
    assert all(n == by_period[*k[:4], "period"] for k, n in by_period.items())


def test_stability_index(spark):
    train = [(float(i % 37), "ab"[i % 2]) for i in range(200)] + [(None, None), (float("nan"), "a")]
    serving = [(float(i % 50), "abc"[i % 3]) for i in range(100)]
    frames = [spark.createDataFrame(x, "n double, t string") for x in (train, serving)]
    got = {r.feature: (r.bins, r.psi) for r in monitoring.stability_index(*frames, ["n", "t"]).collect()}
    known = sorted(v for v, _ in train if v is not None and v == v)
    edges = {known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)}
    bins = [lambda r: None if r[0] is None or r[0] != r[0] else sum(e < r[0] for e in edges), lambda r: r[1]]
    for name, place in zip("nt", bins):
        t, s = Counter(map(place, train)), Counter(map(place, serving))
        shares = [(max(t[b] / len(train), 1e-4), max(s[b] / len(serving), 1e-4)) for b in set(t) | set(s)]
        assert got[name] == (len(shares), pytest.approx(sum((y - x) * math.log(y / x) for x, y in shares)))
    assert all(abs(r.psi) < 1e-12 for r in monitoring.stability_index(frames[0], frames[0], ["n", "t"]).collect())


def test_feature_drift(spark, sf_dir):
    rows = monitoring.feature_drift(spark, sf_dir).collect()
    assert len(rows) == 18 and all(r.psi >= 0 and r.bins > 0 for r in rows)
