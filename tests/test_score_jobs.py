"""Score jobs without a SQL statement, against brute-force versions on the
sf0.01 campaign scores."""

import numpy as np
import pandas as pd
import pytest

from panelprop.plans import scores


@pytest.fixture(scope="module")
def campaign(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/campaign_scores.parquet").toPandas()


def test_quantile_ranks_are_within_tolerance(spark, sf_dir, campaign):
    got = scores.approx_score_quantiles(spark, sf_dir).toPandas()
    for (name, version, sset), g in campaign[campaign.score.notna()].groupby(["model_name", "model_version", "score_set"]):
        s = np.sort(g.score.to_numpy())
        n = len(s)
        for _, r in got[(got.model_name == name) & (got.model_version == version) & (got.score_set == sset)].iterrows():
            lo, hi = np.searchsorted(s, r.score, "left"), np.searchsorted(s, r.score, "right")
            target = r.q * n
            assert r.score in s
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def _platt(s, y):
    """Damped Newton on Platt's smoothed-target log loss."""
    P, N = y.sum(), (1 - y).sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))

    def loss(a, b):
        z = a * s + b
        return float((np.logaddexp(0.0, z) - t * z).sum())

    a, b = 0.0, np.log((N + 1) / (P + 1))
    for _ in range(200):
        p = 1 / (1 + np.exp(-(a * s + b)))
        g = np.array([((p - t) * s).sum(), (p - t).sum()])
        w = p * (1 - p)
        h = np.array([[(w * s * s).sum(), (w * s).sum()], [(w * s).sum(), w.sum()]])
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        lam, current = 1.0, loss(a, b)
        while loss(a - lam * step[0], b - lam * step[1]) > current and lam > 1e-12:
            lam /= 2
        a, b = a - lam * step[0], b - lam * step[1]
        if max(abs(lam * step)) < 1e-13:
            break
    return a, b


def _fit_rows(campaign):
    return campaign[(campaign.score_set == "calibration") & campaign.responded.isin([0, 1]) & campaign.score.notna()]


def test_platt_scaling_per_version(spark, sf_dir, campaign):
    got = scores.calibrate_sigmoid(spark, sf_dir).toPandas()
    fit = _fit_rows(campaign)
    for (name, version), g in fit.groupby(["model_name", "model_version"]):
        a, b = _platt(g.score.to_numpy(), g.responded.to_numpy().astype(float))
        part = got[(got.model_name == name) & (got.model_version == version)]
        expected = 1 / (1 + np.exp(-(a * part.score.to_numpy() + b)))
        assert np.allclose(part.calibrated.to_numpy(), expected, atol=1e-7)
    test_rows = campaign[(campaign.score_set == "test") & campaign.score.notna()]
    assert len(got) == len(test_rows[test_rows.set_index(["model_name", "model_version"]).index.isin(fit.set_index(["model_name", "model_version"]).index)])


def _pava(x, y, w):
    """Least-squares non-decreasing fit over sorted unique x (weights w)."""
    blocks = [[yi, wi, 1] for yi, wi in zip(y, w)]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            y2, w2, n2 = out.pop()
            y1, w1, n1 = out.pop()
            out.append([(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    fitted = []
    for yv, _, n in out:
        fitted += [yv] * n
    return np.array(fitted)


def test_isotonic_calibration_per_version(spark, sf_dir, campaign):
    got = scores.calibrate_isotonic(spark, sf_dir).toPandas()
    fit = _fit_rows(campaign)
    for (name, version), g in fit.groupby(["model_name", "model_version"]):
        pooled = g.groupby("score").responded.agg(["mean", "count"]).reset_index().sort_values("score")
        xs = pooled.score.to_numpy()
        ys = _pava(xs, pooled["mean"].to_numpy(), pooled["count"].to_numpy())
        part = got[(got.model_name == name) & (got.model_version == version)]
        expected = np.interp(part.score.to_numpy(), xs, ys)
        assert np.allclose(part.calibrated.to_numpy(), expected, atol=1e-9)
