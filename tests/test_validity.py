"""Validity indices against direct NumPy definitions over rows (copies counted)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.operators.validity import PAIR_INDICES, compute_indices
from strata.operators.ward import ward_tree


def _build(spark, seed=3, n=160, p=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, p)) * 2
    lab = rng.integers(0, 4, size=n)
    x = np.round(centres[lab] + rng.normal(size=(n, p)), 1)
    x[5] = x[4]  # a repeated point
    x[7] = x[4]
    rows = [(int(1000 + i), int(i % 3), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "rid long, ts long, " + ", ".join(f"f{j} double" for j in range(p)))
    return df, x, [f"f{j}" for j in range(p)]


def _labels_by_row(res, x, feats, ks):
    leaves = {tuple(round(r[f], 9) for f in feats): (r.leaf_rid, r.leaf_ts) for r in res.leaves.collect()}
    lab = {(r.leaf_rid, r.leaf_ts, r.k): r.cluster for r in res.labels.collect()}
    out = {}
    for k in ks:
        out[k] = np.array([lab[(*leaves[tuple(round(v, 9) for v in row)], k)] for row in x])
    return out


def _direct(x, labels, ks):
    n, p = x.shape
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    iu = np.triu_indices(n, 1)
    dall = d[iu]
    t = (x - x.mean(0)).T @ (x - x.mean(0))
    vals = {}

    def scat(lab):
        w = np.zeros((p, p))
        for c in np.unique(lab):
            xc = x[lab == c]
            w += (xc - xc.mean(0)).T @ (xc - xc.mean(0))
        return w

    w = {k: scat(labels[k]) for k in labels}
    for k in ks:
        lab = labels[k]
        wk = w[k]
        b = t - wk
        cl = np.unique(lab)
        cen = {c: x[lab == c].mean(0) for c in cl}
        vals[("ch", k)] = (np.trace(b) / (k - 1)) / (np.trace(wk) / (n - k))
        vals[("ball", k)] = np.trace(wk) / k
        vals[("ratkowsky", k)] = np.mean(np.sqrt(np.diag(b) / np.diag(t))) / math.sqrt(k)
        vals[("scott", k)] = n * math.log(np.linalg.det(t) / np.linalg.det(wk))
        vals[("marriot", k)] = k * k * np.linalg.det(wk)
        vals[("friedman", k)] = np.trace(np.linalg.inv(wk) @ b)
        vals[("rubin", k)] = np.linalg.det(t) / np.linalg.det(wk)
        vals[("trcovw", k)] = np.trace(np.cov(wk, rowvar=False))
        same = lab[iu[0]] == lab[iu[1]]
        sw, nw = dall[same].sum(), same.sum()
        sb, nb = dall[~same].sum(), (~same).sum()
        srt = np.sort(dall)
        smin, smax = srt[:nw].sum(), srt[::-1][:nw].sum()
        vals[("cindex", k)] = (sw - smin) / (smax - smin)
        vals[("mcclain", k)] = (sw / nw) / (sb / nb)
        vals[("ptbiserial", k)] = np.corrcoef(dall, (~same).astype(float))[0, 1]
        dc = np.array([np.linalg.norm(cen[lab[i]] - cen[lab[j]]) for i, j in zip(*iu)])
        vals[("hubert", k)] = np.corrcoef(dall, dc)[0, 1]
        vals[("dunn", k)] = dall[~same].min() / dall[same].max()
        s = []
        for i in range(n):
            own = lab == lab[i]
            if own.sum() == 1:
                s.append(0.0)
                continue
            a = d[i, own].sum() / (own.sum() - 1)
            bb = min(d[i, lab == c].mean() for c in cl if c != lab[i])
            s.append(0.0 if a == bb == 0 else (bb - a) / max(a, bb))
        vals[("silhouette", k)] = float(np.mean(s))
        vals[("dindex", k)] = np.mean([np.linalg.norm(x[lab == c] - cen[c], axis=1).mean() for c in cl])
        rms = {c: math.sqrt(((x[lab == c] - cen[c]) ** 2).sum(1).mean()) for c in cl}
        vals[("db", k)] = np.mean(
            [max((rms[a] + rms[c]) / np.linalg.norm(cen[a] - cen[c]) for c in cl if c != a) for a in cl]
        )
    return vals


@pytest.mark.parametrize("cap", [4096, 8])
def test_indices_match_direct_definitions(spark, cap):
    df, x, feats = _build(spark)
    ks = tuple(range(3, 17))
    res = ward_tree(df, feats, rid="rid", ts="ts", ks=ks, cell_clusters=max(cap, 16))
    labels = _labels_by_row(res, x, feats, ks)
    sweep, vote = compute_indices(spark, res.leaves, res.labels, feats, (4, 15))
    got = {(r.index_name, r.k): r.value for r in sweep.collect()}
    want = _direct(x, labels, range(4, 16))
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-6, abs=1e-9), key
    assert len(got) == 26 * 12
    alone, no_vote = compute_indices(spark, res.leaves, res.labels, feats, (4, 15), with_pairs=False)
    assert {(r.index_name, r.k): r.value for r in alone.collect()} == {key: v for key, v in got.items() if key[0] not in PAIR_INDICES}
    assert no_vote is None
    votes = vote.collect()
    assert {r.index_name for r in votes} == {n for n, _ in got} - {"dindex", "hubert"}
    assert sum(1 for r in votes if r.is_winner) >= 1
