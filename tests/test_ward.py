"""Ward tree and cuts against a brute-force greedy merge over rows."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators.ward import ward_tree


def _greedy(x: np.ndarray, key: list[int], ks):
    """Textbook greedy Ward over rows: always merge the cheapest pair, ties by lowest identities."""
    cl = {i: ([i], x[i].copy(), 1) for i in range(len(x))}
    out, labels = [], {}
    while len(cl) > 1:
        ids = list(cl)
        best = None
        for ai in range(len(ids)):
            for bi in range(ai + 1, len(ids)):
                a, b = ids[ai], ids[bi]
                na, nb = cl[a][2], cl[b][2]
                h = float(np.sqrt(2 * na * nb / (na + nb) * ((cl[a][1] - cl[b][1]) ** 2).sum()))
                ka, kb = min(key[i] for i in cl[a][0]), min(key[i] for i in cl[b][0])
                cand = (round(h, 10), min(ka, kb), max(ka, kb), a, b, h)
                if best is None or cand < best:
                    best = cand
        _, _, _, a, b, h = best
        na, nb = cl[a][2], cl[b][2]
        cl[a] = (cl[a][0] + cl[b][0], (na * cl[a][1] + nb * cl[b][1]) / (na + nb), na + nb)
        del cl[b]
        out.append((round(h, 9), na + nb))
        if len(cl) in ks:
            reps = sorted(cl, key=lambda c: min(key[i] for i in cl[c][0]))
            labels[len(cl)] = {key[i]: j + 1 for j, c in enumerate(reps) for i in cl[c][0]}
    return out, labels


@pytest.mark.parametrize("cell_clusters", [4096, 16])
def test_ward_matches_greedy(spark, cell_clusters):
    rng = np.random.default_rng(7)
    n = 220
    # a coarse lattice, so that repeated points and exact height ties are common
    x = rng.integers(1, 5, size=(n, 3)).astype(float) / np.array([1.3, 0.7, 1.1])
    rid = [int(v) for v in rng.permutation(n) + 100]
    df = spark.createDataFrame([(rid[i], 0, *map(float, x[i])) for i in range(n)], "rid long, ts long, f0 double, f1 double, f2 double")
    ks = (2, 3, 4, 5, 6)
    res = ward_tree(df, ["f0", "f1", "f2"], rid="rid", ts="ts", ks=ks, cell_clusters=cell_clusters)
    got = sorted((r.step, round(r.height, 9), r.size) for r in res.merges.collect())
    merges, labels = _greedy(x, rid, ks)
    assert got == [(i + 1, h, s) for i, (h, s) in enumerate(merges)]
    leaf_of = {tuple(round(r[f], 9) for f in ("f0", "f1", "f2")): r.leaf_rid for r in res.leaves.collect()}
    lab = {(r.leaf_rid, r.k): r.cluster for r in res.labels.collect()}
    for k in ks:
        for i in range(n):
            assert lab[(leaf_of[tuple(round(v, 9) for v in x[i])], k)] == labels[k][rid[i]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ward_laws_on_survey(spark, data_root, scale):
    from strata.plans import survey

    sf0001 = f"{data_root}/{scale}"
    merges = survey.ward_merge_tree(spark, sf0001).orderBy("step").collect()
    z, usable = survey.scaled(spark, sf0001)
    n = z.count()
    h = np.array([r.height for r in merges])
    assert [r.step for r in merges] == list(range(1, n))
    assert np.all(np.diff(h) >= -1e-12)
    assert (h**2).sum() / 2 == pytest.approx((n - 1) * len(usable), rel=1e-9)
    cuts = survey.ward_cut(spark, sf0001).collect()
    by = {}
    for r in cuts:
        by.setdefault((r.respondent_id, r.submitted_at), {})[r.k] = r.cluster
    pairs6 = {}
    for labs in by.values():
        pairs6.setdefault(labs[6], set()).add(labs[5])
    assert all(len(v) == 1 for v in pairs6.values())
    assert {r.k for r in cuts} == {4, 5, 6}


@pytest.mark.parametrize("cell_clusters", [4096, 16])
def test_far_points_stay_apart_however_the_work_is_divided(spark, cell_clusters):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 0.01, size=(60, 2)), [[100.0, 0.0], [101.0, 0.0]]])
    df = spark.createDataFrame([(i, 0, *map(float, v)) for i, v in enumerate(x)], "rid long, ts long, f0 double, f1 double")
    res = ward_tree(df, ["f0", "f1"], rid="rid", ts="ts", ks=(2, 3), cell_clusters=cell_clusters)
    sizes = {}
    for r in res.labels.collect():
        sizes.setdefault(r.k, {}).setdefault(r.cluster, []).append(r.leaf_rid)
    assert sorted(map(len, sizes[3].values())) == [1, 1, 60]
    assert sorted(map(len, sizes[2].values())) == [2, 60]
