"""Cluster-validity indices for a family of nested partitions (cuts at several k).

Every index is derived from three Spark passes over weighted leaves (one row
per distinct point with its multiplicity), so copies cost nothing extra:

* **Moments**: ``groupBy(k, cluster)`` of counts, sums and cross-products: the
  within, between and total scatter matrices of every cut. One linear pass.
* **Centroid pass**: the cut centroids (k x p numbers per cut) are broadcast;
  each task adds up distances to centroids and the S_Dbw density counts for its
  rows and emits k x k partial sums.
* **Pair pass**: every pair of leaves once. Leaves are hashed into tiles and
  each task compares two tiles (a bounded group), emitting only partial sums:
  per pair of finest-cut clusters, per leaf and finest-cut cluster, and per
  distinct distance. Because the cuts are nested, every coarser cut's pair
  statistics are sums over finest-cut cells. The pass is quadratic in distinct
  points by definition of these indices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.choice import f_sf

INDEX_NAMES = [
    "kl", "ch", "hartigan", "ccc", "scott", "marriot", "trcovw", "tracew", "friedman", "rubin",
    "cindex", "db", "silhouette", "duda", "pseudot2", "beale", "ratkowsky", "ball", "ptbiserial",
    "frey", "mcclain", "dunn", "hubert", "sdindex", "dindex", "sdbw",
]
NON_VOTING = {"dindex", "hubert"}
#: Indices that need the distances of all pairs; the others follow from moments of the clusters.
PAIR_INDICES = {"cindex", "silhouette", "ptbiserial", "frey", "mcclain", "dunn", "hubert"}
TILE_ROWS = 1024


# ---------------------------------------------------------------- moments


def cut_moments(leaves: DataFrame, labels: DataFrame, feats: list[str]) -> dict[int, dict]:
    """Per cut k: cluster sizes, sums and cross-product sums (model-sized numpy arrays)."""
    joined = leaves.join(labels, ["leaf_rid", "leaf_ts"])
    p = len(feats)
    aggs = [F.sum("w").alias("n")]
    aggs += [F.sum(F.col("w") * F.col(f)).alias(f"s{i}") for i, f in enumerate(feats)]
    aggs += [
        F.sum(F.col("w") * F.col(feats[i]) * F.col(feats[j])).alias(f"q{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    rows = joined.groupBy("k", "cluster").agg(*aggs).collect()
    out: dict[int, dict] = {}
    for r in rows:
        d = out.setdefault(int(r["k"]), {})
        q = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                q[i, j] = q[j, i] = r[f"q{i}_{j}"]
        d[int(r["cluster"])] = (float(r["n"]), np.array([r[f"s{i}"] for i in range(p)], dtype=float), q)
    return out


def _scatter(mom: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict]:
    """W, B, T and per-cluster (n, centroid, within scatter) of one cut."""
    n_tot = sum(v[0] for v in mom.values())
    s_tot = sum(v[1] for v in mom.values())
    q_tot = sum(v[2] for v in mom.values())
    mean = s_tot / n_tot
    t = q_tot - n_tot * np.outer(mean, mean)
    w = np.zeros_like(t)
    per = {}
    for c, (n, s, q) in mom.items():
        cen = s / n
        wc = q - n * np.outer(cen, cen)
        w += wc
        per[c] = (n, cen, wc)
    return w, t - w, t, per


# ---------------------------------------------------------------- centroid pass


def centroid_pass(leaves: DataFrame, labels: DataFrame, feats: list[str], cuts: dict[int, dict], radius: dict[int, float]):
    """Per cut: sum of weighted distances to own centroid per cluster, and S_Dbw counts."""
    spark = leaves.sparkSession
    ks = sorted(cuts)
    wide = labels.groupBy("leaf_rid", "leaf_ts").pivot("k", ks).agg(F.first("cluster"))
    data = leaves.join(wide, ["leaf_rid", "leaf_ts"]).select("w", *feats, *[F.col(str(k)).alias(f"c{k}") for k in ks])
    cents = {k: {c: v[1] for c, v in _scatter(cuts[k])[3].items()} for k in ks}
    bc = spark.sparkContext.broadcast((cents, radius))

    def run(batches):
        cen_all, rad = bc.value
        acc: dict[tuple, float] = {}
        for b in batches:
            x = b[feats].to_numpy(dtype=float)
            w = b["w"].to_numpy(dtype=float)
            for k in ks:
                lab = b[f"c{k}"].to_numpy(dtype=int)
                ids = sorted(cen_all[k])
                idx = {c: i for i, c in enumerate(ids)}
                C = np.array([cen_all[k][c] for c in ids])
                li = np.array([idx[v] for v in lab])
                dist = np.sqrt(((x[:, None, :] - C[None, :, :]) ** 2).sum(axis=2))
                own = dist[np.arange(len(x)), li]
                for ci in range(len(ids)):
                    m = li == ci
                    key = ("own", k, ids[ci], -1)
                    acc[key] = acc.get(key, 0.0) + float((w[m] * own[m]).sum())
                within = (dist <= rad[k]).astype(float) * w[:, None]
                for ci in range(len(ids)):
                    m = li == ci
                    if not m.any():
                        continue
                    g = within[m].sum(axis=0)
                    for cj in range(len(ids)):
                        key = ("g", k, ids[ci], ids[cj])
                        acc[key] = acc.get(key, 0.0) + float(g[cj])
                    mids = (C[ci][None, :] + C) / 2.0
                    dm = np.sqrt(((x[m][:, None, :] - mids[None, :, :]) ** 2).sum(axis=2))
                    qm = ((dm <= rad[k]).astype(float) * w[m][:, None]).sum(axis=0)
                    for cj in range(len(ids)):
                        key = ("q", k, ids[ci], ids[cj])
                        acc[key] = acc.get(key, 0.0) + float(qm[cj])
        yield pd.DataFrame(
            {
                "kind": pd.Series([a[0] for a in acc], dtype=object),
                "k": pd.Series([a[1] for a in acc], dtype="int64"),
                "a": pd.Series([a[2] for a in acc], dtype="int64"),
                "b": pd.Series([a[3] for a in acc], dtype="int64"),
                "v": pd.Series(list(acc.values()), dtype="float64"),
            }
        )

    parts = data.mapInPandas(run, "kind string, k long, a long, b long, v double")
    rows = parts.groupBy("kind", "k", "a", "b").agg(F.sum("v").alias("v")).collect()
    out: dict = {}
    for r in rows:
        out[(r.kind, int(r.k), int(r.a), int(r.b))] = float(r.v)
    return out


# ---------------------------------------------------------------- pair pass


PAIR_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.IntegerType()),
        T.StructField("i_rid", T.LongType()),
        T.StructField("i_ts", T.LongType()),
        T.StructField("ca", T.LongType()),
        T.StructField("cb", T.LongType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("sw", T.DoubleType()),
        T.StructField("swd", T.DoubleType()),
        T.StructField("swd2", T.DoubleType()),
        T.StructField("dmin", T.DoubleType()),
        T.StructField("dmax", T.DoubleType()),
    ]
)


def tile_pairs(df: DataFrame, n_rows: int, key_cols: list[str], tile_rows: int = TILE_ROWS) -> tuple[DataFrame, int]:
    """Replicate rows so that every pair of hash tiles (i <= j) meets under one key.

    Each row of tile t goes to keys (t, j) for j >= t as the left side and to
    keys (i, t) for i <= t as the right side; a group holds at most two tiles.
    """
    n_tiles = max(1, math.ceil(n_rows / tile_rows))
    tile = F.pmod(F.xxhash64(*key_cols), F.lit(n_tiles)).cast("int")
    with_t = df.withColumn("_tile", tile)
    left = with_t.select(
        "*", F.explode(F.sequence(F.col("_tile"), F.lit(n_tiles - 1))).alias("_other")
    ).select("*", F.col("_tile").alias("_ta"), F.col("_other").alias("_tb"), F.lit(0).alias("_side"))
    right = with_t.select("*", F.explode(F.sequence(F.lit(0), F.col("_tile"))).alias("_other")).select(
        "*", F.col("_other").alias("_ta"), F.col("_tile").alias("_tb"), F.lit(1).alias("_side")
    )
    return left.unionByName(right).drop("_other"), n_tiles


def pair_pass(leaves: DataFrame, fine: DataFrame, feats: list[str], n_leaves: int) -> DataFrame:
    """Partial sums over all leaf pairs (see module docs), reduced by a final groupBy."""
    data = leaves.join(fine, ["leaf_rid", "leaf_ts"]).select("leaf_rid", "leaf_ts", "w", "cf", *feats)
    tiled, _ = tile_pairs(data, n_leaves, ["leaf_rid", "leaf_ts"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ta, tb = int(pdf["_ta"].iloc[0]), int(pdf["_tb"].iloc[0])
        if ta == tb:
            A = pdf[pdf["_side"] == 0]
            Bm = A
        else:
            A = pdf[pdf["_side"] == 0]
            Bm = pdf[pdf["_side"] == 1]
        xa = A[feats].to_numpy(dtype=float)
        xb = Bm[feats].to_numpy(dtype=float)
        wa = A["w"].to_numpy(dtype=float)
        wb = Bm["w"].to_numpy(dtype=float)
        ca = A["cf"].to_numpy(dtype=np.int64)
        cb = Bm["cf"].to_numpy(dtype=np.int64)
        d = np.sqrt(np.maximum(((xa[:, None, :] - xb[None, :, :]) ** 2).sum(axis=2), 0.0))
        if ta == tb:
            mask = np.triu(np.ones_like(d, dtype=bool), k=1)
        else:
            mask = np.ones_like(d, dtype=bool)
        ww = wa[:, None] * wb[None, :]
        # pairs of finest clusters, in either order
        pairs = pd.DataFrame({"ca": np.minimum(ca[:, None], cb[None, :])[mask], "cb": np.maximum(ca[:, None], cb[None, :])[mask]})
        pairs = pairs.assign(sw=ww[mask], d=d[mask])
        pairs = pairs.assign(swd=pairs["sw"] * pairs["d"], swd2=pairs["sw"] * pairs["d"] ** 2)
        cells = pairs.groupby(["ca", "cb"], as_index=False).agg(
            sw=("sw", "sum"), swd=("swd", "sum"), swd2=("swd2", "sum"), dmin=("d", "min"), dmax=("d", "max")
        )
        # how often each distance occurs
        distances = pairs[["sw"]].groupby(np.round(pairs["d"].rename("d"), 9)).sum().reset_index()

        def by_leaf(own: pd.DataFrame, other: np.ndarray, weight: np.ndarray, apart: np.ndarray, met: np.ndarray) -> pd.DataFrame:
            """Distances of each leaf, summed by the finest cluster of the other leaf."""
            clusters, column = np.unique(other, return_inverse=True)
            spread = np.zeros((len(other), len(clusters)))
            spread[np.arange(len(other)), column] = weight
            total, number = apart @ spread, met @ spread
            leaf, cluster = np.nonzero(number > 0)
            names = own[["leaf_rid", "leaf_ts"]].to_numpy()[leaf]
            return pd.DataFrame(
                {"i_rid": names[:, 0], "i_ts": names[:, 1], "ca": clusters[cluster], "sw": number[leaf, cluster], "swd": total[leaf, cluster]}
            )

        apart, met = np.where(mask, d, 0.0), mask.astype(float)
        leaves_found = [by_leaf(A, cb, wb, apart, met), by_leaf(Bm, ca, wa, apart.T, met.T)]
        out = pd.concat([cells.assign(kind=0), *(f.assign(kind=1) for f in leaves_found), distances.assign(kind=2)])
        return out.reindex(columns=[f.name for f in PAIR_SCHEMA.fields]).astype(
            {"kind": "int32", "i_rid": "Int64", "i_ts": "Int64", "ca": "Int64", "cb": "Int64"}
        )

    raw = tiled.groupBy("_ta", "_tb").applyInPandas(run, PAIR_SCHEMA)
    return raw.groupBy("kind", "i_rid", "i_ts", "ca", "cb", "d").agg(
        F.sum("sw").alias("sw"),
        F.sum("swd").alias("swd"),
        F.sum("swd2").alias("swd2"),
        F.min("dmin").alias("dmin"),
        F.max("dmax").alias("dmax"),
    )


# ---------------------------------------------------------------- indices


def _argbest(vals: dict[int, float | None], pick: str) -> int | None:
    items = [(k, v) for k, v in sorted(vals.items()) if v is not None and not math.isnan(v)]
    if not items:
        return None
    if pick == "max":
        best = max(v for _, v in items)
    else:
        best = min(v for _, v in items)
    return min(k for k, v in items if v == best)


def _safe(f):
    try:
        v = f()
        if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
            return None
        return float(v)
    except (ZeroDivisionError, ValueError, np.linalg.LinAlgError, OverflowError):
        return None


def compute_indices(
    spark: SparkSession,
    leaves: DataFrame,
    labels: DataFrame,
    feats: list[str],
    k_range: tuple[int, int] = (4, 15),
    with_pairs: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """All indices over k in ``k_range``; ``labels`` must cover k_min - 1 .. k_max + 1.

    Returns (sweep: index_name, k, value) and (vote: index_name, best_k, votes, is_winner).
    Without ``with_pairs`` the indices that need the distances of all pairs are left out,
    and there is no vote.
    """
    kmin, kmax = k_range
    ks_all = list(range(kmin - 1, kmax + 2))
    ks = list(range(kmin, kmax + 1))
    p = len(feats)
    mom = cut_moments(leaves, labels, feats)
    sc = {k: _scatter(mom[k]) for k in ks_all}
    n = sum(v[0] for v in mom[ks_all[0]].values())
    t_mat = sc[ks_all[0]][2]
    wtr = {k: float(np.trace(sc[k][0])) for k in ks_all}
    vals: dict[str, dict[int, float | None]] = {name: {} for name in INDEX_NAMES}

    # population variance vectors
    def var_vec(nc, cen, wc):
        return np.diag(wc) / nc

    sig_x = np.diag(t_mat) / n
    scat = {}
    dis = {}
    for k in ks_all:
        per = sc[k][3]
        scat[k] = np.mean([np.linalg.norm(var_vec(*per[c])) for c in per]) / np.linalg.norm(sig_x)
        cents = np.array([per[c][1] for c in sorted(per)])
        dmat = np.sqrt(((cents[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
        off = dmat[~np.eye(len(cents), dtype=bool)]
        dis[k] = _safe(lambda: (off.max() / off.min()) * sum(1.0 / dmat[a][np.arange(len(cents)) != a].sum() for a in range(len(cents))))

    # Rules that compare neighbouring cuts need these at both ends of the range too.
    for k in ks_all:
        w, b, t, _ = sc[k]
        vals["scott"][k] = _safe(lambda: n * math.log(np.linalg.det(t) / np.linalg.det(w)))
        vals["marriot"][k] = _safe(lambda: k * k * np.linalg.det(w))
        vals["trcovw"][k] = _safe(lambda: float(np.trace(np.cov(w, rowvar=False, ddof=1))))
        vals["tracew"][k] = wtr[k]
        vals["friedman"][k] = _safe(lambda: float(np.trace(np.linalg.solve(w, b))) if abs(np.linalg.det(w)) > 0 else None)
        vals["rubin"][k] = _safe(lambda: np.linalg.det(t) / np.linalg.det(w) if np.linalg.det(w) != 0 else None)
        vals["ball"][k] = wtr[k] / k

    for k in ks:
        w, b, t, per = sc[k]
        vals["ch"][k] = _safe(lambda: (np.trace(b) / (k - 1)) / (wtr[k] / (n - k)))

        def diff(kk):
            return (kk - 1) ** (2.0 / p) * wtr[kk - 1] - kk ** (2.0 / p) * wtr[kk]

        vals["kl"][k] = _safe(lambda: abs(diff(k) / diff(k + 1)) if diff(k + 1) != 0 else None)
        vals["ratkowsky"][k] = _safe(lambda: np.mean(np.sqrt(np.diag(b) / np.diag(t))) / math.sqrt(k))
        ids = sorted(per)
        s_rms = {c: math.sqrt(np.trace(per[c][2]) / per[c][0]) for c in ids}

        def db():
            tot = 0.0
            for a in ids:
                tot += max((s_rms[a] + s_rms[c]) / np.linalg.norm(per[a][1] - per[c][1]) for c in ids if c != a)
            return tot / len(ids)

        vals["db"][k] = _safe(db)
        vals["sdindex"][k] = _safe(lambda: dis[kmax] * scat[k] + dis[k])
        # CCC
        def ccc():
            r2 = 1 - wtr[k] / np.trace(t)
            ev = np.sort(np.linalg.eigvalsh(t / (n - 1)))[::-1]
            s = np.sqrt(np.maximum(ev, 0))
            q = min(k - 1, p)
            while q >= 1:
                u = s / (np.prod(s[:q]) / k) ** (1.0 / q)
                if u[q - 1] >= 1:
                    break
                q -= 1
            if q < 1:
                return None
            u = s / (np.prod(s[:q]) / k) ** (1.0 / q)
            e = 1 - (
                (np.sum(1.0 / (n + u[:q])) + np.sum(u[q:] ** 2 / (n + u[q:]))) / np.sum(u ** 2)
            ) * ((n - k) ** 2 / n) * (1 + 4.0 / n)
            return math.log((1 - e) / (1 - r2)) * math.sqrt(n * q / 2.0) / (0.001 + e) ** 1.2

        vals["ccc"][k] = _safe(ccc)
    for k in list(range(kmin - 1, kmax + 1)):
        val = _safe(lambda: (wtr[k] / wtr[k + 1] - 1) * (n - k - 1))
        vals["hartigan"][k] = val

    # Duda-Hart family: the split from k to k+1
    split_rows = (
        labels.where(F.col("k").isin(ks_all))
        .groupBy("leaf_rid", "leaf_ts")
        .pivot("k", ks_all)
        .agg(F.first("cluster"))
    )
    pairs_kk = {}
    for k in ks:
        m_rows = split_rows.select(F.col(str(k)).alias("a"), F.col(str(k + 1)).alias("b")).distinct().collect()
        pairs_kk[k] = [(int(r.a), int(r.b)) for r in m_rows]
    c_crit = {}
    for k in ks:
        per_k, per_k1 = sc[k][3], sc[k + 1][3]
        children: dict[int, list[int]] = {}
        for a, b2 in pairs_kk[k]:
            children.setdefault(a, []).append(b2)
        split = [a for a, ch in children.items() if len(ch) == 2]
        if not split:
            vals["duda"][k] = vals["pseudot2"][k] = vals["beale"][k] = None
            continue
        a = split[0]
        m = per_k[a][0]
        j1 = float(np.trace(per_k[a][2]))
        j2 = float(sum(np.trace(per_k1[c][2]) for c in children[a]))
        c_crit[k] = (m, 1 - 2 / (math.pi * p) - 3.2 * math.sqrt(2 * (1 - 8 / (math.pi ** 2 * p)) / (m * p)))
        vals["duda"][k] = _safe(lambda: j2 / j1)
        vals["pseudot2"][k] = _safe(lambda: (j1 - j2) / (j2 / (m - 2)) if m > 2 and j2 != 0 else None)
        vals["beale"][k] = _safe(lambda: ((j1 - j2) / j2) / (((m - 1) / (m - 2)) * 2 ** (2.0 / p) - 1))

    # centroid pass: D index and S_Dbw
    radius = {}
    for k in ks:
        per = sc[k][3]
        radius[k] = math.sqrt(sum(np.linalg.norm(var_vec(*per[c])) for c in per)) / k
    cen = centroid_pass(leaves, labels.where(F.col("k").isin(ks)), feats, {k: mom[k] for k in ks}, radius)
    for k in ks:
        per = sc[k][3]
        ids = sorted(per)
        vals["dindex"][k] = _safe(lambda: np.mean([cen.get(("own", k, c, -1), 0.0) / per[c][0] for c in ids]))

        def dens_bw():
            tot, cnt = 0.0, 0
            for a in ids:
                for b2 in ids:
                    if a == b2:
                        continue
                    mid = cen.get(("q", k, a, b2), 0.0) + cen.get(("q", k, b2, a), 0.0)
                    da = cen.get(("g", k, a, a), 0.0) + cen.get(("g", k, b2, a), 0.0)
                    db_ = cen.get(("g", k, a, b2), 0.0) + cen.get(("g", k, b2, b2), 0.0)
                    mx = max(da, db_)
                    tot += (mid / mx) if mx > 0 else 0.0
                    cnt += 1
            return tot / cnt

        vals["sdbw"][k] = _safe(lambda: scat[k] + dens_bw())

    if not with_pairs:
        rows = [(name if name != "sdindex" else "sd", k, vals[name].get(k)) for name in INDEX_NAMES if name not in PAIR_INDICES for k in ks]
        return spark.createDataFrame(rows, "index_name string, k int, value double"), None

    # pair pass on the finest cut
    kf = kmax + 1
    fine = labels.where(F.col("k") == kf).select("leaf_rid", "leaf_ts", F.col("cluster").cast("long").alias("cf"))
    n_leaves = leaves.count()
    pp = pair_pass(leaves, fine, feats, n_leaves).persist()
    try:
        cells = {(int(r.ca), int(r.cb)): r for r in pp.where("kind = 0").collect()}
        # copies: same-leaf pairs at distance 0
        self_pairs = leaves.join(fine, ["leaf_rid", "leaf_ts"]).groupBy("cf").agg(
            F.sum(F.col("w") * (F.col("w") - 1) / 2).alias("sw")
        ).collect()
        self_w = {int(r.cf): float(r.sw) for r in self_pairs}
        dist_rows = pp.where("kind = 2").select("d", "sw").collect()
        dists = sorted((float(r.d), float(r.sw)) for r in dist_rows)
        zero_w = sum(self_w.values())
        if zero_w > 0:
            dists = [(0.0, zero_w)] + dists
        dv = np.array([d for d, _ in dists])
        dw = np.array([w for _, w in dists])
        cum = np.concatenate([[0.0], np.cumsum(dw)])
        n_pairs = cum[-1]
        s_all = float((dv * dw).sum())
        s2_all = float((dv * dv * dw).sum())
        maps = {}
        for k in range(kmin, kf + 1):
            mrows = split_rows.select(F.col(str(kf)).alias("f"), F.col(str(k)).alias("c")).distinct().collect() if k != kf else None
            maps[k] = {int(r.f): int(r.c) for r in mrows} if mrows is not None else None
        stats = {}
        for k in range(kmin, kf + 1):
            mp = maps[k] or {c: c for c in range(1, kf + 1)}
            sw = nw = sb = nb = 0.0
            min_b, max_w = math.inf, 0.0
            per = sc[k][3] if k in sc else None
            cen_k = {c: per[c][1] for c in per} if per else {}
            sdc = sdc2 = sddc = 0.0
            for (lo, hi), r in cells.items():
                a, b2 = mp[lo], mp[hi]
                if a == b2:
                    sw += r.swd
                    nw += r.sw
                    max_w = max(max_w, r.dmax)
                else:
                    sb += r.swd
                    nb += r.sw
                    min_b = min(min_b, r.dmin)
                    dc = float(np.linalg.norm(cen_k[a] - cen_k[b2])) if cen_k else 0.0
                    sdc += r.sw * dc
                    sdc2 += r.sw * dc * dc
                    sddc += r.swd * dc
            nw += zero_w
            stats[k] = (sw, nw, sb, nb, min_b, max_w, sdc, sdc2, sddc)

        def smallest_sum(cnt):
            idx = np.searchsorted(cum, cnt, side="right") - 1
            full = float((dv[:idx] * dw[:idx]).sum())
            rest = cnt - cum[idx]
            return full + (rest * dv[idx] if idx < len(dv) else 0.0)

        def largest_sum(cnt):
            return s_all - smallest_sum(n_pairs - cnt)

        for k in ks:
            sw, nw, sb, nb, min_b, max_w, sdc, sdc2, sddc = stats[k]
            vals["cindex"][k] = _safe(lambda: (sw - smallest_sum(nw)) / (largest_sum(nw) - smallest_sum(nw)))
            vals["mcclain"][k] = _safe(lambda: (sw / nw) / (sb / nb))
            vals["dunn"][k] = _safe(lambda: min_b / max_w if max_w > 0 else None)

            def corr(sx, sx2, sy, sy2, sxy, nn):
                num = nn * sxy - sx * sy
                den = math.sqrt((nn * sx2 - sx * sx) * (nn * sy2 - sy * sy))
                return num / den

            vals["ptbiserial"][k] = _safe(lambda: corr(s_all, s2_all, nb, nb, sb, n_pairs))
            vals["hubert"][k] = _safe(lambda: corr(s_all, s2_all, sdc, sdc2, sddc, n_pairs))
            s1 = stats[k + 1]
            vals["frey"][k] = _safe(lambda: ((s1[2] / s1[3]) - (sb / nb)) / ((s1[0] / s1[1]) - (sw / nw)))

        # silhouette from per-leaf sums
        leaf_rows = pp.where("kind = 1").select("i_rid", "i_ts", "ca", "sw", "swd")
        lab_wide = split_rows.select("leaf_rid", "leaf_ts", *[F.col(str(k)).alias(f"c{k}") for k in ks])
        per_leaf = leaf_rows.join(
            lab_wide.withColumnRenamed("leaf_rid", "i_rid").withColumnRenamed("leaf_ts", "i_ts"), ["i_rid", "i_ts"]
        ).join(leaves.select(F.col("leaf_rid").alias("i_rid"), F.col("leaf_ts").alias("i_ts"), "w"), ["i_rid", "i_ts"])
        sil_parts = []
        for k in ks:
            mp = maps[k]
            mexpr = F.create_map(*[x for f, c in mp.items() for x in (F.lit(f), F.lit(c))])
            sizes = {c: sc[k][3][c][0] for c in sc[k][3]}
            size_map = F.create_map(*[x for c, v in sizes.items() for x in (F.lit(c), F.lit(v))])
            g = per_leaf.withColumn("oc", mexpr[F.col("ca")]).groupBy("i_rid", "i_ts", "w", f"c{k}", "oc").agg(
                F.sum("swd").alias("s")
            )
            own = F.col(f"c{k}")
            rows_k = g.groupBy("i_rid", "i_ts", "w", own.alias("own")).agg(
                F.max(F.when(F.col("oc") == own, F.col("s"))).alias("s_own"),
                F.min(F.when(F.col("oc") != own, F.col("s") / size_map[F.col("oc")])).alias("b"),
            )
            n_own = size_map[F.col("own")]
            a_ = F.when(n_own > 1, F.coalesce(F.col("s_own"), F.lit(0.0)) / (n_own - 1))
            s_val = (
                F.when(n_own <= 1, F.lit(0.0))
                .when((a_ == 0) & (F.col("b") == 0), F.lit(0.0))
                .otherwise((F.col("b") - a_) / F.greatest(a_, F.col("b")))
            )
            sil_parts.append(rows_k.select(F.lit(k).alias("k"), (F.col("w") * s_val).alias("ws"), "w"))
        sil = sil_parts[0]
        for part in sil_parts[1:]:
            sil = sil.unionByName(part)
        for r in sil.groupBy("k").agg(F.sum("ws").alias("ws"), F.sum("w").alias("w")).collect():
            vals["silhouette"][int(r.k)] = _safe(lambda: r.ws / n)
    finally:
        pp.unpersist()

    sweep_rows = [
        (name if name != "sdindex" else "sd", k, vals[name].get(k))
        for name in INDEX_NAMES
        for k in ks
    ]
    sweep = spark.createDataFrame(sweep_rows, "index_name string, k int, value double")
    best = best_k_per_index(vals, ks, c_crit, p)
    vote_rows = _votes(best)
    vote = spark.createDataFrame(vote_rows, "index_name string, best_k int, votes bigint, is_winner boolean")
    return sweep, vote


def best_k_per_index(vals, ks, c_crit, p) -> dict[str, int | None]:
    def sub(name):
        return {k: vals[name].get(k) for k in ks}

    def diff_prev(name, absolute=True):
        out = {}
        for k in ks:
            a, b = vals[name].get(k), vals[name].get(k - 1)
            if a is None or b is None:
                out[k] = None
            else:
                out[k] = abs(a - b) if absolute else a - b
        return out

    def second_diff(name):
        out = {}
        for k in ks:
            a, b, c = vals[name].get(k + 1), vals[name].get(k), vals[name].get(k - 1)
            out[k] = None if None in (a, b, c) else (a - b) - (b - c)
        return out

    best: dict[str, int | None] = {}
    best["kl"] = _argbest(sub("kl"), "max")
    best["ch"] = _argbest(sub("ch"), "max")
    hart = {}
    for k in ks:
        a, b = vals["hartigan"].get(k - 1), vals["hartigan"].get(k)
        hart[k] = None if a is None or b is None else a - b
    best["hartigan"] = _argbest(hart, "max")
    best["ccc"] = _argbest(sub("ccc"), "max")
    best["scott"] = _argbest(diff_prev("scott"), "max")
    best["marriot"] = _argbest(second_diff("marriot"), "max")
    best["trcovw"] = _argbest(diff_prev("trcovw"), "max")
    best["tracew"] = _argbest(second_diff("tracew"), "max")
    best["friedman"] = _argbest(diff_prev("friedman"), "max")
    best["rubin"] = _argbest(second_diff("rubin"), "min")
    best["cindex"] = _argbest(sub("cindex"), "min")
    best["db"] = _argbest(sub("db"), "min")
    best["silhouette"] = _argbest(sub("silhouette"), "max")
    best["duda"] = next((k for k in ks if vals["duda"].get(k) is not None and k in c_crit and vals["duda"][k] >= c_crit[k][1]), None)
    best["pseudot2"] = next(
        (
            k
            for k in ks
            if vals["pseudot2"].get(k) is not None
            and k in c_crit
            and vals["pseudot2"][k] <= (c_crit[k][0] - 2) * (1 - c_crit[k][1]) / c_crit[k][1]
        ),
        None,
    )
    best["beale"] = next(
        (
            k
            for k in ks
            if vals["beale"].get(k) is not None and k in c_crit and f_sf(vals["beale"][k], p, (c_crit[k][0] - 2) * p) >= 0.1
        ),
        None,
    )
    best["ratkowsky"] = _argbest(sub("ratkowsky"), "max")
    best["ball"] = _argbest(diff_prev("ball"), "max")
    best["ptbiserial"] = _argbest(sub("ptbiserial"), "max")
    frey = None
    for k in ks:
        v = vals["frey"].get(k)
        if v is not None and v < 1:
            frey = k - 1 if k - 1 >= ks[0] else None
            break
    best["frey"] = frey
    best["mcclain"] = _argbest(sub("mcclain"), "min")
    best["dunn"] = _argbest(sub("dunn"), "max")
    best["sd"] = _argbest(sub("sdindex"), "min")
    best["sdbw"] = _argbest(sub("sdbw"), "min")
    return best


def _votes(best: dict[str, int | None]) -> list[tuple]:
    counts: dict[int, int] = {}
    for v in best.values():
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    winner = None
    if counts:
        top = max(counts.values())
        winner = min(k for k, c in counts.items() if c == top)
    return [(name, v, counts.get(v, 0) if v is not None else 0, v is not None and v == winner) for name, v in best.items()]
