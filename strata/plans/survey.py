"""Segmentation jobs over the store-attribute rating survey.

Flow: keep responses with all six ratings, standardize each rating, build the
Ward tree, cut it at four to six segments, profile and name the segments,
reassign responses to the nearest segment centroid, cross-tabulate segments by
demographics, cross-check with multi-start k-means, and score cuts of a second
tree (first five ratings) with the validity indices to choose the number of
clusters.

Identity of a response is (respondent_id, submitted_at); copies of a response
count as rows in every statistic but appear once in per-response outputs.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.expressions import threshold_bucket
from strata.operators import profile
from strata.operators.crosstab import counts_with_zeros, observed_levels, with_row_percent, with_totals
from strata.operators.kmeans import kmeans_multistart, nearest_label
from strata.operators.ordering import prefix_sum
from strata.operators.validity import PAIR_INDICES, TILE_ROWS, compute_indices
from strata.operators.ward import WardResult, ward_tree
from strata.sources import feeds
from strata.sources.feeds import RATING_COLUMNS
from strata.sources.tables import write_table

Z_COLUMNS = [f"z_{c}" for c in RATING_COLUMNS]
# Names of the five Ward segments, in cluster order 1..5.
SEGMENT_NAMES = ["Diversity HC", "Affordability HC", "Customer Service HC", "Product Quality HC", "Consumer Friendly HC"]
# Names of the five k-means clusters, in cluster order 1..5.
KMEANS_NAMES = ["Diversity KM", "Affordability KM", "Customer Service KM", "Product Quality KM", "Consumer Friendly KM"]
SWEEP_FEATURES = Z_COLUMNS[:5]
PROFILE_CUTS = (4, 5, 6)


# ---------------------------------------------------------------- input and scaling


def input_rows(survey: DataFrame) -> DataFrame:
    """Responses with all six ratings present (copies kept), with a numeric time key."""
    complete = survey
    for c in RATING_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    return complete.withColumn("ts", F.unix_micros("submitted_at"))


def standardize(rows: DataFrame, cols: list[str], out: list[str]) -> tuple[DataFrame, list[str]]:
    """(x - mean) / sample standard deviation per column; a constant column gives NULL.

    One aggregate computes the 2 x p statistics, which are inlined as literals, so
    the scaling is a projection with no join. Returns the frame and the names of
    the non-constant standardized columns.
    """
    stats = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    exprs = {}
    usable = []
    for i, (c, o) in enumerate(zip(cols, out)):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if s is None or s == 0 or m is None:
            exprs[o] = F.lit(None).cast("double")
        else:
            exprs[o] = (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
            usable.append(o)
    return rows.withColumns(exprs), usable


def scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return standardize(input_rows(feeds.survey_responses(spark, data_dir)), RATING_COLUMNS, Z_COLUMNS)


def standardized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the six ratings per distinct response."""
    z, _ = scaled(spark, data_dir)
    return z.select("respondent_id", "submitted_at", *Z_COLUMNS).dropDuplicates(["respondent_id", "submitted_at"])


def standardized_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, interpolated quartiles, mean and maximum of each standardized rating, copies counted."""
    z, _ = scaled(spark, data_dir)
    return profile.summary_stats(z, Z_COLUMNS, []).drop("n_missing")


def survey_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents with repeated rows, skipped ratings or no usable age.

    A submission is one respondent at one time; copies are counted in ``n_rows`` only.
    """
    skipped = F.greatest(*(F.col(c).isNull() for c in RATING_COLUMNS))
    submissions = feeds.survey_responses(spark, data_dir).groupBy("respondent_id", "submitted_at").agg(
        F.count("*").alias("n"),
        F.max(skipped).cast("bigint").alias("incomplete"),
        F.max(F.coalesce(F.col("age") == 0, F.lit(True))).cast("bigint").alias("without_age"),
    )
    return submissions.groupBy("respondent_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_submissions"),
        F.sum("incomplete").alias("n_incomplete"),
        F.sum("without_age").alias("n_without_age"),
    ).where("n_rows > 1 OR n_incomplete > 0 OR n_without_age > 0")


def extreme_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized rating holding the lowest value and the one holding the highest."""
    z, _ = scaled(spark, data_dir)
    return profile.extreme_columns(z, Z_COLUMNS, RATING_COLUMNS)


def survey_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's name, type and first five values."""
    return profile.schema_profile(feeds.survey_responses(spark, data_dir), ["respondent_id", "submitted_at"])


SURVEY_NUMERIC = ["respondent_id", *RATING_COLUMNS, "age", "income"]


def survey_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, interpolated quartiles, mean, maximum and missing count per column."""
    return profile.summary_stats(feeds.survey_responses(spark, data_dir), SURVEY_NUMERIC, ["professional"])


def survey_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every numeric column from mergeable sketches (rank error below 0.001)."""
    return profile.approx_quartiles(feeds.survey_responses(spark, data_dir), SURVEY_NUMERIC)


def rating_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every pair of distinct responses on the standardized ratings.

    The output is quadratic by definition. Responses are numbered by identity and cut into
    tiles of consecutive ones. Each pair of tiles meets under one join key, so a task holds
    one tile at a time, and the lower number of a pair is its first response.
    """
    z, usable = scaled(spark, data_dir)
    responses = z.select("respondent_id", "ts", *usable).dropDuplicates(["respondent_id", "ts"])
    numbered = prefix_sum(responses, ["respondent_id", "ts"], None, "place").withColumn("tile", F.floor(F.col("place") / TILE_ROWS))
    last = numbered.agg(F.max("tile")).first()[0] or 0

    def side(name: str, low: Column, high: Column) -> DataFrame:
        columns = [F.col(c).alias(f"{name}_{c}") for c in ("respondent_id", "ts", "place", *usable)]
        return numbered.select(*columns, low.alias("low"), high.alias("high"))

    first = side("a", F.col("tile"), F.explode(F.sequence("tile", F.lit(last).cast("long"))))
    second = side("b", F.explode(F.sequence(F.lit(0).cast("long"), "tile")), F.col("tile"))
    squares = ((F.col(f"a_{c}") - F.col(f"b_{c}")) * (F.col(f"a_{c}") - F.col(f"b_{c}")) for c in usable)
    # The planner does not see how many rows explode gives and would broadcast them all.
    return first.join(second.hint("merge"), ["low", "high"]).where("a_place < b_place").select(
        F.col("a_respondent_id").alias("respondent_a"),
        F.timestamp_micros("a_ts").alias("submitted_a"),
        F.col("b_respondent_id").alias("respondent_b"),
        F.timestamp_micros("b_ts").alias("submitted_b"),
        F.sqrt(sum(squares, F.lit(0.0))).alias("distance"),
    )


# ---------------------------------------------------------------- Ward tree and cuts


@dataclass
class Segmentation:
    rows: DataFrame  # input rows with z columns and ts
    features: list[str]
    tree: WardResult

    def row_labels(self) -> DataFrame:
        """(respondent_id, submitted_at, ts, k, cluster) per input row (copies kept)."""
        keyed = self.rows.join(
            self.tree.leaves.select("leaf_rid", "leaf_ts", *self.features), self.features
        )
        return keyed.join(self.tree.labels, ["leaf_rid", "leaf_ts"]).select(
            "respondent_id", "submitted_at", "ts", *self.features, "k", "cluster"
        )


_TREES: dict[tuple, Segmentation] = {}


def segmentation(spark: SparkSession, data_dir: str, features: list[str] | None = None, ks=PROFILE_CUTS) -> Segmentation:
    """Standardized input rows and their Ward tree, labelled at the cuts ``ks``.

    The tree is materialized in the checkpoint folder; within one application the
    same (files, features, cuts) is built once and reused by the reports below.
    """
    key = (spark.sparkContext.applicationId, data_dir, feeds.table_version(spark, data_dir, "survey_responses"), tuple(features or ()), tuple(ks))
    if key in _TREES:
        return _TREES[key]
    z, usable = scaled(spark, data_dir)
    feats = [f for f in (features or Z_COLUMNS) if f in usable]
    tree = ward_tree(z.select("respondent_id", "ts", *feats), feats, rid="respondent_id", ts="ts", ks=tuple(ks))
    seg = Segmentation(z, feats, tree)
    _TREES[key] = seg
    return seg


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-up Ward merge tree on the six standardized ratings: step, height, size."""
    return segmentation(spark, data_dir).tree.merges.select("step", "height", "size")


def ward_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response's Ward cluster at four, five and six clusters."""
    seg = segmentation(spark, data_dir)
    return (
        seg.row_labels()
        .select("respondent_id", "submitted_at", F.col("k").cast("int"), F.col("cluster").cast("int"))
        .dropDuplicates(["respondent_id", "submitted_at", "k"])
    )


def dendrogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge table with each merge's cluster at the five-cluster cut (NULL for the last four)."""
    seg = segmentation(spark, data_dir)
    n = seg.tree.n_rows
    lab5 = seg.tree.labels.where(F.col("k") == 5).select(
        F.col("leaf_rid").alias("keeper_rid"), F.col("leaf_ts").alias("keeper_ts"), "cluster"
    )
    merges = seg.tree.merges
    # a keeper is the lowest identity of its cluster, hence the lowest identity of some leaf
    with_c = merges.join(lab5, ["keeper_rid", "keeper_ts"], "left")
    return with_c.select(
        "step",
        "height",
        "size",
        F.lit(5).alias("k"),
        F.when(F.col("step") <= F.lit(n - 5), F.col("cluster")).cast("int").alias("cluster"),
    )


def _profile_rows(seg: Segmentation, ks) -> DataFrame:
    labels = seg.row_labels().where(F.col("k").isin(list(ks)))
    total = seg.tree.n_rows
    return labels.groupBy("k", "cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in Z_COLUMNS if c in seg.features]
    ).select(
        F.col("k").cast("int"),
        F.col("cluster").cast("int"),
        F.col("n").cast("bigint"),
        (F.col("n") / F.lit(float(total))).alias("prop"),
        *[F.col(c) if c in seg.features else F.lit(None).cast("double").alias(c) for c in Z_COLUMNS],
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Ward segment at k = 4, 5, 6: size, share of rows and mean standardized ratings."""
    return _profile_rows(segmentation(spark, data_dir), PROFILE_CUTS)


def segment_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment (k = 5, 6) and rating: segment mean against overall mean."""
    seg = segmentation(spark, data_dir)
    prof = _profile_rows(seg, (5, 6))
    overall = seg.rows.agg(*[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()[0]
    long = prof.unpivot(["k", "cluster", "n", "prop"], Z_COLUMNS, "feature", "segment_mean")
    omap = F.create_map(*[x for c in Z_COLUMNS for x in (F.lit(c), F.lit(overall[c]).cast("double"))])
    return long.select(
        "k",
        "cluster",
        F.regexp_replace("feature", "^z_", "").alias("feature"),
        "segment_mean",
        omap[F.col("feature")].alias("overall_mean"),
        "n",
        "prop",
    )


def _centroid_labels(seg: Segmentation, ks=(5, 6)) -> DataFrame:
    labels = seg.row_labels().where(F.col("k").isin(list(ks)))
    cents = labels.groupBy("k", "cluster").agg(*[F.avg(c).alias(c) for c in seg.features]).collect()
    parts = []
    for k in ks:
        ck = sorted([r for r in cents if r["k"] == k], key=lambda r: r["cluster"])
        arr = np.array([[r[c] for c in seg.features] for r in ck])
        near = nearest_label(seg.features, arr, [int(r["cluster"]) for r in ck])
        parts.append(
            labels.where(F.col("k") == k).select(
                "respondent_id", "submitted_at", F.col("k").cast("int"), F.col("cluster").cast("int").alias("tree_cluster"),
                near.cast("int").alias("centroid_cluster"),
            )
        )
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def nearest_centroid_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward cut centroids at k = 5, 6 and each response's nearest centroid."""
    return _centroid_labels(segmentation(spark, data_dir)).dropDuplicates(["respondent_id", "submitted_at", "k"])


def segment_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of Ward cut labels against nearest-centroid labels at k = 5, 6, zero cells included."""
    lab = _centroid_labels(segmentation(spark, data_dir))
    parts = []
    for k in (5, 6):
        levels = list(range(1, k + 1))
        c = counts_with_zeros(lab.where(F.col("k") == k), ["tree_cluster", "centroid_cluster"], [levels, levels])
        parts.append(c.select(F.lit(k).alias("k"), "tree_cluster", "centroid_cluster", "n"))
    return parts[0].unionByName(parts[1])


def _named_segments(seg: Segmentation) -> DataFrame:
    names = F.create_map(*[x for i, nm in enumerate(SEGMENT_NAMES) for x in (F.lit(i + 1), F.lit(nm))])
    return seg.row_labels().where(F.col("k") == 5).withColumn("segment", names[F.col("cluster")])


def _crosstab(df: DataFrame, row: str, col: str, row_levels: list, col_levels: list) -> DataFrame:
    counts = counts_with_zeros(df, [row, col], [row_levels, col_levels])
    return with_row_percent(with_totals(counts, row, col), row, col)


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five named Ward segments by profession, income band and age band, with totals and row percentages."""
    seg = segmentation(spark, data_dir)
    named = _named_segments(seg).select("respondent_id", "ts", "segment")
    demo = seg.rows.select(
        "respondent_id",
        "ts",
        F.col("professional").alias("profession"),
        threshold_bucket("age", 30, "Age less than 30", "Age more than 30").alias("age_group"),
        threshold_bucket("income", 20, "Income less than 20", "Income more than 20").alias("income_group"),
    ).dropDuplicates(["respondent_id", "ts"])
    rows = seg.rows.select("respondent_id", "ts").join(demo, ["respondent_id", "ts"]).join(
        named.dropDuplicates(["respondent_id", "ts"]), ["respondent_id", "ts"]
    )
    parts = []
    for attr, col in (("professional", "profession"), ("income_group", "income_group"), ("age_group", "age_group")):
        levels = sorted(observed_levels(rows, col), key=lambda v: (v is None, v or ""))
        t = _crosstab(rows, "segment", col, SEGMENT_NAMES, levels)
        parts.append(t.select(F.lit(attr).alias("attribute"), "segment", F.col(col).alias("level"), "n", "row_percent", "cell"))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


# ---------------------------------------------------------------- k-means cross-check


_KMEANS: dict[tuple, tuple] = {}


def _kmeans(spark: SparkSession, data_dir: str, starts: int = 100, seed: int = 123):
    key = (spark.sparkContext.applicationId, data_dir, feeds.table_version(spark, data_dir, "survey_responses"), starts, seed)
    if key in _KMEANS:
        return _KMEANS[key]
    z, usable = scaled(spark, data_dir)
    pts = z.groupBy(*usable).agg(
        F.count(F.lit(1)).alias("w"), F.min(F.struct("respondent_id", "ts")).alias("_k")
    )
    centres, _ = kmeans_multistart(pts, usable, 5, starts=starts, seed=seed)
    raw = nearest_label(usable, centres, list(range(5)))
    # number clusters by their lowest member identity
    firsts = pts.withColumn("_c", raw).groupBy("_c").agg(F.min("_k").alias("_k")).collect()
    order = sorted(firsts, key=lambda r: (r["_k"]["respondent_id"], r["_k"]["ts"]))
    relabel = {int(r["_c"]): i + 1 for i, r in enumerate(order)}
    mp = F.create_map(*[x for a, b in relabel.items() for x in (F.lit(a), F.lit(b))])
    labelled = z.withColumn("km", mp[raw].cast("int"))
    _KMEANS[key] = (labelled, usable)
    return _KMEANS[key]


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-cluster k-means on the standardized ratings, best of 100 seeded starts."""
    labelled, _ = _kmeans(spark, data_dir)
    return labelled.select("respondent_id", "submitted_at", F.col("km").alias("cluster")).dropDuplicates(
        ["respondent_id", "submitted_at"]
    )


def kmeans_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, centres, within sums of squares and between/total ratio of the k-means partition."""
    labelled, usable = _kmeans(spark, data_dir)
    cents = labelled.groupBy("km").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in Z_COLUMNS])
    with_c = labelled.join(cents.select("km", *[F.col(c).alias(f"c_{c}") for c in usable]), "km")
    sq = F.lit(0.0)
    for c in usable:
        sq = sq + (F.col(c) - F.col(f"c_{c}")) ** 2
    wss = with_c.groupBy("km").agg(F.sum(sq).alias("within_ss"))
    tot = labelled.agg(*[F.avg(c).alias(c) for c in usable]).collect()[0]
    tsq = F.lit(0.0)
    for c in usable:
        tsq = tsq + (F.col(c) - F.lit(float(tot[c]))) ** 2
    total_ss = labelled.agg(F.sum(tsq)).collect()[0][0]
    joined = cents.join(wss, "km")
    ratio = F.lit(float(total_ss)) - F.sum("within_ss").over(Window.partitionBy())
    return joined.select(
        F.col("km").cast("int").alias("cluster"),
        F.col("size").cast("bigint"),
        *Z_COLUMNS,
        "within_ss",
        (ratio / F.lit(float(total_ss))).alias("between_over_total"),
    )


def _km_vs_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, _ = _kmeans(spark, data_dir)
    seg = segmentation(spark, data_dir)
    ward5 = seg.row_labels().where(F.col("k") == 5).select("respondent_id", "ts", F.col("cluster").alias("hc")).dropDuplicates(
        ["respondent_id", "ts"]
    )
    return labelled.select("respondent_id", "ts", "km").join(ward5, ["respondent_id", "ts"])


def kmeans_ward_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named k-means clusters against named Ward segments at five clusters, with totals and row percentages."""
    both = _km_vs_ward(spark, data_dir)
    kn = F.create_map(*[x for i, nm in enumerate(KMEANS_NAMES) for x in (F.lit(i + 1), F.lit(nm))])
    hn = F.create_map(*[x for i, nm in enumerate(SEGMENT_NAMES) for x in (F.lit(i + 1), F.lit(nm))])
    named = both.select(kn[F.col("km")].alias("km_segment"), hn[F.col("hc")].alias("hc_segment"))
    return _crosstab(named, "km_segment", "hc_segment", KMEANS_NAMES, SEGMENT_NAMES).select(
        "km_segment", "hc_segment", "n", "row_percent", "cell"
    )


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of responses on which k-means and the Ward cut agree after the best cluster matching."""
    both = _km_vs_ward(spark, data_dir)
    counts = {(int(r.km), int(r.hc)): int(r["count"]) for r in both.groupBy("km", "hc").count().collect()}
    kms = sorted({a for a, _ in counts})
    hcs = sorted({b for _, b in counts})
    n_rows = sum(counts.values())
    best = 0
    size = max(len(kms), len(hcs))
    kms_p = kms + [None] * (size - len(kms))
    for perm in itertools.permutations(hcs + [None] * (size - len(hcs))):
        tot = sum(counts.get((a, b), 0) for a, b in zip(kms_p, perm))
        best = max(best, tot)
    return spark.createDataFrame(
        [(n_rows, best, best / n_rows if n_rows else None)], "n_rows bigint, n_matched bigint, hit_rate double"
    )


# ---------------------------------------------------------------- choosing k


_SWEEPS: dict[tuple, tuple] = {}


def _sweep(spark: SparkSession, data_dir: str, with_pairs: bool = True):
    """Validity indices of the cuts; a finished sweep with all pairs serves every request."""
    files = (spark.sparkContext.applicationId, data_dir, feeds.table_version(spark, data_dir, "survey_responses"))
    key = (*files, with_pairs)
    for known in (key, (*files, True)):
        if known in _SWEEPS:
            return _SWEEPS[known]
    seg = segmentation(spark, data_dir, SWEEP_FEATURES, ks=tuple(range(3, 17)))
    out = compute_indices(spark, seg.tree.leaves, seg.tree.labels, seg.features, (4, 15), with_pairs)
    _SWEEPS[key] = out
    return out


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 26 validity indices of the Ward cuts at k = 4..15 on the first five ratings."""
    return _sweep(spark, data_dir)[0]


def cluster_count_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best number of clusters per index and the majority choice."""
    return _sweep(spark, data_dir)[1]


def index_values(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One validity index over k = 4..15: (k, value)."""
    sweep, _ = _sweep(spark, data_dir, with_pairs=name in PAIR_INDICES)
    return sweep.where(F.col("index_name") == name).select("k", "value")


# ---------------------------------------------------------------- whole job


def survey_segmentation(spark: SparkSession, data_dir: str, prefix: str = "survey_") -> DataFrame:
    """The whole segmentation job, from the survey table to written result tables."""
    results = {
        "schema_profile": survey_schema_profile(spark, data_dir),
        "summary_stats": survey_summary_stats(spark, data_dir),
        "standardized_ratings": standardized_ratings(spark, data_dir),
        "segment_profile": segment_profile(spark, data_dir),
        "segment_concordance": segment_concordance(spark, data_dir),
        "cluster_count_sweep": cluster_count_sweep(spark, data_dir),
        "cluster_count_vote": cluster_count_vote(spark, data_dir),
        "segment_demographics": segment_demographics(spark, data_dir),
        "kmeans_ward_concordance": kmeans_ward_concordance(spark, data_dir),
        "hit_rate": hit_rate(spark, data_dir),
    }
    for name, df in results.items():
        write_table(df, prefix + name)
    seg = segmentation(spark, data_dir)
    wide = seg.row_labels().groupBy("respondent_id", "submitted_at", "ts").pivot("k", [4, 5, 6]).agg(F.first("cluster"))
    names = F.create_map(*[x for i, nm in enumerate(SEGMENT_NAMES) for x in (F.lit(i + 1), F.lit(nm))])
    labelled, _ = _kmeans(spark, data_dir)
    km = labelled.select("respondent_id", "ts", "km").dropDuplicates(["respondent_id", "ts"])
    out = wide.join(km, ["respondent_id", "ts"]).select(
        "respondent_id",
        "submitted_at",
        F.col("6").cast("int").alias("hc6"),
        F.col("5").cast("int").alias("hc5"),
        F.col("4").cast("int").alias("hc4"),
        names[F.col("5")].alias("segment"),
        F.col("km").cast("int").alias("km5"),
    )
    return write_table(out, prefix + "segments")


# ---------------------------------------------------------------- one query per index


def index_ch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "ch")


def index_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Krzanowski-Lai index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "kl")


def index_hartigan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hartigan index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "hartigan")


def index_ccc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic clustering criterion of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "ccc")


def index_scott(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scott-Symons index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "scott")


def index_marriot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marriot index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "marriot")


def index_trcovw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace of the covariance of the within-cluster scatter of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "trcovw")


def index_tracew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace of the within-cluster scatter of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "tracew")


def index_friedman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friedman index trace(W^-1 B) of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "friedman")


def index_rubin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rubin index det T / det W of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "rubin")


def index_ratkowsky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratkowsky-Lance index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "ratkowsky")


def index_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball-Hall index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "ball")


def index_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "db")


def index_duda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duda-Hart ratio for the next split of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "duda")


def index_pseudot2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo t-squared for the next split of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "pseudot2")


def index_beale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beale F statistic for the next split of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "beale")


def index_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """SD index (scattering plus separation) of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "sd")


def index_sdbw(spark: SparkSession, data_dir: str) -> DataFrame:
    """S_Dbw index (scattering plus density) of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "sdbw")


def index_dindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """D index (mean distance to centroid) of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "dindex")


def index_cindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """C index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "cindex")


def index_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette width of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "silhouette")


def index_ptbiserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial correlation of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "ptbiserial")


def index_frey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frey-Van Groenewoud index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "frey")


def index_mcclain(spark: SparkSession, data_dir: str) -> DataFrame:
    """McClain-Rao index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "mcclain")


def index_dunn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dunn index of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "dunn")


def index_hubert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hubert gamma statistic of the Ward cuts at k = 4..15."""
    return index_values(spark, data_dir, "hubert")


def ward_tree_approx(spark: SparkSession, data_dir: str, micro: int = 2048) -> DataFrame:
    """Approximate Ward tree for inputs too large for exact merging.

    Rows are first reduced, in one distributed aggregate, to at most ``micro``
    weighted grid-cell centroids; the Ward tree is then built exactly over those
    weighted micro-clusters. Returns one row per merge above the micro-cluster
    level: step, height, size (rows merged), plus the number of micro-clusters
    and the sum of squares left inside them. Law: the within-micro-cluster sum
    of squares plus the sum of height^2 / 2 equals the total sum of squares.
    """
    from strata.operators.ward import micro_clusters, ward_from_leaves

    z, usable = scaled(spark, data_dir)
    pts = z.select("respondent_id", "ts", *usable)
    leaves, within = micro_clusters(pts, usable, "respondent_id", "ts", micro)
    leaves = leaves.persist()
    n_micro = leaves.count()
    tree = ward_from_leaves(leaves, usable, ks=(4, 5, 6), zero_merges=False)
    return tree.merges.select(
        "step",
        "height",
        "size",
        F.lit(n_micro).cast("bigint").alias("n_micro_clusters"),
        F.lit(within).alias("within_micro_ss"),
    )
