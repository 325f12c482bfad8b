"""Hub segmentation: z-scored features, multi-start k-means, silhouettes, profiles.

Multi-start k-means runs every (k, start) pair side by side: one Spark job
per Lloyd iteration, in which each task assigns its hubs to the nearest
centre of every (k, start) with NumPy and returns only per-cluster partial
sums (count, vector sum, squared error).  Spark adds the partial sums per
cluster; the driver receives a table whose size is set by the parameters
(sum of k times starts rows), never by the data.  Iteration stops when no
centre moves, so every result is a local optimum: each hub is nearest to the
mean of its own cluster.

Silhouettes need all pairwise distances.  Hubs are cut into blocks of at
most ``block_size``; each task takes one pair of blocks and returns, per hub
and cluster, the sum of distances and the count, which Spark adds up.  The
work is quadratic in the number of hubs of a year, as the definition is.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsight.operators.reports import BOX_COLUMNS, box_summary

# The per-partition functions below run in Python workers; sending this module
# by value lets them run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_FEATURES = ["annual_program_count", "annual_activity_count", "annual_prtcpnt_all",
                    "annual_volunteer_all", "status_at_dec_19", "years_in_operation"]
Z_FEATURES = [f"z_{f}" for f in SEGMENT_FEATURES]
# Segment labels are numbered by the mean of this feature in each cluster.
LABEL_ORDER_FEATURE = "z_annual_prtcpnt_all"

SEGMENT_YEARS = (2016, 2017, 2018, 2019)


def scaled_hub_features(features: DataFrame, year: int) -> DataFrame:
    """The six segmentation features of one year, z-scored over the year's complete rows.

    A zero-variance feature scores 0; rows with a missing feature keep null
    scores and take no part in the means and deviations.
    """
    rows = features.filter(F.col("year") == year).select(
        "hub_random_id", *[F.col(f).cast("double").alias(f) for f in SEGMENT_FEATURES])
    complete = F.lit(True)
    for f in SEGMENT_FEATURES:
        complete = complete & F.col(f).isNotNull()
    stats = rows.filter(complete).select(F.struct(
        *[F.avg(f).alias(f"m_{f}") for f in SEGMENT_FEATURES],
        *[F.stddev_samp(f).alias(f"s_{f}") for f in SEGMENT_FEATURES])).scalar()

    def z(f: str) -> Column:
        sd = stats.getField(f"s_{f}")
        scaled = F.when(sd > 0, (F.col(f) - stats.getField(f"m_{f}")) / sd).otherwise(F.lit(0.0))
        return F.when(complete, scaled).alias(f"z_{f}")

    return rows.select("hub_random_id", *[z(f) for f in SEGMENT_FEATURES])


def complete_points(scaled: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in Z_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return scaled.filter(cond)


# ------------------------------------------------------------------ k-means

def _initial_centres(points: DataFrame, ks: list[int], starts: int, seed: int) -> dict:
    """Random distinct hubs as starting centres: start s uses the first k of its hash order."""
    kmax = max(ks)
    distinct = points.dropDuplicates(Z_FEATURES)
    ranked = (distinct.select("hub_random_id", *Z_FEATURES, F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("s"))
              .withColumn("_h", F.xxhash64("hub_random_id", "s", F.lit(seed)))
              .withColumn("_r", F.row_number().over(Window.partitionBy("s").orderBy("_h", "hub_random_id")))
              .filter(F.col("_r") <= kmax))
    picked: dict[int, list] = {}
    for r in ranked.select("s", "_r", *Z_FEATURES).collect():
        picked.setdefault(r["s"], []).append((r["_r"], [r[c] for c in Z_FEATURES]))
    centres = {}
    for s, rows in picked.items():
        vecs = np.array([v for _, v in sorted(rows)], dtype=float)
        for k in ks:
            centres[(k, s)] = vecs[:k].copy()  # fewer than k where fewer hubs differ
    return centres


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("s", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("sse", T.DoubleType()),
] + [T.StructField(f"sum_{i}", T.DoubleType()) for i in range(len(Z_FEATURES))])


def _lloyd_partials(centres: dict):
    keys = sorted(centres)
    d = len(Z_FEATURES)

    def run(batches):
        acc = {key: (np.zeros(len(centres[key])), np.zeros((len(centres[key]), d)),
                     np.zeros(len(centres[key]))) for key in keys}
        for pdf in batches:
            x = pdf[Z_FEATURES].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            for key in keys:
                c = centres[key]
                dist = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
                lab = dist.argmin(axis=1)
                n, sums, sse = acc[key]
                n += np.bincount(lab, minlength=len(c))
                for j in range(d):
                    sums[:, j] += np.bincount(lab, weights=x[:, j], minlength=len(c))
                sse += np.bincount(lab, weights=dist[np.arange(len(x)), lab], minlength=len(c))
        rows = []
        for (k, s), (n, sums, sse) in acc.items():
            for cl in range(len(n)):
                if n[cl] > 0:
                    rows.append([k, s, cl, int(n[cl]), float(sse[cl]), *[float(v) for v in sums[cl]]])
        yield pd.DataFrame(rows, columns=[f.name for f in _PARTIAL_SCHEMA.fields])
    return run


def multi_start_kmeans(points: DataFrame, ks: list[int], starts: int = 25, seed: int = 123,
                       max_iter: int = 10_000) -> dict[int, dict]:
    """Best of ``starts`` Lloyd runs for each k: {k: {"centres", "wss", "sizes"}}.

    ``points`` holds one row per hub with the z-scored features, no nulls.  A
    run ends when its centres stand still, so that each hub is nearest to the
    mean of its own cluster; runs that have ended are left out of later
    passes.  One that doesn't end within ``max_iter`` passes is an error.
    Runs with an empty cluster rank after those without.  Where fewer than k
    hubs differ there are fewer than k clusters, and without points none.
    """
    running = _initial_centres(points, ks, starts, seed)
    best: dict[int, dict] = {}
    for _ in range(max_iter):
        if not running:
            return best
        part = points.select(*Z_FEATURES).mapInPandas(_lloyd_partials(running), _PARTIAL_SCHEMA)
        totals = part.groupBy("k", "s", "cluster").agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse"),
            *[F.sum(f"sum_{i}").alias(f"sum_{i}") for i in range(len(Z_FEATURES))]).collect()
        new = {key: c.copy() for key, c in running.items()}
        sizes = {key: np.zeros(len(c), dtype=int) for key, c in running.items()}
        costs = {key: 0.0 for key in running}
        for r in totals:
            key = (r["k"], r["s"])
            new[key][r["cluster"]] = np.array([r[f"sum_{i}"] for i in range(len(Z_FEATURES))]) / r["n"]
            sizes[key][r["cluster"]] = r["n"]
            costs[key] += r["sse"]
        # Sums may differ in their last digits with the order of the tasks.
        settled = {key for key in running if np.allclose(new[key], running[key], rtol=0, atol=1e-12)}
        for k, s in sorted(settled):
            rank = (int((sizes[(k, s)] == 0).any()), costs[(k, s)])
            if k not in best or rank < best[k]["_rank"]:
                best[k] = {"centres": new[(k, s)], "wss": costs[(k, s)], "sizes": sizes[(k, s)], "_rank": rank}
        running = {key: c for key, c in new.items() if key not in settled}
    raise RuntimeError(f"k-means did not settle within {max_iter} passes")


def total_sum_of_squares(points: DataFrame) -> DataFrame:
    """One row: sum over hubs of the squared distance to the mean of all hubs (k = 1)."""
    sums = [F.sum(F.col(c) * F.col(c)) - F.pow(F.sum(c), 2) / F.count(F.lit(1)) for c in Z_FEATURES]
    total = sums[0]
    for s in sums[1:]:
        total = total + s
    return points.agg(F.coalesce(total, F.lit(0.0)).alias("wss"))


def assign_clusters(points: DataFrame, centres: np.ndarray, label_order: bool = True) -> DataFrame:
    """Nearest centre of each hub as JVM expressions (first centre wins ties).

    With ``label_order`` clusters are numbered 1..k by ascending centre value
    of ``LABEL_ORDER_FEATURE``; otherwise by centre index, from 1.
    """
    order = list(range(len(centres)))
    if label_order:
        idx = Z_FEATURES.index(LABEL_ORDER_FEATURE)
        order = sorted(order, key=lambda i: (centres[i][idx], i))
    label = {old: new + 1 for new, old in enumerate(order)}
    dists = []
    for i in range(len(centres)):
        d = None
        for j, c in enumerate(Z_FEATURES):
            term = F.pow(F.col(c) - F.lit(float(centres[i][j])), 2)
            d = term if d is None else d + term
        dists.append(d)
    arr = F.array(*dists)
    nearest = F.array_position(arr, F.array_min(arr)) - 1
    mapping = F.create_map(*[x for old, new in label.items() for x in (F.lit(old), F.lit(new))])
    return points.select("*", mapping[nearest.cast("int")].cast("int").alias("cluster"))


def kmeans_wss_sweep(spark: SparkSession, points: DataFrame, k_max: int = 10, starts: int = 25,
                     seed: int = 123) -> DataFrame:
    """Within-cluster sum of squares for k = 1..k_max (elbow table); 0 without hubs."""
    ks = list(range(2, k_max + 1))
    best = multi_start_kmeans(points, ks, starts, seed)
    rows = [(k, float(best[k]["wss"]) if k in best else 0.0) for k in ks]
    sweep = spark.createDataFrame(rows, "k int, wss double")
    k1 = total_sum_of_squares(points).select(F.lit(1).alias("k"), "wss")
    return k1.unionByName(sweep)


# ------------------------------------------------------------- silhouettes

_DIST_SCHEMA = T.StructType([
    T.StructField("hub_random_id", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("dist_sum", T.DoubleType()),
    T.StructField("members", T.LongType()),
])


def _block_pair_sums(ks: list[int]):
    label_cols = [f"c{k}" for k in ks]

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                left, right = row["left"], row["right"]
                lid = np.array([p["hub_random_id"] for p in left], dtype=np.int64)
                lx = np.array([[p[c] for c in Z_FEATURES] for p in left], dtype=float)
                rid = np.array([p["hub_random_id"] for p in right], dtype=np.int64)
                rx = np.array([[p[c] for c in Z_FEATURES] for p in right], dtype=float)
                dist = np.sqrt(((lx[:, None, :] - rx[None, :, :]) ** 2).sum(axis=2))
                dist[lid[:, None] == rid[None, :]] = 0.0
                self_pair = (lid[:, None] == rid[None, :])
                for k, col in zip(ks, label_cols):
                    labels = np.array([p[col] for p in right], dtype=int)
                    for cl in np.unique(labels):
                        mask = labels == cl
                        sums = dist[:, mask].sum(axis=1)
                        members = mask.sum() - self_pair[:, mask].sum(axis=1)
                        out.append(pd.DataFrame({"hub_random_id": lid, "k": k, "cluster": int(cl),
                                                 "dist_sum": sums, "members": members.astype(np.int64)}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def silhouette_sweep(spark: SparkSession, points: DataFrame, k_max: int = 10, starts: int = 25,
                     seed: int = 123, block_size: int = 2048) -> DataFrame:
    """Mean Euclidean silhouette of the best k-means partition for k = 1..k_max (k = 1 gives 0); 0 without hubs."""
    ks = list(range(2, k_max + 1))
    best = multi_start_kmeans(points, ks, starts, seed)
    if not best:
        return spark.createDataFrame([(k, 0.0) for k in range(1, k_max + 1)], "k int, silhouette double")
    ks = [k for k in ks if k in best]
    labelled = points
    for k in ks:
        labelled = assign_clusters(labelled, best[k]["centres"], label_order=False).withColumnRenamed(
            "cluster", f"c{k}")
    n = points.count()
    blocks = max(1, math.ceil(n / block_size))
    member = F.struct("hub_random_id", *Z_FEATURES, *[f"c{k}" for k in ks])
    grouped = (labelled.withColumn("_b", F.pmod(F.xxhash64("hub_random_id"), F.lit(blocks)))
                       .groupBy("_b").agg(F.collect_list(member).alias("pts")))
    # Every left block is paired with every right block through the block index.
    left = grouped.select(F.col("pts").alias("left"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_br"))
    pairs = left.join(grouped.select(F.col("_b").alias("_br"), F.col("pts").alias("right")), "_br")
    sums = pairs.select("left", "right").mapInPandas(_block_pair_sums(ks), _DIST_SCHEMA)
    per_cluster = sums.groupBy("hub_random_id", "k", "cluster").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("members").alias("members"))
    own = labelled.select("hub_random_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"c{k}").alias("own")) for k in ks])))
    joined = per_cluster.join(own, ["hub_random_id", "k"])
    mean_d = F.try_divide(F.col("dist_sum"), F.col("members").cast("double"))
    per_hub = joined.groupBy("hub_random_id", "k").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), mean_d)).alias("a"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("members"))).alias("own_members"),
        F.min(F.when(F.col("cluster") != F.col("own"), mean_d)).alias("b"))
    s = (F.when((F.col("own_members") == 0) | F.col("b").isNull(), F.lit(0.0))
         .otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))))
    result = per_hub.groupBy("k").agg(F.avg(F.coalesce(s, F.lit(0.0))).alias("silhouette"))
    k1 = spark.createDataFrame([(1, 0.0)], "k int, silhouette double")
    return k1.unionByName(result.select(F.col("k").cast("int"), "silhouette"))


# -------------------------------------------------------------- segments

def hub_segments(points: DataFrame, year: int, k: int = 4, starts: int = 25, seed: int = 123) -> DataFrame:
    """Hubs of a year in k segments (best of ``starts`` k-means runs), labelled 1..k."""
    best = multi_start_kmeans(points, [k], starts, seed)
    if not best:
        return points.select("hub_random_id", F.lit(year).alias("year"), F.lit(None).cast("int").alias("cluster"))
    return assign_clusters(points, best[k]["centres"]).select(
        "hub_random_id", F.lit(year).alias("year"), "cluster")


def hub_segment_fit(points: DataFrame, segments: DataFrame) -> DataFrame:
    """How well each hub fits its segment, the closest other segment, and the silhouette between the two.

    Distances are mean squared ones to the other hubs of a segment.  They
    follow from the segment's size, means and variances, so hubs are never
    compared with each other.  A hub alone in its segment, or with no other
    segment, scores 0.
    """
    rows = points.join(segments, "hub_random_id").filter("cluster is not null")
    spread = sum((F.var_pop(z) for z in Z_FEATURES[1:]), F.var_pop(Z_FEATURES[0]))
    each = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), spread.alias("spread"),
                                       F.array(*[F.avg(z) for z in Z_FEATURES]).alias("mean"))
    # One entry for each segment.
    known = each.agg(F.collect_list(F.struct("cluster", "n", "spread", "mean")).alias("segments"))

    def distance(s: Column) -> Column:
        squares = F.zip_with(F.array(*Z_FEATURES), s["mean"], lambda x, m: (x - m) * (x - m))
        return F.aggregate(squares, F.lit(0.0), lambda a, x: a + x) + s["spread"]

    own = F.filter("segments", lambda s: s["cluster"] == F.col("cluster"))[0]
    others = F.transform(F.filter("segments", lambda s: s["cluster"] != F.col("cluster")),
                         lambda s: F.struct(distance(s).alias("distance"), s["cluster"].alias("cluster")))
    fit = rows.select("*", known.scalar().alias("segments")).select(
        "hub_random_id", "year", "cluster", F.array_min(others).alias("next"), own["n"].alias("n"),
        # The hub itself adds nothing to the sum of distances, only to the number of hubs.
        F.try_divide(distance(own) * own["n"], own["n"] - 1).alias("a"))
    b = F.col("next.distance")
    return fit.select("hub_random_id", "year", "cluster", F.col("next.cluster").alias("next_cluster"),
                      F.coalesce(F.try_divide(b - F.col("a"), F.when(F.col("n") > 1, F.greatest("a", b))), F.lit(0.0)).alias("silhouette"))


def segment_profile(scaled: DataFrame, segments: DataFrame, year: int) -> DataFrame:
    """Mean scaled value of each feature per segment, rounded to 2 digits, with its sign."""
    joined = scaled.join(segments.select("hub_random_id", "cluster"), "hub_random_id")
    agg = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("hubs"),
                                        *[F.avg(c).alias(c) for c in Z_FEATURES])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.bround(F.col(z), 2).alias("mean_value"))
                     for f, z in zip(SEGMENT_FEATURES, Z_FEATURES)])
    long = agg.select("cluster", "hubs", F.inline(rows))
    sign = F.when(F.col("mean_value") > 0, "above").when(F.col("mean_value") < 0, "below").otherwise("zero")
    return long.select(F.lit(year).alias("year"), "cluster", "feature", "mean_value", sign.alias("sign"), "hubs")


def hub_segment_history(features: DataFrame, segments_by_year: DataFrame,
                        years: tuple[int, ...] = SEGMENT_YEARS) -> DataFrame:
    """Each hub-year row with the hub's segment in each year (one column per year)."""
    wide = segments_by_year.groupBy("hub_random_id").agg(
        *[F.max(F.when(F.col("year") == y, F.col("cluster"))).alias(f"cluster_{y % 100:02d}") for y in years])
    return features.select("hub_random_id", "year").join(wide, "hub_random_id", "left")


def segment_stability(segments_by_year: DataFrame, years: tuple[int, ...] = SEGMENT_YEARS) -> DataFrame:
    """For each pair of consecutive years: hubs with a segment in both, and how many kept it."""
    rows = segments_by_year.filter("cluster is not null")
    before = rows.select("hub_random_id", F.col("year").alias("from_year"), F.col("cluster").alias("before"))
    after = rows.select("hub_random_id", (F.col("year") - 1).alias("from_year"), F.col("cluster").alias("after"))
    counts = before.join(after, ["hub_random_id", "from_year"]).groupBy("from_year").agg(
        F.count(F.lit(1)).alias("hubs"), F.count_if(F.col("before") == F.col("after")).alias("kept"))
    pairs = rows.sparkSession.createDataFrame([(y, y + 1) for y in years[:-1]], "from_year int, to_year int")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (pairs.join(counts, "from_year", "left")
            .select("from_year", "to_year", zero("hubs"), zero("kept"), F.try_divide("kept", "hubs").alias("share")))


def segment_programme_totals(top_programmes: DataFrame, segments: DataFrame, year: int = 2019) -> DataFrame:
    """Summed top-three counts per segment and programme (hubs without a segment: null group)."""
    rows = top_programmes.filter(F.col("year") == year)
    joined = rows.join(segments.select("hub_random_id", "cluster"), "hub_random_id", "left")
    return joined.groupBy("cluster", "programme_name", "programme_id").agg(F.sum("n").cast("bigint").alias("n"))


def programme_segment_table(clean: DataFrame, segments: DataFrame, year: int = 2019) -> DataFrame:
    """Each activity of a year with its programme, participants and its hub's segment as text."""
    rows = clean.filter(F.col("year") == year).select(
        "hub_random_id", "programme_name", "programme_id", "child_participants", "adult_participants")
    return rows.join(segments.select("hub_random_id", F.col("cluster").cast("string").alias("cluster")),
                     "hub_random_id", "left")


def principal_projection(points: DataFrame, segments: DataFrame) -> DataFrame:
    """First two principal-component scores of each hub's scaled vector, with its segment.

    The 6 x 6 sample covariance comes from one distributed aggregation; its
    eigenvectors (largest eigenvalue first, each signed so its largest
    loading is positive) are applied as column expressions.
    """
    d = len(Z_FEATURES)
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(Z_FEATURES)]
    prods = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(Z_FEATURES) for j, b in enumerate(Z_FEATURES) if j >= i]
    r = points.agg(F.count(F.lit(1)).alias("n"), *sums, *prods).collect()[0]
    n = r["n"]
    mean = np.array([r[f"s{i}"] or 0.0 for i in range(d)]) / max(n, 1)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = ((r[f"p{i}_{j}"] or 0.0) - n * mean[i] * mean[j]) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    out = []
    for a in range(2):
        v = vecs[:, a]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        score = None
        for j, c in enumerate(Z_FEATURES):
            term = F.col(c) * F.lit(float(v[j]))
            score = term if score is None else score + term
        out.append(score.alias(f"pc{a + 1}"))
    explained = [F.lit(float(vals[a] / total) if total > 0 else None).cast("double").alias(f"explained{a + 1}")
                 for a in range(2)]
    proj = points.select("hub_random_id", *out, *explained)
    return proj.join(segments.select("hub_random_id", "cluster"), "hub_random_id", "left")


def segment_growth_box(with_growth: DataFrame, history: DataFrame) -> DataFrame:
    """Box statistics of participation growth rates by measure and the hub's 2019 segment."""
    measures = ["cagr_annual_child_prtcpnt", "cagr_annual_adult_prtcpnt",
                "cagr_annual_dss_prtcpnt", "cagr_annual_referral_prtcpnt"]
    # A hub's segment holds for all its rows, those without a year included.
    joined = with_growth.join(history.select("hub_random_id", "cluster_19").distinct(), "hub_random_id", "left")
    rows = F.array(*[F.struct(F.lit(m).alias("segment"), F.col(m).alias("value")) for m in measures])
    long = joined.select("cluster_19", F.inline(rows)).filter(F.col("value").between(-1.0, 1.0))
    return box_summary(long, ["segment", "cluster_19"]).select("segment", "cluster_19", *BOX_COLUMNS)
