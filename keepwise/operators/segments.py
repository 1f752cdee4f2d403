"""Customer segments: z-scores, nearest-centre clusters, cluster naming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
Z_NAMES = {"recency_days": "recency_z", "frequency": "frequency_z", "monetary": "monetary_z"}
# Names given to clusters in descending order of value; any further cluster is Unclassified.
SEGMENT_NAMES = ("Champions", "Loyal Customers", "At Risk", "Hibernating")
UNCLASSIFIED = "Unclassified"
# The notebook's fixed cluster-to-name map.
NOTEBOOK_SEGMENT_MAP = {2: "Champions", 3: "Loyal Customers", 0: "At Risk", 1: "Hibernating"}


def standardize_features(cust: DataFrame, cols: Sequence[str] = RFM_COLUMNS,
                         names: dict | None = None) -> DataFrame:
    """Adds z-scores with the population mean and deviation; a constant column gives 0."""
    names = names or {c: f"{c}_z" for c in cols}
    stats = cust.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    out = cust.crossJoin(F.broadcast(stats))  # one row of statistics
    for c in cols:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(names[c], F.when(sd.isNull() | (sd == 0), F.lit(0.0))
                             .otherwise((F.col(c).cast("double") - F.col(f"_mean_{c}")) / sd))
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def rfm_z_scores(cust: DataFrame) -> DataFrame:
    return standardize_features(cust, RFM_COLUMNS, Z_NAMES)


def nearest_centre(points: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Index of the nearest centre (squared Euclidean); exact ties go to the smaller index."""
    dists = []
    for k, centre in sorted(centres):
        d = F.lit(0.0)
        for p, c in zip(points, centre):
            d = d + (p - F.lit(float(c))) * (p - F.lit(float(c)))
        dists.append((k, d))
    if len(dists) == 1:
        return F.lit(dists[0][0])
    best = F.least(*[d for _, d in dists])
    out = None
    for k, d in dists:
        out = F.when(d == best, F.lit(k)) if out is None else out.when(d == best, F.lit(k))
    return out.cast("int")


def assign_clusters(cust: DataFrame, centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Cluster of each customer from z-scores of recency, frequency and spend."""
    z = rfm_z_scores(cust)
    return z.withColumn("cluster", nearest_centre(
        [F.col("recency_z"), F.col("frequency_z"), F.col("monetary_z")], centres)).drop(*Z_NAMES.values())


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Size and mean unscaled recency, frequency and spend per cluster."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("mean_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary")).alias("mean_monetary"))


def _average_rank(col: str) -> Column:
    w = Window.orderBy(F.col(col))
    ties = Window.partitionBy(F.col(col))
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - F.lit(1)) / F.lit(2.0)


def segment_names(means: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """cluster → segment by rank(mean frequency) + rank(mean spend) − rank(mean recency).

    Ranks are ascending with ties averaged; clusters are named in descending
    score, ties by the smaller cluster.  The input has one row per cluster,
    so these windows run over a handful of rows.
    """
    scored = means.select("cluster",
                          _average_rank("mean_frequency").alias("_rf"),
                          _average_rank("mean_monetary").alias("_rm"),
                          _average_rank("mean_recency_days").alias("_rr"))
    scored = scored.withColumn("_score", F.col("_rf") + F.col("_rm") - F.col("_rr"))
    order = F.row_number().over(Window.orderBy(F.desc("_score"), F.asc("cluster")))
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i + 1), F.lit(n))])
    return scored.select("cluster", F.coalesce(F.try_element_at(name_map, order), F.lit(UNCLASSIFIED))
                         .alias("segment"))


def label_segments(clustered: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Adds ``segment`` to every customer from the ranking of its cluster."""
    named = segment_names(cluster_means(clustered), names)
    return clustered.join(F.broadcast(named), "cluster", "left")  # one row per cluster


def cluster_profile(clustered: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    means = cluster_means(clustered)
    named = segment_names(means, names)
    return means.join(named, "cluster").select(
        "cluster", "segment", "customers", "mean_recency_days", "mean_frequency", "mean_monetary")


def map_segments(clustered: DataFrame, mapping: dict[int, str] | None = None) -> DataFrame:
    """Names clusters from a fixed map; a cluster the map lacks gets NULL."""
    mapping = NOTEBOOK_SEGMENT_MAP if mapping is None else mapping
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(int(k)), F.lit(v))])
    return clustered.withColumn("segment", F.try_element_at(m, F.col("cluster")))
