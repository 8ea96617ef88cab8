"""The clustering flow over a customer table: scale, sweep K-Means, search DBSCAN, compare, profile.

Each step is a distributed operator; this module only composes them and
keeps the results that later steps reuse (the best K-Means fit of the sweep is
reused, never refitted).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators import dbscan as dbscan_ops
from rfmlens.operators import features, kmeans, metrics
from rfmlens.session import settled

# Cluster names by rank of the cluster's mean R + F + M scores, best first.
CLUSTER_NAMES = ["Champions", "Loyal Customers", "Need Attention", "At Risk", "Hibernating", "Lost"]


@dataclass
class KMeansSweep:
    elbow: DataFrame
    best: DataFrame
    best_k: int
    fit: kmeans.KMeansFit


@dataclass
class DensitySearch:
    labels: DataFrame
    grid: DataFrame
    best: DataFrame
    best_labels: DataFrame | None


def kmeans_sweep(z: DataFrame, feats: list[str] | None = None, k_range: list[int] | None = None) -> KMeansSweep:
    feats = feats or features.z_columns()
    elbow, fits = kmeans.elbow(z, feats, k_range)
    elbow = settled(elbow)
    best = kmeans.optimal_k(elbow)
    best_k = int(best.first()["best_k"])
    return KMeansSweep(elbow=elbow, best=best, best_k=best_k, fit=fits[best_k])


def _alike_settings(labels: DataFrame, kept: list[int]) -> dict[int, int]:
    """For each of these settings, the first one with the same label for every customer, by a sum of hashes."""
    mark = F.sum(F.xxhash64("customer_id", "cluster").cast("decimal(38,0)"))
    marks = labels.where(F.col("setting").isin(kept)).groupBy("setting").agg(mark).collect()
    first: dict = {}
    return {setting: first.setdefault(found, setting) for setting, found in sorted(marks)}


def density_search(z: DataFrame, feats: list[str] | None = None, eps_list: list[float] | None = None,
                   ms_list: list[int] | None = None) -> DensitySearch:
    """All grid settings in one pass; the settings with two or more clusters are scored together.

    Settings that give every customer the same label are scored once.
    """
    feats = feats or features.z_columns()
    labels = settled(dbscan_ops.dbscan_grid_labels(z, feats, eps_list, ms_list))
    summary = settled(dbscan_ops.grid_summary(labels))
    kept = [int(r["grid_pos"]) for r in summary.where(F.col("n_clusters") >= 2).select("grid_pos").collect()]
    spark = z.sparkSession
    if kept:
        alike = _alike_settings(labels, kept)
        scored = sorted(set(alike.values()))
        wide = labels.where(F.col("setting").isin(scored)).groupBy("customer_id").pivot("setting", scored) \
            .agg(F.first("cluster"))
        wide = wide.select("customer_id", *[F.col(str(s)).alias(f"s{s}") for s in scored])
        points = z.join(wide, "customer_id").checkpoint()
        sil = metrics.silhouettes(points, feats, [f"s{s}" for s in scored]).select(
            F.substring("labelling", 2, 10).cast("int").alias("scored_pos"), "silhouette"
        ).join(spark.createDataFrame(list(alike.items()), "grid_pos int, scored_pos int"), "scored_pos")
        grid = settled(summary.join(sil, "grid_pos").select(
            F.col("eps").cast("double"), F.col("min_samples").cast("int"), F.col("grid_pos").cast("int"),
            F.col("n_clusters").cast("bigint"), F.col("n_noise").cast("bigint"), "silhouette",
        ))
    else:
        grid = spark.createDataFrame(
            [], "eps double, min_samples int, grid_pos int, n_clusters bigint, n_noise bigint, silhouette double"
        )
    best = grid.orderBy(F.desc_nulls_last("silhouette"), F.asc("grid_pos")).limit(1)
    best_rows = best.collect()
    best_labels = None
    if best_rows:
        pos = int(best_rows[0]["grid_pos"])
        best_labels = labels.where(F.col("setting") == pos).select("customer_id", "cluster")
    return DensitySearch(labels=labels, grid=grid, best=best, best_labels=best_labels)


def fit_report(z: DataFrame, sweep: KMeansSweep) -> DataFrame:
    """One row per cluster of the chosen fit: customers, centre and spread, with the scores of the whole fit."""
    feats = features.z_columns()
    labelled = settled(z.join(sweep.fit.labels.withColumnRenamed("cluster", "label"), "customer_id"))
    centres = metrics.label_centroids(labelled, feats)
    gap = F.sqrt(sum((F.col(f) - F.col(f"_c_{f}")) ** 2 for f in feats))
    spread = labelled.join(centres, "label").groupBy("label").agg(F.avg(gap).alias("spread"))
    chosen = sweep.elbow.where(F.col("k") == sweep.best_k)
    return centres.join(spread, "label").select(
        F.col("label").alias("cluster"),
        F.col("_size").alias("customers"),
        *[F.col(f"_c_{f}").alias(f.replace("z_", "centre_")) for f in feats],
        "spread",
        *[chosen.select(c).scalar().alias(c) for c in ("inertia", "silhouette", "calinski_harabasz")],
        metrics.davies_bouldin(labelled, feats).select("davies_bouldin").scalar().alias("davies_bouldin"),
    )


def compare_methods(sweep: KMeansSweep, search: DensitySearch) -> DataFrame:
    km = sweep.best.select(
        F.lit("K-Means").alias("method"), F.col("best_k").cast("bigint").alias("clusters"),
        F.lit(0).cast("bigint").alias("noise_points"), F.col("silhouette").alias("silhouette_score"),
    )
    db = search.best.select(
        F.lit("DBSCAN").alias("method"), F.col("n_clusters").alias("clusters"),
        F.col("n_noise").alias("noise_points"), F.col("silhouette").alias("silhouette_score"),
    )
    return km.unionByName(db)


def cluster_profiles(segment_table: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label: mean raw recency, frequency, spend; count; share of labelled customers."""
    joined = labels.join(segment_table.select("customer_id", "recency", "frequency", "monetary"), "customer_id")
    per = joined.groupBy("cluster").agg(
        F.avg("recency").alias("recency"), F.avg("frequency").alias("frequency"),
        F.avg("monetary").alias("monetary"), F.count(F.lit(1)).alias("count"),
    )
    return per.select(
        F.col("cluster").cast("int"), F.col("recency").cast("double"), F.col("frequency").cast("double"),
        F.col("monetary").cast("double"), "count",
        (F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy())).alias("pct"),
    )


def cluster_radar(profiles: DataFrame) -> DataFrame:
    stack = "'Recency', recency, 'Frequency', frequency, 'Monetary', monetary"
    return profiles.selectExpr("cast(cluster as string) as name", f"stack(3, {stack}) as (metric, value)").select(
        "name", "metric", F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value")
    )


def label_clusters(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Name each label by the rank of its mean R + F + M score onto six segment names."""
    joined = labels.join(scores.select("customer_id", "r_score", "f_score", "m_score"), "customer_id")
    per = joined.groupBy("cluster").agg(
        (F.avg("r_score") + F.avg("f_score") + F.avg("m_score")).alias("_composite")
    )
    names = F.array(*[F.lit(n) for n in CLUSTER_NAMES])
    everyone = Window.partitionBy()
    ranked = per.select(
        "cluster",
        (F.row_number().over(Window.orderBy(F.desc_nulls_last("_composite"), F.asc("cluster"))) - 1).alias("_i"),
        F.count(F.lit(1)).over(everyone).alias("_k"),
    ).select(
        "cluster",
        F.element_at(names, F.least(F.floor(F.col("_i") * 6 / F.col("_k")), F.lit(5)).cast("int") + 1)
        .alias("cluster_label"),
    )
    return labels.join(ranked, "cluster").select("customer_id", F.col("cluster").cast("int"),
                                                              "cluster_label")


def attach_clusters(segment_table: DataFrame, labels: DataFrame) -> DataFrame:
    return segment_table.join(labels.select("customer_id", F.col("cluster").alias("kmeans_cluster")),
                              "customer_id", "left")
