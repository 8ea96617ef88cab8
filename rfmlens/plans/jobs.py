"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``. Each function
here is the entry point of one query over the whole tables of that folder.
Jobs that also write stage tables or models live in ``rfmlens.plans.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import chart_data, cleaning, features, history, metrics, profiling, ranking, reports, rfm, segments
from rfmlens.operators import dbscan as dbscan_ops
from rfmlens.plans import clustering
from rfmlens.session import settled
from rfmlens.sources import tables


# ---------------------------------------------------------------- inputs


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_pipeline(raw_lines(spark, data_dir))


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer recency, frequency and decimal spend."""
    return rfm.compute_rfm(clean_lines(spark, data_dir))


def segment_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer segment table from the raw lines of a data folder."""
    return segments.segment_customers(raw_lines(spark, data_dir))


def settled_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled(segment_customer_table(spark, data_dir))


# ---------------------------------------------------------------- scans and cleaning steps


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_transactions(spark, data_dir)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoice_date texts, their parsed time and how many rows carry each."""
    raw = raw_lines(spark, data_dir)
    return raw.groupBy(F.col("invoice_date").alias("invoice_date_text")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("invoice_date_text", cleaning.parse_invoice_time("invoice_date_text").alias("invoice_date"), "rows")


def remove_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_missing_customers(raw_lines(spark, data_dir))


def cast_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_customer_id(cleaning.remove_missing_customers(raw_lines(spark, data_dir)))


def remove_cancelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_cancelled_invoices(raw_lines(spark, data_dir))


def remove_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_non_positive(raw_lines(spark, data_dir))


def add_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.add_total_price(raw_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(raw_lines(spark, data_dir))


# ---------------------------------------------------------------- profiles


def data_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_info(raw_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(raw_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_countries(raw_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(raw_lines(spark, data_dir))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.avg_order_value(clean_lines(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaning_summary(raw_lines(spark, data_dir), clean_lines(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.kpi_overview(clean_lines(spark, data_dir), segment_customer_table(spark, data_dir))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rfm_describe(rfm_table(spark, data_dir))


# ---------------------------------------------------------------- RFM features and scores


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.analysis_date(clean_lines(spark, data_dir))


def compute_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_table(spark, data_dir)


def quantile_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary cut into 5 rank buckets."""
    return ranking.quantile_bucket(rfm_table(spark, data_dir), "monetary", q=5)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_scores(rfm_table(spark, data_dir), q=5)


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    s = rfm_scores(spark, data_dir)
    return s.select("customer_id", segments.rfm_code(F.col("r_score"), F.col("f_score"), F.col("m_score"))
                    .alias("rfm_score"))


def fm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = rfm_scores(spark, data_dir)
    return s.select("customer_id", segments.fm_score(F.col("f_score"), F.col("m_score")).alias("fm_score"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = segments.add_segments(rfm_scores(spark, data_dir))
    return s.select("customer_id", "r_score", "fm_score", "segment")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.log_transform(rfm_table(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rfm_summary(settled_segment_table(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.segment_distribution(segment_customer_table(spark, data_dir))


# ---------------------------------------------------------------- history


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.cohort_retention(clean_lines(spark, data_dir))


def segment_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.segment_counts_by_country(clean_lines(spark, data_dir), segment_customer_table(spark, data_dir))


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_segment_history(clean_lines(spark, data_dir))


# ---------------------------------------------------------------- reports and lookups


def enrich_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrich_segments(segment_customer_table(spark, data_dir), tables.read_segment_catalog(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(segment_customer_table(spark, data_dir), tables.read_segment_catalog(spark, data_dir))


def marketing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.marketing_actions(
        segment_customer_table(spark, data_dir), tables.read_segment_catalog(spark, data_dir)
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lookup(tables.read_lookup_requests(spark, data_dir), segment_customer_table(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_transactions(clean_lines(spark, data_dir))


# ---------------------------------------------------------------- chart tables


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.rfm_histograms(segment_customer_table(spark, data_dir))


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.rfm_heatmap(settled_segment_table(spark, data_dir))


def rfm_quartile_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.rfm_quartile_heatmap(rfm_table(spark, data_dir))


def snake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.snake_profile(settled_segment_table(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.revenue_by_segment(segment_customer_table(spark, data_dir))


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_data.rfm_scatter_points(segment_customer_table(spark, data_dir))


# ---------------------------------------------------------------- features and labelling scores


def scaled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(segment table, z table, fitted scaler statistics).

    The segment table and the z table are checkpointed: clustering runs many
    actions over them, and a short lineage keeps each one cheap to plan and
    safe to recompute after a lost executor.
    """
    seg = settled_segment_table(spark, data_dir)
    z, stats = features.scale_features(seg)
    return seg, settled(z), stats


def _segment_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, z, _ = scaled_features(spark, data_dir)
    return z.join(seg.select("customer_id", F.col("segment").alias("label")), "customer_id")


def inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.inertia(_segment_labelled(spark, data_dir), features.z_columns())


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.silhouette(_segment_labelled(spark, data_dir), features.z_columns())


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calinski_harabasz(_segment_labelled(spark, data_dir), features.z_columns())


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.davies_bouldin(_segment_labelled(spark, data_dir), features.z_columns())


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_silhouette(_segment_labelled(spark, data_dir), features.z_columns())


# ---------------------------------------------------------------- density clustering


def dbscan_core_points(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z, _ = scaled_features(spark, data_dir)
    return dbscan_ops.core_points(z, features.z_columns(), eps=0.7, min_samples=5)


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z, _ = scaled_features(spark, data_dir)
    return dbscan_ops.dbscan(z, features.z_columns(), eps=0.7, min_samples=5)


def density_search(spark: SparkSession, data_dir: str) -> clustering.DensitySearch:
    _, z, _ = scaled_features(spark, data_dir)
    return clustering.density_search(z)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> clustering.KMeansSweep:
    _, z, _ = scaled_features(spark, data_dir)
    return clustering.kmeans_sweep(z)


def best_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_search(spark, data_dir).best


def _default_dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z, _ = scaled_features(spark, data_dir)
    return dbscan_ops.dbscan(z, features.z_columns(), eps=0.7, min_samples=5)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = settled_segment_table(spark, data_dir)
    return clustering.cluster_profiles(seg, _default_dbscan_labels(spark, data_dir))


def cluster_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_radar(cluster_profiles(spark, data_dir))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = settled_segment_table(spark, data_dir)
    return clustering.label_clusters(seg, _default_dbscan_labels(spark, data_dir))


# ---------------------------------------------------------------- K-Means


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_sweep(spark, data_dir).elbow


def optimal_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_sweep(spark, data_dir).best


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, z, _ = scaled_features(spark, data_dir)
    sweep = clustering.kmeans_sweep(z)
    return clustering.attach_clusters(seg, sweep.fit.labels)


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z, _ = scaled_features(spark, data_dir)
    return clustering.compare_methods(clustering.kmeans_sweep(z), clustering.density_search(z))
