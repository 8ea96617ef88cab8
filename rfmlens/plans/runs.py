"""Entry points that write their outputs: stage tables, models, exports and full runs.

Every output goes to a versioned stage location under the shared working
folder (see ``rfmlens.sources.stages``), named after the job and a fingerprint
of its inputs, so reruns and restarts never read a half-written table.
Each function takes (spark, data_dir) and returns the rows the job stands for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rfmlens.functions.columns import time_literal
from rfmlens.operators import (
    approx,
    campaigns,
    chart_data,
    cleaning,
    deliveries,
    features,
    forecast,
    kmeans,
    profiling,
    reports,
    rfm,
    segments,
    snapshots,
)
from rfmlens.plans import clustering, jobs
from rfmlens.session import settled
from rfmlens.sources import schemas, stages, tables


#: Row groups of the lookup table; a lookup reads one or a few.
LOOKUP_ROW_GROUP_BYTES = 1 << 20


def _fp(spark: SparkSession, data_dir: str, *names: str) -> str:
    return stages.input_fingerprint(spark, *[tables.table_path(data_dir, n) for n in names])


def _root(spark: SparkSession, data_dir: str, job: str, *names: str) -> str:
    return stages.stage_root(spark, job, _fp(spark, data_dir, *names))


def _save(df: DataFrame, spark: SparkSession, data_dir: str, job: str, *names: str) -> str:
    return stages.write_version(df, _root(spark, data_dir, job, *names))


# ---------------------------------------------------------------- cleaning and features stages


def clean_stage_root(spark: SparkSession, data_dir: str) -> str:
    return _root(spark, data_dir, "clean_transactions", "invoice_lines")


def clean_and_save_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines under the declared schema, clean, save the clean stage, report funnel and summary.

    The funnel is counted while the clean stage is written, so the raw lines are read once.
    """
    raw, passed = tables.read_raw_lines(spark, data_dir), Observation()
    clean = cleaning.clean_pipeline(raw.observe(passed, *cleaning.step_counts(raw)))
    path = stages.write_version(clean, clean_stage_root(spark, data_dir))
    stored = spark.read.schema(schemas.CLEAN_LINES).parquet(path)
    counts = spark.createDataFrame([tuple(passed.get.values())], ", ".join(f"{name} bigint" for name in passed.get))
    _save(cleaning.funnel_of_counts(counts), spark, data_dir, "cleaning_funnel", "invoice_lines")
    _save(profiling.cleaning_summary(passed.get["c0"], stored), spark, data_dir, "cleaning_summary", "invoice_lines")
    return stored


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and save them as the clean stage, in place of an earlier one."""
    path = stages.write_version(jobs.clean_lines(spark, data_dir), clean_stage_root(spark, data_dir))
    return spark.read.schema(schemas.CLEAN_LINES).parquet(path)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer segment table from raw lines and save it, in place of an earlier one."""
    path = _save(jobs.segment_customer_table(spark, data_dir), spark, data_dir, "segment_table", "invoice_lines")
    return spark.read.schema(schemas.SEGMENT_TABLE).parquet(path)


def read_clean_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest complete clean stage of this input; built first if none exists."""
    stored = stages.read_latest(spark, clean_stage_root(spark, data_dir), schemas.CLEAN_LINES)
    return stored if stored is not None else clean_and_save_transactions(spark, data_dir)


def rfm_from_clean_stage(spark: SparkSession, data_dir: str, snapshot=None, q: int = 5) -> DataFrame:
    """Resume from the saved clean stage and write the customer feature table."""
    clean = read_clean_stage(spark, data_dir)
    table = segments.segment_customers_from_clean(clean, snapshot, q)
    path = _save(table, spark, data_dir, "customer_features", "invoice_lines")
    return spark.read.schema(schemas.SEGMENT_TABLE).parquet(path)


def export_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer segment table as CSV text with a header and read it back under its schema."""
    table = jobs.segment_customer_table(spark, data_dir)
    root = _root(spark, data_dir, "segment_table_csv", "invoice_lines")
    path = stages.write_csv_version(table, root)
    return stages.read_csv_version(spark, path, schemas.SEGMENT_TABLE)


def scan_stage_features(spark: SparkSession, data_dir: str, run: int | None = None) -> DataFrame:
    """Rows of one saved run (default: the latest), read under the declared stage schema.

    The stored columns must be those declared; a missing one or another type is an
    error, not a column of nulls.
    """
    stored = tables.read_table(spark, data_dir, "feature_snapshots").schema
    found = {field.name: field.dataType for field in stored}
    wrong = [field.name for field in schemas.FEATURE_SNAPSHOTS if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"feature_snapshots does not fit its declared schema in: {', '.join(wrong)}")
    return tables.latest_run(tables.read_feature_snapshots(spark, data_dir), run)


# ---------------------------------------------------------------- full runs


def _sample(attached: DataFrame) -> DataFrame:
    return attached.orderBy("customer_id").limit(50)


def segments_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 customers with the lowest numbers, also written as one text file with a header."""
    sample = settled(_sample(jobs.attach_clusters(spark, data_dir)))
    stages.write_csv_version(sample, _root(spark, data_dir, "segments_sample", "invoice_lines"), single_file=True)
    return sample


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised features; the fitted mean and deviation of each are saved."""
    _, z, stats = jobs.scaled_features(spark, data_dir)
    _save(stats, spark, data_dir, "scaler", "invoice_lines")
    return z


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the best K-Means fit; its centroids are saved."""
    fit = jobs.kmeans_sweep(spark, data_dir).fit
    _save(fit.centroids, spark, data_dir, "kmeans_centroids", "invoice_lines")
    return fit.labels


def kmeans_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters for k from 2 to 10 that every run repeats exactly; the centroids are saved."""
    _, z, _ = jobs.scaled_features(spark, data_dir)
    names = features.z_columns()
    fitted = kmeans.fit_from_fixed_start(z, kmeans.K_RANGE, names)
    centres = [name.replace("z_", "centre_") for name in names]
    rows = [(k, c, *map(float, centre)) for k, found in fitted.items() for c, centre in enumerate(found)]
    centroids = spark.createDataFrame(rows, ", ".join(["k int", "cluster int", *(f"{c} double" for c in centres)]))
    path = _save(centroids, spark, data_dir, "kmeans_deterministic_centroids", "invoice_lines")
    labels = kmeans.label_every_k(z, spark.read.parquet(path), fitted, names)
    return labels.select("k", "customer_id", "cluster", *centres)


def dbscan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the density settings with two or more clusters; their labels are saved."""
    search = jobs.density_search(spark, data_dir)
    kept = search.labels.join(search.grid.select(F.col("grid_pos").alias("setting")), "setting", "left_semi")
    _save(kept, spark, data_dir, "dbscan_labels", "invoice_lines")
    return search.grid


def kmeans_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre and spread of each cluster of the best K-Means fit, beside the scores of the whole fit."""
    _, z, _ = jobs.scaled_features(spark, data_dir)
    return clustering.fit_report(z, clustering.kmeans_sweep(z))


def batch_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, profile, clean, segment, sweep K-Means, search DBSCAN, compare; write every output."""
    raw = tables.read_raw_lines(spark, data_dir)
    _save(profiling.data_info(raw), spark, data_dir, "data_info", "invoice_lines")
    clean = clean_and_save_transactions(spark, data_dir)
    seg_path = _save(segments.segment_customers_from_clean(clean), spark, data_dir, "segment_table", "invoice_lines")
    seg = spark.read.schema(schemas.SEGMENT_TABLE).parquet(seg_path)
    z, stats = features.scale_features(seg)
    z = settled(z)
    _save(stats, spark, data_dir, "scaler", "invoice_lines")
    sweep = clustering.kmeans_sweep(z)
    _save(sweep.elbow, spark, data_dir, "kmeans_elbow", "invoice_lines")
    _save(sweep.fit.centroids, spark, data_dir, "kmeans_centroids", "invoice_lines")
    search = clustering.density_search(z)
    _save(search.grid, spark, data_dir, "dbscan_grid", "invoice_lines")
    _save(clustering.compare_methods(sweep, search), spark, data_dir, "compare_methods", "invoice_lines")
    attached = clustering.attach_clusters(seg, sweep.fit.labels)
    out_path = _save(attached, spark, data_dir, "segments_with_clusters", "invoice_lines")
    result = spark.read.parquet(out_path)
    stages.write_csv_version(_sample(result), _root(spark, data_dir, "segments_sample", "invoice_lines"),
                             single_file=True)
    return result


def _clustering_outputs(spark: SparkSession, data_dir: str, seg: DataFrame, z: DataFrame, job: str,
                        *names: str) -> DataFrame:
    sweep = clustering.kmeans_sweep(z)
    search = clustering.density_search(z)
    _save(sweep.elbow, spark, data_dir, f"{job}_kmeans_elbow", *names)
    _save(search.grid, spark, data_dir, f"{job}_dbscan_grid", *names)
    _save(clustering.compare_methods(sweep, search), spark, data_dir, f"{job}_compare_methods", *names)
    _save(clustering.cluster_profiles(seg, sweep.fit.labels), spark, data_dir, f"{job}_kmeans_profiles", *names)
    db_labels = search.best_labels
    if db_labels is not None:
        _save(clustering.cluster_profiles(seg, db_labels), spark, data_dir, f"{job}_dbscan_profiles", *names)
        db = db_labels.select("customer_id", F.col("cluster").alias("dbscan_cluster"))
    else:
        db = z.select("customer_id", F.lit(None).cast("int").alias("dbscan_cluster"))
    km = sweep.fit.labels.select("customer_id", F.col("cluster").alias("kmeans_cluster"))
    return z.select("customer_id").join(km, "customer_id", "left").join(db, "customer_id", "left")


def clustering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, sweep K-Means, fit the best k, search DBSCAN, compare and profile the customer table."""
    seg, z, _ = jobs.scaled_features(spark, data_dir)
    return _clustering_outputs(spark, data_dir, seg, z, "clustering_run", "invoice_lines")


# ---------------------------------------------------------------- saved feature snapshots


def _prepared_latest(spark: SparkSession, data_dir: str, run: int | None = None):
    rows = tables.latest_run(tables.read_feature_snapshots(spark, data_dir), run)
    prepared, quarantined = snapshots.prepared_run(rows)
    return settled(prepared), quarantined


def cluster_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers of the latest saved snapshot; conflicting customers are quarantined."""
    prepared, quarantined = _prepared_latest(spark, data_dir)
    _save(quarantined, spark, data_dir, "snapshot_quarantine", "feature_snapshots")
    z, _ = features.scale_features(prepared)
    z = settled(z)
    return _clustering_outputs(spark, data_dir, prepared, z, "saved_features", "feature_snapshots")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the latest snapshot's customers to clusters fitted on the previous snapshot."""
    snaps = tables.read_feature_snapshots(spark, data_dir)
    previous, latest = snapshots.two_latest_runs(snaps)
    if previous is None:
        raise ValueError("kmeans_assign needs at least two saved runs")
    earlier, _ = _prepared_latest(spark, data_dir, previous)
    z_prev, stats_df = features.scale_features(earlier)
    sweep = clustering.kmeans_sweep(settled(z_prev))
    model = stats_df.select(F.lit("scaler").alias("part"), "feature", "mean", "std",
                            F.lit(None).cast("int").alias("cluster"),
                            *[F.lit(None).cast("double").alias(c) for c in features.z_columns()])
    cents = sweep.fit.centroids.select(F.lit("centroid").alias("part"), F.lit(None).cast("string").alias("feature"),
                                       F.lit(None).cast("double").alias("mean"),
                                       F.lit(None).cast("double").alias("std"), "cluster", *features.z_columns())
    model_path = _save(model.unionByName(cents), spark, data_dir, "kmeans_model", "feature_snapshots")
    stored = spark.read.parquet(model_path)
    stat_rows = {r["feature"]: (r["mean"], r["std"]) for r in stored.where("part = 'scaler'").collect()}
    centroids = stored.where("part = 'centroid'").select("cluster", *features.z_columns())
    current, _ = _prepared_latest(spark, data_dir, latest)
    z_now = features.apply_scaler(current, stat_rows)
    return kmeans.assign_nearest(z_now, centroids, features.z_columns())


def score_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, quarantined = snapshots.score_runs(tables.read_feature_snapshots(spark, data_dir))
    _save(quarantined, spark, data_dir, "scored_snapshot_quarantine", "feature_snapshots")
    return scored.select("run_id", "customer_id", "r_score", "f_score", "m_score", "fm_score", "rfm_score",
                         "segment")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = tables.read_feature_snapshots(spark, data_dir)
    previous, latest = snapshots.two_latest_runs(snaps)
    two = snaps.where(F.col("run_id").isin([r for r in (previous, latest) if r is not None]))
    scored, _ = snapshots.score_runs(two)
    return snapshots.segment_migration(scored, previous, latest)


# ---------------------------------------------------------------- later deliveries


def new_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    earlier = tables.read_raw_lines(spark, data_dir)
    later = tables.read_raw_lines(spark, data_dir, "late_lines")
    fresh = settled(deliveries.new_lines(earlier, later))
    resent = later.count() - fresh.count()
    counts = later.agg(F.count(F.lit(1)).alias("delivered")).select(
        "delivered", F.lit(resent).cast("bigint").alias("resent"))
    _save(counts, spark, data_dir, "delivery_resent_counts", "invoice_lines", "late_lines")
    return fresh


def rfm_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a later delivery to the customer segment table; deliveries add up, and a repeated one changes nothing.

    New lines of each delivery are kept beside per-invoice totals of the first lines, which are
    cleaned and summed once. The raw lines are read again only to recognise re-sent rows.
    """
    root = _root(spark, data_dir, "deliveries", "invoice_lines")
    first = tables.read_raw_lines(spark, data_dir)
    accepted = stages.committed_versions(spark, f"{root}/lines")
    known = first.unionByName(spark.read.schema(schemas.RAW_LINES).parquet(*accepted)) if accepted else first
    fresh = settled(deliveries.new_lines(known, tables.read_raw_lines(spark, data_dir, "late_lines")))
    if not fresh.isEmpty():
        accepted.append(stages.write_version(fresh, f"{root}/lines"))
    if stages.latest_version(spark, f"{root}/invoice_totals") is None:
        stages.write_version(rfm.per_invoice_totals(cleaning.clean_pipeline(first)), f"{root}/invoice_totals")
    totals = stages.read_latest(spark, f"{root}/invoice_totals")
    if accepted:
        later = cleaning.clean_pipeline(spark.read.schema(schemas.RAW_LINES).parquet(*accepted))
        both = totals.unionByName(rfm.per_invoice_totals(later)).groupBy("customer_id", "invoice")
        totals = both.agg(F.max("last_ts").alias("last_ts"), F.sum("spend").alias("spend"))
    merged = settled(segments.segment_table(rfm.rfm_from_activity(settled(rfm.activity_of_invoices(totals)))))
    current = stages.read_latest(spark, f"{root}/customers", schemas.SEGMENT_TABLE)
    stages.write_version(deliveries.upsert_by_key(current, merged), f"{root}/customers")
    return merged


# ---------------------------------------------------------------- dashboard


def _clustering_tables(seg: DataFrame) -> dict[str, DataFrame]:
    """The k sweep, the clusters with their profiles and radar, and the comparison of methods."""
    z = settled(features.scale_features(seg)[0])
    sweep = clustering.kmeans_sweep(z)
    profiles = clustering.cluster_profiles(seg, sweep.fit.labels)
    return {
        "kmeans_elbow": sweep.elbow,
        "kmeans_clusters": clustering.attach_clusters(seg, sweep.fit.labels),
        "kmeans_fit_report": clustering.fit_report(z, sweep),
        "cluster_profiles": profiles,
        "cluster_radar": clustering.cluster_radar(profiles),
        "cluster_names": clustering.label_clusters(seg, sweep.fit.labels),
        "compare_methods": clustering.compare_methods(sweep, clustering.density_search(z)),
    }


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every table the dashboard shows and return (table_name, rows) for each written table."""
    raw = tables.read_raw_lines(spark, data_dir)
    clean = cleaning.clean_pipeline(raw)
    seg = jobs.settled_segment_table(spark, data_dir)
    catalog = tables.read_segment_catalog(spark, data_dir)
    requests = tables.read_lookup_requests(spark, data_dir)
    parsed = reports.parse_lookup_requests(requests)
    rfm_df = rfm.compute_rfm(clean)
    built = {
        "kpi_overview": profiling.kpi_overview(clean, seg),
        "segment_distribution": chart_data.segment_distribution(seg),
        "rfm_histograms": chart_data.rfm_histograms(seg),
        "rfm_heatmap": chart_data.rfm_heatmap(seg),
        "snake_profile": chart_data.snake_profile(seg),
        "revenue_by_segment": chart_data.revenue_by_segment(seg),
        "rfm_scatter_points": chart_data.rfm_scatter_points(seg),
        "segment_summary": reports.segment_summary(seg, catalog),
        "marketing_actions": reports.marketing_actions(seg, catalog),
        "enrich_segments": reports.enrich_segments(seg, catalog),
        "customer_lookup": reports.answer_lookups(parsed, seg),
        "lookup_quarantine": reports.quarantined_requests(parsed),
        "recent_transactions": reports.recent_transactions(clean),
        "rfm_summary": profiling.rfm_summary(seg),
        "rfm_describe": profiling.rfm_describe(rfm_df),
        **_clustering_tables(seg),
    }
    spark_rows = []
    for name, df in built.items():
        path = _save(df, spark, data_dir, f"dashboard_{name}", "invoice_lines", "segment_catalog", "lookup_requests")
        spark_rows.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                                          F.count(F.lit(1)).alias("rows")))
    csv_path = stages.write_csv_version(seg, _root(spark, data_dir, "dashboard_export_csv", "invoice_lines"))
    spark_rows.append(stages.read_csv_version(spark, csv_path, schemas.SEGMENT_TABLE)
                      .select(F.lit("segment_export_csv").alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = spark_rows[0]
    for r in spark_rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- large-table variants


def approx_data_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_data_info(tables.read_raw_lines(spark, data_dir))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quartiles(jobs.rfm_table(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(jobs.rfm_table(spark, data_dir))


def stored_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer segment table laid out for lookups; built only if the invoice lines have changed.

    Files are ranges of customer numbers, sorted, with small row groups and Bloom filters, so that a scan
    for a few customers skips nearly all of them.
    """
    root = _root(spark, data_dir, "lookup_table", "invoice_lines")
    if stages.latest_version(spark, root) is None:
        table = jobs.settled_segment_table(spark, data_dir).repartitionByRange("customer_id").sortWithinPartitions("customer_id")
        stages.write_version(table, root, **{"parquet.bloom.filter.enabled#customer_id": "true", "parquet.block.size": LOOKUP_ROW_GROUP_BYTES})
    return stages.read_latest(spark, root, schemas.SEGMENT_TABLE)


def look_up_customer(spark: SparkSession, data_dir: str, typed_id: str) -> DataFrame:
    """One typed customer number looked up; no row for an unknown customer, an error for text that is no number."""
    request = spark.createDataFrame([(typed_id,)], "typed_id string")
    parsed = reports.parse_lookup_requests(request).first()
    if parsed["_number"] is None:
        raise ValueError(f"not a customer number: {typed_id!r}")
    found = stored_lookup_table(spark, data_dir).where(F.col("customer_id") == F.lit(parsed["customer_id"]).cast("bigint"))
    return found.select("customer_id", *reports.LOOKUP_COLUMNS)


def customer_lookup_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups answered; requests that are not numbers are written to a quarantine table with their text."""
    parsed = reports.parse_lookup_requests(tables.read_lookup_requests(spark, data_dir))
    _save(reports.quarantined_requests(parsed), spark, data_dir, "lookup_quarantine", "lookup_requests")
    return reports.answer_lookups(parsed, stored_lookup_table(spark, data_dir))


# ---------------------------------------------------------------- campaigns and forecasts


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a campaign over the last 90 days brought per segment; who took part in which group is saved.

    The lines name no campaign, so customers with an even number stand for the treated ones.
    """
    clean = jobs.clean_lines(spark, data_dir)
    end = rfm.analysis_date(clean).first()["snapshot"]
    start = end and end - forecast.HORIZON
    assignment = campaigns.assign_customers(clean, start, F.col("customer_id") % 2 == 0)
    path = _save(assignment, spark, data_dir, "campaign_assignment", "invoice_lines")
    return campaigns.uplift_by_segment(clean, spark.read.parquet(path), start)


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's expected spend over the next 90 days, and the same made 90 days ago beside what was spent.

    The fitted models and the error of the earlier forecasts are saved.
    """
    clean = jobs.clean_lines(spark, data_dir)
    end = rfm.analysis_date(clean).first()["snapshot"] or dt.datetime(1970, 1, 1)
    times = [end - 2 * forecast.HORIZON, end - forecast.HORIZON, end]
    known = settled(forecast.features_as_of(clean, times))
    at = [known.where(F.col("as_of") == time_literal(t)) for t in times]
    models = [forecast.fit_spend_model(rows) for rows in at[:2]]
    past = forecast.forecast_spend(at[1], models[0])
    coming = forecast.forecast_spend(at[2].withColumn("actual_spend", F.lit(None).cast("decimal(38,4)")), models[1])
    fields = [*forecast.TERMS, "scale"]
    table = [(t, *(float(m[f]) for f in fields)) for t, m in zip(times[1:], models)]
    columns = ", ".join(["as_of timestamp_ntz", *(f"{f} double" for f in fields)])
    _save(spark.createDataFrame(table, columns), spark, data_dir, "spend_model", "invoice_lines")
    _save(forecast.backtest_error(past), spark, data_dir, "spend_backtest", "invoice_lines")
    return past.unionByName(coming)
