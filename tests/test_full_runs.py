"""The runs that write many outputs, on the smallest data folder."""

import numpy as np
import pytest

from rfmlens.operators import features
from rfmlens.plans import jobs, runs
from rfmlens.sources import stages


@pytest.fixture(scope="module")
def segment_rows(spark, small_dir):
    return {r["customer_id"]: r for r in jobs.segment_customer_table(spark, small_dir).collect()}


def written(spark, folder, job, *names):
    return spark.read.parquet(stages.latest_version(spark, runs._root(spark, folder, job, *(names or ("invoice_lines",)))))


def test_batch_run_writes_every_output(spark, small_dir, segment_rows):
    result = runs.batch_segmentation_run(spark, small_dir).collect()
    assert {r["customer_id"]: r["segment"] for r in result} == {i: r["segment"] for i, r in segment_rows.items()}
    elbow = {r["k"]: r for r in written(spark, small_dir, "kmeans_elbow").collect()}
    best = max(elbow, key=lambda k: (elbow[k]["silhouette"], -k))
    assert sorted(elbow) == list(range(2, 11)) and {r["kmeans_cluster"] for r in result} - {None} == set(range(best))
    assert written(spark, small_dir, "cleaning_funnel").count() == 7
    compared = {r["method"]: r["clusters"] for r in written(spark, small_dir, "compare_methods").collect()}
    assert compared["K-Means"] == best
    report = runs.kmeans_fit_report(spark, small_dir).collect()
    assert len(report) == best and all(r["silhouette"] == pytest.approx(elbow[best]["silhouette"]) for r in report)
    assert sum(r["customers"] for r in report) == sum(r["kmeans_cluster"] is not None for r in result)


def test_saved_features_are_clustered_and_assigned(spark, small_dir):
    rows = runs.cluster_saved_features(spark, small_dir).collect()
    elbow = written(spark, small_dir, "saved_features_kmeans_elbow", "feature_snapshots")
    assert len({r["kmeans_cluster"] for r in rows}) == elbow.orderBy(elbow.silhouette.desc(), "k").first()["k"]
    assigned = {r["customer_id"]: r["cluster"] for r in runs.kmeans_assign(spark, small_dir).collect()}
    assert set(assigned) == {r["customer_id"] for r in rows}
    model = written(spark, small_dir, "kmeans_model", "feature_snapshots").toPandas()
    scaler = model[model.part == "scaler"].set_index("feature")
    centres = model[model.part == "centroid"].sort_values("cluster")[features.z_columns()].to_numpy()
    latest = runs._prepared_latest(spark, small_dir)[0].toPandas().set_index("customer_id")
    for customer, cluster in assigned.items():
        z = [(latest.loc[customer, f] - scaler.loc[f, "mean"]) / scaler.loc[f, "std"] for f in scaler.index]
        order = [features.z_columns().index("z_" + f.removesuffix("_log")) for f in scaler.index]
        gaps = ((centres[:, order] - np.array(z)) ** 2).sum(axis=1)
        assert gaps[cluster] == pytest.approx(gaps.min())


def test_dashboard_tables(spark, small_dir, segment_rows):
    counts = {r["table_name"]: r["rows"] for r in runs.dashboard_tables(spark, small_dir).collect()}
    customers = len(segment_rows)
    for name in ("rfm_scatter_points", "enrich_segments", "kmeans_clusters", "segment_export_csv"):
        assert counts[name] == customers
    assert counts["kpi_overview"] == 1 and counts["rfm_histograms"] == 150 and counts["kmeans_elbow"] == 9
    assert counts["segment_summary"] == counts["marketing_actions"] == len({r["segment"] for r in segment_rows.values()})


def test_approximate_quartiles_lie_near_the_exact_ones(spark, small_dir, segment_rows):
    exact = {m: np.quantile([float(r[m]) for r in segment_rows.values() if r[m] is not None], [0.25, 0.5, 0.75], method="inverted_cdf") for m in ("recency", "frequency", "monetary")}
    for row in runs.approx_rfm_quantiles(spark, small_dir).collect():
        assert [row["p25"], row["p50"], row["p75"]] == pytest.approx(exact[row["metric"]].tolist(), rel=0.02)
