"""Jobs that store results, follow growing input, and add up deliveries, on copies of a small table."""

import pytest
from pyspark.sql import functions as F
from rfmlens.plans import jobs, runs
from rfmlens.sources import schemas, stages, tables


@pytest.fixture
def growing(spark, small_dir, tmp_path):
    """A data folder holding part of the invoice lines, and a function that delivers the next part."""
    for name in ("late_lines", "feature_snapshots", "lookup_requests", "segment_catalog"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = tables.read_raw_lines(spark, small_dir)
    part = F.pmod(F.xxhash64("invoice", "stock_code", "customer_id"), F.lit(3))

    def deliver(number: int) -> None:
        lines.where(part == number).coalesce(1).write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")

    deliver(0)
    return str(tmp_path), deliver


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def latest(spark, folder, job, *names):
    return stages.latest_version(spark, runs._root(spark, folder, job, *(names or ("invoice_lines",))))


def test_answers_follow_input_that_grows_in_a_session(spark, growing):
    folder, deliver = growing
    before = jobs.compute_rfm(spark, folder).agg(F.sum("monetary")).first()[0]
    jobs.segment_distribution(spark, folder).collect()
    deliver(1)
    clean = jobs.clean_lines(spark, folder)
    after = jobs.compute_rfm(spark, folder).agg(F.sum("monetary")).first()[0]
    assert after == clean.agg(F.sum("total_price")).first()[0] > before
    assert jobs.segment_distribution(spark, folder).agg(F.sum("customers")).first()[0] == clean.select("customer_id").distinct().count()


def test_stages_are_stored_and_replaced(spark, growing):
    folder, _ = growing
    for query, job in [(runs.clean_transactions, "clean_transactions"), (runs.segment_customers, "segment_table")]:
        result = rows(query(spark, folder))
        first = latest(spark, folder, job)
        assert rows(spark.read.parquet(first)) == result
        query(spark, folder)
        assert latest(spark, folder, job) > first


def test_model_tables_are_stored(spark, growing):
    folder, _ = growing
    z = runs.scale_features(spark, folder)
    stats = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(latest(spark, folder, "scaler")).collect()}
    assert len(stats) == 3 and z.agg(F.abs(F.avg("z_recency"))).first()[0] < 1e-9
    labels = runs.kmeans_clusters(spark, folder)
    centroids = spark.read.parquet(latest(spark, folder, "kmeans_centroids"))
    assert {r[0] for r in centroids.select("cluster").collect()} == {r[0] for r in labels.select("cluster").distinct().collect()}
    grid = runs.dbscan_grid(spark, folder)
    kept = spark.read.parquet(latest(spark, folder, "dbscan_labels")).select("setting").distinct()
    assert rows(kept) == rows(grid.select("grid_pos"))


def test_sample_is_one_text_file_with_a_header(spark, growing):
    folder, _ = growing
    sample = runs.segments_sample(spark, folder)
    text = spark.read.text(latest(spark, folder, "segments_sample"))
    assert text.select(F.input_file_name()).distinct().count() == 1
    assert text.count() == sample.count() + 1 and text.where("value like 'customer_id,%'").count() == 1
    assert [r[0] for r in sample.orderBy("customer_id").select("customer_id").collect()] == [
        r[0] for r in jobs.compute_rfm(spark, folder).orderBy("customer_id").limit(50).select("customer_id").collect()
    ]


def test_snapshot_schema_is_checked(spark, growing, tmp_path):
    folder, _ = growing
    assert runs.scan_stage_features(spark, folder).count() > 0
    spark.read.parquet(f"{folder}/feature_snapshots.parquet").drop("monetary").write.parquet(f"{tmp_path}/other/feature_snapshots.parquet")
    with pytest.raises(ValueError, match="monetary"):
        runs.scan_stage_features(spark, f"{tmp_path}/other")


def test_two_deliveries_add_up(spark, growing, small_dir, tmp_path):
    folder, _ = growing
    runs.rfm_incremental_merge(spark, folder)
    extra = spark.createDataFrame([("990001", "A", "x", 2, "2024-12-30 10:00:00", 5.0, 777777.0, "France")], schemas.RAW_LINES)
    first, late = tables.read_raw_lines(spark, folder), tables.read_raw_lines(spark, folder, "late_lines")
    later = str(tmp_path / "later")
    extra.write.parquet(f"{later}/late_lines.parquet")
    spark.read.parquet(f"{later}/late_lines.parquet").write.mode("append").parquet(f"{folder}/late_lines.parquet")
    merged = runs.rfm_incremental_merge(spark, folder)
    everything = first.unionByName(late.join(first, [late[c].eqNullSafe(first[c]) for c in first.columns], "left_anti")).unionByName(extra)
    everything.write.parquet(f"{tmp_path}/all/invoice_lines.parquet")
    assert rows(merged) == rows(jobs.segment_customer_table(spark, f"{tmp_path}/all"))


def test_csv_export_round_trip(spark, growing):
    folder, _ = growing
    assert rows(runs.export_stage_csv(spark, folder)) == rows(jobs.segment_customer_table(spark, folder))
    assert rows(runs.rfm_from_clean_stage(spark, folder)) == rows(jobs.segment_customer_table(spark, folder))


def test_the_funnel_is_counted_while_the_stage_is_written(spark, growing, monkeypatch):
    folder, _ = growing
    expected = rows(jobs.cleaning_funnel(spark, folder)), rows(jobs.cleaning_summary(spark, folder)), rows(jobs.clean_lines(spark, folder))
    read = []
    monkeypatch.setattr(tables, "read_raw_lines", lambda *args, usual=tables.read_raw_lines: read.append(1) or usual(*args))
    clean = rows(runs.clean_and_save_transactions(spark, folder))
    stored = [rows(spark.read.parquet(latest(spark, folder, job))) for job in ("cleaning_funnel", "cleaning_summary")]
    assert (*stored, clean) == expected and len(read) == 1
