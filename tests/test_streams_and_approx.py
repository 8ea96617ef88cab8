"""Streaming jobs survive reruns without repeats; approximate variants stay within their bounds."""

import pytest
from pyspark.sql import functions as F

from rfmlens.operators import approx, segments
from rfmlens.plans import jobs
from rfmlens.sources import tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approx_scores_within_one_near_boundaries(spark, small_dir):
    rfm_df = jobs.rfm_table(spark, small_dir)
    exact = segments.rfm_scores(rfm_df).select("customer_id", "r_score", "f_score", "m_score")
    est = approx.approx_rfm_scores(rfm_df, sample_rows=40)
    joined = exact.alias("e").join(est.alias("a"), "customer_id")
    for s in ("r_score", "f_score", "m_score"):
        worst = joined.select(F.max(F.abs(F.col(f"e.{s}") - F.col(f"a.{s}")))).first()[0]
        assert worst is None or worst <= 1
    whole = approx.approx_rfm_scores(rfm_df)
    assert _sorted(whole) == _sorted(exact)


def test_approx_distinct_counts_close(spark, small_dir):
    exact = jobs.data_info(spark, small_dir).first()
    est = approx.approx_data_info(tables.read_raw_lines(spark, small_dir)).first()
    for c in ("unique_customers", "unique_invoices", "countries"):
        assert est[c] == pytest.approx(exact[c], rel=0.05)
    assert est["n_rows"] == exact["n_rows"]


def test_incremental_merge_twice_changes_nothing(spark, small_dir):
    from rfmlens.plans import runs
    from rfmlens.sources import schemas, stages

    first = _sorted(runs.rfm_incremental_merge(spark, small_dir))
    root = runs._root(spark, small_dir, "deliveries", "invoice_lines") + "/customers"
    stored_once = _sorted(stages.read_latest(spark, root, schemas.SEGMENT_TABLE))
    second = _sorted(runs.rfm_incremental_merge(spark, small_dir))
    stored_twice = _sorted(stages.read_latest(spark, root, schemas.SEGMENT_TABLE))
    assert first == second
    assert stored_once == stored_twice
    assert {r[0] for r in first} <= {r[0] for r in stored_twice}
