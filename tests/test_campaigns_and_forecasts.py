"""Campaign groups, spend forecasts and the repeatable K-Means fit against pandas and NumPy."""

import datetime as dt
import hashlib
import time

import numpy as np
import pytest

from rfmlens.operators import features, rfm, segments
from rfmlens.plans import jobs, runs

QUARTER = dt.timedelta(days=90)


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    found = jobs.clean_lines(spark, small_dir).where("invoice_date is not null")
    table = found.selectExpr("customer_id", "invoice", "invoice_date", "cast(total_price as double) as spend").toPandas()
    return table, table.invoice_date.max().to_pydatetime() + dt.timedelta(days=1)


def test_campaign_uplift(spark, small_dir, lines):
    table, end = lines
    start = end - QUARTER
    clean = jobs.clean_lines(spark, small_dir)
    known = segments.segment_customers_from_clean(clean.where(clean.invoice_date < start), start).select("customer_id", "segment").toPandas()
    later = table[table.invoice_date >= start].groupby("customer_id").spend.sum()
    known["spend"] = known.customer_id.map(later).fillna(0.0)
    rows = {r["segment"]: r for r in runs.campaign_uplift(spark, small_dir).collect()}
    assert set(rows) == set(known.segment)
    for segment, members in known.groupby("segment"):
        treated, control = (members.spend[members.customer_id % 2 == i] for i in (0, 1))
        row = rows[segment]
        assert (row["treated"], row["control"]) == (len(treated), len(control))
        if len(treated) and len(control):
            assert row["uplift"] == pytest.approx(treated.mean() - control.mean())
        if min(len(treated), len(control)) > 1:
            assert row["standard_error"] == pytest.approx((treated.var() / len(treated) + control.var() / len(control)) ** 0.5)
        else:
            assert row["standard_error"] is None


def test_forecast_customer_spend(spark, small_dir, lines):
    table, end = lines
    got = runs.forecast_customer_spend(spark, small_dir).toPandas()
    assert (got.predicted_spend >= 0).all() and not got.duplicated(["as_of", "customer_id"]).any()
    for as_of in (end - QUARTER, end):
        before = table[table.invoice_date < as_of].groupby("customer_id")
        rows = got[got.as_of == as_of].set_index("customer_id").sort_index()
        assert rows.index.tolist() == sorted(before.groups)
        assert rows.frequency.tolist() == before.invoice.nunique().tolist()
        assert rows.recency.tolist() == (as_of - before.invoice_date.max()).dt.days.tolist()
        assert rows.monetary.astype(float).tolist() == pytest.approx(before.spend.sum().tolist())
        if as_of == end:
            assert rows.actual_spend.isna().all()
        else:
            later = table[table.invoice_date >= as_of].groupby("customer_id").spend.sum()
            assert rows.actual_spend.astype(float).tolist() == pytest.approx([later.get(c, 0.0) for c in rows.index])


def test_best_forecasts_spend_most(spark, data_root):
    got = runs.forecast_customer_spend(spark, str(data_root / "sf0.01")).where("actual_spend is not null").toPandas()
    top = got.nlargest(len(got) // 10, "predicted_spend")
    assert top.actual_spend.astype(float).mean() >= 2 * got.actual_spend.astype(float).mean()


def test_kmeans_from_a_fixed_start(spark, small_dir):
    z = jobs.scaled_features(spark, small_dir)[1].toPandas()
    x = z[features.z_columns()].to_numpy()
    order = sorted(range(len(z)), key=lambda i: hashlib.md5(str(z.customer_id[i]).encode()).hexdigest())
    got = runs.kmeans_deterministic(spark, small_dir).toPandas()
    assert len(got) == 9 * len(z)
    for k in range(2, 11):
        centres = x[order[:k]]
        for _ in range(300):
            own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[own == c].mean(axis=0).round(9) if (own == c).any() else centres[c] for c in range(k)])
        own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        rows = got[got.k == k].set_index("customer_id").loc[z.customer_id]
        assert rows.cluster.tolist() == own.tolist()
        assert np.allclose(rows[["centre_recency", "centre_frequency", "centre_monetary"]], centres[own], atol=2e-9)


def test_results_do_not_depend_on_the_machines_time_zone(spark, small_dir, monkeypatch):
    def results():
        clean = jobs.clean_lines(spark, small_dir)
        given = dt.datetime(2024, 6, 30, 23, 30)
        return [
            sorted(map(tuple, found.collect()), key=str)
            for found in (
                rfm.analysis_date(clean, given),
                rfm.compute_rfm(clean, given),
                runs.campaign_uplift(spark, small_dir),
                runs.forecast_customer_spend(spark, small_dir).select("as_of", "customer_id", "recency", "frequency", "actual_spend"),
            )
        ]

    usual = results()
    assert usual[0] == [(dt.datetime(2024, 6, 30, 23, 30),)]
    try:
        monkeypatch.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        assert results() == usual
    finally:
        monkeypatch.undo()
        time.tzset()
