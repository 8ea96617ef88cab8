"""Profiles, scores, reports and chart tables against values worked out by hand on small made-up tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rfmlens.operators import chart_data, cleaning, profiling, ranking, rfm, segments
from rfmlens.sources import schemas

NAN = float("nan")
# Invented invoice lines: two customers are left after cleaning, one of them with an undated line.
LINES = [
    ("1", "10001", "cup", 2, "2024-01-01 10:00:00", 5.0, 7.0, "UK"),
    ("1", "10002", "pot", 1, "2024-01-01 10:00:00", 20.0, 7.0, "UK"),
    ("2", "10001", "cup", 4, "2024-02-10 09:00:00", 5.0, 8.0, "UK"),
    ("C3", "10001", "cup", -1, "2024-02-11 09:00:00", 5.0, 8.0, "UK"),
    ("4", "10003", None, 3, "junk", 10.0, 8.0, "France"),
    ("5", "10003", "mug", 1, "2024-03-01 00:00:00", NAN, 9.0, None),
    ("6", "10001", "cup", 1, "2024-03-01 12:00:00", 5.0, None, "Spain"),
    ("6", "10001", "cup", 1, "2024-03-01 12:00:00", 5.0, NAN, "Spain"),
]
CUSTOMERS = [
    (1, 0, 1, 10.0, 5, 1, "A"),
    (2, 10, 2, 20.0, 5, 2, "A"),
    (3, 20, 3, 30.0, 1, 1, "B"),
    (4, 40, 4, 40.0, 1, 1, "B"),
    (5, None, 5, 100.0, None, 5, "Other"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, schemas.RAW_LINES)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_pipeline(raw)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, "customer_id bigint, recency bigint, frequency bigint, monetary double, r_score int, fm_score int, segment string")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("A", "about a", "do a", "#111111", None), ("B", "about b", "do b", "#222222", "b")], schemas.SEGMENT_CATALOG)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_raw_profiles(raw):
    first, last = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 3, 1, 12)
    assert found(profiling.data_info(raw)) == {(8, 8, first, last, 3, 6, 3)}
    missing = {r["column_name"]: (r["data_type"], r["null_count"], r["null_pct"]) for r in profiling.null_profile(raw, only_with_nulls=True).collect()}
    assert missing == {"description": ("STRING", 1, 12.5), "price": ("DOUBLE", 1, 12.5), "customer_id": ("DOUBLE", 2, 25.0), "country": ("STRING", 1, 12.5)}
    assert profiling.null_profile(raw).count() == 8
    assert found(profiling.top_countries(raw, 2)) == {(1, "UK", 4), (2, "Spain", 2)}
    assert [tuple(r)[:3] for r in profiling.preview_rows(raw, 3).collect()] == [("1", "10001", "cup"), ("1", "10002", "pot"), ("2", "10001", "cup")]


def test_order_values_and_summaries(raw, clean):
    assert profiling.avg_order_value(clean).first()[0] == pytest.approx(80 / 3)
    dates = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 2, 10, 9)
    assert found(profiling.cleaning_summary(raw, clean)) == {(8, 4, 4, 50.0, 2, 3, 2, *dates, 80.0, 26.67)}
    overview = profiling.kpi_overview(clean, segments.segment_customers_from_clean(clean)).first()
    assert tuple(overview) == (2, 80.0, pytest.approx(80 / 3), 2, "Jan 2024", "Feb 2024")


def test_segments_from_raw_lines(raw):
    rows = {r["customer_id"]: tuple(r)[1:] for r in segments.segment_customers(raw).select(*segments.SEGMENT_TABLE_COLUMNS).collect()}
    logs = lambda *values: tuple(pytest.approx(math.log(1 + v)) for v in values)
    assert rows == {7: (40, 1, 30.0, 1, 1, 1, "111", 1, "Lost", *logs(40, 1, 30)), 8: (1, 2, 50.0, 5, 5, 5, "555", 5, "Champions", *logs(1, 2, 50))}


def test_codes_logs_and_reversed_labels(spark, customers):
    scores = spark.createDataFrame([(5, 2, 4), (None, 2, 4)], "r int, f int, m int")
    assert [r[0] for r in scores.select(segments.rfm_code(F.col("r"), F.col("f"), F.col("m"))).collect()] == ["524", None]
    table = spark.createDataFrame([(-1, 1, -5.0), (None, 3, 4.0)], "recency bigint, frequency bigint, monetary double")
    assert [tuple(r)[2:] for r in rfm.log_transform(table).collect()] == [
        (0.0, None, pytest.approx(math.log(2)), 0.0), (4.0, None, pytest.approx(math.log(4)), pytest.approx(math.log(5)))
    ]
    labels = ranking.quantile_bucket(customers.where("customer_id < 4"), "monetary", q=3, reversed_labels=True)
    assert {r["customer_id"]: r["label"] for r in labels.collect()} == {1: 3, 2: 2, 3: 1}


def test_customer_summaries(customers):
    described = {r["metric"]: tuple(r)[1:] for r in profiling.rfm_describe(customers, ["recency", "frequency", "monetary"]).collect()}
    assert described == {
        "recency": (4, 17.5, 17.08, 0.0, 7.5, 15.0, 25.0, 40.0),
        "frequency": (5, 3.0, 1.58, 1.0, 2.0, 3.0, 4.0, 5.0),
        "monetary": (5, 40.0, 35.36, 10.0, 20.0, 30.0, 40.0, 100.0),
    }
    assert found(profiling.rfm_summary(customers)) == {(5, 17.5, 15.0, 3.0, 3.0, 40.0, 30.0)}


def test_chart_tables(customers):
    assert found(chart_data.rfm_histograms(customers, 2, ["recency", "frequency"])) == {
        ("recency", 0, 0.0, 20.0, 2), ("recency", 1, 20.0, 40.0, 2), ("frequency", 0, 1.0, 3.0, 2), ("frequency", 1, 3.0, 5.0, 3)
    }
    assert found(chart_data.rfm_heatmap(customers)) == {(5, 1, 1), (5, 2, 1), (1, 1, 2), (1, 2, 0)}
    quartiles = found(chart_data.rfm_quartile_heatmap(customers))
    assert len(quartiles) == 16 and {row for row in quartiles if row[2]} == {(4, 1, 1), (3, 2, 1), (2, 3, 1), (1, 4, 1)}
    snake = {r["segment"]: r["value"] for r in chart_data.snake_profile(customers).where("metric = 'Frequency'").collect()}
    assert snake == {"A": pytest.approx(-1.5 / 2.5**0.5), "B": pytest.approx(0.5 / 2.5**0.5), "Other": pytest.approx(2 / 2.5**0.5)}
    assert found(chart_data.revenue_by_segment(customers)) == {("A", 30.0, 15.0), ("B", 70.0, 35.0), ("Other", 100.0, 50.0)}
    assert found(chart_data.rfm_scatter_points(customers)) == {(*row[:4], row[6]) for row in CUSTOMERS}
