"""Cleaning steps on a small hand-made table of dirty invoice lines (all values made up for the test)."""


import pytest
from pyspark.sql import functions as F

from rfmlens.operators import cleaning
from rfmlens.sources.schemas import RAW_LINES

DIRTY = [
    ("536365", "A", "x", 6, "2010-12-01 08:26:00", 2.55, 17850.0, "United Kingdom"),
    ("C536366", "A", "x", -2, "2010-12-01 08:28:00", 3.39, 17850.0, "United Kingdom"),
    ("536367", "A", "x", 8, "2010-12-01 08:34:00", 2.75, float("nan"), "United Kingdom"),
    ("536368", "A", "x", -5, "2010-12-01 08:34:00", 3.39, 13047.0, "United Kingdom"),
    ("536369", "A", "x", 6, "2010-12-01 08:35:00", 3.39, 13047.0, "United Kingdom"),
    ("536370", "A", "x", 2, "2010-12-01 08:45:00", 7.65, 12583.0, "France"),
    ("536371", "A", "x", 6, "2010-12-01 09:00:00", 4.25, 13047.0, "United Kingdom"),
]


@pytest.fixture
def dirty(spark):
    return spark.createDataFrame(DIRTY, RAW_LINES)


def test_each_step_alone(dirty):
    assert cleaning.remove_missing_customers(dirty).count() == 6
    assert cleaning.remove_cancelled_invoices(dirty).count() == 6
    assert cleaning.remove_non_positive(dirty).count() == 5


def test_pipeline_totals(dirty):
    clean = cleaning.clean_pipeline(dirty)
    rows = {r["invoice"]: float(r["total_price"]) for r in clean.collect()}
    assert rows == {"536365": 15.30, "536369": 20.34, "536370": 15.30, "536371": 25.50}
    assert clean.schema["customer_id"].dataType.typeName() == "long"


def test_funnel(dirty):
    funnel = [r["n_rows"] for r in cleaning.cleaning_funnel(dirty).orderBy("step_no").collect()]
    assert funnel == [7, 7, 6, 6, 5, 4, 4]


def test_edge_rows(spark):
    rows = [
        (None, "A", "x", 1, "2010-12-01 08:00:00", 1.0, 1.0, "X"),
        ("c123", "A", "x", 1, "2010-12-01 08:00:00", 1.0, 1.0, "X"),
        ("1", "A", "x", 1, "not a date", 1.0, 1.0, "X"),
        ("2", "A", "x", 1, "2010-12-01 08:00:00", float("nan"), 1.0, "X"),
        ("3", "A", "x", None, "2010-12-01 08:00:00", 1.0, 1.0, "X"),
        ("4", "A", "x", 1, "2010-02-30 08:00:00", 1.0, 1.0, "X"),
    ]
    clean = cleaning.clean_pipeline(spark.createDataFrame(rows, RAW_LINES))
    got = {r["invoice"]: r["invoice_date"] for r in clean.collect()}
    assert set(got) == {"nan", "c123", "1", "4"}
    assert got["1"] is None and got["4"] is None


@pytest.mark.parametrize("text,ok", [
    ("2023-01-05 10:00:00", True), ("2023-1-5 10:00:00", False), ("1/5/2023 10:00", False),
    ("2023-01-05T10:00:00", False), ("", False), ("2023-13-01 00:00:00", False), ("2023-01-01 25:00:00", False),
])
def test_strict_dates(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    value = df.select(cleaning.parse_invoice_time("t").alias("v")).first()["v"]
    assert (value is not None) == ok


def test_total_price_is_exact_decimal(spark):
    df = spark.createDataFrame([("1", "A", "x", 3, "2010-12-01 08:00:00", 0.1, 1.0, "X")], RAW_LINES)
    total = cleaning.clean_pipeline(df).select(F.col("total_price").cast("string")).first()[0]
    assert total == "0.3000"
