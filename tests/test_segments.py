"""Recency, FM rounding and the segment rules."""

import datetime as dt

from pyspark.sql import functions as F

from rfmlens.operators import rfm, segments
from rfmlens.sources.schemas import CLEAN_LINES

GRID = {
    (5, 1): "Recent Customers", (5, 2): "Potential Loyalists", (5, 3): "Loyal Customers", (5, 4): "Champions",
    (3, 1): "About to Sleep", (3, 2): "Promising", (3, 3): "Loyal Customers", (3, 5): "Loyal Customers",
    (2, 1): "Hibernating", (2, 2): "Hibernating", (2, 3): "Need Attention", (2, 4): "Need Attention",
    (1, 1): "Lost", (1, 2): "Lost", (1, 3): "At Risk", (1, 4): "Can't Lose",
}

# The eleven segment names produced by the scoring rules.
SEGMENT_NAMES = [
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "Recent Customers",
    "Promising",
    "Need Attention",
    "About to Sleep",
    "At Risk",
    "Can't Lose",
    "Hibernating",
    "Lost",
]


def test_segment_grid_never_other(spark):
    rows = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    df = df.withColumn("fm", segments.fm_score(F.col("f"), F.col("m")))
    out = df.withColumn("segment", segments.segment_of(F.col("r"), F.col("fm"))).collect()
    assert all(r["segment"] in SEGMENT_NAMES for r in out)
    by_key = {(r["r"], r["fm"]): r["segment"] for r in out}
    for key, name in GRID.items():
        assert by_key[key] == name


def test_fm_half_even(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5)], "f int, m int")
    got = [r[0] for r in df.select(segments.fm_score(F.col("f"), F.col("m"))).collect()]
    assert got == [2, 2, 4, 4]


def test_recency_floors_elapsed_time(spark):
    lines = [
        ("1", "A", "x", 1, dt.datetime(2024, 1, 1, 23, 0), 1, 1, "X", 1),
        ("2", "A", "x", 1, dt.datetime(2024, 1, 2, 2, 0), 1, 2, "X", 1),
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], None, r[6], r[7], None) for r in lines], CLEAN_LINES
    ).withColumn("total_price", F.lit(1).cast("decimal(38,4)"))
    out = {r["customer_id"]: r["recency"] for r in rfm.compute_rfm(df, dt.datetime(2024, 1, 2, 1, 0)).collect()}
    assert out == {1: 0, 2: -1}
