"""Rank-quantile buckets against a brute-force pandas reading of the rule."""

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rfmlens.operators import ranking


def expected_buckets(values, q):
    df = pd.DataFrame({"customer_id": range(1, len(values) + 1), "v": values})
    df = df.sort_values(["v", "customer_id"]).reset_index(drop=True)
    n = len(df)
    df["rank"] = range(1, n + 1)
    df["b"] = [1 if n == 1 else max(1, math.ceil((r - 1) * q / (n - 1))) for r in df["rank"]]
    return dict(zip(df["customer_id"], df["b"]))


def spark_buckets(spark, values, q):
    df = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(values)], "customer_id long, v double")
    out = ranking.quantile_bucket(df, "v", q=q)
    return {r["customer_id"]: r["label"] for r in out.collect()}


def test_seven_customers(spark):
    got = spark_buckets(spark, [10, 20, 30, 40, 50, 60, 70], 5)
    assert sorted(pd.Series(got).value_counts().sort_index().tolist()) == sorted([2, 1, 1, 1, 2])
    assert [got[i] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_small_sizes(spark):
    assert spark_buckets(spark, [5.0, 6.0], 5) == {1: 1, 2: 5}
    assert spark_buckets(spark, [5.0], 5) == {1: 1}


def test_ties_split_by_id(spark):
    got = spark_buckets(spark, [1.0] * 10, 5)
    assert [got[i] for i in range(1, 11)] == sorted(got.values())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40), st.sampled_from([3, 4, 5, 7]))
def test_matches_brute_force(spark, values, q):
    assert spark_buckets(spark, values, q) == expected_buckets(values, q)


def test_many_ranges_equal_one_range(spark):
    values = [i % 13 for i in range(500)]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for ranges in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found.append(spark_buckets(spark, values, 5))
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found[0] == found[1] == expected_buckets(values, 5)
