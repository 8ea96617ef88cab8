"""Exact global ranks and rank-quantile buckets, without a single-task window.

A window ordered over the whole table runs in one task. Instead, rows are dealt into ranges of
(metric, value, customer_id), so that a value shared by a third of all customers still spreads
over many ranges. Each row stores the range it landed in; ranges are numbered on their own, and
the rows counted in the ranges before become offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.session import settled


def exact_ranks(long_df: DataFrame, group_col: str, value_col: str, id_col: str) -> DataFrame:
    """Add ``rank`` (1-based) and ``n`` within each group, ordered by (value, id).

    ``long_df`` has one row per (group, id) with a non-null value.
    """
    order = [group_col, value_col, id_col]
    ranged = settled(long_df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy(group_col, "_range").agg(F.count("*").alias("_held"))
    ranges = Window.partitionBy(group_col)
    offsets = counts.select(
        group_col,
        "_range",
        (F.sum("_held").over(ranges.orderBy("_range")) - F.col("_held")).alias("_before"),
        F.sum("_held").over(ranges).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(value_col, id_col))
    ranked = ranged.withColumn("_within", within).join(offsets, [group_col, "_range"])
    return ranked.withColumn("rank", (F.col("_before") + F.col("_within")).cast("bigint")).drop("_range", "_within", "_before")


def bucket_of_rank(rank: Column, n: Column, q: int) -> Column:
    """max(1, ceil((rank - 1) * q / (n - 1))); a lone row is bucket 1. Integer arithmetic."""
    num = (rank - 1) * q + n - 2
    bucket = F.when(n > 1, F.greatest(F.lit(1), F.floor(num / F.greatest(n - 1, F.lit(1)))))
    return F.coalesce(bucket, F.lit(1)).cast("int")


def quantile_bucket(df: DataFrame, column: str = "monetary", q: int = 5, reversed_labels: bool = False,
                    id_col: str = "customer_id") -> DataFrame:
    """One metric cut into q rank buckets: (id, value, rank, label)."""
    long_df = df.select(
        F.col(id_col),
        F.lit("m").alias("_metric"),
        F.col(column).cast("decimal(38,4)").alias("_value"),
    ).where(F.col("_value").isNotNull())
    ranked = exact_ranks(long_df, "_metric", "_value", id_col)
    bucket = bucket_of_rank(F.col("rank"), F.col("n"), q)
    label = (F.lit(q + 1) - bucket) if reversed_labels else bucket
    return ranked.select(
        F.col(id_col),
        F.col("_value").cast("double").alias("value"),
        F.col("rank"),
        label.cast("int").alias("label"),
    )
