"""Recency, frequency and monetary features per customer.

The reduction is written as two aggregations: first per (customer, invoice),
shuffled on both keys, then per customer with a map-side partial aggregate.
A wholesale account holding a large share of all lines is therefore spread
over every task of the first shuffle instead of landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.columns import floor_days_between, time_literal
from rfmlens.session import settled


def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def per_invoice_totals(clean: DataFrame) -> DataFrame:
    """(customer_id, invoice, last_ts, spend): what the customer features are summed from."""
    return clean.groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_ts"),
        F.sum("total_price").cast("decimal(38,4)").alias("spend"),
    )


def activity_of_invoices(per_invoice: DataFrame) -> DataFrame:
    """Per-customer activity from invoice totals with one row per (customer, invoice)."""
    return per_invoice.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast("decimal(38,4)").alias("monetary"),
    )


def per_customer_activity(clean: DataFrame) -> DataFrame:
    """(customer_id, last_purchase, frequency, monetary) before any snapshot is applied.

    last_purchase is the latest non-null invoice time (null if none), frequency
    the number of distinct invoice texts, monetary the exact decimal total.
    """
    return activity_of_invoices(per_invoice_totals(clean))


def snapshot_column(activity: DataFrame, snapshot: dt.datetime | str | None = None) -> Column:
    """The analysis time: the given one, else latest purchase + 24 hours.

    The default is a scalar subquery over the per-customer activity, so the
    lines are not scanned a second time.
    """
    if snapshot is not None:
        return time_literal(snapshot)
    return activity.select(F.max("last_purchase") + one_day()).scalar()


def analysis_date(clean: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    """One row holding the snapshot time recency is measured against."""
    if snapshot is not None:
        return clean.sparkSession.range(1).select(time_literal(snapshot).alias("snapshot"))
    return clean.agg((F.max("invoice_date") + one_day()).cast("timestamp_ntz").alias("snapshot"))


def rfm_from_activity(activity: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    snap = snapshot_column(activity, snapshot)
    return activity.select(
        "customer_id",
        floor_days_between(F.col("last_purchase"), snap).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary"),
    )


def compute_rfm(clean: DataFrame, snapshot: dt.datetime | str | None = None) -> DataFrame:
    """One row per customer: recency (floored days), frequency, monetary (decimal).

    The per-customer activity is settled first, so that the default snapshot (a
    scalar subquery over it) and every later use read one aggregation of the lines.
    """
    return rfm_from_activity(settled(per_customer_activity(clean)), snapshot)


def log1p_or_null(c: Column) -> Column:
    """ln(1 + x), null where x is null or 1 + x is not positive."""
    return F.when(c > -1, F.log1p(c))


def log_transform(rfm: DataFrame) -> DataFrame:
    """Clip negative spend to 0 (as double) and add ln(1 + x) of recency, frequency and spend."""
    m = F.col("monetary").cast("double")
    clipped = F.when(m < 0, F.lit(0.0)).otherwise(m)
    return (
        rfm.withColumn("monetary", clipped)
        .withColumn("recency_log", log1p_or_null(F.col("recency").cast("double")))
        .withColumn("frequency_log", log1p_or_null(F.col("frequency").cast("double")))
        .withColumn("monetary_log", log1p_or_null(F.col("monetary")))
    )
