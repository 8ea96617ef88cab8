"""Campaign measurement: spend of treated and control customers after a start time, per segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.columns import time_literal
from rfmlens.operators import segments


def assign_customers(clean: DataFrame, start: dt.datetime | None, treated: Column) -> DataFrame:
    """Customers known before ``start``, with their segment at that time and whether they are treated."""
    before = clean.where(F.col("invoice_date") < time_literal(start))
    return segments.segment_customers_from_clean(before, start).select("customer_id", "segment", treated.alias("treated"))


def uplift_by_segment(clean: DataFrame, assignment: DataFrame, start: dt.datetime | None) -> DataFrame:
    """Mean spend from ``start`` on in both groups, their difference and its standard error.

    Customers who bought nothing count with 0. A mean is null for an empty group, and the
    standard error where a group has fewer than two customers.
    """
    after = clean.where(F.col("invoice_date") >= time_literal(start))
    spend = after.groupBy("customer_id").agg(F.sum("total_price").cast("double").alias("spend"))
    outcome = F.coalesce("spend", F.lit(0.0))
    groups = {"treated": F.when(F.col("treated"), outcome), "control": F.when(~F.col("treated"), outcome)}
    measured = assignment.join(spend, "customer_id", "left").groupBy("segment").agg(
        *[F.count(x).alias(name) for name, x in groups.items()],
        *[F.avg(x).alias(f"{name}_mean") for name, x in groups.items()],
        *[F.var_samp(x).alias(f"{name}_variance") for name, x in groups.items()],
    )
    error = F.sqrt(F.try_divide("treated_variance", "treated") + F.try_divide("control_variance", "control"))
    return measured.select(
        "segment", "treated", "control", "treated_mean", "control_mean",
        (F.col("treated_mean") - F.col("control_mean")).alias("uplift"), error.alias("standard_error"),
    )
