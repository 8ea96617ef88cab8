"""How customers develop: retention by first-purchase month, segments month by month, segments by country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.columns import floor_days_between
from rfmlens.operators import snapshots


def _month(c: str | Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of those customers bought, and their share."""
    bought = clean.where("invoice_date is not null").select("customer_id", _month("invoice_date").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = bought.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def segment_counts_by_country(clean: DataFrame, segment_table: DataFrame) -> DataFrame:
    """Customers per billing country and segment; a customer counts where most of its lines are billed."""
    lines = clean.where("country is not null").groupBy("customer_id", "country").agg(F.count("*").alias("lines"))
    home = lines.groupBy("customer_id").agg(F.min(F.struct(-F.col("lines"), F.col("country"))).alias("most"))
    placed = segment_table.join(home, "customer_id", "left")
    return placed.groupBy(F.col("most.country").alias("country"), "segment").agg(F.count("*").alias("customers"))


def monthly_segment_history(clean: DataFrame) -> DataFrame:
    """Every customer's features and segment as of each month end, from the lines dated before it.

    Months without any dated line have no snapshot. A customer stays in later months without buying.
    """
    dated = clean.where("invoice_date is not null").withColumn("month", _month("invoice_date"))
    invoices = dated.groupBy("customer_id", "invoice", "month").agg(F.max("invoice_date").alias("last"), F.sum("total_price").alias("spend"))
    is_new = F.col("month") == F.min("month").over(Window.partitionBy("customer_id", "invoice"))
    active = invoices.withColumn("new", is_new.cast("int")).groupBy("customer_id", "month").agg(
        F.max("last").alias("last"), F.sum("spend").alias("spend"), F.sum("new").alias("invoices")
    )
    months = dated.select(F.collect_set("month")).scalar()
    first = active.groupBy("customer_id").agg(F.min("month").alias("first"))
    grid = first.select("customer_id", "first", F.explode(months).alias("month")).where("month >= first")
    so_far = Window.partitionBy("customer_id").orderBy("month")
    rows = grid.join(active, ["customer_id", "month"], "left").select(
        "month",
        "customer_id",
        floor_days_between(F.max("last").over(so_far), F.add_months("month", 1).cast("timestamp_ntz")).alias("recency"),
        F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("spend").over(so_far).cast("decimal(38,4)").alias("monetary"),
    )
    run = (F.year("month") * 12 + F.month("month")).cast("bigint").alias("run_id")
    scored, _ = snapshots.score_runs(rows.select(run, "customer_id", "recency", "frequency", "monetary"))
    joined = rows.select("*", run).join(scored.select("run_id", "customer_id", "r_score", "fm_score", "segment"), ["run_id", "customer_id"])
    before = F.lag("segment").over(so_far)
    return joined.withColumn("previous_segment", before).select(
        "month", "customer_id", "recency", "frequency", "monetary", "r_score", "fm_score", "segment", "previous_segment"
    )
