"""Profiles of raw and clean lines and of the customer table.

Each profile is one aggregate over its input (several statistics per pass);
reports that combine two inputs read the second one as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.columns import nan_to_null, parse_invoice_time
from rfmlens.operators.quantiles import percentile_columns


def _double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}


def data_info(raw: DataFrame) -> DataFrame:
    """Rows, columns, parsed date range and exact distinct customers, invoices, countries."""
    dates = parse_invoice_time("invoice_date") if raw.schema["invoice_date"].dataType.typeName() == "string" \
        else F.col("invoice_date")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.min(dates).alias("date_min"),
        F.max(dates).alias("date_max"),
        F.count_distinct(nan_to_null("customer_id")).alias("unique_customers"),
        F.count_distinct("invoice").alias("unique_invoices"),
        F.count_distinct("country").alias("countries"),
    )


def null_profile(raw: DataFrame, only_with_nulls: bool = False) -> DataFrame:
    """Per stored column: type name, missing values (null, or NaN in doubles), percentage."""
    doubles = _double_columns(raw)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, name in enumerate(raw.columns):
        c = F.col(f"`{name}`")
        missing = (c.isNull() | F.isnan(c)) if name in doubles else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_c{i}"))
    counts = raw.agg(*aggs)
    entries = ", ".join(
        f"'{name}', '{raw.schema[name].dataType.simpleString().upper()}', _c{i}"
        for i, name in enumerate(raw.columns)
    )
    out = counts.selectExpr(
        "_n", f"stack({len(raw.columns)}, {entries}) as (column_name, data_type, null_count)"
    ).select(
        "column_name",
        "data_type",
        F.col("null_count").cast("bigint"),
        F.bround(F.try_divide(F.col("null_count") * 100.0, F.col("_n")), 2).cast("double").alias("null_pct"),
    )
    return out.where(F.col("null_count") > 0) if only_with_nulls else out


def top_countries(raw: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with most raw lines; ties by country text."""
    counts = raw.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("country")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("country"))).cast("int").alias("rank"),
        "country",
        "lines",
    )


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n raw lines in a fixed total order of all columns (nulls first)."""
    return raw.orderBy(*[F.asc_nulls_first(c) for c in raw.columns]).limit(n)


def order_values(clean: DataFrame) -> DataFrame:
    """(invoice, order_value): the total of each invoice over its clean lines."""
    return clean.groupBy("invoice").agg(F.sum("total_price").alias("order_value"))


def avg_order_value_column(clean: DataFrame) -> F.Column:
    """Mean order value as a scalar subquery: revenue / distinct invoices."""
    orders = order_values(clean)
    return orders.select((F.sum("order_value").cast("double") / F.count(F.lit(1))).alias("aov")).scalar()


def avg_order_value(clean: DataFrame) -> DataFrame:
    orders = order_values(clean)
    return orders.agg(
        F.try_divide(F.sum("order_value").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_order_value")
    )


def cleaning_summary(raw: DataFrame | int, clean: DataFrame) -> DataFrame:
    """Rows before and after cleaning, what remains, revenue and order value (2 places, half even).

    ``raw`` is the raw lines, or their number where it is known.
    """
    raw_rows = F.lit(raw).cast("bigint") if isinstance(raw, int) else raw.select(F.count(F.lit(1))).scalar()
    orders = order_values(clean)
    per_order = orders.agg(
        F.sum("order_value").alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    revenue = per_order.select("revenue").scalar()
    n_orders = per_order.select("n_orders").scalar()
    stats = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("customer_id").alias("clean_customers"),
        F.count_distinct("invoice").alias("clean_invoices"),
        F.count_distinct("country").alias("clean_countries"),
        F.min("invoice_date").alias("date_min"),
        F.max("invoice_date").alias("date_max"),
    )
    return stats.select(
        raw_rows.alias("raw_rows"),
        "clean_rows",
        (raw_rows - F.col("clean_rows")).alias("rows_removed"),
        F.bround((F.lit(1.0) - F.try_divide(F.col("clean_rows").cast("double"), raw_rows.cast("double"))) * 100.0, 2)
        .alias("removal_pct"),
        "clean_customers",
        "clean_invoices",
        "clean_countries",
        "date_min",
        "date_max",
        F.bround(revenue, 2).cast("double").alias("total_revenue"),
        F.bround(F.try_divide(revenue.cast("double"), n_orders.cast("double")), 2).alias("avg_order_value"),
    )


def kpi_overview(clean: DataFrame, segment_table: DataFrame) -> DataFrame:
    """Customers, revenue, order value, countries and first and last month ('Dec 2022')."""
    customers = segment_table.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("monetary").cast("decimal(38,4)")).alias("rev"),
    )
    stats = clean.agg(
        F.count_distinct("country").alias("countries"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )
    return stats.select(
        customers.select("n").scalar().alias("total_customers"),
        customers.select("rev").scalar().cast("double").alias("total_revenue"),
        avg_order_value_column(clean).alias("avg_order_value"),
        "countries",
        F.date_format("first_ts", "MMM yyyy").alias("first_month"),
        F.date_format("last_ts", "MMM yyyy").alias("last_month"),
    )


DESCRIBE_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def rfm_describe(rfm_df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per column, 2 places."""
    columns = columns or DESCRIBE_COLUMNS
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long_df = rfm_df.selectExpr("customer_id as _id", f"stack({len(columns)}, {stack}) as (metric, value)") \
        .where(F.col("value").isNotNull())
    moments = long_df.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = percentile_columns(long_df, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, "metric", "value", "_id")
    def r2(c: str) -> F.Column:
        return F.bround(F.col(c), 2).alias(c)

    return moments.join(quart, "metric", "left").select(
        "metric", "count", r2("mean"), r2("std"), r2("min"), r2("p25"), r2("p50"), r2("p75"), r2("max")
    )


def rfm_summary(segment_table: DataFrame) -> DataFrame:
    """Customer count, mean and median of recency, frequency and clipped spend."""
    metrics = ["recency", "frequency", "monetary"]
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in metrics)
    long_df = segment_table.selectExpr("customer_id", f"stack(3, {stack}) as (metric, value)") \
        .where(F.col("value").isNotNull())
    med = percentile_columns(long_df, {"median": 0.5})
    means = long_df.groupBy("metric").agg(F.avg("value").alias("mean"))
    per_metric = means.join(med, "metric", "left")
    n = segment_table.select(F.count(F.lit(1))).scalar()
    aggs = []
    for m in metrics:
        is_m = F.col("metric") == F.lit(m)
        aggs += [F.max(F.when(is_m, F.col("mean"))).alias(f"{m}_mean"),
                 F.max(F.when(is_m, F.col("median"))).alias(f"{m}_median")]
    wide = per_metric.agg(*aggs)
    return wide.select(n.alias("num_customers"), *[f"{m}_{s}" for m in metrics for s in ("mean", "median")])
