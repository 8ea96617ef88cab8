"""Cleaning of raw invoice lines, in six ordered steps.

Each step is a narrow transformation (no shuffle); chained, Catalyst fuses them
into the scan's code-generated stage. Duplicated rows are deliberately kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.columns import nan_to_null, parse_invoice_time

CLEAN_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "total_price",
]

FUNNEL_STEPS = [
    (0, "Start"),
    (1, "Parse dates"),
    (2, "Remove missing customers"),
    (3, "Cast Customer ID"),
    (4, "Remove cancelled orders"),
    (5, "Remove negative values"),
    (6, "Add TotalPrice column"),
]


def _is_double(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def parse_dates(df: DataFrame) -> DataFrame:
    """invoice_date text becomes TIMESTAMP_NTZ; invalid text becomes null, the row stays."""
    if df.schema["invoice_date"].dataType.typeName() == "string":
        return df.withColumn("invoice_date", parse_invoice_time("invoice_date"))
    return df


def has_customer(df: DataFrame) -> F.Column:
    c = F.col("customer_id")
    return (c.isNotNull() & ~F.isnan(c)) if _is_double(df, "customer_id") else c.isNotNull()


def remove_missing_customers(df: DataFrame) -> DataFrame:
    """Drop lines whose customer_id is null or NaN."""
    return df.where(has_customer(df))


def cast_customer_id(df: DataFrame) -> DataFrame:
    """Truncate the float customer number to BIGINT (call after missing ones are dropped)."""
    return df.withColumn("customer_id", nan_to_null("customer_id").cast("bigint"))


def invoice_text(df: DataFrame) -> F.Column:
    """Invoice as text; a missing invoice is the text 'nan' and is kept as one invoice."""
    return F.coalesce(F.col("invoice").cast("string"), F.lit("nan"))


def not_cancelled() -> F.Column:
    return ~F.col("invoice").startswith("C")


def remove_cancelled_invoices(df: DataFrame) -> DataFrame:
    """Drop cancellation lines (invoice starting with upper-case 'C'); sales are not netted."""
    return df.withColumn("invoice", invoice_text(df)).where(not_cancelled())


def positive_values(df: DataFrame) -> F.Column:
    q, p = F.col("quantity"), F.col("price")
    ok = (q > 0) & (p > 0)
    if _is_double(df, "price"):
        ok = ok & ~F.isnan(p)
    if _is_double(df, "quantity"):
        ok = ok & ~F.isnan(q)
    return F.coalesce(ok, F.lit(False))


def remove_non_positive(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0; zero, negative, null and NaN fail."""
    return df.where(positive_values(df))


def add_total_price(df: DataFrame) -> DataFrame:
    """total_price = quantity * price, exact in decimal with price at 4 places."""
    price = F.col("price")
    if _is_double(df, "price"):
        price = nan_to_null(price)
    price = price.cast("decimal(18,4)")
    quantity = F.col("quantity").cast("decimal(20,0)")
    return df.withColumn("total_price", (quantity * price).cast("decimal(38,4)"))


def clean_pipeline(raw: DataFrame) -> DataFrame:
    """The six steps in order on raw lines; one output row per surviving input row."""
    df = parse_dates(raw)
    df = remove_missing_customers(df)
    df = cast_customer_id(df)
    df = remove_cancelled_invoices(df)
    df = remove_non_positive(df)
    df = df.withColumn("price", nan_to_null("price").cast("decimal(18,4)") if _is_double(df, "price")
                       else F.col("price").cast("decimal(18,4)"))
    df = add_total_price(df)
    return df.select(*CLEAN_COLUMNS)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows at the start and after each cleaning step, from one pass over the raw lines."""
    return funnel_of_counts(raw.agg(*step_counts(raw)))


def step_counts(raw: DataFrame) -> list[F.Column]:
    """What the funnel is made of, for an aggregate or for an observation of lines on their way to somewhere.

    Every step acts on single rows, so the survivors of step k are the rows
    passing the first k predicates; one aggregate counts them all at once.
    """
    s2 = has_customer(raw)
    s4 = s2 & not_cancelled_text()
    s5 = s4 & positive_values(raw)
    return [F.count(F.lit(1)).alias("c0"), F.count_if(s2).alias("c2"), F.count_if(s4).alias("c4"), F.count_if(s5).alias("c5")]


def funnel_of_counts(counts: DataFrame) -> DataFrame:
    """The funnel's rows from one row of ``step_counts``."""
    sources = {0: "c0", 1: "c0", 2: "c2", 3: "c2", 4: "c4", 5: "c5", 6: "c5"}
    stack = ", ".join(f"{no}, '{name}', {sources[no]}" for no, name in FUNNEL_STEPS)
    return counts.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step_no, step, n_rows)").select(
        F.col("step_no").cast("int"), "step", F.col("n_rows").cast("bigint")
    )


def not_cancelled_text() -> F.Column:
    return ~F.coalesce(F.col("invoice").cast("string"), F.lit("nan")).startswith("C")
