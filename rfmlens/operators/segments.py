"""RFM scores, the combined FM score, three-digit codes and named segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.operators import cleaning, rfm, selection

OTHER_SEGMENT = "Other"

SEGMENT_TABLE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "fm_score",
    "segment",
    "recency_log",
    "frequency_log",
    "monetary_log",
]


def rfm_scores(rfm_df: DataFrame, q: int = 5, id_col: str = "customer_id") -> DataFrame:
    """Scores 1..q by rank quantiles: recency reversed, frequency and monetary ascending.

    The keys at the borders are looked up first, so ``rfm_df`` is read a few times; scoring itself is
    narrow. Customers with null recency are left out of the recency ranking and get a null r_score.
    """
    bucket = selection.buckets_by_rank(rfm_df, {"r": "recency", "f": "frequency", "m": "monetary"}, q, id_col)
    return rfm_df.select(
        *rfm_df.columns,
        (F.lit(q + 1) - bucket["r"]).cast("int").alias("r_score"),
        bucket["f"].alias("f_score"),
        bucket["m"].alias("m_score"),
    )


def rfm_code(r: Column, f: Column, m: Column) -> Column:
    """'524' from scores 5, 2, 4; null when any score is null."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def fm_score(f: Column, m: Column) -> Column:
    """Mean of the F and M scores, rounded half to even."""
    return F.bround((f + m) / F.lit(2.0), 0).cast("int")


def segment_of(r: Column, fm: Column) -> Column:
    """Segment name from the R score and the FM score; null R gives 'Other'."""
    return (
        F.when((r >= 4) & (fm >= 4), "Champions")
        .when((r >= 4) & (fm == 3), "Loyal Customers")
        .when((r >= 4) & (fm == 2), "Potential Loyalists")
        .when((r >= 4) & (fm == 1), "Recent Customers")
        .when((r == 3) & (fm >= 3), "Loyal Customers")
        .when((r == 3) & (fm == 2), "Promising")
        .when((r == 3) & (fm == 1), "About to Sleep")
        .when((r == 2) & (fm >= 3), "Need Attention")
        .when((r == 2) & (fm <= 2), "Hibernating")
        .when((r == 1) & (fm >= 4), "Can't Lose")
        .when((r == 1) & (fm == 3), "At Risk")
        .when((r == 1) & (fm <= 2), "Lost")
        .otherwise(OTHER_SEGMENT)
    )


def add_segments(scored: DataFrame) -> DataFrame:
    fm = fm_score(F.col("f_score"), F.col("m_score"))
    return (
        scored.withColumn("rfm_score", rfm_code(F.col("r_score"), F.col("f_score"), F.col("m_score")))
        .withColumn("fm_score", fm)
        .withColumn("segment", segment_of(F.col("r_score"), F.col("fm_score")))
    )


def segment_table(rfm_df: DataFrame, q: int = 5) -> DataFrame:
    """Scores, code, FM score, segment and logs for a per-customer RFM table.

    Scores rank the unclipped decimal spend; monetary is then clipped at 0 and
    returned as double with the logs.
    """
    scored = add_segments(rfm_scores(rfm_df, q=q))
    logged = rfm.log_transform(scored)
    return logged.select(*SEGMENT_TABLE_COLUMNS)


def segment_customers_from_clean(clean: DataFrame, snapshot: dt.datetime | str | None = None,
                                 q: int = 5) -> DataFrame:
    """Clean lines to the customer segment table (one row per customer)."""
    return segment_table(rfm.compute_rfm(clean, snapshot), q=q)


def segment_customers(raw: DataFrame, snapshot: dt.datetime | str | None = None, q: int = 5) -> DataFrame:
    """End to end from raw lines: clean, RFM, score, segment, log-transform."""
    return segment_customers_from_clean(cleaning.clean_pipeline(raw), snapshot, q)
