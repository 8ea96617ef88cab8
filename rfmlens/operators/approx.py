"""Approximate profiles, quartiles and scores for tables too large for exact methods.

They avoid exact distinct counting, exact percentiles and global ranks: distinct
counts use theta sketches, quartiles use Spark's
quantile summaries (``percentile_approx``), and scores compare each customer
with cut points drawn from a deterministic hash sample of (value, customer)
keys, so no task ever sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.columns import nan_to_null, parse_invoice_time

# Sketches keep up to 2^14 hashes: exact below that many distinct values, within about 1% beyond.
SKETCH_LOG2_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
SCORE_SAMPLE = 200_000


def approx_data_info(raw: DataFrame) -> DataFrame:
    """data_info with distinct counts estimated from theta sketches, which are exact while they are small."""
    dates = parse_invoice_time("invoice_date")
    distinct_cols = {
        "unique_customers": nan_to_null("customer_id"),
        "unique_invoices": F.col("invoice"),
        "countries": F.col("country"),
    }
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
        F.min(dates).alias("date_min"),
        F.max(dates).alias("date_max"),
        *[
            F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LOG2_ENTRIES)).cast("bigint").alias(name)
            for name, c in distinct_cols.items()
        ],
    )


def approx_quartiles(rfm_df: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    metrics = metrics or ["recency", "frequency", "monetary"]
    stack = ", ".join(f"'{m}', cast(`{m}` as double)" for m in metrics)
    long_df = rfm_df.selectExpr(f"stack({len(metrics)}, {stack}) as (metric, value)").where(
        F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return long_df.groupBy("metric").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max")
    ).select("metric", "count", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "max")


def _cut_points(long_df: DataFrame, q: int, sample_rows: int) -> dict[str, list[tuple]]:
    """Per metric, the (value, id) keys at rank fractions 1/q .. (q-1)/q of a hash sample."""
    counts = {r["_metric"]: r["n"] for r in long_df.groupBy("_metric").agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = {}
    for metric, n in counts.items():
        keep = min(1.0, sample_rows / max(n, 1))
        bucket = F.pmod(F.xxhash64(F.col("customer_id"), F.lit(metric)), F.lit(1_000_000))
        sample = long_df.where((F.col("_metric") == metric) & (bucket < int(keep * 1_000_000))) \
            .select("_value", "customer_id").orderBy("_value", "customer_id").collect()
        m = len(sample)
        points = []
        for j in range(1, q):
            if m == 0:
                break
            # The last key of bucket j sits at 0-based position floor(j * (m - 1) / q).
            points.append(tuple(sample[(j * (m - 1)) // q]))
        cuts[metric] = points
    return cuts


def approx_rfm_scores(rfm_df: DataFrame, q: int = 5, sample_rows: int = SCORE_SAMPLE) -> DataFrame:
    """R, F, M scores from sampled cut points of (value, customer_id); exact when the sample is whole."""
    metric = {"r": "recency", "f": "frequency", "m": "monetary"}
    stack = ", ".join(f"'{k}', cast(`{c}` as decimal(38,4))" for k, c in metric.items())
    long_df = rfm_df.selectExpr("customer_id", f"stack(3, {stack}) as (_metric, _value)").where(
        F.col("_value").isNotNull())
    cuts = _cut_points(long_df, q, sample_rows)
    cols = {}
    for k, c in metric.items():
        key = [F.col(c).cast("decimal(38,4)"), F.col("customer_id")]
        bucket = F.lit(1)
        for cut in cuts.get(k, []):
            bucket = bucket + F.when(_tuple_gt(key, cut), 1).otherwise(0)
        cols[k] = F.when(key[0].isNotNull(), bucket)
    scored = rfm_df.select(
        "customer_id",
        (F.lit(q + 1) - cols["r"]).cast("int").alias("r_score"),
        cols["f"].cast("int").alias("f_score"),
        cols["m"].cast("int").alias("m_score"),
    )
    return scored


def _tuple_gt(keys: list[Column], cut: tuple) -> Column:
    """Whether (value, id) comes after the cut point."""
    return (keys[0] > F.lit(cut[0])) | ((keys[0] == F.lit(cut[0])) & (keys[1] > F.lit(cut[1])))
