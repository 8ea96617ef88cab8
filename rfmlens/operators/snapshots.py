"""Saved per-customer feature snapshots: checks, per-run scoring and segment migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators import ranking, rfm, segments


def conflict_free(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): exact repeats count once; keys still holding two or more rows are quarantined."""
    distinct = rows.distinct()
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    kept = counted.where(F.col("_rows") == 1).drop("_rows")
    quarantined = counted.where(F.col("_rows") > 1).drop("_rows")
    return kept, quarantined


def prepared_run(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One run's rows ready for clustering: deduplicated, conflicts quarantined, spend clipped, logs added."""
    kept, quarantined = conflict_free(rows, ["customer_id"])
    return rfm.log_transform(kept), quarantined


def score_runs(snapshots: DataFrame, q: int = 5) -> tuple[DataFrame, DataFrame]:
    """Scores, code and segment for every run, each run ranked on its own.

    Returns (scored rows, quarantined rows). Monetary is ranked as stored.
    """
    kept, quarantined = conflict_free(snapshots, ["run_id", "customer_id"])
    metric = {"r": "recency", "f": "frequency", "m": "monetary"}
    stack = ", ".join(f"'{k}', cast(`{c}` as double)" for k, c in metric.items())
    long_df = kept.selectExpr("run_id", "customer_id", f"stack(3, {stack}) as (_m, _value)").where(
        F.col("_value").isNotNull()
    ).select(F.concat_ws(":", "_m", F.col("run_id").cast("string")).alias("_metric"), "run_id", "customer_id",
             "_value")
    ranked = ranking.exact_ranks(long_df, "_metric", "_value", "customer_id")
    ranked = ranked.withColumn("_bucket", ranking.bucket_of_rank(F.col("rank"), F.col("n"), q)) \
        .withColumn("_m", F.substring_index("_metric", ":", 1))
    wide = ranked.groupBy("run_id", "customer_id").agg(
        *[F.max(F.when(F.col("_m") == k, F.col("_bucket"))).alias(f"{k}_b") for k in metric]
    )
    scored = kept.select("run_id", "customer_id").join(wide, ["run_id", "customer_id"], "left").select(
        "run_id", "customer_id",
        (F.lit(q + 1) - F.col("r_b")).cast("int").alias("r_score"),
        F.col("f_b").cast("int").alias("f_score"),
        F.col("m_b").cast("int").alias("m_score"),
    )
    fm = segments.fm_score(F.col("f_score"), F.col("m_score"))
    out = scored.withColumn("fm_score", fm).select(
        "run_id", "customer_id", "r_score", "f_score", "m_score", "fm_score",
        segments.rfm_code(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_score"),
        segments.segment_of(F.col("r_score"), F.col("fm_score")).alias("segment"),
    )
    return out, quarantined


def two_latest_runs(snapshots: DataFrame) -> tuple[int | None, int | None]:
    runs = [r[0] for r in snapshots.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    latest = runs[0] if runs else None
    previous = runs[1] if len(runs) > 1 else None
    return previous, latest


def segment_migration(scored: DataFrame, previous: int, latest: int) -> DataFrame:
    """Customers per (segment in the previous run, segment in the latest run); null when absent."""
    before = scored.where(F.col("run_id") == previous).select("customer_id", F.col("segment").alias("from_segment"))
    after = scored.where(F.col("run_id") == latest).select("customer_id", F.col("segment").alias("to_segment"))
    moved = before.join(after, "customer_id", "full_outer")
    return moved.groupBy("from_segment", "to_segment").agg(F.count_distinct("customer_id").alias("customers"))
