"""Standardised feature space used by every clustering operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FEATURES = ["recency_log", "frequency_log", "monetary_log"]


def z_name(feature: str) -> str:
    """recency_log -> z_recency."""
    base = feature[:-4] if feature.endswith("_log") else feature
    return f"z_{base}"


def clusterable(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Customers whose chosen features are all present."""
    features = features or DEFAULT_FEATURES
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return df.where(cond)


def fit_scaler(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """The fitted statistics as a small table: (feature, mean, std) with the population deviation."""
    features = features or DEFAULT_FEATURES
    base = clusterable(df, features)
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = base.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__std`" for f in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean, std)")


def scaler_rows(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the fitted statistics (one row per feature)."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def z_column(feature: str, mean: float | None, std: float | None) -> Column:
    x = F.col(feature)
    if mean is None or std is None or std == 0:
        return F.lit(0.0).alias(z_name(feature))
    return ((x - F.lit(mean)) / F.lit(std)).alias(z_name(feature))


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], features: list[str] | None = None,
                 id_col: str = "customer_id") -> DataFrame:
    features = features or DEFAULT_FEATURES
    base = clusterable(df, features)
    return base.select(id_col, *[z_column(f, *stats[f]) for f in features])


def scale_features(df: DataFrame, features: list[str] | None = None,
                   id_col: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """(z table, fitted statistics). A constant feature scores 0 for everyone."""
    stats_df = fit_scaler(df, features)
    stats = scaler_rows(stats_df)
    return apply_scaler(df, stats, features, id_col), stats_df


def z_columns(features: list[str] | None = None) -> list[str]:
    return [z_name(f) for f in (features or DEFAULT_FEATURES)]
