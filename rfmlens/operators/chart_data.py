"""Tables behind the charts: histograms, heatmaps, snake plot, revenue shares, points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators import selection
from rfmlens.operators.quantiles import percentile_columns

HIST_METRICS = ["recency", "frequency", "monetary"]
SNAKE_METRICS = {"recency": "Recency", "frequency": "Frequency", "monetary": "Monetary"}


def _long(df: DataFrame, metrics: list[str], id_col: str = "customer_id") -> DataFrame:
    stack = ", ".join(f"'{m}', cast(`{m}` as double)" for m in metrics)
    return df.selectExpr(id_col, f"stack({len(metrics)}, {stack}) as (metric, value)").where(
        F.col("value").isNotNull()
    )


def _edge(a, width_num, i, bins: int):
    return a + (i * width_num) / F.lit(float(bins))


def rfm_histograms(segment_table: DataFrame, bins: int = 50, metrics: list[str] | None = None) -> DataFrame:
    """Equal-width bins per metric; the last bin holds the maximum; empty bins count 0.

    A constant metric is widened to [a - 0.5, a + 0.5]. The bin of a value is
    first estimated arithmetically and then corrected against the edges, so a
    value equal to an edge always falls in the bin that starts there.
    """
    metrics = metrics or HIST_METRICS
    long_df = _long(segment_table, metrics)
    ranges = long_df.groupBy("metric").agg(F.min("value").alias("_a0"), F.max("value").alias("_b0"))
    ranges = ranges.select(
        "metric",
        F.when(F.col("_a0") == F.col("_b0"), F.col("_a0") - 0.5).otherwise(F.col("_a0")).alias("_a"),
        F.when(F.col("_a0") == F.col("_b0"), F.col("_b0") + 0.5).otherwise(F.col("_b0")).alias("_b"),
    )
    a, b = F.col("_a"), F.col("_b")
    span = b - a
    est = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - a) * bins / span))).cast("int")
    lower_est = _edge(a, span, est, bins)
    upper_est = _edge(a, span, est + 1, bins)
    fixed = (
        F.when(F.col("value") < lower_est, est - 1)
        .when((est < bins - 1) & (F.col("value") >= upper_est), est + 1)
        .otherwise(est)
    )
    counted = (
        long_df.join(F.broadcast(ranges), "metric")
        .withColumn("bin", fixed.cast("int"))
        .groupBy("metric", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select("metric", "_a", "_b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counted, ["metric", "bin"], "left").select(
        "metric",
        F.col("bin").cast("int"),
        _edge(F.col("_a"), F.col("_b") - F.col("_a"), F.col("bin"), bins).alias("lower"),
        _edge(F.col("_a"), F.col("_b") - F.col("_a"), F.col("bin") + 1, bins).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def rfm_heatmap(segment_table: DataFrame) -> DataFrame:
    """Counts per (r_score, fm_score) over observed values of each, zeros filled."""
    scored = segment_table.where(F.col("r_score").isNotNull())
    counts = scored.groupBy("r_score", "fm_score").agg(F.count(F.lit(1)).alias("customers"))
    observed = counts.select(F.collect_set("fm_score")).scalar()
    pairs = counts.select("r_score").distinct().select("r_score", F.explode(observed).alias("fm_score"))
    return pairs.join(counts, ["r_score", "fm_score"], "left").select(
        F.col("r_score").cast("int"),
        F.col("fm_score").cast("int"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def _quartile_bin(value, edges: list[float]):
    """1..4 with right-closed bins; the first bin also holds the minimum."""
    return (
        F.when(value <= F.lit(edges[1]), 1)
        .when(value <= F.lit(edges[2]), 2)
        .when(value <= F.lit(edges[3]), 3)
        .otherwise(4)
    )


def rfm_quartile_heatmap(rfm_df: DataFrame) -> DataFrame:
    """Counts by recency quartile (4 = most recent) against floor((F + M) / 2).

    Recency and spend use value quartiles (interpolated edges); frequency uses
    rank quartiles. Coinciding edges make the bins ambiguous and raise an error.
    """
    base = rfm_df.where(F.col("recency").isNotNull())
    probs = {"e0": 0.0, "e1": 0.25, "e2": 0.5, "e3": 0.75, "e4": 1.0}
    edges_df = percentile_columns(_long(base, ["recency", "monetary"]), probs)
    edges = {r["metric"]: [r[k] for k in probs] for r in edges_df.collect()}
    for metric in ("recency", "monetary"):
        e = edges.get(metric)
        if e is None or len(set(e)) < len(e):
            raise ValueError(f"quartile edges of {metric} coincide ({e}); the bins are not defined")
    f_q = selection.buckets_by_rank(base, {"f": "frequency"}, 4)["f"]
    r_q = (F.lit(5) - _quartile_bin(F.col("recency"), edges["recency"])).cast("int")
    m_q = _quartile_bin(F.col("monetary").cast("double"), edges["monetary"]).cast("int")
    scored = base.select(
        r_q.alias("r_quartile"), F.floor((f_q + m_q) / 2).cast("int").alias("fm_quartile")
    )
    counts = scored.groupBy("r_quartile", "fm_quartile").agg(F.count(F.lit(1)).alias("customers"))
    quarts = F.sequence(F.lit(1), F.lit(4))
    grid = edges_df.where(F.col("metric") == "recency").select(
        F.explode(quarts).alias("r_quartile")
    ).select("r_quartile", F.explode(quarts).alias("fm_quartile"))
    return grid.join(counts, ["r_quartile", "fm_quartile"], "left").select(
        F.col("r_quartile").cast("int"),
        F.col("fm_quartile").cast("int"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def snake_profile(segment_table: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Mean z-score (sample deviation; 0 when constant) per segment and metric, long form."""
    stats = segment_table.agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in SNAKE_METRICS],
        *[F.stddev_samp(F.col(m).cast("double")).alias(f"_sd_{m}") for m in SNAKE_METRICS],
    )
    zs = []
    for m in SNAKE_METRICS:
        mu = stats.select(f"_mu_{m}").scalar()
        sd = stats.select(f"_sd_{m}").scalar()
        z = F.when(F.col(m).isNull(), None).when(F.coalesce(sd, F.lit(0.0)) == 0, F.lit(0.0)) \
            .otherwise((F.col(m) - mu) / sd)
        zs.append(z.alias(m))
    z_table = segment_table.where(F.col(segment_col).isNotNull()).select(F.col(segment_col).alias("segment"), *zs)
    means = z_table.groupBy("segment").agg(*[F.avg(m).alias(m) for m in SNAKE_METRICS])
    stack = ", ".join(f"'{label}', `{m}`" for m, label in SNAKE_METRICS.items())
    return means.selectExpr("segment", f"stack(3, {stack}) as (metric, value)")


def revenue_by_segment(segment_table: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Revenue per segment (sum of spend, exact) and its share of all revenue."""
    per = segment_table.where(F.col(segment_col).isNotNull()).groupBy(segment_col).agg(
        F.sum(F.col("monetary").cast("decimal(38,4)")).alias("_rev")
    )
    total = F.sum("_rev").over(Window.partitionBy())
    return per.select(
        F.col(segment_col).alias("segment"),
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") * 100.0 / total.cast("double")).alias("share_pct"),
    )


def rfm_scatter_points(segment_table: DataFrame, color_col: str = "segment") -> DataFrame:
    """Every customer's recency, frequency, spend and grouping value."""
    return segment_table.select("customer_id", "recency", "frequency", "monetary", color_col)


def segment_distribution(segment_table: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Customers per segment, share to 1 place (half even) and the number of segments."""
    per = segment_table.groupBy(segment_col).agg(F.count(F.lit(1)).alias("customers"))
    everyone = Window.partitionBy()
    return per.select(
        F.col(segment_col).alias("segment"),
        "customers",
        F.bround(F.col("customers") * 100.0 / F.sum("customers").over(everyone), 1).alias("share_pct"),
        F.count(F.lit(1)).over(everyone).alias("n_segments"),
    )
