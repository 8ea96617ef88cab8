"""Quality scores of a labelling over the standardised features.

Inputs are (id, feature columns..., label). Centroid statistics are one
grouped aggregate; they are few (one row per label), so they reach the
driver as a model and return as literals or a broadcast side of checked size.

The exact silhouette counts every pairwise distance. Space is cut into blocks
of bounded size. Each block tells every other what it needs to know of its
points: those at the border as they are, the rest as a few weighted places per
box (``rfmlens.operators.distance_sums``). So a block scores its own points
alone, for several labellings at once, and only their totals leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.operators import distance_sums
from rfmlens.session import settled

BLOCK_ROWS = 16_384
#: Distances held at a time inside a block.
STEP_ROWS = 128
#: Places in a block of the silhouette, at most on average.
SPACE_ROWS = 32_768
#: Smaller tables are spread over this many blocks, if each gets ``LEAST_ROWS``.
SPREAD = 64
LEAST_ROWS = 2_048
#: Places, by smallest hash, that decide where blocks are cut.
CUT_SAMPLE = 50_000


def _sqdist(features: list[str], prefix: str) -> F.Column:
    total = None
    for f in features:
        d = F.col(f) - F.col(f"{prefix}{f}")
        total = d * d if total is None else total + d * d
    return total


def label_centroids(df: DataFrame, features: list[str], label_col: str = "label") -> DataFrame:
    return df.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("_size"), *[F.avg(f).alias(f"_c_{f}") for f in features]
    )


def _with_centroids(df: DataFrame, features: list[str], label_col: str) -> DataFrame:
    cents = label_centroids(df, features, label_col)
    return df.join(cents, label_col)


def inertia(df: DataFrame, features: list[str], label_col: str = "label") -> DataFrame:
    """(n_labels, inertia): within-label sum of squared distances to the label mean."""
    joined = _with_centroids(df, features, label_col)
    n_labels = df.select(F.count_distinct(label_col)).scalar()
    return joined.agg(F.sum(_sqdist(features, "_c_")).alias("inertia")).select(
        n_labels.alias("n_labels"), F.col("inertia").cast("double")
    )


def calinski_harabasz(df: DataFrame, features: list[str], label_col: str = "label") -> DataFrame:
    """(B / (k - 1)) / (W / (n - k)); 1.0 when W = 0; null unless 2 <= k <= n - 1."""
    cents = label_centroids(df, features, label_col)
    overall = df.agg(*[F.avg(f).alias(f"_o_{f}") for f in features]).first()
    w = df.join(cents, label_col).agg(F.sum(_sqdist(features, "_c_")).alias("w")).select("w").scalar()
    b_terms = None
    for f in features:
        mean = overall[f"_o_{f}"]
        d = F.col(f"_c_{f}") - F.lit(mean if mean is not None else 0.0)
        b_terms = d * d if b_terms is None else b_terms + d * d
    stats = cents.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("_size")).alias("n"),
        F.sum(F.col("_size") * b_terms).alias("b"),
    )
    k, n, b = F.col("k"), F.col("n"), F.col("b")
    score = F.when((k < 2) | (k > n - 1), None).when(w == 0, F.lit(1.0)).otherwise(
        (b / (k - 1)) / (w / (n - k))
    )
    return stats.select(k.alias("n_labels"), score.cast("double").alias("calinski_harabasz"))


def inertia_and_ch_by_group(points: DataFrame, labelled: DataFrame, features: list[str], group_col: str) -> DataFrame:
    """(group, n_labels, inertia, calinski_harabasz) for many labellings of the same points at once.

    ``labelled`` is long: (group, cluster, features...), every point once per group. One grouped aggregate
    gives all centroids; a join with these few rows and an aggregate give every within-cluster sum.
    """
    overall = points.agg(*[F.avg(f).alias(f"_o_{f}") for f in features], F.count(F.lit(1)).alias("_n")).first()
    n = overall["_n"]
    cents = labelled.groupBy(group_col, "cluster").agg(
        F.count(F.lit(1)).alias("_size"), *[F.avg(f).alias(f"_c_{f}") for f in features]
    )
    w = labelled.join(cents, [group_col, "cluster"]).groupBy(group_col).agg(
        F.sum(_sqdist(features, "_c_")).alias("inertia"))
    b_terms = None
    for f in features:
        d = F.col(f"_c_{f}") - F.lit(overall[f"_o_{f}"])
        b_terms = d * d if b_terms is None else b_terms + d * d
    b = cents.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_labels"), F.sum(F.col("_size") * b_terms).alias("_b"))
    k, wc = F.col("n_labels"), F.col("inertia")
    score = F.when((k < 2) | (k > n - 1), None).when(wc == 0, F.lit(1.0)).otherwise(
        (F.col("_b") / (k - 1)) / (wc / (F.lit(n) - k)))
    return b.join(w, group_col).select(group_col, "n_labels", F.col("inertia").cast("double"),
                                       score.cast("double").alias("calinski_harabasz"))


def davies_bouldin(df: DataFrame, features: list[str], label_col: str = "label") -> DataFrame:
    """Mean over labels of max_j (s_i + s_j) / d(c_i, c_j); coincident centroids give 0.

    Centroids are paired in blocks of bounded size, so any number of labels can be scored.
    """
    cents = label_centroids(df, features, label_col)
    scatter = df.join(cents, label_col).groupBy(label_col).agg(F.avg(F.sqrt(_sqdist(features, "_c_"))).alias("_s"))
    table = settled(cents.join(scatter, label_col).withColumn("_id", F.xxhash64(label_col)))
    n = df.select(F.count(F.lit(1))).scalar()
    blocks = max(1, math.ceil(table.count() / BLOCK_ROWS))
    centres = [f"_c_{f}" for f in features]

    def worst(pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = pdf[pdf["_side"] == 0], pdf[pdf["_side"] == 1]
        found = np.full(len(left), -np.inf)
        for at in range(0, len(left), STEP_ROWS):
            part = left.iloc[at : at + STEP_ROWS]
            gap = np.sqrt(sum(np.subtract.outer(part[c].to_numpy(), right[c].to_numpy()) ** 2 for c in centres))
            ratio = np.divide(np.add.outer(part["_s"].to_numpy(), right["_s"].to_numpy()), gap, out=np.zeros_like(gap), where=gap > 0)
            ratio[np.equal.outer(part["_id"].to_numpy(), right["_id"].to_numpy())] = -np.inf
            found[at : at + STEP_ROWS] = ratio.max(axis=1, initial=-np.inf)
        return pd.DataFrame({"_id": left["_id"], "_worst": found})

    pairs = _block_pairs(table.select("_id", "_s", *centres), blocks)
    per_label = pairs.groupBy("_bl", "_br").applyInPandas(worst, "_id bigint, _worst double").groupBy("_id").agg(F.max("_worst").alias("_worst"))
    k = F.count(F.lit(1))
    return per_label.agg(
        k.alias("n_labels"),
        F.when((k < 2) | (k > n - 1), None).otherwise(F.avg("_worst")).cast("double").alias("davies_bouldin"),
    )


# ------------------------------------------------------------------ silhouette


def _block_pairs(points: DataFrame, blocks: int) -> DataFrame:
    """Every point once for each block it is compared with, on the left (``_side`` 0) and on the right, by its ``_id``."""
    placed = points.withColumn("_own", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = placed.select("*", F.lit(0).alias("_side"), F.col("_own").alias("_bl"), other.alias("_br"))
    right = placed.select("*", F.lit(1).alias("_side"), other.alias("_bl"), F.col("_own").alias("_br"))
    return left.unionByName(right).drop("_own")


def _cuts(sample: np.ndarray, blocks: int) -> list[tuple[int, int, float]]:
    """Cuts of space into blocks with about equally many points: (block, axis, value); what lies above is the next block.

    Each cut parts the block that is fullest by then, across its longest side.
    """
    held, cuts = [sample], []
    while len(held) < blocks:
        fullest = max(range(len(held)), key=lambda i: len(held[i]))
        points = held[fullest]
        sides = np.ptp(points, axis=0) if len(points) else np.zeros(1)
        if not sides.max() > 0:
            break
        axis = int(sides.argmax())
        values = points[:, axis]
        cut = float(np.median(values))
        cut = cut if cut < values.max() else float(values[values < cut].max())
        held[fullest] = points[values <= cut]
        held.append(points[values > cut])
        cuts.append((fullest, axis, cut))
    return cuts


def _block_of(cuts: list[tuple[int, int, float]]):
    @F.pandas_udf("int")
    def block(at: pd.DataFrame) -> pd.Series:
        x, found = at.to_numpy(float), np.zeros(len(at), np.int32)
        for made, (parted, axis, cut) in enumerate(cuts, start=1):
            found[(found == parted) & (x[:, axis] > cut)] = made
        return pd.Series(found)

    return block


def _point_scores(sums: np.ndarray, size: np.ndarray, own: np.ndarray, each: np.ndarray) -> np.ndarray:
    """The silhouette of points from the sums of their distances to every cluster; ``own`` is their cluster."""
    alone, means = size[own] <= 1, sums / size
    a = sums[each, own] / np.where(alone, 1, size[own] - 1)
    means[each, own] = np.inf
    b = means.min(axis=1)
    even = alone | ((a == 0) & (b == 0))
    return np.where(even, 0.0, (b - a) / np.where(even, 1.0, np.maximum(a, b)))


def _silhouettes(df: DataFrame, features: list[str], label_cols: list[str], id_col: str, block_rows: int,
                 sampled: F.Column | None = None) -> DataFrame:
    """(labelling, n_labels, silhouette, is_estimate) from one pass; ``sampled`` picks the points that are scored."""
    axes, own = [f"_f{i}" for i in range(len(features))], [f"_l{i}" for i in range(len(label_cols))]
    points = df.select(
        F.col(id_col).cast("long").alias("_id"),
        *[F.col(f).cast("double").alias(a) for f, a in zip(features, axes)],
        *[F.xxhash64(F.col(c).cast("string")).alias(o) for c, o in zip(label_cols, own)],
    )
    scored = F.lit(True) if sampled is None else sampled
    spots = settled(points.groupBy(*axes, *own).agg(F.count("*").alias("_held"), F.count_if(scored).alias("_scored")))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("_lab"), F.col(o).alias("_label")) for i, o in enumerate(own)]))
    sizes = spots.select(each.alias("_o"), "_held").groupBy("_o._lab", "_o._label").agg(F.sum("_held").alias("_size")).orderBy("_lab", "_label").toPandas()
    rows = spots.count()
    sample = spots.select(*axes).orderBy(F.xxhash64(*axes), *axes).limit(CUT_SAMPLE).toPandas().to_numpy(float)
    blocks = max(1, math.ceil(rows / min(block_rows, max(LEAST_ROWS, rows // SPREAD))))
    placed = settled(spots.withColumn("_block", _block_of(_cuts(sample, blocks))(F.struct(*axes))).repartition(2 * blocks, "_block"))
    ends = placed.groupBy("_block").agg(F.array(*[F.min(a) for a in axes]), F.array(*[F.max(a) for a in axes])).collect()
    boxes = {block: (np.array(lo), np.array(hi)) for block, lo, hi in ends}
    labels = [sizes.loc[sizes["_lab"] == i, "_label"].to_numpy() for i in range(len(own))]
    starts = np.cumsum([0, *map(len, labels)])
    size = sizes["_size"].to_numpy(float)

    def grouped(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack([start + np.searchsorted(names, pdf[o]) for o, names, start in zip(own, labels, starts)])

    def tree(pdf: pd.DataFrame) -> distance_sums.Box:
        return distance_sums.grow(pdf[axes].to_numpy(float), grouped(pdf), pdf["_held"].to_numpy(float))

    def sent(pdf: pd.DataFrame) -> pd.DataFrame:
        here, box = pdf["_block"].iloc[0], tree(pdf)
        seen = [
            (block, m.at.ravel(), m.columns, m.weights.ravel())
            for block, (lo, hi) in boxes.items() if block != here for m in distance_sums.seen_from(box, lo, hi)
        ]
        return pd.DataFrame(seen, columns=["_to", "at", "columns", "weights"])

    def scores(pdf: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        asked = pdf[pdf["_scored"] > 0]
        if asked.empty:
            return pd.DataFrame({"_lab": [], "_total": [], "_scored": []})
        sources = [tree(pdf)]
        for at, columns, weights in zip(others["at"], others["columns"], others["weights"]):
            sources.append(distance_sums.alone(distance_sums.Masses(at.reshape(-1, len(axes)), columns, weights.reshape(-1, len(columns)))))
        groups, times, totals = grouped(asked), asked["_scored"].to_numpy(), np.zeros(len(own))
        for leaf, sums in distance_sums.distance_sums(sources[0] if len(asked) == len(pdf) else tree(asked), sources, len(size)):
            each = np.arange(len(sums))
            for i, (start, end) in enumerate(zip(starts, starts[1:])):
                mine = groups[leaf.rows, i]
                totals[i] += _point_scores(sums[:, start:end], size[start:end], mine - start, each) @ times[leaf.rows]
        return pd.DataFrame({"_lab": np.arange(len(own)), "_total": totals, "_scored": times.sum()})

    told = placed.groupBy("_block").applyInPandas(sent, "_to int, at array<double>, columns array<bigint>, weights array<double>")
    per_block = placed.groupBy("_block").cogroup(told.repartition(2 * blocks, "_to").groupBy("_to")).applyInPandas(scores, "_lab int, _total double, _scored bigint")
    n, k = int(spots.agg(F.sum("_held")).first()[0] or 0), F.element_at(F.array(*[F.lit(len(names)) for names in labels]), F.col("_lab") + 1).cast("bigint")
    return per_block.groupBy("_lab").agg(F.sum("_total").alias("_total"), F.sum("_scored").alias("_scored")).select(
        F.element_at(F.array(*map(F.lit, label_cols)), F.col("_lab") + 1).alias("labelling"),
        k.alias("n_labels"),
        F.when((k >= 2) & (k <= n - 1), F.col("_total") / F.col("_scored")).alias("silhouette"),
        (F.col("_scored") < n).alias("is_estimate"),
    )


def silhouettes(df: DataFrame, features: list[str], label_cols: list[str], id_col: str = "customer_id",
                block_rows: int = SPACE_ROWS) -> DataFrame:
    """Mean silhouette of several labellings of the same points in one pass, over all pairs, to about nine digits.

    Returns (labelling, n_labels, silhouette) with labelling the column name.
    """
    return _silhouettes(df, features, label_cols, id_col, block_rows).drop("is_estimate")


def silhouette(df: DataFrame, features: list[str], label_col: str = "label", id_col: str = "customer_id") -> DataFrame:
    """(n_labels, silhouette) of one labelling, over all pairs, to about nine digits."""
    return silhouettes(df, features, [label_col], id_col).select("n_labels", "silhouette")


def approx_silhouette(df: DataFrame, features: list[str], label_col: str = "label", id_col: str = "customer_id",
                      max_points: int = 20_000, seed: int = 7) -> DataFrame:
    """Silhouette averaged over a hash sample of about ``max_points`` points.

    Each sampled point is compared with every point, so only the average is estimated.
    ``is_estimate`` tells whether a point was left out of it.
    """
    share = min(1.0, max_points / max(1, df.count()))
    place = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1_000_000))
    scored = _silhouettes(df, features, [label_col], id_col, SPACE_ROWS, sampled=place < math.ceil(share * 1_000_000))
    return scored.select("n_labels", "silhouette", "is_estimate")
