"""K-Means over the standardised features, for several k at once.

A fit starts from one that has converged on a bounded sample and then on the means of small cells that
hold all customers. Customers at the same place are one place with a weight. One job moves the centroids of every k together: tasks return sums per cluster,
and the places near a border between clusters, a bounded number. While centroids stay near where that
job saw them, no other place can change its cluster, so many rounds follow from one job, each equal to
a round over all customers. When the means stand still, single places whose change of cluster would
still lower the cost are moved, until no such place is left. The fitted centroids form a small model
table that later runs reuse to assign new customers without refitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import metrics
from rfmlens.session import settled

K_RANGE = list(range(2, 11))
SEED = 42
# No customer can lower the cost by more than this by changing its cluster.
TOLERANCE = 1e-4
# Means that moved less than this stand still.
STILL = 1e-6
# Rounds after which a fit from the fixed start ends, still or not.
FIXED_START_ROUNDS = 300
# Places, by smallest hash, on which the centroids first converge.
START_SAMPLE = 10_000
# Cells on each axis whose means stand for all places before the first round over the places themselves.
CELLS = 48
# Places near borders that a job returns for each k, about, and their largest share of all places.
BORDER_PLACES = 20_000
BORDER_SHARE = 0.1
# Centroids that a job leaves this many times farther away than it could follow are travelling. They go on over
# the cells first, so many times for each k at most.
TRAVELLING = 1.25
JOURNEYS = 8


@dataclass
class KMeansFit:
    """Labels (id, cluster), centroids (cluster, features...) and cost; ``cluster`` labels any point by its features."""

    k: int
    labels: DataFrame
    centroids: DataFrame
    inertia: float
    cluster: Column


def spread_start(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k starting points, each drawn with a chance that grows with its distance from those before it."""
    draw = np.random.default_rng(seed)
    chosen = [points[draw.integers(len(points))]]
    for _ in range(k - 1):
        gap = np.min([((points - c) ** 2).sum(axis=1) for c in chosen], axis=0)
        chosen.append(points[draw.choice(len(points), p=gap / gap.sum())] if gap.sum() > 0 else chosen[0])
    return np.array(chosen)


def _gaps(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) to centroids (columns)."""
    return sum((x[:, i, None] - centres[:, i]) ** 2 for i in range(x.shape[1]))


def _cluster_rows(places: np.ndarray, k: int, centres: np.ndarray, n: np.ndarray, reach: float = -1.0) -> list[tuple]:
    """Per cluster of some places: sums, cost, the farthest place, the best change of cluster, and the border.

    The last column of ``places`` is their weight. The border holds the places that another cluster may
    get while no centroid moves farther than ``reach``.
    """
    x, weight = places[:, :-1], places[:, -1]
    each = np.arange(len(x))
    gap = _gaps(x, centres)
    own = gap.argmin(axis=1)
    near = gap[each, own]
    left = n[own] - weight
    leave = np.where(left > 0, near * weight * n[own] / np.where(left > 0, left, 1), 0)
    gap[each, own] = np.inf
    border = np.sqrt(gap.min(axis=1)) - np.sqrt(near) <= 2 * reach
    join = gap * (weight[:, None] * n / (n + weight[:, None]))
    gain, rows = leave - join.min(axis=1), []
    for c in np.unique(own).tolist():
        mine = np.flatnonzero(own == c)
        far, mover = mine[near[mine].argmax()], mine[gain[mine].argmax()]
        rows.append((
            k, c, int(weight[mine].sum()), (weight[mine] @ x[mine]).tolist(), float(weight[mine] @ near[mine]),
            {"gap": float(near[far]), "point": x[far].tolist()},
            {"gain": float(gain[mover]), "point": x[mover].tolist(), "weight": float(weight[mover]), "target": int(join[mover].argmin())},
            places[mine[border[mine]]].ravel().tolist(),
        ))
    return rows


def _round_sums(centroids: dict[int, np.ndarray], held: dict[int, np.ndarray], columns: list[str], reach: dict[int, float] | None = None):
    """The rows of ``_cluster_rows`` for every k and partition; the last of ``columns`` is the weight."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = batch[columns].to_numpy(float)
            rows = [row for k, centres in centroids.items() for row in _cluster_rows(places, k, centres, held[k], reach[k] if reach else -1.0)]
            yield pd.DataFrame(rows, columns=["k", "cluster", "n", "total", "cost", "far", "mover", "border"])

    return measure


def _advanced(before: np.ndarray, held: np.ndarray, rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, float | None]:
    """Centroids and sizes after a round, and the cost once nothing is left to improve.

    Centroids move to the means of their places; empty ones go to the farthest places. When the means stand
    still, each cluster gives or takes at most one place, the best changes first, so that all of them pay off.
    """
    centres, n = before.copy(), np.zeros(len(before))
    for _, c, count, total, *_ in rows:
        n[c], centres[c] = count, np.array(total) / count
    far = sorted((row[5]["gap"], row[5]["point"]) for row in rows)[::-1]
    for c, (_, point) in zip(np.flatnonzero(n == 0), far):
        centres[c] = point
    if np.abs(centres - before).max() >= STILL or (n != held).any():
        return centres, n, None
    moves = sorted(((row[6]["gain"], row[1], row[6]["target"], row[6]["weight"], row[6]["point"]) for row in rows if row[6]["gain"] > TOLERANCE), reverse=True)
    if not moves:
        return centres, n, sum(row[4] for row in rows)
    changed: set[int] = set()
    for _, a, target, weight, point in moves:
        if not changed & {a, target}:
            changed |= {a, target}
            moved = weight * np.array(point)
            centres[a] = (centres[a] * n[a] - moved) / (n[a] - weight)
            centres[target] = (centres[target] * n[target] + moved) / (n[target] + weight)
    return centres, n, None


def _followed(k: int, before: np.ndarray, held: np.ndarray, rows: list[tuple], reach: float) -> tuple[np.ndarray, np.ndarray, float | None]:
    """Centroids, sizes and cost after all rounds that the sums of one job and its border places decide."""
    centres, n, cost = _advanced(before, held, rows)
    border = np.concatenate([row[7] for row in rows]).reshape(-1, before.shape[1] + 1)
    if cost is not None or not len(border):
        return centres, n, cost
    inside = {row[1]: (row[2], np.array(row[3])) for row in rows}
    for _, c, count, total, *_ in _cluster_rows(border, k, before, n):
        inside[c] = inside[c][0] - count, inside[c][1] - total
    while np.sqrt(((centres - before) ** 2).sum(axis=1)).max() <= reach:
        near = {row[1]: row for row in _cluster_rows(border, k, centres, n)}
        nothing = 0, 0.0, 0.0, {"gap": 0.0, "point": None}, {"gain": -np.inf}
        merged = []
        for c in range(len(centres)):
            (count, total), (more, extra, *rest) = inside.get(c, (0, 0.0)), near[c][2:7] if c in near else nothing
            if count + more == 0:
                return centres, n, None
            merged.append((k, c, count + more, total + np.array(extra), *rest))
        centres, n, still = _advanced(centres, n, merged)
        if still is not None:
            break
    return centres, n, None


def _converged_on(sample: np.ndarray, k: int, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids and cluster sizes of a fit to the sample alone, from which the fit to all points starts."""
    x, weight = sample[:, :-1], sample[:, -1]
    while True:
        own = _gaps(x, centres).argmin(axis=1)
        n = np.bincount(own, weight, len(centres))
        if not n.all():
            break
        before, centres = centres, np.stack([np.bincount(own, weight * axis, len(centres)) for axis in x.T], axis=1) / n[:, None]
        if np.abs(centres - before).max() < STILL:
            break
    cost = None
    while cost is None:
        centres, n, cost = _advanced(centres, n, _cluster_rows(sample, k, centres, n))
    return centres, n


_SUMS = """k int, cluster int, n bigint, total array<double>, cost double, far struct<gap: double, point: array<double>>,
    mover struct<gain: double, point: array<double>, weight: double, target: int>, border array<double>"""


def _reach(sample: np.ndarray, centres: np.ndarray, share: float) -> float:
    """How far centroids may move until about this share of all places could change cluster."""
    if len(centres) < 2:
        return 0.0
    first, second = np.sqrt(np.partition(_gaps(sample[:, :-1], centres), 1, axis=1)[:, :2]).T
    return float(np.quantile(second - first, share)) / 2


def _cell_means(places: DataFrame, sample: np.ndarray, features: list[str]) -> np.ndarray:
    """All places summed up by cells of a grid over the bulk of the sample: mean and weight of each cell."""
    low, high = np.quantile(sample[:, :-1], [0.005, 0.995], axis=0)
    cells = [
        F.greatest(F.lit(-1), F.least(F.lit(CELLS), F.floor((F.col(f) - F.lit(float(a))) * F.lit(float(CELLS / (b - a) if b > a else 0)))))
        for f, a, b in zip(features, low, high)
    ]
    weight = F.sum("_weight")
    means = [(F.sum(F.col(f) * F.col("_weight")) / weight).alias(f) for f in features]
    return places.groupBy(*[c.alias(f"_cell{i}") for i, c in enumerate(cells)]).agg(*means, weight.alias("_weight")).select(*features, "_weight").toPandas().to_numpy(float)


def _converged_on_cells(spark: SparkSession, cells: np.ndarray, started: dict[int, tuple]) -> dict[int, tuple]:
    """The started fits, converged on the cells of all places, a task for each k."""
    begun = sorted(started.items())

    def converge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in batch["id"]:
                k, (centres, _) = begun[at]
                centres, n = _converged_on(cells, k, centres)
                yield pd.DataFrame({"k": [k], "centres": [centres.ravel()], "n": [n]})

    tasks = spark.range(0, len(begun), 1, len(begun))
    found = tasks.mapInPandas(converge, "k int, centres array<double>, n array<double>").collect()
    return {k: (np.array(centres).reshape(len(n), -1), np.array(n)) for k, centres, n in found}


def fit_centroids(z: DataFrame, k_range: list[int], features: list[str], seed: int = SEED) -> dict[int, tuple[np.ndarray, float]]:
    """Converged centroids and cost of every k; fewer than k only if there are fewer distinct points."""
    places = settled(z.groupBy(*features).agg(F.count("*").cast("double").alias("_weight")))
    columns = [*features, "_weight"]
    distinct = places.count()
    if distinct == 0:
        return {k: (np.zeros((0, len(features))), 0.0) for k in k_range}
    sample = places.orderBy(F.xxhash64(*features), *features).limit(START_SAMPLE).select(*columns).toPandas().to_numpy(float)
    started = {k: _converged_on(sample, k, spread_start(sample[:, :-1], min(k, distinct), seed)) for k in k_range}
    cells = _cell_means(places, sample, features) if distinct > len(sample) else None
    if cells is not None:
        started = _converged_on_cells(z.sparkSession, cells, started)
    current, held = ({k: found[i] for k, found in started.items()} for i in (0, 1))
    done: dict[int, tuple[np.ndarray, float]] = {}
    journeys = dict.fromkeys(k_range, JOURNEYS if cells is not None else 0)
    totals = F.array(*[F.sum(F.col("total")[i]) for i in range(len(features))]).alias("total")
    border = F.flatten(F.collect_list("border")).alias("border")
    while len(done) < len(k_range):
        moving = {k: c for k, c in current.items() if k not in done}
        reach = {k: _reach(sample, c, min(BORDER_SHARE, BORDER_PLACES / distinct)) for k, c in moving.items()}
        sums = places.mapInPandas(_round_sums(moving, held, columns, reach), _SUMS).groupBy("k", "cluster")
        rows = sums.agg(F.sum("n").alias("n"), totals, F.sum("cost").alias("cost"), F.max("far").alias("far"), F.max("mover").alias("mover"), border).collect()
        for k, before in moving.items():
            current[k], held[k], cost = _followed(k, before, held[k], [tuple(r) for r in rows if r["k"] == k], reach[k])
            if cost is not None:
                done[k] = current[k], cost
        far = {k for k, before in moving.items() if k not in done and journeys[k] and np.sqrt(((current[k] - before) ** 2).sum(axis=1)).max() > TRAVELLING * reach[k]}
        if far:
            for k, (centres, n) in _converged_on_cells(z.sparkSession, cells, {k: (current[k], held[k]) for k in far}).items():
                current[k], held[k], journeys[k] = centres, n, journeys[k] - 1
    return done


def fit_from_fixed_start(z: DataFrame, k_range: list[int], features: list[str], id_col: str = "customer_id") -> dict[int, np.ndarray]:
    """Centroids of every k that any run repeats exactly; a k above the number of customers is left out.

    They start at the customers with the smallest MD5 of their number and move to the mean of
    their customers, rounded to 9 decimals so that the order of summing leaves no trace. One job
    per round moves those of every k. One without customers stays where it is.
    """
    by_digest = F.md5(F.col(id_col).cast("string").cast("binary"))
    start = z.orderBy(by_digest).limit(max(k_range)).select(*features).toPandas().to_numpy(float)
    centroids = {k: start[:k] for k in k_range if k <= len(start)}
    moving = dict(centroids)
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(len(features))]
    for _ in range(FIXED_START_ROUNDS):
        if not moving:
            break
        held = {k: np.ones(k) for k in moving}
        sums = z.select(*features, F.lit(1.0).alias("_weight")).mapInPandas(_round_sums(moving, held, [*features, "_weight"]), _SUMS)
        after = {k: c.copy() for k, c in moving.items()}
        for k, cluster, n, *total in sums.groupBy("k", "cluster").agg(F.sum("n"), *totals).collect():
            after[k][cluster] = np.round(np.array(total) / n, 9)
        centroids |= after
        moving = {k: c for k, c in after.items() if (c != moving[k]).any()}
    return centroids


def label_every_k(z: DataFrame, centroids: DataFrame, fitted: dict[int, np.ndarray], features: list[str], id_col: str = "customer_id") -> DataFrame:
    """The nearest centroid of every customer for each k, with the columns of ``centroids`` (k, cluster, ...)."""
    nearest = [F.struct(F.lit(k).alias("k"), nearest_cluster(c, features).alias("cluster")) for k, c in fitted.items()]
    labels = z.select(id_col, F.explode(F.array(*nearest) if nearest else F.lit([]).cast("array<struct<k: int, cluster: int>>")).alias("at"))
    # At most the sum of all k rows, whatever the number of customers.
    return labels.select("at.k", id_col, "at.cluster").join(F.broadcast(centroids), ["k", "cluster"])


def nearest_cluster(centroids: np.ndarray, features: list[str]) -> Column:
    """Number of the closest centroid; ties go to the lower number."""
    apart = [[F.col(f) - F.lit(float(v)) for f, v in zip(features, centre)] for centre in centroids]
    gaps = [F.struct(sum(d * d for d in axes).alias("gap"), F.lit(c).alias("cluster")) for c, axes in enumerate(apart)]
    return F.array_min(F.array(*gaps))["cluster"].cast("int") if gaps else F.lit(None).cast("int")


def fit_all(z: DataFrame, k_range: list[int], features: list[str], seed: int = SEED, id_col: str = "customer_id") -> dict[int, KMeansFit]:
    """Fit every k; clusters are numbered by their smallest customer."""
    fitted = fit_centroids(z, k_range, features, seed)

    def first_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(float)
            for k, (centres, _) in fitted.items() if len(x) else ():
                found = batch["id"].groupby(_gaps(x, centres).argmin(axis=1)).min()
                yield pd.DataFrame({"k": k, "cluster": found.index, "first": found.to_numpy()})

    by_cluster = z.select(F.col(id_col).cast("bigint").alias("id"), *features).mapInPandas(first_of, "k int, cluster int, first bigint").groupBy("k", "cluster")
    first = {(k, cluster): found for k, cluster, found in by_cluster.agg(F.min("first")).collect()}
    fits = {}
    for k, (centres, cost) in fitted.items():
        centres = centres[sorted(range(len(centres)), key=lambda c: first.get((k, c), float("inf")))]
        cluster = nearest_cluster(centres, features)
        table = [(c, *map(float, centre)) for c, centre in enumerate(centres)]
        columns = ", ".join(["cluster int", *(f"{f} double" for f in features)])
        labels = z.select(id_col, cluster.alias("cluster"))
        fits[k] = KMeansFit(k, labels, z.sparkSession.createDataFrame(table, columns), cost, cluster)
    return fits


def fit_kmeans(z: DataFrame, k: int, features: list[str], seed: int = SEED, id_col: str = "customer_id") -> KMeansFit:
    """Fit K-Means with k clusters; labels (id, cluster) and centroids (cluster, features...)."""
    return fit_all(z, [k], features, seed, id_col)[k]


def elbow(z: DataFrame, features: list[str], k_range: list[int] | None = None, seed: int = SEED,
          id_col: str = "customer_id") -> tuple[DataFrame, dict[int, KMeansFit]]:
    """Fit every k; inertia, exact silhouette and Calinski-Harabasz per k in one table.

    The labellings of all fits are scored in one silhouette distance pass.
    """
    k_range = k_range or K_RANGE
    fits = fit_all(z, k_range, features, seed, id_col)
    wide = settled(z.select("*", *[fit.cluster.alias(f"k{k}") for k, fit in fits.items()]))
    labelled = wide.select(*features, F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("cluster")) for k in k_range])).alias("at"))
    scores = metrics.inertia_and_ch_by_group(wide, labelled.select(*features, "at.*"), features, "k")
    sil = metrics.silhouettes(wide, features, [f"k{k}" for k in k_range], id_col)
    sil_k = sil.select(F.substring("labelling", 2, 10).cast("int").alias("k"), "silhouette")
    return scores.join(sil_k, "k").select(F.col("k").cast("int"), "inertia", "silhouette", "calinski_harabasz"), fits


def optimal_k(elbow_table: DataFrame) -> DataFrame:
    """The k with the highest silhouette; the smaller k on a tie."""
    return elbow_table.orderBy(F.desc_nulls_last("silhouette"), F.asc("k")).limit(1).select(
        F.col("k").alias("best_k"), "silhouette"
    )


def assign_nearest(z: DataFrame, centroids: DataFrame, features: list[str], id_col: str = "customer_id") -> DataFrame:
    """Nearest centroid (Euclidean) per point; ties go to the lower cluster number."""
    centres = np.array([[r[f] for f in features] for r in centroids.orderBy("cluster").collect()])
    return z.select(id_col, nearest_cluster(centres, features).alias("cluster"))
