"""Nearest vectors by inner product from an inverted multi-index.

The two halves of a vector are quantised separately, so a pair of short codebooks gives
thousands of cells. A query walks cells from the best summed score of its halves downwards
with a heap until it has covered a fixed share of all vectors, and every vector in the cells
it passed is scored exactly. Vectors of a block are held cell by cell, so those of other cells
cost nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, stored
from rfmlens.llm.vectors import matrix, usable

NEIGHBOURS = 20
#: Centroids for each half; vectors fall into at most CENTROIDS^2 cells.
CENTROIDS = 64
#: Rows with the smallest hashes that the codebooks are fitted on; all rows are indexed.
TRAINING_VECTORS = 16_384
#: Share of all vectors that a query's cells must hold before its walk ends.
VISITED_SHARE = 0.6
BLOCK_VECTORS = 16_384
QUERY_STEP = 256


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain K-Means from evenly spaced rows; fewer points than ``count`` are their own centroids."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = closest(points, centroids)
        held = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[held > 0] = sums[held > 0] / held[held > 0, None]
    return centroids


def closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def walk_threshold(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> float:
    """Visit centroid pairs by falling summed score until their cells hold ``wanted`` vectors.

    ``first`` and ``second`` are the query's scores with each half's centroids and ``held`` counts
    the vectors of each pair. Returns the summed score of the last pair visited.
    """
    by_first, by_second = np.argsort(-first), np.argsort(-second)
    a, b, held = first[by_first].tolist(), second[by_second].tolist(), held[np.ix_(by_first, by_second)].tolist()
    heap, covered, score = [(-(a[0] + b[0]), 0, 0)], 0, np.inf
    while heap and covered < wanted:
        score, i, j = heapq.heappop(heap)
        covered += held[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
    return -score


class MultiIndex:
    """Codebooks of both halves, the number of vectors per cell, and the blocks that hold each cell."""

    def __init__(self, sample: np.ndarray):
        self.half = sample.shape[1] // 2
        self.first = fit_centroids(sample[:, : self.half], CENTROIDS)
        self.second = fit_centroids(sample[:, self.half :], CENTROIDS)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        return closest(rows[:, : self.half], self.first) * len(self.second) + closest(rows[:, self.half :], self.second)

    def set_counts(self, counts: dict[int, int]) -> None:
        self.held = np.zeros(len(self.first) * len(self.second), np.int64)
        self.held[list(counts)] = list(counts.values())
        ends = np.cumsum(self.held)
        self.first_block = (ends - self.held) // BLOCK_VECTORS
        self.last_block = np.maximum(ends - 1, 0) // BLOCK_VECTORS

    def scores(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.half] @ self.first.T, rows[:, self.half :] @ self.second.T

    def walks(self, rows: np.ndarray, share: float, least: int) -> tuple[list[float], list[list[int]]]:
        """For each query, the lowest cell score it accepts and the blocks that hold such cells.

        A walk covers ``share`` of all vectors, and ``least`` vectors if there are as many.
        """
        wanted, lowest, blocks = max(int(np.ceil(share * self.held.sum())), least), [], []
        for a, b in zip(*self.scores(rows)):
            lowest.append(walk_threshold(a, b, self.held.reshape(len(a), -1), wanted))
            visited = ((a[:, None] + b).ravel() >= lowest[-1] - 1e-9 * abs(lowest[-1])) & (self.held > 0)
            spans = set(zip(self.first_block[visited].tolist(), self.last_block[visited].tolist()))
            blocks.append(sorted({x for low, high in spans for x in range(low, high + 1)}))
        return lowest, blocks


def _search(batches: Iterator[pa.RecordBatch], index: MultiIndex, neighbours: int) -> Iterator[pa.RecordBatch]:
    """Score queries against the vectors of their block; a block's vectors stream by before its queries."""
    block, held, data = None, [], None
    for batch in batches:
        changes = np.flatnonzero(np.diff(batch["block"].to_numpy()) | np.diff(batch["is_query"].to_numpy(zero_copy_only=False).astype(int))) + 1
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
            if a == b:
                continue
            run = batch.slice(a, b - a)
            if run["block"][0].as_py() != block:
                block, held, data = run["block"][0].as_py(), [], None
            if not run["is_query"][0].as_py():
                held.append((run["id"].to_numpy(), matrix(run["vector"])))
                continue
            if data is None:
                data = _by_cell(*(np.concatenate(x) for x in zip(*held)), index) if held else (np.zeros(0, np.int64), None, None)
            if not len(data[0]):
                continue
            for at in range(0, len(run), QUERY_STEP):
                yield _best_in_block(run.slice(at, QUERY_STEP), *data, index, neighbours)


def _by_cell(ids: np.ndarray, rows: np.ndarray, index: MultiIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells = index.cells(rows)
    order = np.argsort(cells, kind="stable")
    return ids[order], rows[order], cells[order]


def visited_scores(queries: np.ndarray, rows: np.ndarray, cells: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Inner products of queries with the rows of the cells that each visits, and -inf elsewhere.

    ``rows`` stand in the order of their ``cells``; ``visited`` tells for every query and cell.
    """
    scores = np.full((len(queries), len(rows)), -np.inf)
    edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        asking = np.flatnonzero(visited[:, cells[a]])
        if len(asking):
            scores[asking, a:b] = queries[asking] @ rows[a:b].T
    return scores


def _best_in_block(
    queries: pa.RecordBatch, ids: np.ndarray, rows: np.ndarray, cells: np.ndarray, index: MultiIndex, neighbours: int
) -> pa.RecordBatch:
    vectors, lowest = matrix(queries["vector"]), queries["lowest"].to_numpy()
    first, second = index.scores(vectors)
    visited = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1) >= (lowest - 1e-9 * np.abs(lowest))[:, None]
    scores = visited_scores(vectors, rows, cells, visited)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, vector, score in zip(queries["id"].to_pylist(), vectors, scores):
        score[ids == query] = -np.inf
        least = np.partition(score, -neighbours)[-neighbours] if len(score) > neighbours else -np.inf
        near = np.flatnonzero((score >= least - 1e-9 * abs(least) if np.isfinite(least) else score > -np.inf))
        exact = (rows[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:neighbours]
        found.append((np.full(len(best), query), ids[near[best]], exact[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, visited_share: float = VISITED_SHARE
) -> DataFrame:
    """The ``neighbours`` vectors of largest inner product found for each query, best first.

    Both tables have ``vec_id`` and ``embedding``. A query never finds a row with its own
    ``vec_id``; equal scores rank by smaller ``vec_id``. Vectors that are null, zero, or hold
    null or non-finite components take no part, nor do rows without ``vec_id``; rows repeated
    in full count once. Shorter vectors count as padded with zeros. Other columns are ignored.
    An empty table gives no rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, vec_id bigint, score double"
    usable_rows = _usable_rows(vectors)
    length = usable_rows.agg(F.max(F.size("vector"))).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), length - F.size("vector")))
    rows = usable_rows.withColumn("vector", padded)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("vector").toArrow()
    index = MultiIndex(matrix(sample["vector"]))
    cell = F.arrow_udf(lambda v: pa.array(index.cells(matrix(v)), pa.int32()), "int")
    indexed = stored(rows.withColumn("cell", cell("vector")))
    index.set_counts({r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()})

    def place(ids: pa.Array, cells: pa.Array) -> pa.Array:
        cell, spread = cells.to_numpy(), ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        low, high = index.first_block[cell], index.last_block[cell]
        return pa.array(low + spread.astype(np.int64) % (high - low + 1))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lowest, blocks = index.walks(matrix(batch["vector"]), visited_share, neighbours + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(lowest), pa.array(blocks, pa.list_(pa.int64()))],
                    ["id", "vector", "lowest", "blocks"],
                )

    targets = indexed.select(
        F.arrow_udf(place, "bigint")("id", "cell").alias("block"), F.lit(False).alias("is_query"), "id", "vector", F.lit(0.0).alias("lowest")
    )
    asked = (
        _usable_rows(queries)
        .withColumn("vector", padded)
        .mapInArrow(walk, "id bigint, vector array<double>, lowest double, blocks array<bigint>")
        .select(F.explode("blocks").alias("block"), F.lit(True).alias("is_query"), "id", "vector", "lowest")
    )
    found = (
        targets.unionByName(asked)
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(lambda b: _search(b, index, neighbours), result)
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable_rows(vectors: DataFrame) -> DataFrame:
    kept = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    return kept.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).distinct()


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, searched among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
