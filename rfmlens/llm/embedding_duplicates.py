"""Group near-identical embeddings by comparing every pair of distinct vectors.

Vectors are dealt into blocks of bounded size, and each pair of blocks is one group of rows
that a task compares tile by tile. Single precision picks the rows and columns of a tile that
may hold a link; double precision settles them. Every group reports how many links each of its
vectors has, and one root for vectors that its links connect, so a crowded neighbourhood sends
on one row a vector instead of one a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import connected_components, grouped_rows, read_table, stored
from rfmlens.llm.vectors import matrix, unit_rows, usable

SIMILARITY = 0.9
BLOCK_VECTORS = 8192
TILE_ROWS, TILE_COLUMNS = 512, 2048
#: More than single precision can lose in an inner product of unit vectors.
ROUNDING = 1e-3


def _linked_tiles(rows: np.ndarray, columns: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, column numbers and the links between them, for every tile that may hold a link."""
    coarse_rows, coarse_columns = rows.astype(np.float32), columns.astype(np.float32)
    for i in range(0, len(rows), TILE_ROWS):
        for j in range(0, len(columns), TILE_COLUMNS):
            near = coarse_rows[i : i + TILE_ROWS] @ coarse_columns[j : j + TILE_COLUMNS].T >= similarity - ROUNDING
            a, b = i + np.flatnonzero(near.any(axis=1)), j + np.flatnonzero(near.any(axis=0))
            if len(a):
                yield a, b, rows[a] @ columns[b].T >= similarity


def _compare_blocks(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For two blocks, or one with itself, the links of each linked vector and the root it is connected with."""
    for group in grouped_rows(batches, ["size", "low_block", "high_block"]):
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy().astype(np.float64)
        data, in_low = unit_rows(matrix(group["embedding"])), group["own"].to_numpy() == group["low_block"][0].as_py()
        within = group["low_block"][0].as_py() == group["high_block"][0].as_py()
        low, high = np.flatnonzero(in_low), np.flatnonzero(in_low if within else ~in_low)
        links, root = np.zeros(len(node)), np.arange(len(node))
        for a, b, linked in _linked_tiles(data[low], data[high], similarity):
            a, b = low[a], high[b]
            linked &= a[:, None] != b
            links[a] += linked @ copies[b]
            if not within:
                links[b] += copies[a] @ linked
            for i in np.flatnonzero((linked & (root[a][:, None] != root[b])).any(axis=1)).tolist():
                joined = np.unique(root[np.append(b[linked[i]], a[i])])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(node[root[some]])], ["node", "links", "root"]
        )


def embedding_duplicate_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Connect vectors whose cosine similarity is at least ``similarity``.

    Returns for every input row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``. No link is
    missed; the work grows with the square of the number of distinct vectors. Vectors that
    are null, zero, or hold null or non-finite components link with nothing, as do rows
    without ``vec_id``. Vectors of different lengths never link. Rows sharing a ``vec_id``
    are one vector of the graph. Other columns are ignored; an empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    distinct = stored(
        vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").cast("bigint").alias("node"), F.countDistinct("vec_id").alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    compared = stored(_block_pairs(distinct).mapInArrow(lambda b: _compare_blocks(b, similarity), "node bigint, links bigint, root bigint"))
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (
        distinct.join(links, "node", "left")
        .join(components, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    return (
        vectors.join(labelled, "embedding", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _block_pairs(distinct: DataFrame) -> DataFrame:
    """Every vector once for each block that its own is compared with, sorted by pair of blocks."""
    blocks = distinct.groupBy("size").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    keys = ["size", "low_block", "high_block"]
    return (
        distinct.join(blocks, "size")
        .withColumn("own", F.pmod(F.xxhash64("embedding"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("own", "other"))
        .withColumn("high_block", F.greatest("own", "other"))
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))
