"""Shared helpers of the corpus operators: tables, intermediate results, bounded slices, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.session import arrow_batches, work_root

SLICE_BYTES = 1 << 20
#: Rows that are sent to Python at a time; whole texts can be long.
SENT_ROWS = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it read back.

    This cuts the lineage: what follows reads the files, so a lost executor never
    repeats the work above, and a table used twice is computed once.
    """
    path = f"{work_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    with arrow_batches(df.sparkSession, SENT_ROWS):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def grouped_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Gather the rows of each key from batches sorted by ``keys``; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[key].to_pylist() for key in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has BIGINT columns ``a`` and ``b``. Each round hooks every node to the
    smallest neighbour of its neighbourhood (large-star, then small-star), which at
    least halves the depth of the trees, until the edges are stars. Each round's edges
    are written to the shared folder. Returns ``node``, ``component`` for nodes with edges.
    """
    current = stored(_ordered(edges))
    before = None
    while True:
        summary = current.agg(F.count("*"), F.sum("a"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == before or summary[0] == 0:
            break
        before = summary
        current = stored(_small_star(_large_star(current)))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    edges = edges.where("a > b").distinct()
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(low, "a")
    return (
        joined.where("b > low")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(low.select("a", F.col("low").alias("b")))
        .distinct()
    )
