"""Spark session settings and the shared working folder.

Jobs that write stage tables, models or streaming progress put them under the
folder the cluster names in ``spark.checkpoint.dir``; the same folder holds
reliable checkpoints that cut long lineages. Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables of cells, edges and centroids are small, but computing their rows is not: keep them on many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rfmlens", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", conf.pop("spark.driver.memory", "16g"))
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage tables, models, streams and checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A local session without one gets a fresh private folder; a
    cluster session without one is an error, because a machine-local folder
    is not shared between executors.
    """
    configured = spark.conf.get("rfmlens.work.dir", None)
    if configured:
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by the whole cluster; "
            "rfmlens keeps its stage tables and checkpoints there."
        )
    folder = tempfile.mkdtemp(prefix="rfmlens-")
    spark.conf.set("rfmlens.work.dir", folder)
    return folder


def settled(df: DataFrame) -> DataFrame:
    """Compute a table once, now, and continue from its stored rows.

    The rows are a reliable checkpoint in the shared folder. Unlike a cached plan, which Spark
    recognises by its input paths, they never answer for input that has grown since.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in what is computed inside, for rows that hold long arrays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")
