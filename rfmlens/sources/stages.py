"""Stage tables written as versions, replaced atomically by committing a newer one.

A stage location holds version folders ``v=<time>-<id>``. Spark's file
committer writes ``_SUCCESS`` into a version folder only after every task has
committed, so readers take the newest version that has that marker: a
half-written stage is never read, and an interrupted write leaves the previous
version in force. Nothing is deleted; a newer version supersedes older ones.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from rfmlens.session import work_root

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of every input file's path, size and modification time, naming stages built from them."""
    parts = []
    for p in paths:
        parts.append(p)
        jpath, fs = _fs(spark, p)
        files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
        while files is not None and files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return _digest(sorted(parts))


def path_name(*paths: str) -> str:
    """A short name for input paths that stays the same while the input grows."""
    return _digest(list(paths))


def _digest(parts: list[str]) -> str:
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def stage_root(spark: SparkSession, name: str, fingerprint: str) -> str:
    return f"{work_root(spark)}/stages/{name}/{fingerprint}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(f"{root}/{name}")
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def new_version_path(root: str, label: str | None = None) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    tail = label if label is not None else uuid.uuid4().hex[:8]
    return f"{root}/{VERSION_PREFIX}{stamp}-{tail}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", label: str | None = None, **options) -> str:
    """Write ``df`` as a new version under ``root``; it is in force once committed."""
    path = new_version_path(root, label)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None, fmt: str = "parquet", **options) -> DataFrame | None:
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false"}


def write_csv_version(df: DataFrame, root: str, single_file: bool = False) -> str:
    """Comma-separated text with one header line; values holding commas or quotes are quoted."""
    out = df.coalesce(1) if single_file else df
    return write_version(out, root, "csv", **CSV_OPTIONS)


def read_csv_version(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"') \
        .option("mode", "FAILFAST").csv(path)
