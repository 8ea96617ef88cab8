"""Readers for the input tables under their declared schemas.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Invoice lines may also arrive as CSV text with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.functions.columns import nan_to_null, parse_invoice_time, price_decimal
from rfmlens.sources import schemas
from rfmlens.sources.text_records import multiline_records


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the one table path (file sources of streams need a glob)."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    """Raw invoice lines exactly as stored, under the declared raw schema."""
    return read_table(spark, data_dir, name, schemas.RAW_LINES)


def read_raw_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from CSV text with a header, under the declared raw schema.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty field is null.
    Large files are read in parts.
    """
    records = multiline_records(spark, path)
    if records is None:
        read = spark.read.schema(schemas.RAW_LINES).options(header=True, escape='"', mode="FAILFAST").csv(path)
    else:
        row = F.from_csv("record", schemas.RAW_LINES.simpleString()[len("struct<") : -1].replace(":", " "), {"escape": '"', "mode": "FAILFAST"})
        read = records.select(row.alias("row")).select("row.*")
    return read.select([F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in read.dtypes])


def load_exports(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines of all text exports that ``path`` matches; repeats are kept."""
    return type_raw_lines(read_raw_lines_csv(spark, path))


def type_raw_lines(raw: DataFrame) -> DataFrame:
    """Typed rows of raw lines: dates parsed leniently, price as decimal, NaN as null.

    Every row is kept; text columns are left exactly as stored.
    """
    return raw.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        parse_invoice_time("invoice_date").alias("invoice_date"),
        price_decimal("price").alias("price"),
        nan_to_null("customer_id").alias("customer_id"),
        "country",
    )


def scan_transactions(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    return type_raw_lines(read_raw_lines(spark, data_dir, name))


def read_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_snapshots", schemas.FEATURE_SNAPSHOTS)


def read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests", schemas.LOOKUP_REQUESTS)


def read_segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_catalog", schemas.SEGMENT_CATALOG)


def latest_run(snapshots: DataFrame, run: int | None = None) -> DataFrame:
    """Rows of one saved run: the given run id, else the largest present."""
    if run is not None:
        return snapshots.where(F.col("run_id") == F.lit(run))
    return snapshots.where(F.col("run_id") == snapshots.select(F.max("run_id")).scalar())
