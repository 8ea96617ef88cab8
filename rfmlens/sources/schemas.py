"""Declared schemas of the input tables and of the stage tables.

Inputs are always read under these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_LINES.fields]

CLEAN_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_price", T.DecimalType(38, 4)),
    ]
)

SEGMENT_TABLE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("fm_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("recency_log", T.DoubleType()),
        T.StructField("frequency_log", T.DoubleType()),
        T.StructField("monetary_log", T.DoubleType()),
    ]
)


FEATURE_SNAPSHOTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("typed_id", T.StringType()),
    ]
)

SEGMENT_CATALOG = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("recommendation", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)
