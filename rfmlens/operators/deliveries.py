"""Later deliveries of invoice lines: telling new lines from re-sent ones, and merging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.sources.schemas import RAW_COLUMNS


def _same_row(left: DataFrame, right: DataFrame) -> F.Column:
    """All eight columns equal; null equals null (NaN equals NaN in Spark comparisons)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in RAW_COLUMNS])


def new_lines(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows of ``later`` equal to no row of ``earlier``; repeats inside ``later`` are kept.

    An anti-join on all eight columns, with null-safe keys, removes re-sent rows.
    """
    known = earlier.select(*RAW_COLUMNS)
    return later.join(known, _same_row(later, known), "left_anti").select(*RAW_COLUMNS)


def upsert_by_key(current: DataFrame | None, changed: DataFrame, key: str = "customer_id") -> DataFrame:
    """Changed rows replace rows with the same key; other current rows stay; nothing is deleted."""
    if current is None:
        return changed
    untouched = current.join(changed.select(key), key, "left_anti")
    return untouched.unionByName(changed)
