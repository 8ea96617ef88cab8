"""Exact interpolated percentiles that never buffer or sort a whole column.

Spark's ``percentile`` keeps every value of a group in one task's memory. Here only the (at most two)
values around each position are looked up, and the percentile is the linear interpolation between
them: the value at position (count - 1) * p of the sorted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.selection import keys_at_ranks


def percentile_columns(long_df: DataFrame, probs: dict[str, float], group_col: str = "metric",
                       value_col: str = "value", id_col: str = "customer_id") -> DataFrame:
    """One row per group with a column per named probability; null values are ignored.

    ``long_df`` has one row per (group, id), and few groups. Without any value there is no row.
    """
    keys = long_df.select(F.col(group_col).alias("metric"), F.col(value_col).cast("double").alias("value"), F.col(id_col).alias("id"))

    def around(n: int) -> set[int]:
        lower = {int((n - 1) * p) + 1 for p in probs.values()}
        return lower | {min(rank + 1, n) for rank in lower}

    rows = []
    for group, found in keys_at_ranks(keys, around).items():
        row = [group]
        for p in probs.values():
            position = (found.count - 1) * p
            rank = int(position) + 1
            low, high = (found.keys[r][0] for r in (rank, min(rank + 1, found.count)))
            row.append(low + (high - low) * (position - int(position)))
        rows.append(tuple(row))
    columns = ", ".join([f"{group_col} string", *(f"{name} double" for name in probs)])
    return long_df.sparkSession.createDataFrame(rows, columns)
