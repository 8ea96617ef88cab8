"""Find the values at chosen ranks of a large table without sorting it.

A sample tells about where a rank lies; counting the rows below a few of its keys proves it and leaves a
narrow range. After a few such rounds, whatever the size of the table, the ranges hold few rows, and
only those are sorted. Ties are split by id, so even a value that a third of all rows share is cut at
the right place.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.session import settled

#: Keys that are sorted on the driver in the end, and keys sampled in a round.
HELD_KEYS = 50_000
SAMPLED_KEYS = 20_000


@dataclass
class _Range:
    """Keys above ``low`` up to ``high``: ``before`` rows come earlier, ``inside`` are in it."""

    low: tuple | None
    high: tuple | None
    before: int
    inside: int


@dataclass
class Selected:
    """The number of rows of a metric, and its (value, id) at every rank asked for, counted from 1."""

    count: int
    keys: dict[int, tuple]


def _key(df: DataFrame, key: tuple) -> Column:
    """A (value, id) of the table as a literal of the same types."""
    return F.struct(*[F.lit(x).cast(df.schema[c].dataType).alias(c) for c, x in zip(("value", "id"), key)])


def _within(keys: DataFrame, ranges: dict[tuple[str, int], _Range]) -> Column:
    found, key = F.lit(False), F.struct("value", "id")
    for metric, low, high in {(metric, r.low, r.high) for (metric, _), r in ranges.items()}:
        inside = F.col("metric") == metric
        inside = inside if low is None else inside & (key > _key(keys, low))
        found = found | (inside if high is None else inside & (key <= _key(keys, high)))
    return found


def _narrowed(keys: DataFrame, ranges: dict[tuple[str, int], _Range], turn: int) -> dict[tuple[str, int], _Range]:
    """Cut every range at sampled keys around its rank and keep the part that holds the rank."""
    drawn = keys.where(_within(keys, ranges)).orderBy(F.xxhash64(F.lit(turn), "metric", "id"), "metric", "id").limit(SAMPLED_KEYS).collect()
    sample = sorted((r["metric"], r["value"], r["id"]) for r in drawn)
    cuts = {}
    for (metric, rank), r in ranges.items():
        inside = [key for m, *key in sample if m == metric and (r.low is None or tuple(key) > r.low) and (r.high is None or tuple(key) <= r.high)]
        at, spread = (rank - r.before) / r.inside * len(inside), 2 * len(inside) ** 0.5 + 1
        places = sorted({int(at - spread), min(int(at), len(inside) - 1), int(at + spread)})
        cuts[metric, rank] = [tuple(inside[i]) for i in places if 0 <= i < len(inside)]
    wanted = sorted({(metric, key) for (metric, _), found in cuts.items() for key in found})
    below = [F.count_if((F.col("metric") == metric) & (F.struct("value", "id") <= _key(keys, key))) for metric, key in wanted]
    counted = dict(zip(wanted, keys.agg(*below).first())) if wanted else {}
    after = {}
    for (metric, rank), r in ranges.items():
        edges = [(r.low, r.before), *((key, counted[metric, key]) for key in cuts[metric, rank]), (r.high, r.before + r.inside)]
        (low, before), (high, upto) = next(pair for pair in zip(edges, edges[1:]) if pair[0][1] < rank <= pair[1][1])
        after[metric, rank] = _Range(low, high, before, upto - before)
    return after


def keys_at_ranks(keys: DataFrame, ranks: Callable[[int], Iterable[int]]) -> dict[str, Selected]:
    """The (value, id) at chosen ranks of every metric.

    ``keys`` has the columns ``metric``, ``value`` and ``id``, with few metrics and no id twice in one;
    rows without a value are left out. ``ranks`` tells which ranks are wanted for a number of rows. The
    keys are computed once and read once a round, without a shuffle beyond counts; the driver holds a bounded number.
    """
    keys = settled(keys.where("value is not null"))
    counts = {r["metric"]: r["count"] for r in keys.groupBy("metric").count().collect()}
    ranges = {(metric, rank): _Range(None, None, 0, n) for metric, n in counts.items() for rank in ranks(n)}
    turn = 0
    while sum({(m, r.low, r.high): r.inside for (m, _), r in ranges.items()}.values()) > HELD_KEYS:
        ranges, turn = _narrowed(keys, ranges, turn), turn + 1
    held: dict[str, list[tuple]] = {metric: [] for metric in counts}
    for row in keys.where(_within(keys, ranges)).collect():
        held[row["metric"]].append((row["value"], row["id"]))
    found = {metric: Selected(n, {}) for metric, n in counts.items()}
    for metric, own in held.items():
        own.sort()
        for (m, rank), r in ranges.items():
            if m == metric:
                first = 0 if r.low is None else bisect_right(own, r.low)
                found[metric].keys[rank] = own[first + rank - r.before - 1]
    return found


def buckets_by_rank(df: DataFrame, columns: dict[str, str], q: int, id_col: str = "customer_id") -> dict[str, Column]:
    """For each name, an expression for the rank bucket from 1 to ``q`` of a column of ``df``.

    With n rows the bucket of rank r is ``max(1, ceil((r - 1) * q / (n - 1)))``, ties ranked by id. Only the
    q - 1 keys at the borders are looked up; scoring is then a comparison that needs no shuffle. Null stays null.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("decimal(38,4)").alias("value"), F.col(id_col).alias("id")) for name, c in columns.items()]))
    keys = df.select(pairs.alias("key")).select("key.*")
    found = keys_at_ranks(keys, lambda n: {b * (n - 1) // q + 1 for b in range(1, q)})
    buckets = {}
    for name, column in columns.items():
        value = F.col(column).cast("decimal(38,4)")
        own = found.get(name, Selected(0, {}))
        borders = [own.keys[b * (own.count - 1) // q + 1] for b in range(1, q)] if own.count else []
        above = [F.when(F.struct(value.alias("value"), F.col(id_col).alias("id")) > _key(keys, border), 1).otherwise(0) for border in borders]
        buckets[name] = F.when(value.isNotNull(), sum(above, F.lit(1))).cast("int")
    return buckets
