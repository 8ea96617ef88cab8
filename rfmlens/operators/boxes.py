"""Groups of points as trees of tight boxes, so that most pairs of groups are settled without distances.

A group with many points is split at the middle of its box, again and again, until every leaf holds
few. For two boxes, the nearest and the farthest that two of their points can be apart are known
without looking at the points. Only pairs of boxes that a given distance cuts through are split
further, and only pairs of leaves are compared point by point, a bounded number at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.session import settled

LEAF_POINTS = 512
#: Pairs of leaves that Python holds at a time; a pair takes up to 28 kB for three features.
HELD_PAIRS = 256


@dataclass
class BoxTree:
    """Boxes of groups of points.

    ``nodes`` (keys, path, lo, hi, weight, leaf) holds every box; the path of a group's first box is
    empty, and each split adds a digit. ``leaves`` (keys, path, at, weights) holds the points of each
    leaf, and ``points`` the given rows with the ``path`` of their leaf.
    """

    keys: list[str]
    nodes: DataFrame
    leaves: DataFrame
    points: DataFrame


def distance(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def grow_trees(points: DataFrame, keys: list[str], axes: list[str]) -> BoxTree:
    """Split every group of ``points`` (distinct places with a ``weight``) until leaves hold ``LEAF_POINTS`` at most.

    Each round of splits aggregates all groups at once; only boxes still too full are split again.
    """
    placed, levels = points.withColumn("path", F.lit("")), []
    where = [*keys, "path"]
    growing = placed
    while True:
        boxes = growing.groupBy(*where).agg(
            F.array(*[F.min(x) for x in axes]).alias("lo"),
            F.array(*[F.max(x) for x in axes]).alias("hi"),
            F.sum("weight").alias("weight"),
            (F.count("*") <= LEAF_POINTS).alias("leaf"),
        )
        levels.append(settled(boxes))
        full = levels[-1].where("not leaf").select(*where, "lo", "hi")
        if full.isEmpty():
            break
        # The upper end of a box always goes up, so every split parts at least two points.
        digit = F.concat(*[
            F.when((F.col(x) > (F.col("lo")[i] + F.col("hi")[i]) / 2) | ((F.col(x) == F.col("hi")[i]) & (F.col("lo")[i] < F.col("hi")[i])), "1").otherwise("0")
            for i, x in enumerate(axes)
        ])
        path = F.when(F.col("lo").isNull(), F.col("path")).otherwise(F.concat("path", F.conv(digit, 2, 10)))
        placed = settled(placed.join(full, where, "left").select(*points.columns, path.alias("path")))
        growing = placed.where(F.length("path") == len(levels))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    packed = F.collect_list(F.struct(F.array(*axes).alias("at"), "weight"))
    leaves = placed.groupBy(*where).agg(packed.alias("packed")).select(*where, F.flatten("packed.at").alias("at"), F.col("packed.weight").alias("weights"))
    return BoxTree(keys, nodes, settled(leaves), placed)


def boxed(nodes: DataFrame, side: str, keys: list[str]) -> DataFrame:
    """Nodes as one side of a pair: ``<key>_<side>``, ``path_<side>`` and the box as ``box_<side>``; shared keys stay."""
    return nodes.select(
        *[F.col(k).alias(f"{k}_{side}") for k in keys],
        *[k for k in nodes.columns if k not in (*keys, "path", "child", "lo", "hi", "weight", "leaf")],
        F.col("path").alias(f"path_{side}"),
        F.struct(*(["child"] if "child" in nodes.columns else []), "lo", "hi", "weight", "leaf").alias(f"box_{side}"),
    )


def nearest_gap(dimensions: int) -> Column:
    """The least distance that points of ``box_a`` and ``box_b`` can have."""
    a, b = F.col("box_a"), F.col("box_b")
    return distance([F.greatest(F.lit(0.0), b["lo"][i] - a["hi"][i], a["lo"][i] - b["hi"][i]) for i in range(dimensions)], [F.lit(0.0)] * dimensions)


def farthest_gap(dimensions: int) -> Column:
    """The greatest distance that points of ``box_a`` and ``box_b`` can have."""
    a, b = F.col("box_a"), F.col("box_b")
    return distance([F.greatest(b["hi"][i] - a["lo"][i], a["hi"][i] - b["lo"][i]) for i in range(dimensions)], [F.lit(0.0)] * dimensions)


def near_weights(dimensions: int):
    """A function of two packed leaves and a radius: for each point of the first, the weight within it in the second."""

    @F.arrow_udf("array<bigint>")
    def near(a: pa.Array, b: pa.Array, weights: pa.Array, radius: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for here, there, weight, limit in zip(a, b, weights, radius.to_pylist()):
            x = here.values.to_numpy().reshape(-1, dimensions)
            y = there.values.to_numpy().reshape(-1, dimensions)
            squares = 0.0
            for i in range(dimensions):
                gap = x[:, i, None] - y[None, :, i]
                squares = squares + gap * gap
            found.append((np.sqrt(squares) <= limit) @ weight.values.to_numpy())
            ends.append(ends[-1] + len(x))
        flat = np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return near


def compared_leaves(pairs: DataFrame, tree: BoxTree, shared: list[str], dimensions: int, radius: Column) -> DataFrame:
    """Add ``near`` to pairs of leaves: for each point of side a, in packed order, the weight of side b within the radius."""
    own = [k for k in tree.keys if k not in shared]
    for side in ("a", "b"):
        leaf = tree.leaves.select(*shared, *[F.col(k).alias(f"{k}_{side}") for k in own], F.col("path").alias(f"path_{side}"), F.col("at").alias(f"at_{side}"), F.col("weights").alias(f"weights_{side}"))
        pairs = pairs.join(leaf, [*shared, *[f"{k}_{side}" for k in own], f"path_{side}"])
    return pairs.withColumn("near", near_weights(dimensions)("at_a", "at_b", "weights_b", radius)).drop("at_b", "weights_a", "weights_b")


def split_pairs(pairs: DataFrame, tree: BoxTree, shared: list[str]) -> DataFrame:
    """Every pair of boxes replaced by the pairs of the boxes inside them; a leaf stays whole."""
    own = [k for k in tree.keys if k not in shared]
    inner = tree.nodes.withColumn("child", F.col("path")).withColumn("path", F.expr("substring(path, 1, length(path) - 1)")).where("child <> ''")
    inside = inner.unionByName(tree.nodes.where("leaf").withColumn("child", F.col("path")))
    for side in ("a", "b"):
        pairs = pairs.drop(f"box_{side}").join(boxed(inside, side, own), [*shared, *[f"{k}_{side}" for k in own], f"path_{side}"])
        pairs = pairs.withColumn(f"path_{side}", F.col(f"box_{side}.child"))
    return pairs
