"""DBSCAN over a few standardised features as Spark joins, aggregates and iterations.

Customers at the same place are one spot, and spots fall into cells whose points all lie within eps
of each other (Gan and Tao, SIGMOD 2015). That leaves little to measure:

1. In a dense cell, one with as many customers as the largest ``min_samples``, everyone is core.
   Only spots of the other cells look for neighbours, and a cell holds few of those.
2. Two dense cells are linked if any of their points are within eps. For most that are, their
   outermost points show it. Only cells that no chain of links connects yet are compared further, by
   trees of tight boxes (``rfmlens.operators.boxes``).
3. Clusters are connected components of the graph of core cells, found by min-label propagation with
   pointer jumping; every grid setting runs in the same iterations.
4. Components are numbered by their smallest core customer number; a border point joins the
   lowest-numbered cluster it reaches; the rest are noise (-1).

``core_points`` needs every neighbour counted. The same trees add boxes that lie wholly within eps as
one number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators import boxes
from rfmlens.session import arrow_batches, settled

EPS_GRID = [0.3, 0.5, 0.7, 1.0, 1.5]
MIN_SAMPLES_GRID = [3, 5, 10, 15]
CELL_BITS = 21
#: Cells a neighbour can be away on one axis, for up to three features.
REACH = 2
#: Cells are this much smaller than eps allows, so that rounding never puts points farther apart into one.
SHRINK = 1 - 1e-9
#: Edges between cells that a task holds while it contracts them.
HELD_EDGES = 1_000_000


def _axes(count: int) -> list[str]:
    if count > 3:
        raise ValueError("grid DBSCAN supports up to three features")
    return [f"x{i}" for i in range(count)]


def _spots(z: DataFrame, features: list[str], id_col: str) -> DataFrame:
    """Distinct places with their smallest customer (``id``) and how many are there (``weight``)."""
    at = [F.col(f).cast("double").alias(x) for f, x in zip(features, _axes(len(features)))]
    return z.groupBy(*at).agg(F.min(id_col).cast("bigint").alias("id"), F.count("*").alias("weight"))


def _in_cells(spots: DataFrame, axes: list[str], eps_list: list[float]) -> DataFrame:
    """Every spot once per eps (``e`` numbers them), with its cell packed into one BIGINT."""
    cell = F.lit(0).cast("bigint")
    for x in axes:
        place = F.floor(F.col(x) / (F.col("eps") / math.sqrt(len(axes)) * SHRINK)).cast("bigint")
        cell = F.shiftleft(cell, CELL_BITS).bitwiseOR(place + (1 << (CELL_BITS - 1)))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("e"), F.lit(float(eps)).alias("eps")) for i, eps in enumerate(eps_list)]))
    return spots.withColumn("_at", each).select("*", "_at.*").withColumn("cell", cell).drop("_at")


def _around(dimensions: int) -> list[int]:
    """What to add to a packed cell to get each cell that can hold neighbours of its points, but for itself."""
    steps = itertools.product(range(-REACH, REACH + 1), repeat=dimensions)
    packed = [sum(step << (CELL_BITS * i) for i, step in enumerate(reversed(offsets))) for offsets in steps]
    return [delta for delta in packed if delta]


def _neighbouring(cell: Column, deltas: list[int]) -> Column:
    return F.explode(F.transform(F.array(*[F.lit(d).cast("bigint") for d in deltas]), lambda d: cell + d))


def _pairs_of_cells(tree: boxes.BoxTree, deltas: list[int], dimensions: int) -> DataFrame:
    """First boxes of all cells that lie ``deltas`` apart and near enough to hold neighbours."""
    roots = tree.nodes.where("path = ''")
    a = boxes.boxed(roots, "a", ["cell"]).withColumn("cell_b", _neighbouring(F.col("cell_a"), deltas))
    return a.join(boxes.boxed(roots, "b", ["cell"]), ["e", "eps", "cell_b"])


def _unconnected(pairs: DataFrame, linked: DataFrame) -> DataFrame:
    """The pairs of cells that no chain of links found so far connects; one link more between others tells nothing new."""
    stars = _in_stars(linked.select(F.col("e").alias("setting"), F.col("cell_a").alias("src"), F.col("cell_b").alias("dst")))
    first = settled(stars.groupBy(F.col("setting").alias("e"), "src").agg(F.min("dst").alias("first")))
    for side in ("a", "b"):
        pairs = pairs.join(first.select("e", F.col("src").alias(f"cell_{side}"), F.col("first").alias(f"first_{side}")), ["e", f"cell_{side}"], "left")
    apart = F.coalesce("first_a", "cell_a") != F.coalesce("first_b", "cell_b")
    return pairs.where(apart).drop("first_a", "first_b")


def _linked_by_outermost(spots: DataFrame, axes: list[str]) -> DataFrame:
    """Pairs of cells near enough to hold neighbours, and whether the outermost points of both (``linked``) already are."""
    d = len(axes)
    at = [F.struct(x, *[y for y in axes if y != x]) for x in axes]
    outermost = [F.array(*[end[x] for x in axes]) for point in at for end in (F.min(point), F.max(point))]
    box = F.struct(F.array(*[F.min(x) for x in axes]).alias("lo"), F.array(*[F.max(x) for x in axes]).alias("hi"), F.array(*outermost).alias("ends"))
    cells = settled(spots.groupBy("e", "eps", "cell").agg(box.alias("box")))
    own = cells.select("e", "eps", F.col("cell").alias("cell_a"), F.col("box").alias("box_a"))
    own = own.withColumn("cell_b", _neighbouring(F.col("cell_a"), [delta for delta in _around(d) if delta > 0]))
    pairs = own.join(cells.select("e", F.col("cell").alias("cell_b"), F.col("box").alias("box_b")), ["e", "cell_b"])

    def near(p: Column, q: Column) -> Column:
        return boxes.distance([p[i] for i in range(d)], [q[i] for i in range(d)]) <= F.col("eps")

    linked = F.exists("box_a.ends", lambda p: F.exists("box_b.ends", lambda q: near(p, q)))
    return pairs.where(boxes.nearest_gap(d) <= F.col("eps")).select("e", "cell_a", "cell_b", linked.alias("linked"))


def _linked_dense_cells(spots: DataFrame, axes: list[str]) -> DataFrame:
    """(e, cell, other): links between cells that hold two points within eps, enough to connect all that are connected.

    Most neighbours are linked by their outermost points. Trees are grown only for cells that those links leave apart.
    """
    known = settled(_linked_by_outermost(spots, axes))
    linked = known.where("linked").drop("linked")
    apart = settled(_unconnected(known.where("not linked").drop("linked"), linked))
    if not apart.isEmpty():
        asked = apart.select("e", F.explode(F.array("cell_a", "cell_b")).alias("cell")).distinct()
        linked = _linked_by_trees(spots.join(asked, ["e", "cell"], "left_semi"), axes, apart, linked)
    return linked.select("e", F.col("cell_a").alias("cell"), F.col("cell_b").alias("other"))


def _linked_by_trees(spots: DataFrame, axes: list[str], apart: DataFrame, linked: DataFrame) -> DataFrame:
    """The links and those found between the cells that are ``apart``, until every such pair is connected or too far."""
    tree = boxes.grow_trees(spots, ["e", "eps", "cell"], axes)
    shared, d = ["e", "eps"], len(axes)
    pairs = _pairs_of_cells(tree, [delta for delta in _around(d) if delta > 0], d).join(apart, ["e", "cell_a", "cell_b"], "left_semi")
    while True:
        measured = pairs.where(boxes.nearest_gap(d) <= F.col("eps")).withColumn("within", boxes.farthest_gap(d) <= F.col("eps"))
        measured = settled(measured.withColumn("within", F.max("within").over(Window.partitionBy("e", "cell_a", "cell_b"))))
        leaves = F.col("box_a.leaf") & F.col("box_b.leaf")
        compared = boxes.compared_leaves(measured.where(~F.col("within") & leaves), tree, shared, d, F.col("eps"))
        found = measured.where("within").unionByName(compared.where(F.exists("near", lambda n: n > 0)), allowMissingColumns=True)
        with arrow_batches(spots.sparkSession, boxes.HELD_PAIRS):
            found = settled(found.select("e", "cell_a", "cell_b").distinct())
        linked = linked.unionByName(found)
        unsettled = settled(_unconnected(measured.where(~leaves).drop("within"), linked))
        if unsettled.isEmpty():
            return linked
        pairs = boxes.split_pairs(unsettled, tree, shared)


def _neighbours_of_sparse(spots: DataFrame, axes: list[str]) -> DataFrame:
    """For each spot of a sparse cell and each other cell: customers within eps, and the spots if that cell is sparse too.

    Spots stream past the few of a sparse cell in a join; what is kept is a row per spot and cell.
    """
    d = len(axes)
    cells = settled(spots.groupBy("e", "eps", "cell", "dense").agg(F.array(*[F.min(x) for x in axes]).alias("lo"), F.array(*[F.max(x) for x in axes]).alias("hi")))
    own = cells.where("not dense").select("e", "eps", "cell", F.struct("lo", "hi").alias("box_a")).withColumn("other", _neighbouring(F.col("cell"), _around(d)))
    there = cells.select("e", F.col("cell").alias("other"), F.struct("lo", "hi").alias("box_b"))
    pairs = own.join(there, ["e", "other"]).where(boxes.nearest_gap(d) <= F.col("eps")).select("e", "eps", "cell", "other")
    sparse = spots.where("not dense").select("e", "id", "cell", *[F.col(x).alias(f"own_{x}") for x in axes])
    near = spots.select("e", F.col("cell").alias("other"), *axes, "weight", F.when(~F.col("dense"), F.col("id")).alias("near_id"))
    close = boxes.distance([F.col(f"own_{x}") for x in axes], [F.col(x) for x in axes]) <= F.col("eps")
    return pairs.join(sparse, ["e", "cell"]).join(near, ["e", "other"]).where(close).groupBy("e", "id", "cell", "other").agg(
        F.sum("weight").alias("held"), F.collect_list("near_id").alias("near_ids")
    )


def _core_levels_and_links(spots: DataFrame, axes: list[str], most: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What every ``min_samples`` up to ``most`` needs to know.

    Returns the spots with ``level``, their neighbours counted up to ``most``; links (e, cell, other, level),
    where ``level`` is the largest ``min_samples`` for which two core points link the cells; and reach (e, id,
    other, level), the largest for which a spot of a sparse cell has a core point of that cell within eps.
    """
    held = spots.groupBy("e", "cell").agg(F.sum("weight").alias("in_cell"))
    spots = settled(spots.join(held, ["e", "cell"]).withColumn("dense", F.col("in_cell") >= most))
    near = settled(_neighbours_of_sparse(spots, axes))
    around = near.groupBy("e", "id").agg(F.sum("held").alias("around"))
    level = F.least(F.col("in_cell") + F.coalesce("around", F.lit(0)), F.lit(most))
    levels = settled(spots.join(around, ["e", "id"], "left").select("e", "id", "cell", "dense", level.alias("level")))
    sparse = levels.where("not dense")
    # A cell without listed spots is dense: all of its points are core.
    pairs = near.select("e", "id", "cell", "other", F.explode_outer("near_ids").alias("near_id"))
    pairs = pairs.join(sparse.select("e", "id", F.col("level").alias("own")), ["e", "id"])
    pairs = pairs.join(sparse.select("e", F.col("id").alias("near_id"), F.col("level").alias("their")), ["e", "near_id"], "left")
    pairs = settled(pairs.withColumn("their", F.coalesce("their", F.lit(most))))
    in_own = sparse.groupBy("e", "cell").agg(F.max("level").alias("level"))
    reach = pairs.groupBy("e", "id", "other").agg(F.max("their").alias("level")).unionByName(
        sparse.select("e", "id", "cell").join(in_own, ["e", "cell"]).select("e", "id", F.col("cell").alias("other"), "level")
    )
    links = pairs.groupBy("e", "cell", "other").agg(F.max(F.least("own", "their")).alias("level"))
    dense = _linked_dense_cells(spots.where("dense").drop("in_cell", "dense"), axes).withColumn("level", F.lit(most).cast("bigint"))
    return levels, links.unionByName(dense), reach


def _contracted(setting: np.ndarray, src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One edge from every vertex to the smallest vertex that these edges connect it with."""
    ends = np.empty(2 * len(src), [("setting", np.int32), ("v", np.int64)])
    ends["setting"], ends["v"] = np.tile(setting, 2), np.concatenate([src, dst])
    vertices, place = np.unique(ends, return_inverse=True)
    a, b = np.split(place, 2)
    smallest = np.arange(len(vertices))
    while True:
        low, after = np.minimum(smallest[a], smallest[b]), smallest.copy()
        np.minimum.at(after, smallest[a], low)
        np.minimum.at(after, smallest[b], low)
        after = after[after]
        if (after == smallest).all():
            linked = np.flatnonzero(smallest != np.arange(len(vertices)))
            return vertices["setting"][linked], vertices["v"][linked], vertices["v"][smallest[linked]]
        smallest = after


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the edges of a task as they come, holding ``HELD_EDGES`` or a few more at most."""
    names = ["setting", "src", "dst"]
    held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        held = _contracted(*(np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(held, names)))
        if len(held[0]) > HELD_EDGES:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)
            held = [c[:0] for c in held]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)


def _in_stars(edges: DataFrame) -> DataFrame:
    """The edges contracted to stars inside tasks, before and after those of a setting meet.

    That leaves an edge per vertex, or a few where a setting has very many.
    """
    for _ in range(2):
        edges = edges.mapInArrow(_stars, "setting int, src bigint, dst bigint").repartition("setting")
    return edges


def _components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(setting, v, comp): the smallest vertex id of each vertex's connected component.

    Edges are contracted to stars first, so labels have a short way to go.
    """
    edges = _in_stars(edges)
    edges = settled(edges.unionByName(edges.select("setting", F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = settled(vertices.select("setting", "v", F.col("v").alias("comp")))
    while True:
        nbr = edges.join(labels.withColumnRenamed("v", "dst").withColumnRenamed("comp", "_nc"), ["setting", "dst"]) \
            .groupBy("setting", F.col("src").alias("v")).agg(F.min("_nc").alias("_nmin"))
        step = labels.join(nbr, ["setting", "v"], "left").select(
            "setting", "v", F.least("comp", F.coalesce("_nmin", "comp")).alias("comp")
        )
        jump = step.join(
            step.select("setting", F.col("v").alias("comp"), F.col("comp").alias("_jc")), ["setting", "comp"], "left"
        ).select("setting", "v", F.least("comp", F.coalesce("_jc", "comp")).alias("comp"))
        jump = settled(jump)
        changed = jump.join(labels.withColumnRenamed("comp", "_old"), ["setting", "v"]) \
            .where(F.col("comp") != F.col("_old")).limit(1).count()
        labels = jump
        if changed == 0:
            return labels


def dbscan_grid_labels(z: DataFrame, features: list[str], eps_list: list[float] | None = None,
                       min_samples_list: list[int] | None = None, id_col: str = "customer_id") -> DataFrame:
    """Labels of every (eps, min_samples) setting: (setting, eps, min_samples, customer_id, cluster).

    ``setting`` is the eps-major grid position.
    """
    eps_list, ms_list = eps_list or EPS_GRID, min_samples_list or MIN_SAMPLES_GRID
    axes = _axes(len(features))
    found = settled(_spots(z, features, id_col))
    levels, links, reach = _core_levels_and_links(_in_cells(found, axes, eps_list), axes, max(ms_list))
    grid = [
        F.struct(F.lit(e).alias("e"), F.lit(e * len(ms_list) + m).alias("setting"), F.lit(float(eps)).alias("eps"), F.lit(int(ms)).alias("ms"))
        for e, eps in enumerate(eps_list) for m, ms in enumerate(ms_list)
    ]
    settings = F.explode(F.filter(F.array(*grid), lambda s: s["e"] == F.col("e")))
    at = settled(levels.select("*", settings.alias("s")).select("id", "cell", "s.*", (F.col("level") >= F.col("s.ms")).alias("is_core")))
    core = at.where("is_core")
    edges = links.select("cell", "other", "level", settings.alias("s")).where("level >= s.ms").select("s.setting", F.col("cell").alias("src"), F.col("other").alias("dst"))
    cells = core.groupBy("setting", F.col("cell").alias("v")).agg(F.min("id").alias("first"))
    joined = _components(cells.select("setting", "v"), edges).join(cells, ["setting", "v"])
    numbered = joined.groupBy("setting", "comp").agg(F.min("first").alias("first")).select(
        "setting", "comp", (F.row_number().over(Window.partitionBy("setting").orderBy("first")) - 1).alias("cluster")
    )
    cluster_of = settled(joined.join(numbered, ["setting", "comp"]).select("setting", F.col("v").alias("cell"), "cluster"))
    border = (
        at.where("not is_core").select("e", "id", "setting", "ms").join(reach, ["e", "id"]).where("level >= ms")
        .join(cluster_of.withColumnRenamed("cell", "other"), ["setting", "other"])
        .groupBy("setting", "id").agg(F.min("cluster").alias("reached"))
    )
    own = F.when(F.col("is_core"), F.col("cluster")).otherwise(F.col("reached"))
    of_spot = (
        at.join(cluster_of, ["setting", "cell"], "left").join(border, ["setting", "id"], "left")
        .groupBy("id").agg(F.collect_list(F.struct("setting", "eps", F.col("ms").alias("min_samples"), F.coalesce(own, F.lit(-1)).cast("int").alias("cluster"))).alias("s"))
    )
    return _customers(z, features, found.join(of_spot, "id"), id_col, F.explode("s").alias("s")).select("s.setting", "s.eps", "s.min_samples", id_col, "s.cluster")


def _customers(z: DataFrame, features: list[str], spots: DataFrame, id_col: str, *found: Column) -> DataFrame:
    """Give every customer what was found for its spot."""
    axes = _axes(len(features))
    return z.select(F.col(id_col).cast("bigint").alias(id_col), *[F.col(f).cast("double").alias(x) for f, x in zip(features, axes)]).join(spots, axes).select(id_col, *found)


def dbscan(z: DataFrame, features: list[str], eps: float = 0.7, min_samples: int = 5,
           id_col: str = "customer_id") -> DataFrame:
    """(customer_id, cluster) of one setting; noise is -1."""
    labels = dbscan_grid_labels(z, features, [eps], [min_samples], id_col)
    return labels.select(id_col, "cluster")


def neighbour_counts(spots: DataFrame, axes: list[str], eps: float) -> DataFrame:
    """Spots with ``neighbours``, the customers within eps, those of the spot included.

    A box that lies wholly within eps of another gives all points there its weight at once. Each round
    splits the pairs of boxes that the distance still cuts through; pairs of leaves are measured.
    """
    tree = boxes.grow_trees(_in_cells(spots, axes, [eps]), ["e", "eps", "cell"], axes)
    shared, d = ["e", "eps"], len(axes)
    own_cell = tree.nodes.where("path = ''").select("cell", "path", "weight")
    whole, measured = [own_cell], []
    pairs = _pairs_of_cells(tree, _around(d), d)
    while True:
        pairs = settled(pairs.where(boxes.nearest_gap(d) <= F.col("eps")).withColumn("within", boxes.farthest_gap(d) <= F.col("eps")))
        whole.append(pairs.where("within").select(F.col("cell_a").alias("cell"), F.col("path_a").alias("path"), F.col("box_b.weight").alias("weight")))
        leaves = F.col("box_a.leaf") & F.col("box_b.leaf")
        compared = boxes.compared_leaves(pairs.where(~F.col("within") & leaves), tree, shared, d, F.col("eps"))
        each = F.posexplode("near").alias("i", "weight")
        by_place = compared.select("at_a", each).select(*[F.col("at_a")[F.col("i") * d + i].alias(x) for i, x in enumerate(axes)], "weight").groupBy(*axes)
        with arrow_batches(spots.sparkSession, boxes.HELD_PAIRS):
            measured.append(settled(by_place.agg(F.sum("weight").alias("weight"))))
        unsettled = pairs.where(~F.col("within") & ~leaves).drop("within")
        if unsettled.isEmpty():
            break
        pairs = boxes.split_pairs(unsettled, tree, shared)
    of_box = _united(whole).groupBy("cell", "path").agg(F.sum("weight").alias("weight"))
    boxes_of = F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n)))
    by_box = tree.points.select(*axes, "cell", boxes_of.alias("path")).join(of_box, ["cell", "path"]).select(*axes, "weight")
    return _united([by_box, *measured]).groupBy(*axes).agg(F.sum("weight").alias("neighbours"))


def _united(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.unionByName(other)
    return first


def core_points(z: DataFrame, features: list[str], eps: float = 0.7, min_samples: int = 5,
                id_col: str = "customer_id") -> DataFrame:
    """(customer_id, n_neighbors, is_core) for one eps and min_samples."""
    counted = neighbour_counts(settled(_spots(z, features, id_col)), _axes(len(features)), eps)
    return _customers(z, features, counted, id_col, F.col("neighbours").alias("n_neighbors"), (F.col("neighbours") >= min_samples).alias("is_core"))


def grid_summary(labels: DataFrame) -> DataFrame:
    """(eps, min_samples, grid_pos, n_clusters, n_noise) per setting."""
    return labels.groupBy("setting", "eps", "min_samples").agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
    ).select("eps", "min_samples", F.col("setting").alias("grid_pos"), "n_clusters", "n_noise")
