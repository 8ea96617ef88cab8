"""Compress vectors into short codes, finding nearest code words with the help of fixed pivots.

A vector is scaled to integers and cut into equal parts; each part is replaced by the number of
the nearest entry of that part's codebook. The distances from every part to a few fixed pivots are
measured once and stored. In each round only pivots and entries are measured against each other:
the difference of two such distances bounds the distance from part to entry from below, so entries
are tried in the order of their bounds, and those whose bound exceeds the best found are never
evaluated. All evaluated distances are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 6
#: Vectors measured at a time.
ROWS = 4096
#: More than single precision can lose in the difference of two distances, as a share of the largest.
ROUNDING = 1e-6


@dataclass
class CodedVectors:
    """``codes`` has a row per vector: its columns kept, ``code`` (an entry number per part) and ``error``.

    ``codebooks`` has the shape (parts, entries, components of a part).
    """

    codes: DataFrame
    codebooks: np.ndarray


def squared_gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1]))


def choose_pivots(codebook: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each is the farthest from those before it."""
    chosen = [0]
    gaps = squared_gaps(codebook, codebook)
    while len(chosen) < min(count, len(codebook)):
        chosen.append(int(gaps[:, chosen].min(axis=1).argmax()))
    return codebook[chosen]


def nearest_entries(
    part: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of every row (the lower number on a tie), its squared distance, and how many were evaluated.

    ``to_pivots`` holds the squared distances from the rows to the pivots.
    """
    near, far = np.sqrt(to_pivots).astype(np.float32), np.sqrt(squared_gaps(pivots, codebook)).astype(np.float32)
    slack = ROUNDING * max(near.max(), far.max())
    bound = np.abs(near[:, :1] - far[:1])
    for p in range(1, len(pivots)):
        np.maximum(bound, np.abs(near[:, p : p + 1] - far[p]), out=bound)
    rows = np.arange(len(part))
    entry = bound.argmin(axis=1)
    best = ((part - codebook[entry]) ** 2).sum(axis=1)
    bound[rows, entry] = np.inf
    evaluated, unsettled = len(part), rows
    while len(unsettled):
        # The entry with the next lowest bound; a row is settled once that exceeds its best distance.
        tried = bound[unsettled].argmin(axis=1)
        left = bound[unsettled, tried] <= np.sqrt(best[unsettled]) + slack
        unsettled, tried = unsettled[left], tried[left]
        gap = ((part[unsettled] - codebook[tried]) ** 2).sum(axis=1)
        better = (gap < best[unsettled]) | ((gap == best[unsettled]) & (tried < entry[unsettled]))
        entry[unsettled[better]], best[unsettled[better]] = tried[better], gap[better]
        bound[unsettled, tried] = np.inf
        evaluated += len(unsettled)
    return entry, best, evaluated


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _measured(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Replace ``embedding`` by ``part_values`` and the squared distances of its parts to their pivots."""

    @F.arrow_udf("struct<part_values: array<bigint>, pivot_gaps: array<bigint>>")
    def measure(rows: pa.Array) -> pa.Array:
        values = np.floor(_rows(rows).astype(np.float64) * scale).astype(np.int64)
        parts = np.split(values, len(pivots), axis=1)
        gaps = np.concatenate([squared_gaps(part, own) for part, own in zip(parts, pivots)], axis=1)
        lists = [pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.int64())) for x in (values, gaps)]
        return pa.StructArray.from_arrays(lists, ["part_values", "pivot_gaps"])

    others = [c for c in vectors.columns if c != "embedding"]
    return vectors.withColumn("embedding", measure("embedding")).select(*others, "embedding.*")


def _assigned(values: np.ndarray, gaps: np.ndarray, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their nearest entries and squared distances."""
    parts, to_pivots = np.split(values, len(codebooks), axis=1), np.split(gaps, len(codebooks), axis=1)
    for own, near, codebook, chosen in zip(parts, to_pivots, codebooks, pivots):
        found = [nearest_entries(own[i : i + ROWS], near[i : i + ROWS], codebook, chosen)[:2] for i in range(0, len(own), ROWS)]
        yield own, np.concatenate([entry for entry, _ in found]), np.concatenate([best for _, best in found])


def _moved_entries(measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of the parts nearest to it, rounded down; unused ones stay.

    Each task sends one row of sums per entry, so what is shuffled and collected depends on the
    codebooks' size alone.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if len(batch):
                for p, (own, entry, _) in enumerate(_assigned(_rows(batch["part_values"]), _rows(batch["pivot_gaps"]), codebooks, pivots)):
                    np.add.at(sums[p], entry, own)
                    held[p] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(held)
        columns = [part, entry, held[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["part", "entry", "held", *(f"total_{i}" for i in range(width))]
    sums = measured.select("part_values", "pivot_gaps").mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
    moved = codebooks.copy()
    # Sums of many large components may pass 64 bits.
    for part, entry, held, *total in sums.groupBy("part", "entry").agg(*(F.sum(F.col(n).cast("decimal(38,0)")) for n in names[2:])).collect():
        moved[part, entry] = [int(t) // int(held) for t in total]
    return moved


def code_vectors(
    vectors: DataFrame,
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> CodedVectors:
    """Learn codebooks from all vectors and replace every vector by its code.

    Components become ``floor(scale * x)``. Each part's codebook starts as that part of the vectors
    with the smallest ``vec_id`` (with fewer vectors it is shorter) and moves ``rounds`` times to the
    means of its parts. Returns ``vec_id``, the columns named in ``keep``, ``code`` (BINARY, a byte per
    part) and ``error``, the squared distance between the scaled vector and its code.

    Left out are vectors that are null, empty, or hold null or non-finite components; those whose length
    is not the most common one, or can't be cut into equal parts; and those with components so large that
    squared distances pass 64 bits. Rows that repeat a ``vec_id`` are vectors of their own, and those
    without one come last in that order. An empty table gives no codes and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code holds a byte per part, so a codebook has at most 256 entries")
    vectors = vectors.select("vec_id", "embedding", *keep)
    finite = vectors.where(F.forall("embedding", lambda x: F.abs(x) < float("inf")) & (F.size("embedding") % parts == 0) & (F.size("embedding") > 0))
    common = finite.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    largest = 2**30.5 / length**0.5 / scale
    usable = vectors.where((F.size("embedding") == length) & F.forall("embedding", lambda x: F.abs(x) <= largest))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    start = np.floor(np.array([r[0] for r in first], np.float64).reshape(len(first), length) * scale).astype(np.int64)
    codebooks = start.reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if not first:
        none = usable.select("vec_id", *keep, F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return CodedVectors(none, codebooks)
    pivots = np.array([choose_pivots(codebook, PIVOTS) for codebook in codebooks])
    measured = stored(_measured(usable, pivots, scale))
    for _ in range(rounds):
        codebooks = _moved_entries(measured, codebooks, pivots)

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def encode(values: pa.Array, gaps: pa.Array) -> pa.Array:
        found = [(entry, best) for _, entry, best in _assigned(_rows(values), _rows(gaps), codebooks, pivots)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        errors = np.sum([best for _, best in found], axis=0)
        return pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    codes = measured.withColumn("coded", encode("part_values", "pivot_gaps"))
    return CodedVectors(codes.select("vec_id", *keep, "coded.*"), codebooks)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every embedding in 16 bytes; its error, its label's total error, and a digest of the codebooks."""
    coded = code_vectors(read_table(spark, data_dir, "embeddings"), keep=("label",))
    codes = stored(coded.codes)
    of_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
