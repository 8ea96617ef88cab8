"""Group documents whose word shingles overlap, by fast similarity sketches and exact checks.

A sketch throws a document's shingles into bins in rounds until every bin is filled, so
two sketches agree in a bin with the probability of the sets' Jaccard similarity, with
strong concentration. Bands of bins propose documents that may belong together; inside
such a candidate group every pair is confirmed on the full shingle sets, in bounded
blocks that return only a spanning forest of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import connected_components, grouped_rows, read_table, slices, stored
from rfmlens.llm.shingles import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: A pair at similarity 0.8 shares no band with probability (1 - 0.8^6)^32, under 1 in 10,000.
BANDS, BAND_BINS = 32, 6
#: Documents and shingles on one side of a block of comparisons.
BLOCK_DOCS, BLOCK_SHINGLES = 200, 400_000
#: Shingles in up to this many documents are counted pair by pair, others by matrix products.
RARE = 8

_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, 2 * BANDS * BAND_BINS, np.uint64)
_BINS = np.random.default_rng(11).integers(0, 1 << 63, BAND_BINS, np.uint64) * np.uint64(2) + np.uint64(1)


def similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per set.

    In round i < bins every shingle lands in a hashed bin with a value that grows with i;
    in later rounds all shingles go to bin i - bins, which fills what chance left empty.
    A bin keeps its smallest value. Sets with all bins filled sit out the remaining rounds.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full((len(sets), bins), empty)
    flat = sketch.reshape(-1)
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * bins):
        if not len(shingles):
            break
        value = mix(shingles + _SEEDS[i])
        place = (((value >> np.uint64(48)) * np.uint64(bins)) >> np.uint64(16)).astype(np.int64) if i < bins else i - bins
        value = (value & np.uint64((1 << 48) - 1)) | np.uint64(i << 48)
        np.minimum.at(flat, owner * bins + place, value)
        open_ = (sketch == empty).any(axis=1)[owner]
        if not open_.all():
            shingles, owner = shingles[open_], owner[open_]
    return sketch


def _features(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part["text"].to_pylist(), words)
            sketch = similarity_sketches(sets, BANDS * BAND_BINS).reshape(len(sets), BANDS, BAND_BINS)
            band = mix((sketch * _BINS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([b if len(s) else None for s, b in zip(sets, band)], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common, as a square matrix."""
    size = len(sets)
    common = np.zeros((size, size), np.int64)
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    run = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    held_by = np.bincount(run)[run]
    rare, often = np.flatnonzero((held_by > 1) & (held_by <= RARE)), np.flatnonzero(held_by > RARE)
    for shift in range(1, RARE):
        left, right = rare[:-shift], rare[shift:]
        same = run[left] == run[right]
        common += np.bincount(owner[left[same]] * size + owner[right[same]], minlength=size * size).reshape(size, size)
    common += common.T
    column = np.unique(run[often], return_inverse=True)[1]
    edges = np.searchsorted(column, np.arange(0, column.max(initial=-1) + 4097, 4096))
    for a, b in zip(edges[:-1], edges[1:]):
        holds = np.zeros((size, 4096), np.float32)
        holds[owner[often[a:b]], column[a:b] % 4096] = 1
        common += (holds @ holds.T).astype(np.int64)
    return common


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges (member, root) that connect what a symmetric boolean matrix links."""
    waiting = linked.any(axis=1)
    while waiting.any():
        root = int(waiting.argmax())
        waiting[root] = False
        frontier = np.array([root])
        while len(frontier):
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & waiting)
            waiting[frontier] = False
            for member in frontier.tolist():
                yield member, root


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows in grouped_rows(batches, ["candidates", "low_block", "high_block"]):
        ids = rows["doc_id"].to_pylist()
        sets = shingle_sets(rows["text"].to_pylist(), words)
        common = shared_shingles(sets)
        size = np.array([len(s) for s in sets])
        linked = (100 * common >= percent * (size[:, None] + size - common)) & (common > 0)
        np.fill_diagonal(linked, False)
        edges = [(ids[a], ids[b]) for a, b in forest(linked)]
        if edges:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Connect documents whose sets of word shingles have a Jaccard similarity of the given percentage or more.

    Returns for every input row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links) and ``kept`` (whether it is that document). Texts that are
    null or hold no words link with nothing. Rows repeating a ``doc_id`` count as one document.
    A row without ``doc_id`` links with nothing, has no component and is kept. Other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    features = stored(
        texts.mapInArrow(
            lambda b: _features(b, shingle_words), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
        )
    )
    classes = (
        features.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    )
    links = _links(texts, stored(classes), shingle_words, similarity_percent)
    components = connected_components(links)
    named = (
        classes.select("set_key", "node")
        .join(components, "node", "left")
        .select("set_key", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        features.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _links(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links between documents of different shingle sets, as spanning edges."""
    bands = classes.select("node", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    proposed = bands.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    groups = connected_components(proposed).withColumnRenamed("component", "candidates")
    members = groups.join(classes.select("node", "n_shingles"), "node")
    blocks = members.groupBy("candidates").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "candidates").select(F.col("node").alias("doc_id"), "candidates", "blocks", own.alias("own"))
    with_text = texts.join(placed.hint("shuffle_hash"), "doc_id")
    compared = with_text.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id",
        "text",
        "candidates",
        F.least("own", "other").alias("low_block"),
        F.greatest("own", "other").alias("high_block"),
    )
    keys = ["candidates", "low_block", "high_block"]
    return (
        compared.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda b: _confirm(b, words, percent), "a bigint, b bigint")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by runs of four words, at a similarity of 0.8 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
