"""Remove long word passages that an earlier document already holds, by de Bruijn compaction.

Every run of 50 words is an edge between its first and its last 49 words. Equal edges
meet in one partition, where each learns its source, the first place it occurs at. While a document
follows a path without branches, the source moves on word by word, so such edges compact into
one span that names where its words came from.

Most text is unique. Each edge therefore carries a seed, the smallest hash of the short runs
inside it; equal edges have equal seeds, and only edges whose seed occurs in several documents
are built at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, slices, stored
from rfmlens.llm.shingles import mix, run_hashes, word_hashes

PASSAGE_WORDS = 50
SEED_WORDS = 25


def edge_seeds(words: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash among the short runs inside every run of ``length`` words."""
    least = run_hashes(words, min(SEED_WORDS, length))
    window, covered = length - min(SEED_WORDS, length) + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        covered += step
    return least


def _texts_words(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    words, first = word_hashes(part["text"].to_pylist(), lower=False)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield words[a:b]


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            seeds = [np.unique(edge_seeds(words, length)).view(np.int64) for words in _texts_words(part)]
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(seeds, pa.list_(pa.int64()))], ["doc_id", "seeds"])


def _edges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = []
            for doc_id, words, seeds in zip(part["doc_id"].to_pylist(), _texts_words(part), part["seeds"]):
                shared = np.sort(seeds.values.to_numpy().view(np.uint64))
                own = edge_seeds(words, length)
                at = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, own), len(shared) - 1)] == own)
                edge, check = run_hashes(words, length)[at], run_hashes(mix(words), length)[at]
                found.append((edge.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32), np.full(len(at), doc_id), at))
            edge, check, doc_id, at = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(edge), pa.array(check), pa.array(doc_id, pa.int64()), pa.array(at, pa.int32())], ["edge", "check", "doc_id", "at"]
            )


def repeated_spans(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Spans of whole-text words that repeat runs of ``length`` words of documents with a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` (word number), ``n_words``, and the source's ``source_doc`` and
    ``source_start``. Spans of one document may overlap where one source ends and another begins.
    """
    seeds = stored(docs.where("doc_id is not null").mapInArrow(lambda b: _seeds(b, length), "doc_id bigint, seeds array<bigint>"))
    each = seeds.select("doc_id", F.explode("seeds").alias("seed"))
    shared = each.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("seed")
    suspects = stored(each.join(shared, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")))
    edges = docs.join(suspects.hint("shuffle_hash"), "doc_id").mapInArrow(
        lambda b: _edges(b, length), "edge bigint, check int, doc_id bigint, at int"
    )
    places = Window.partitionBy("edge", "check").orderBy("doc_id", "at").rowsBetween(Window.unboundedPreceding, 0)
    repeats = edges.withColumn("source", F.first(F.struct("doc_id", "at")).over(places)).where("source.doc_id < doc_id")
    repeats = repeats.select("doc_id", "at", F.col("source.doc_id").alias("source_doc"), F.col("source.at").alias("source_at"))
    in_order = Window.partitionBy("doc_id").orderBy("at", "source_doc", "source_at")
    follows = (
        (F.col("at") == F.lag("at").over(in_order) + 1)
        & (F.col("source_doc") == F.lag("source_doc").over(in_order))
        & (F.col("source_at") == F.lag("source_at").over(in_order) + 1)
    )
    branch = F.when(follows, 0).otherwise(1)
    paths = repeats.withColumn("branch", branch).withColumn("path", F.sum("branch").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return paths.groupBy("doc_id", "path").agg(
        F.min("at").alias("start"),
        (F.count("*") + length - 1).cast("int").alias("n_words"),
        F.min("source_doc").alias("source_doc"),
        F.min("source_at").alias("source_start"),
    )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts, removed, texts = [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["start"] : span["start"] + span["n_words"]] = False
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the words that lie in a passage of an earlier document.

    Words are runs of characters other than space and the controls tab to carriage return.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by
    single spaces. A null text has no words. Rows repeating a ``doc_id`` don't repeat each other;
    a row without ``doc_id`` is neither a source nor changed. Other columns are ignored; an empty
    table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    known = docs.where("doc_id is not null").join(spans, "doc_id", "left")
    nameless = docs.where("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return known.unionByName(nameless).mapInArrow(_without_spans, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document holds from all documents."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
