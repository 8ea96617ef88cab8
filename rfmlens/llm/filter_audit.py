"""Show how quality filters overlap: what each removes alone, after others, and in every order.

Texts are read as bytes in one pass of a small transducer: a table gives the class of each byte,
and each change of class opens or closes a word. The words found go into a hash table that compares
the bytes of words in the same place, so distinct words are counted exactly. Documents then shrink
to one bit per filter, and counts per combination of bits answer for every order of the filters.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, slices
from rfmlens.llm.shingles import SEPARATORS, mix

COUNTS = "struct<words: bigint, distinct_words: bigint, capitals: bigint, code_points: bigint, symbols: bigint>"
SYMBOLS = b"#$%&*|"

#: A byte's class; it is also the state that the byte leads to, in or out of a word.
SPACE, WORD = 0, 1
_STATE = np.full(256, WORD, np.int8)
_STATE[list(SEPARATORS)] = SPACE
#: What is counted when a byte is read: a capital, the first byte of a code point, a symbol.
_CAPITAL = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

#: Bytes of a word that are compared as 8-byte numbers; longer words are compared whole.
SHORT_WORD = 32
_KEPT_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _chunks(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """The first ``SHORT_WORD`` bytes of every word as 8-byte numbers, zero beyond its end.

    ``data`` must reach ``SHORT_WORD`` bytes past the last word.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    columns = []
    for at in range(0, SHORT_WORD, 8):
        column = np.zeros(len(start), np.uint64)
        there = np.flatnonzero(length > at)
        column[there] = eight[start[there] + at] & _KEPT_BYTES[np.minimum(length[there] - at, 8)]
        columns.append(column)
    return columns


def first_occurrences(data: np.ndarray, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words stand in the hash table in the end: one of each distinct word of each owner.

    All words try their places at once. Where several meet, one stays; the others leave if their
    bytes equal its own, and else try the next place.
    """
    chunks = _chunks(data, start, length)
    key = mix(owner.astype(np.uint64) << np.uint64(32) | length.astype(np.uint64))
    for column in chunks:
        key = mix(key ^ column)
    long = length > SHORT_WORD
    for i in np.flatnonzero(long).tolist():
        key[i] ^= np.uint64(hash(data[start[i] : start[i] + length[i]].tobytes()) & 0xFFFFFFFFFFFFFFFF)
    bits = max(4, int(2 * len(start)).bit_length())
    table = np.full(1 << bits, -1, np.int64)
    place = (key >> np.uint64(64 - bits)).astype(np.int64)
    found, waiting = np.zeros(len(start), bool), np.arange(len(start))
    while len(waiting):
        free = table[place] < 0
        table[place[free]] = waiting[free]
        held = table[place]
        found[waiting[held == waiting]] = True
        same = (owner[held] == owner[waiting]) & (length[held] == length[waiting])
        for column in chunks:
            same &= column[held] == column[waiting]
        for i in np.flatnonzero(same & long[waiting] & (held != waiting)).tolist():
            a, b, n = start[held[i]], start[waiting[i]], length[held[i]]
            same[i] = (data[a : a + n] == data[b : b + n]).all()
        waiting, place = waiting[~same], (place[~same] + 1) & (len(table) - 1)
    return found


def _count(texts: pa.Array) -> list[np.ndarray]:
    """The fields of ``COUNTS`` for every text; null counts as empty."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join([*raw, b" " * SHORT_WORD]), np.uint8)
    edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
    state = _STATE[data]
    change = np.diff(state, prepend=np.int8(SPACE))
    start, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    owner = np.searchsorted(edges, start, side="right") - 1
    distinct = first_occurrences(data, start, end - start, owner)
    bytes_of = [np.concatenate([[0], np.cumsum(kind[data])])[edges] for kind in (_CAPITAL, _FIRST_BYTE, _SYMBOL)]
    capitals, firsts, symbols = (np.diff(total) for total in bytes_of)
    # The space put between two texts is no character of either.
    return [np.bincount(owner, minlength=len(raw)), np.bincount(owner[distinct], minlength=len(raw)), capitals, firsts - 1, symbols]


def text_counts(text: Column) -> Column:
    """Words, distinct words, capitals A to Z, code points and symbols of whole texts, as one struct.

    Words are runs of characters other than space and the controls tab to carriage return; they are
    compared as written. Null and empty texts count 0 of everything.
    """

    @F.arrow_udf(COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [_count(part["text"]) for part in slices(batch, "text")] or [[np.zeros(0, np.int64)] * 5]
        columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts)]
        return pa.StructArray.from_arrays(columns, ["words", "distinct_words", "capitals", "code_points", "symbols"])

    return count(text)


#: When a text fails a filter, stated over its counts.
TEXT_FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 3 * code_points",
    "D": "symbols > 0",
}
#: The filter that a document fails if a smaller ``doc_id`` has the same text.
REPEATED_TEXT = "E"

REPORT = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
    unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def failed_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS) -> DataFrame:
    """How many documents of each part fail exactly which filters.

    Returns ``part`` (the ``lang``, empty if null), ``fails`` (bit i: the i-th of ``filters`` is failed;
    the bit after those: the text repeats an earlier one), ``good``, ``toxic`` and ``documents``. A
    document is good or toxic if any row of ``labels`` for its ``doc_id`` says so. Null texts are empty
    ones. A row without ``doc_id`` has no place in the order of documents, so it neither repeats another
    nor is repeated. Rows that share a ``doc_id`` count each; empty tables give no rows.

    Texts don't move: documents are shuffled as digests and bits, first by ``doc_id`` to meet their
    labels, then by digest, where rows that agree in everything else are already added up.
    """
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        text_counts(text).alias("counts"),
    ).select("doc_id", "part", "digest", "counts.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(filters.values())]
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = described.select("doc_id", "part", "digest", sum(bits, F.lit(0)).alias("fails")).join(marks, "doc_id", "left")
    agreeing = ["digest", "part", "fails", "good", "toxic", F.col("doc_id").isNull().alias("unplaced")]
    of_text = (
        marked.fillna(False, ["good", "toxic"])
        .groupBy("doc_id", "digest", "part", "fails", "good", "toxic")
        .agg(F.count("*").alias("documents"))
        .groupBy(*agreeing)
        .agg(F.sum("documents").alias("documents"), F.min(F.struct("doc_id", "documents")).alias("first"))
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("unplaced"), F.col("documents")).when(F.col("first.doc_id") == smallest, F.col("first.documents")).otherwise(0)
    split = F.array(
        F.struct("fails", F.col("originals").alias("documents")),
        F.struct((F.col("fails") + (1 << len(filters))).alias("fails"), (F.col("documents") - F.col("originals")).alias("documents")),
    )
    return (
        of_text.withColumn("originals", originals)
        .select("part", "good", "toxic", F.explode(split).alias("row"))
        .groupBy("part", "row.fails", "good", "toxic")
        .agg(F.sum("row.documents").alias("documents"))
    )


def filter_interactions(failed: DataFrame, names: str) -> DataFrame:
    """Apply the filters in every order and report each step, per part.

    ``failed`` comes from ``failed_filters``, with one letter of ``names`` per bit. A row tells how many
    documents the step keeps and removes, how many failing ones were removed before (``redundant``), how
    many fail no other filter, how many good and toxic ones it removes, and what its filter removes summed
    over all orders (``shapley``; divided by the number of orders, its Shapley value). A group holds at most
    four rows per combination of failed filters, whatever the number of documents.
    """
    orders = ["".join(order) for order in permutations(names)]
    fails = np.arange(1 << len(names))
    bit = np.array([[1 << names.index(name) for name in order] for order in orders]).ravel()
    before = (np.cumsum(bit.reshape(len(orders), -1), axis=1).ravel() - bit)[:, None]
    failing = fails & bit[:, None] != 0
    removed, redundant = failing & (fails & before == 0), failing & (fails & before != 0)
    kept = fails & (before | bit[:, None]) == 0

    def report(part: pd.DataFrame) -> pd.DataFrame:
        every, good, toxic = (
            np.bincount(rows["fails"], rows["documents"], len(fails)).astype(np.int64) for rows in (part, part[part["good"]], part[part["toxic"]])
        )
        gone = removed @ every
        return pd.DataFrame({
            "part": part["part"].iloc[0],
            "filter_order": np.repeat(orders, len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": kept @ every,
            "removed": gone,
            "redundant": redundant @ every,
            "unique_fails": every[bit],
            "good_lost": removed @ good,
            "toxic_lost": removed @ toxic,
            "shapley": np.bincount(bit, gone)[bit].astype(np.int64),
        })

    return failed.groupBy("part").applyInPandas(report, REPORT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How length, repetition, capitals, symbols and copied texts interact as filters, per language."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_interactions(failed_filters(docs, labels), "".join(TEXT_FILTERS) + REPEATED_TEXT)
