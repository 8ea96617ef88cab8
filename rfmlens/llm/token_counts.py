"""Count the tokens of documents by counting each distinct pre-token once.

Documents are tallied in blocks. A block sends every distinct pre-token once, with the
documents that hold it and how often, in groups of pre-tokens with like hashes. Rows of the
same group meet in one partition, where the pieces of a pre-token are counted once and joined
to all those frequencies; sums per document return to the block. Where many documents of a
block hold a pre-token, as with " the", that block's frequencies are counted by themselves,
so no common word gathers in one task. No ids are materialised.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.byte_bpe import encoder, space_led_words, split_text, split_word, tokenizer_file
from rfmlens.llm.common import read_table

TOKEN_LIMIT = 512
#: Documents of a block are numbered with 16 bits.
BLOCK_DOCS = 1 << 15
#: Documents of a block that make a pre-token common there.
COMMON_DOCS = 256
#: Sums held by a counting task before it passes them on.
HELD_SUMS = 4_000_000

#: Pre-tokens whose counts a task remembers before it begins anew.
KNOWN_PRETOKENS = 500_000

#: ``holders`` tells how many entries of ``docs`` and ``times`` belong to each pre-token; ``docs`` numbers documents within ``block``.
FREQUENCIES = "block bigint, part int, pretokens array<string>, holders binary, docs binary, times binary, doc_ids array<bigint>"
FIELDS = pa.schema(
    [
        ("block", pa.int64()),
        ("part", pa.int32()),
        ("pretokens", pa.list_(pa.string())),
        ("holders", pa.binary()),
        ("docs", pa.binary()),
        ("times", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens and UTF-8 bytes of every text under a byte-level vocabulary (a tokenizer ``.json`` file).

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` for every input row. Null and empty texts
    have 0 of both; repeated rows are counted each; a null ``doc_id`` stays null; special
    strings of the vocabulary count as one token; other columns are ignored.
    """
    groups = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequencies = docs.select("doc_id", "text").mapInArrow(lambda b: _tally(b, vocabulary, groups), FREQUENCIES)
    # Odd parts hold what is common in their block.
    apart = F.col("part").isNull() | (F.col("part") % 2 == 1)
    by_part = frequencies.repartition("part", F.when(apart, F.col("block"))).sortWithinPartitions("part")
    sums = by_part.mapInArrow(lambda b: _count_pieces(b, vocabulary), FREQUENCIES)
    by_block = sums.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(_add_up, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def _tally(batches: Iterator[pa.RecordBatch], vocabulary: str, groups: int) -> Iterator[pa.RecordBatch]:
    special = encoder(vocabulary).special_split
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), BLOCK_DOCS):
            part = batch.slice(at, BLOCK_DOCS)
            yield from _tally_block(part["doc_id"], part["text"], block, special, groups)
            block += 1


def _tally_block(doc_ids: pa.Array, texts: pa.Array, block: int, special, groups: int) -> Iterator[pa.RecordBatch]:
    index: dict[str, int] = defaultdict(count().__next__)
    held, doc_of, sizes = [], [], np.zeros(len(texts), "<i8")
    for doc, scalar in enumerate(texts):
        text = scalar.as_py()
        if not text:
            continue
        sizes[doc] = len(text.encode())
        for i, part in enumerate(special.split(text) if special else [text]):
            if i % 2:
                words = ["\0" + part]
            else:
                head, *words = space_led_words(part)
                words = ["\0" + piece for piece in split_text(head)] + words
            held.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            doc_of.append((doc, len(words)))
    pretokens: dict[str, int] = defaultdict(count().__next__)
    pieces = [[w[1:]] if w[:1] == "\0" else split_word(" " + w) for w in index]
    numbers = np.fromiter((pretokens[p] for found in pieces for p in found), np.int64)
    each = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(each) - each
    if held:
        words = np.concatenate(held)
        docs = np.repeat(*np.array(doc_of).T)
        repeat = each[words]
        place = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        keys = numbers[np.repeat(first[words], repeat) + place] * BLOCK_DOCS + np.repeat(docs, repeat)
        keys, times = np.unique(keys, return_counts=True)
        yield from _frequency_rows(block, list(pretokens), keys // BLOCK_DOCS, keys % BLOCK_DOCS, times, groups)
    yield pa.RecordBatch.from_pylist([{"block": block, "times": sizes.tobytes(), "doc_ids": doc_ids.to_pylist()}], FIELDS)


def _packed_times(times: np.ndarray) -> np.ndarray:
    most = int(times.max())
    return times.astype("<u1" if most < 1 << 8 else "<u4" if most < 1 << 32 else "<u8")


def _unpacked(docs: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(docs, "<u2").astype(np.int64)
    return numbers, np.frombuffer(times, f"<u{len(times) // len(numbers)}").astype(np.int64)


def _byte_runs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _frequency_rows(
    block: int, names: list[str], name: np.ndarray, docs: np.ndarray, times: np.ndarray, groups: int
) -> Iterator[pa.RecordBatch]:
    """One row for each group of pre-tokens; ``name`` is sorted and holds every pre-token's number."""
    holders = np.bincount(name, minlength=len(names))
    part = np.fromiter((crc32(n.encode()) for n in names), np.int64, len(names)) % groups * 2 + (holders >= COMMON_DOCS)
    order = np.argsort(part, kind="stable")
    first, part, held = (np.cumsum(holders) - holders)[order], part[order], holders[order]
    ends = np.cumsum(held)
    place = np.repeat(first - (ends - held), held) + np.arange(len(docs))
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    pair_edges = np.append(0, ends)[edges]
    rows = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(edges) - 1, block)),
            pa.array(part[edges[:-1]], pa.int32()),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array([names[i] for i in order.tolist()], pa.string())),
            _byte_runs(held.astype("<u2"), edges),
            _byte_runs(docs[place].astype("<u2"), pair_edges),
            _byte_runs(_packed_times(times[place]), pair_edges),
            pa.nulls(len(edges) - 1, pa.list_(pa.int64())),
        ],
        schema=FIELDS,
    )
    for at in range(0, len(rows), 1000):
        yield rows.slice(at, 1000)


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Join each pre-token's number of pieces to its frequencies and add up per document."""
    tokens = encoder(vocabulary)
    known: dict[str, int] = {}
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        heading = batch.filter(pc.is_null(batch["pretokens"]))
        if len(heading):
            yield heading.cast(FIELDS)
        batch = batch.filter(pc.is_valid(batch["pretokens"]))
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500)
            names = rows["pretokens"].flatten().dictionary_encode()
            distinct = names.dictionary.to_pylist()
            if len(known) > KNOWN_PRETOKENS:
                known.clear()
            fresh = [d for d in distinct if d not in known]
            known |= zip(fresh, (len(x) // 4 for x in tokens.encode_pieces([d.encode() for d in fresh])))
            known |= dict.fromkeys(tokens.special, 1)
            pieces = np.array([known[d] for d in distinct])[names.indices.to_numpy()]
            start = 0
            for block, holders, docs, times in zip(*(rows[c].to_pylist() for c in ("block", "holders", "docs", "times"))):
                held = np.frombuffer(holders, "<u2")
                docs, times = _unpacked(docs, times)
                if block not in sums:
                    sums[block] = np.zeros(BLOCK_DOCS, np.int64)
                np.add.at(sums[block], docs, times * np.repeat(pieces[start : start + len(held)], held))
                start += len(held)
            if len(sums) * BLOCK_DOCS > HELD_SUMS:
                yield from _partial_sums(sums)
                sums.clear()
    yield from _partial_sums(sums)


def _partial_sums(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, total in sums.items():
        docs = np.flatnonzero(total)
        row = {"block": block, "docs": docs.astype("<u2").tobytes(), "times": _packed_times(total[docs]).tobytes()}
        yield pa.RecordBatch.from_pylist([row], FIELDS)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partial sums of each block and name its documents again; a block's rows are adjacent."""
    current, total, heading = None, np.zeros(BLOCK_DOCS, np.int64), None

    def finished() -> pa.RecordBatch:
        ids, sizes = heading
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.frombuffer(sizes, "<i8")), pa.array(total[: len(ids)])],
            ["doc_id", "n_bytes", "n_tokens"],
        )

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("block", "docs", "times", "doc_ids"))):
            block, docs, times, ids = row
            if block != current:
                if current is not None:
                    yield finished()
                current, total = block, np.zeros(BLOCK_DOCS, np.int64)
            if ids is not None:
                heading = ids, times
            elif docs:
                docs, times = _unpacked(docs, times)
                total[docs] += times
    if current is not None:
        yield finished()


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
