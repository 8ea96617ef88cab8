"""Pack tokenised documents into fixed-length training sequences with bounded-space best fit.

Every task packs the documents of its own input split as they stream by, so nothing
is shuffled and no task holds more than a fixed number of open sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.byte_bpe import compiled_ids, tokenizer_file
from rfmlens.llm.common import read_table, slices

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 4096
#: Text tokenised at a time; its pieces are placed longest first.
WINDOW_BYTES = 8 << 20

PIECES = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, token_bytes binary"


class OpenBins:
    """A fixed number of open bins, found by a bitset with one bit per amount of free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free = 0
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the fullest bin that holds it, or a new one; returns bin and offset.

        With too many bins open, the fullest closes.
        """
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(room)
        else:
            room, chosen = self.size, self.made
            self.made += 1
        if room > length:
            self.by_free[room - length].append(chosen)
            self.free |= 1 << (room - length)
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return chosen, self.size - room

    def _take(self, room: int) -> int:
        bins = self.by_free[room]
        chosen = bins.pop()
        self.open -= 1
        if not bins:
            self.free &= ~(1 << room)
        return chosen


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and assign the pieces to sequences.

    A document longer than a sequence is cut into full sequences, its first piece taking
    the remainder. Returns a row per piece: where it starts in its document, its length,
    its sequence and offset there, and its ids as little-endian 32-bit integers. A null
    or empty text gives one piece holding ``end_id``; repeated rows are packed each; an
    empty table gives no rows; other columns are ignored. Sequence numbers are unique
    but not consecutive. The input should come from files, so that a repeated task
    sees its rows in the same order.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(sequence_length, open_sequences)
        first_sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, "text", WINDOW_BYTES):
                yield _pack_window(part, vocabulary, bins, first_sequence, end_id)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def _pack_window(part: pa.RecordBatch, vocabulary: str, bins: OpenBins, first_sequence: int, end_id: int) -> pa.RecordBatch:
    size = bins.size
    ids = [np.append(compiled_ids(t or "", vocabulary), end_id).astype("<u4") for t in part["text"].to_pylist()]
    totals = np.fromiter(map(len, ids), np.int64, len(ids))
    counts = -(-totals // size)
    row = np.repeat(np.arange(len(ids)), counts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    end = totals[row] - (counts[row] - 1 - piece) * size
    start = np.maximum(end - size, 0)
    length = end - start
    sequence, offset = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
    for i in np.argsort(-length, kind="stable").tolist():
        sequence[i], offset[i] = bins.place(int(length[i]))
    data = [ids[r][a:b].tobytes() for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())]
    return pa.RecordBatch.from_arrays(
        [
            part["doc_id"].take(pa.array(row)).cast(pa.int64()),
            pa.array(piece, pa.int32()),
            pa.array(start),
            pa.array(length),
            pa.array(sequence + first_sequence),
            pa.array(offset),
            pa.array(data, pa.binary()),
        ],
        ["doc_id", "piece", "start", "length", "sequence_id", "offset", "token_bytes"],
    )


def packed_document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens; the place and checksum of each piece."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "sequence_id", "offset"
    )
