"""Records of comma-separated text whose quoted fields may hold line breaks, read in parts.

Spark cuts large files at any byte, so a part may begin in the middle of a quoted field. A first
scan of the lines with quotes finds, for every part, how its last line ends if its first begins
outside quotes, and if it begins inside. Chained along each file, these answers tell how every
part really begins. A second scan joins lines to records; only records that cross from one part
to the next are put together by a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_HELD_CHARACTERS = 1 << 20
_RECORDS = "record string, is_header boolean, file string, start bigint, piece int"


def quoted_after(line: str, quoted: bool) -> bool:
    """Whether the text is inside a quoted field after ``line``, given how it was before.

    A quote opens a field only at the field's beginning; inside, a doubled quote is a character.
    """
    at = line.find('"')
    while at >= 0:
        if not quoted:
            quoted = at == 0 or line[at - 1] == ","
        elif line.startswith('"', at + 1):
            at += 1
        else:
            quoted = False
        at = line.find('"', at + 1)
    return quoted


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """The lines of each part of a file; a part's lines stand together and in order."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "start", "line"))))
    for (file, start), lines in groupby(rows, itemgetter(0, 1)):
        yield file, start, map(itemgetter(2), lines)


def _part_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, start, lines in _parts(batches):
        outside, inside, breaks = False, True, False
        for line in lines:
            outside, inside = quoted_after(line, outside), quoted_after(line, inside)
            breaks |= outside
        row = {"file": file, "start": start, "outside": outside, "inside": inside, "breaks": breaks}
        yield pa.RecordBatch.from_pylist([row])


class PartStates:
    """Whether each part of each file begins inside a quoted field."""

    def __init__(self, endings: list):
        self.starts, self.quoted = defaultdict(list), defaultdict(list)
        for row in sorted(endings, key=itemgetter("file", "start")):
            before = self.quoted[row["file"]][-1] if self.quoted[row["file"]] else False
            self.starts[row["file"]].append(row["start"])
            self.quoted[row["file"]].append(row["inside"] if before else row["outside"])
        for file, quoted in self.quoted.items():
            if quoted[-1]:
                raise ValueError(f"A quoted field is never closed in {file}")

    def begins_quoted(self, file: str, start: int) -> bool:
        """Parts without any quote are not listed: they begin as the listed part before them ends."""
        at = bisect_left(self.starts.get(file, []), start)
        return at > 0 and self.quoted[file][at - 1]

    def self_contained(self) -> list[tuple[str, int]]:
        """Listed parts that no record enters or leaves."""
        return [
            (file, start)
            for file, starts in self.starts.items()
            for start, before, after in zip(starts, [False, *self.quoted[file]], self.quoted[file])
            if not before and not after
        ]

    def knows(self, file: str, start: int) -> bool:
        starts = self.starts.get(file, [])
        at = bisect_left(starts, start)
        return at < len(starts) and starts[at] == start


def _part_records(file: str, start: int, lines: Iterator[str], states: PartStates) -> Iterator[tuple]:
    """Whole records of a part (``piece`` null), the end of one begun earlier (0), and the beginning of one that goes on (1)."""
    quoted = continued = states.begins_quoted(file, start)
    held, is_header, known = [], start == 0, states.knows(file, start)
    for line in lines:
        held.append(line)
        if '"' in line:
            if not known:
                raise RuntimeError(f"{file} changed, or was cut in other places, between two scans")
            quoted = quoted_after(line, quoted)
        if quoted:
            continue
        text, held = "\n".join(held), []
        if continued or text.strip():
            yield text, is_header, file, start, 0 if continued else None
            is_header = False
        continued = False
    if held:
        yield "\n".join(held), is_header, file, start, 0 if continued else 1


def _all_records(batches: Iterator[pa.RecordBatch], states: PartStates) -> Iterator[pa.RecordBatch]:
    names, rows, size = ["record", "is_header", "file", "start", "piece"], [], 0
    types = [pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int32()]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], names)

    for file, start, lines in _parts(batches):
        for row in _part_records(file, start, lines, states):
            rows.append(row)
            size += len(row[0]) + 100
            if size > _HELD_CHARACTERS:
                yield batch()
                rows, size = [], 0
    if rows:
        yield batch()


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file and the part they stand in.

    Where files are cut depends on the number of cores unless it is set. A session of its own holds
    that setting, so that executors joining between two scans don't move the cuts.
    """
    own = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        own.conf.set(name, spark.conf.get(name))
    parts = spark.conf.get("spark.sql.files.minPartitionNum", None) or str(spark.sparkContext.defaultParallelism)
    own.conf.set("spark.sql.files.minPartitionNum", parts)
    lines = own.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    return spark.createDataFrame([], lines.schema).union(lines)


def multiline_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of all files that ``path`` matches, without header lines, one ``record`` a row.

    Returns nothing if every record is one line, as Spark's own reader is faster then. Lines end in
    LF or CR LF; line breaks inside quotes are kept. Blank lines between records are left out. A
    quoted field that is never closed is an error. Spark's driver holds a row for each part with
    quotes, no more than it holds to plan the scan.
    """
    lines = _text_lines(spark, path)
    endings = lines.where(F.contains("line", F.lit('"'))).mapInArrow(
        _part_endings, "file string, start bigint, outside boolean, inside boolean, breaks boolean"
    ).collect()
    states = PartStates(endings)
    if not any(row["breaks"] for row in endings):
        return None
    whole = lines.mapInArrow(lambda b: _all_records(b, states), _RECORDS).where("piece is null and not is_header").select("record")
    # A broadcast join leaves the lines in order; this side has a row for a part, as the endings have.
    self_contained = F.broadcast(spark.createDataFrame(states.self_contained(), "file string, start bigint"))
    crossing = lines.join(self_contained, ["file", "start"], "left_anti").select(lines.columns)
    in_file = Window.partitionBy("file").orderBy("start", "piece")
    pieces = crossing.mapInArrow(lambda b: _all_records(b, states), _RECORDS).where("piece is not null").withColumn("number", F.sum("piece").over(in_file))
    ordered = F.array_sort(F.collect_list(F.struct("start", "piece", "record")))
    joined = pieces.groupBy("file", "number").agg(F.array_join(ordered["record"], "\n").alias("record"), F.max("is_header").alias("is_header"))
    return whole.union(joined.where("not is_header").select("record")).select(F.regexp_replace("record", r"\r\z", "").alias("record"))
