"""Delete runs of lines that an earlier place of the corpus already holds, by prefix doubling.

Every place where a line begins starts a suffix of its document. Suffixes are grouped by their
first line, then by their first 2, 4, 8, ... lines: the group of a doubled run follows from the
groups of its two halves. Places of one group share a prefix at least that long, so each group
is an interval of the suffix array, and only places in a group with others go on to the next
length. Equality is all that is asked of a group, so groups are named by hashes, not by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table, stored

_PLACE = ["doc_id", "version", "at"]


def repeated_line_runs(docs: DataFrame) -> DataFrame:
    """Maximal runs of lines that stood together at an earlier place (smaller ``doc_id``, then line).

    Among the runs of 1, 2, 4, 8, ... lines that begin at an earlier place too, neighbours whose
    first places are neighbours as well join into one run. Runs of nothing but blank lines are
    left out, however long; any other run counts, however short. Returns ``doc_id``, ``version`` (a hash of the
    text, which tells rows with a repeated ``doc_id`` apart), ``at`` and ``n_lines``.
    """
    line = F.col("line")
    places = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line")
    )
    places = places.select(*_PLACE, F.xxhash64(line).alias("run"), F.hash(line).alias("check"), line.rlike(r"\S").alias("filled"))
    found, length = None, 1
    while True:
        shared = stored(_shared(places))
        later = _joined(shared.where(F.struct(*_PLACE) > F.col("first")), length).where("filled").drop("filled")
        found = later if found is None else found.unionByName(later)
        if shared.isEmpty():
            return found
        ahead = Window.partitionBy("doc_id", "version").orderBy("at").rangeBetween(length, length)
        second = F.first(F.struct("run", "check", "filled")).over(ahead)
        places = shared.withColumn("second", second).where("second is not null")
        places = places.select(
            *_PLACE,
            F.xxhash64("run", "second.run").alias("run"),
            F.hash("check", "second.check").alias("check"),
            (F.col("filled") | F.col("second.filled")).alias("filled"),
        )
        length *= 2


def _joined(later: DataFrame, length: int) -> DataFrame:
    """Join runs of ``length`` lines while both they and their first places move on line by line."""
    in_order = Window.partitionBy("doc_id", "version").orderBy("at")
    before = F.lag(F.struct("at", "first")).over(in_order)
    follows = (
        (before["at"] == F.col("at") - 1)
        & (before["first"]["at"] == F.col("first.at") - 1)
        & (before["first"]["doc_id"] == F.col("first.doc_id"))
        & (before["first"]["version"] == F.col("first.version"))
    )
    marked = later.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("number", F.sum("starts").over(in_order))
    return marked.groupBy("doc_id", "version", "number").agg(
        F.min("at").alias("at"), (F.count("*") + length - 1).cast("int").alias("n_lines"), F.max("filled").alias("filled")
    ).drop("number")


def _shared(places: DataFrame) -> DataFrame:
    """Places whose run begins elsewhere too, with the first of those places."""
    groups = places.groupBy("run", "check").agg(F.min(F.struct(*_PLACE)).alias("first"), F.max(F.struct(*_PLACE)).alias("last"))
    return places.distinct().join(groups.where("first < last").drop("last"), ["run", "check"])


def _without_runs(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, start, length in zip(texts, starts, lengths):
        if not start.is_valid:
            kept.append(text.as_py())
            removed.append(0)
            continue
        lines = text.as_py().split("\n")
        covered = np.zeros(len(lines) + 1, np.int64)
        begin, count = start.values.to_numpy(), length.values.to_numpy()
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + count, -1)
        stays = np.cumsum(covered)[:-1] == 0
        if not any(lines[i].strip() for i in np.flatnonzero(stays).tolist()):
            stays[:] = False
        kept.append("\n".join([lines[i] for i in np.flatnonzero(stays).tolist()]))
        removed.append(len(lines) - int(stays.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All documents with later copies of repeated line runs deleted from ``text``.

    Returns every input row as ``document`` (a struct of its columns, with the shortened text)
    and ``removed_lines``. A text that is null or shares no run is unchanged; a text made up of
    copies and blank lines becomes empty. Rows repeated in full are shortened alike; a row without ``doc_id`` is
    neither changed nor a source. An empty table gives no rows.
    """
    runs = repeated_line_runs(docs.select("doc_id", "text"))
    listed = runs.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "n_lines")).alias("runs"))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("version"))
    joined = rows.join(listed.hint("shuffle_hash"), ["doc_id", "version"], "left")
    shorten = F.arrow_udf(_without_runs, "struct<text: string, removed: int>")
    new = joined.withColumn("new", shorten(F.col("document.text"), F.col("runs.at"), F.col("runs.n_lines")))
    return new.select(F.col("document").withField("text", F.col("new.text")).alias("document"), F.col("new.removed").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs from all documents; the remaining text and how many lines went."""
    result = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return result.select("document.doc_id", "removed_lines", "document.text")
