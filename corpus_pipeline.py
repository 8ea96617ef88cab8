"""Turn raw documents into packed training sequences in five stages.

Each stage takes the session, the documents kept so far and the data folder, and returns what
it keeps. All but the last return the columns of the documents they are given; where the text
changes, ``n_chars`` follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens.llm.byte_bpe import tokenizer_file
from rfmlens.llm.common import read_table, stored
from rfmlens.llm.near_duplicates import near_duplicate_groups
from rfmlens.llm.packing import pack_documents
from rfmlens.llm.quality import THRESHOLD, documents_quality_model, quality_score
from rfmlens.llm.repeated_lines import without_repeated_lines
from rfmlens.llm.secrets import redact_secrets


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a null text is judged as an empty one."""
    return docs.where(quality_score(F.col("text"), documents_quality_model(spark, data_dir)) >= THRESHOLD)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; a document made up of copies goes."""
    shortened = without_repeated_lines(docs).where("removed_lines = 0 or document.text <> ''")
    return _with_length(shortened.select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every group of near duplicates.

    Of rows that repeat a ``doc_id``, the one with the smallest text stays, a null text only if there is
    no other. Rows without a ``doc_id`` stay.
    """
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("document"), "doc_id").join(dropped, "doc_id", "left_anti")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("document.text")))
    return rows.withColumn("copy", copy).where("copy = 1 or doc_id is null").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every credential found in a text, encoded ones included, by a marker."""
    return _with_length(docs.withColumn("text", redact_secrets(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing the result of each before the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
