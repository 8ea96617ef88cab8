"""Score the quality of texts by how well they compress with dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled documents. Text that resembles the good ones
shrinks more with the good dictionary. The difference of the two compressed sizes, relative to
the text, is calibrated to a probability together with the text's overall compressibility and
length, on which the meaning of a difference depends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.common import read_table

DICTIONARY_BYTES = 64 << 10
#: Labelled documents of each class that the dictionaries are built from.
DICTIONARY_DOCUMENTS = 2_000
#: Labelled documents that the calibration is fitted on; only their compressed sizes reach the driver.
CALIBRATION_DOCUMENTS = 20_000
#: Bytes compressed at a time, so that the dictionary matters throughout a long text.
CHUNK_BYTES = 1024
THRESHOLD = 0.3

_SIZES = "struct<size: bigint, good: bigint, bad: bigint>"


def _chunks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what the texts have in common; too few texts serve as they are."""
    samples = [chunk for text in texts for chunk in _chunks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def _features(sizes: np.ndarray) -> np.ndarray:
    """Terms of the calibration from columns size, good and bad."""
    size, good, bad = np.maximum(sizes, 1).T.astype(float)
    difference, packed, length = (bad - good) / size, (bad + good) / size, np.log(size)
    return np.stack(
        [np.ones_like(size), difference, (bad - good) / (bad + good), packed, length, difference * packed, difference * length, packed**2, length**2],
        axis=1,
    )


@dataclass
class QualityModel:
    """Dictionaries and calibration weights; a few hundred kilobytes that travel with the tasks."""

    good: bytes
    bad: bytes
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Bytes of each text, and compressed with the good and with the bad dictionary."""
        good, bad = (
            zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad)
        )
        rows = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            chunks = _chunks(text.as_py() or "")
            rows[i] = sum(map(len, chunks)), sum(len(good.compress(c)) for c in chunks), sum(len(bad.compress(c)) for c in chunks)
        return rows

    def calibrate(self, sizes: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve by Newton's method with a slight ridge."""
        terms = _features(sizes)
        self.centre, self.spread = terms.mean(axis=0), terms.std(axis=0)
        self.centre[0], self.spread[self.spread == 0] = 0, 1
        terms = (terms - self.centre) / self.spread
        self.weights = np.zeros(terms.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(terms @ self.weights, -30, 30)))
            curve = (terms * (chance * (1 - chance))[:, None]).T @ terms + 1e-2 * np.eye(len(self.weights))
            self.weights += np.linalg.solve(curve, terms.T @ (labels - chance) - 1e-2 * self.weights)

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        terms = (_features(sizes) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(terms @ self.weights, -30, 30)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) names.

    A hash of ``doc_id`` deals the labels into those for the dictionaries and those for the
    calibration, and picks the sample of each. Labels without a text are left out. Without
    texts of both classes every text scores the share of good ones, or 0.5.
    """
    placed = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality", F.xxhash64("doc_id").alias("place"))
    samples = [
        placed.where((F.col("place") % 2 == 0) & (F.col("quality") == quality)).orderBy("place").limit(DICTIONARY_DOCUMENTS)
        for quality in (1, 0)
    ]
    # Samples have a fixed size, so they can be sent to where the texts are.
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(samples[0].union(samples[1])), "doc_id")
    texts = known.select("quality", "text").toPandas()
    model = QualityModel(*(build_dictionary(texts.text[texts.quality == quality].tolist()) for quality in (1, 0)))
    sample = placed.where(F.col("place") % 2 != 0).orderBy("place").limit(CALIBRATION_DOCUMENTS)
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    measured = known.select("quality", _sizes(F.col("text"), model).alias("sizes")).select("quality", "sizes.*").toPandas()
    if measured.quality.nunique() == 2:
        model.calibrate(measured[["size", "good", "bad"]].to_numpy(), measured.quality.to_numpy())
    else:
        share = min(max(measured.quality.mean() if len(measured) else 0.5, 1e-6), 1 - 1e-6)
        model.centre, model.spread = np.zeros(9), np.ones(9)
        model.weights = np.array([np.log(share / (1 - share)), *[0.0] * 8])
    return model


def _sizes(text: Column, model: QualityModel) -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in model.sizes(texts).T], ["size", "good", "bad"])

    return F.arrow_udf(measure, _SIZES)(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; a null text scores as an empty one."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(model.sizes(texts))), "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five by the checksum of its number."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def documents_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model learned from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out from training."""
    score = quality_score(F.col("text"), documents_quality_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
