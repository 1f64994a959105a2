"""A quality classifier on document statistics.

Random Fourier features turn a text's statistics into inputs whose inner
products approximate a Gaussian kernel.  Ridge regression on them needs only
sums over rows, which each partition adds up on its own.  Labelled rows kept
out of that fit then calibrate its scores by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.llm.spans import text_blocks
from quarterline.llm.text_statistics import NAMES, text_statistics

# Labelled rows that the classifier learns from, those of the smallest id
# hashes; a quarter of them calibrate it.
SAMPLE_ROWS = 20_000
FOURIER_FEATURES = 256
KERNEL_WIDTH = 0.05
RIDGE = 1e-2
CLIP = 4.0
THRESHOLD = 0.7
FIT_PARTITIONS = 8


@dataclass
class QualityModel:
    """Scores statistics from 0 to 1; higher means good quality is likelier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    scores: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.mean, self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.boundaries, self.scores), 0.0, 1.0)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(1205)
    directions = rng.normal(size=(len(NAMES), FOURIER_FEATURES)) * np.sqrt(2 * KERNEL_WIDTH)
    phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    z = np.clip((statistics - mean) / scale, -CLIP, CLIP)
    waves = np.cos(z @ directions + phases) * np.sqrt(2 / FOURIER_FEATURES)
    return np.column_stack((waves, np.ones(len(z))))


def _labelled_statistics(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                         label_col: str, sample_rows: int) -> DataFrame:
    """``label``, ``fit`` and ``statistics`` of at most ``sample_rows`` texts."""
    order = F.xxhash64(F.col(id_col), F.lit(7))
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("__label"),
        order.alias("__order")).orderBy("__order", "__id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")) \
        .join(F.broadcast(chosen), "__id") \
        .select("__text", "__label", (F.pmod("__order", F.lit(4)) != 0).alias("__fit"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                values = text_statistics(block)
                rows = slice(block.first, block.last)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[rows], batch.column(2)[rows],
                     pa.array(list(values), pa.list_(pa.float64()))],
                    names=["label", "fit", "statistics"])

    return texts.mapInArrow(measure, "label double, fit boolean, statistics array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(NAMES))


def _partition_sums(rows: DataFrame, terms) -> np.ndarray:
    """Add up ``terms(statistics, labels)`` within partitions, then over them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + terms(_matrix(batch), batch.column("label").to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    found = rows.coalesce(FIT_PARTITIONS).mapInArrow(sums, "sums binary").collect()
    return sum(np.frombuffer(r["sums"]) for r in found)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn to tell label 1 from label 0.

    With a single class, or none, every text gets that class's label as its
    score; without any label it is 1.
    """
    size = len(NAMES)
    rows = _labelled_statistics(docs, labels, id_col, text_col, label_col, sample_rows).checkpoint()
    fit = rows.where("fit")
    classes = [r[0] for r in fit.select("label").distinct().collect()]
    if len(classes) < 2:
        level = classes[0] if classes else 1.0
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FOURIER_FEATURES + 1),
                            np.zeros(1), np.array([level]))
    moments = _partition_sums(fit, lambda x, y: np.concatenate(([len(x)], x.sum(0), (x * x).sum(0))))
    mean = moments[1:size + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[size + 1:] / moments[0] - mean ** 2, 1e-8))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        waves = fourier_features(x, mean, scale)
        return np.concatenate(((waves.T @ waves).ravel(), waves.T @ y))

    width = FOURIER_FEATURES + 1
    sums = _partition_sums(fit, normal_equations)
    weights = np.linalg.solve(sums[:width ** 2].reshape(width, width) + RIDGE * np.eye(width),
                              sums[width ** 2:])
    model = QualityModel(mean, scale, weights, np.zeros(1), np.ones(1))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(model.raw(_matrix(batch)))],
                                             names=["label", "features"])

    kept_out = rows.where("not fit")
    calibrating = kept_out if kept_out.select("label").distinct().count() > 1 else fit
    isotonic = IsotonicRegression().fit(calibrating.coalesce(FIT_PARTITIONS)
                                        .mapInArrow(raw_scores, "label double, features double"))
    model.boundaries = isotonic.boundaries.toArray()
    model.scores = isotonic.predictions.toArray()
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``; null is scored as empty."""
    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.last],
                     pa.array(model.score(text_statistics(block)))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(score, schema)


def drop_low_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored at least ``threshold``, rows and columns as they came."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_statistics(b)) for b in text_blocks(batch.column(at))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
