"""Text quality by naive Bayes features in a linear support vector machine.

N-gram indicators are scaled by the log ratio of their smoothed class counts; a linear model with hinge loss is
then fitted by dual coordinate descent.  Fitting takes a bounded sample of labelled rows, scoring takes every
whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.llm.features import ngram_indicators
from opticart.llm.flat import bounded_slices, by_slices, list_array

BITS = 18


@dataclass
class QualityModel:
    """``ratio`` scales each n-gram bucket; ``weight`` is the product of ratio and learned weight."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    steepness: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = ngram_indicators(texts, BITS)
        total = np.bincount(rows, self.weight[buckets], len(texts))
        norm = np.sqrt(np.bincount(rows, self.ratio[buckets] ** 2, len(texts)))
        margin = total / np.maximum(norm, 1e-9) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.steepness * margin, -30, 30)))


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str,
    features: Callable[[pa.Array], tuple[np.ndarray, ...]], names: tuple[str, ...], slice_bytes: int = 2 << 20,
) -> tuple[np.ndarray, ...]:
    """Labels and features of at most ``most`` labelled texts, taken by hash order of their ids.

    ``features`` gives the sorted row number and then the ``names`` of each feature.  It runs where the texts lie, so
    that the caller gets numbers and no text.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("string").alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(most)
    )
    texts = docs.select(F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 2, slice_bytes):
            rows, *columns = features(batch.column(2))
            borders = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(list_array(c.astype(np.int32), borders, pa.int32()) for c in columns)], ["key", "label", *names])

    found = texts.join(F.broadcast(chosen), "key").select("key", "label", "text").mapInArrow(
        run, "key string, label int, " + ", ".join(f"{name} array<int>" for name in names))
    sample = found.toArrow().sort_by("key")
    columns = [sample[name].combine_chunks() for name in names]
    sizes = np.diff(columns[0].offsets.to_numpy()) if len(sample) else []
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), sizes)
    return sample["label"].to_numpy(), rows, *(c.flatten().to_numpy() for c in columns)


def dual_coordinate_descent(
    starts: np.ndarray, buckets: np.ndarray, values: np.ndarray, sign: np.ndarray, cost: np.ndarray, size: int,
    epochs: int = 12, seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model; rows are CSR slices, ``cost`` bounds each dual variable."""
    weight, bias = np.zeros(size), 0.0
    alpha = np.zeros(len(sign))
    rows = [(buckets[a:b], values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    square = [float(v @ v) + 1.0 for _, v in rows]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(sign)).tolist():
            at, value = rows[i]
            gap = sign[i] * (float(weight[at] @ value) + bias) - 1
            new = min(max(alpha[i] - gap / square[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                moved = max(moved, abs(step))
                weight[at] += step * value
                bias += step
                alpha[i] = new
        if moved < 1e-3:
            break
    return weight, bias


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    most_rows: int = 6000, cost: float = 1.0,
) -> QualityModel:
    """Fit on at most ``most_rows`` labelled texts (label 1: good, 0: poor); both classes weigh the same.

    Without labels of both classes every text scores 0.5 or as the only class.  Null labels are left out and
    null texts count as empty; a text with two labels counts twice.
    """
    found, rows, buckets = labelled_features(
        docs, labels, label, most_rows, id_col, text_col, lambda texts: ngram_indicators(texts, BITS), ("bucket",))
    good = found == 1
    size = 1 << BITS
    if good.all() or not good.any():
        return QualityModel(np.zeros(size), np.zeros(size), 0.0 if not len(good) else 1.0 if good.all() else -1.0, 2.0)
    counts = [np.bincount(buckets[good[rows] == c], minlength=size) + 1.0 for c in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratio[counts[0] + counts[1] < 5] = 0
    kept = ratio[buckets] != 0
    rows, buckets = rows[kept], buckets[kept]
    values = ratio[buckets]
    norm = np.maximum(np.sqrt(np.bincount(rows, values**2, len(good))), 1e-9)
    weight, bias = dual_coordinate_descent(
        np.searchsorted(rows, np.arange(len(good) + 1)), buckets, values / norm[rows], np.where(good, 1.0, -1.0),
        cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum())), size,
    )
    return QualityModel(ratio, ratio * weight, bias, 2.0)


def quality_score(spark: SparkSession, model: QualityModel, slice_bytes: int = 1 << 20) -> Callable[[Column], Column]:
    """A column function from text to score, for filters that keep all other columns where they are."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slices(texts, slice_bytes, lambda part: pa.array(shared.value.score(part), pa.float64()))

    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1 (higher: label 1 likelier): the id column and ``score``.

    Null and empty texts hold no n-gram and get the model's base score; other columns are ignored.
    """
    score = quality_score(docs.sparkSession, model)
    return docs.select(F.col(id_col), score(F.col(text_col).cast("string")).alias("score"))
