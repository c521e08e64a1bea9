"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector over sparse text features is shared by ordered thresholds: the chance of a grade above k is
logistic(features x weights - threshold k).  The output is the expected grade.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.llm.features import stem_counts
from opticart.llm.flat import by_slices
from opticart.llm.quality import labelled_features

BITS = 20


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """``column`` maps hashed words to the kept features (-1: none); thresholds ascend, one below each grade."""

    column: np.ndarray
    weight: np.ndarray
    thresholds: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.kept_features(*stem_counts(texts, BITS))

    def kept_features(self, rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = self.column[buckets]
        return rows[at >= 0], at[at >= 0], np.log1p(counts[at >= 0])

    def above(self, texts: pa.Array) -> np.ndarray:
        """Chance of a grade above each threshold, one row per text."""
        rows, at, values = self.features(texts)
        signal = np.bincount(rows, self.weight[at] * values, len(texts)) if len(rows) else np.zeros(len(texts))
        return _logistic(signal[:, None] - self.thresholds)


def _telling(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Buckets whose presence speaks for toxic texts, strongest first by signed chi-square."""
    size = 1 << BITS
    hit = np.bincount(buckets[toxic[rows]], minlength=size).astype(float)
    seen = hit + np.bincount(buckets[~toxic[rows]], minlength=size)
    share = toxic.mean()
    expected = seen * share
    strength = np.where((hit > expected) & (seen >= 5), (hit - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9), 0)
    order = np.argsort(-strength, kind="stable")[:most]
    return order[strength[order] > 12]


def fit_severity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    most_rows: int = 8000, most_features: int = 1024, steps: int = 400, penalty: float = 1e-4,
) -> SeverityModel:
    """Fit on at most ``most_rows`` labelled texts.

    Labels above 1 are taken as grades.  Where labels only say toxic (1) or not (0), toxic texts in which a
    first fit finds more than the toxic texts' median signal get grade 2.  Without labels of both kinds every text is
    graded 0.
    """
    grade, *found = labelled_features(
        docs, labels, label, most_rows, id_col, text_col, lambda texts: stem_counts(texts, BITS), ("bucket", "count"))
    grade = np.maximum(grade, 0)
    toxic = grade > 0
    model = SeverityModel(np.full(1 << BITS, -1, np.int32), np.zeros(0), np.array([30.0]))
    if toxic.all() or not toxic.any():
        return model
    kept = _telling(*found[:2], toxic, most_features)
    model.column[kept] = np.arange(len(kept))
    rows, at, values = model.kept_features(*found)
    if grade.max() == 1:
        weight, _ = _fit_cumulative(rows, at, values, toxic[:, None], len(kept), steps, penalty)
        signal = np.bincount(rows, weight[at] * values, len(grade))
        grade = grade + (toxic & (signal > np.median(signal[toxic])))
    levels = int(grade.max())
    over = grade[:, None] > np.arange(levels)
    model.weight, model.thresholds = _fit_cumulative(rows, at, values, over, len(kept), steps, penalty)
    return model


def _fit_cumulative(
    rows: np.ndarray, at: np.ndarray, values: np.ndarray, over: np.ndarray, width: int, steps: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by Adam; gaps between thresholds stay positive, so that grades keep their order."""
    texts, levels = over.shape
    grades = over.sum(1)
    state = np.concatenate((np.zeros(width), [2.0], np.zeros(levels - 1)))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weight, first, gaps = state[:width], state[width], np.exp(state[width + 1:])
        thresholds = first + np.concatenate(([0.0], np.cumsum(gaps)))
        chance = _logistic(np.bincount(rows, weight[at] * values, texts)[:, None] - thresholds)
        bounds = np.concatenate((np.ones((texts, 1)), chance, np.zeros((texts, 1))), 1)
        slope = np.concatenate((np.zeros((texts, 1)), chance * (1 - chance), np.zeros((texts, 1))), 1)
        each = np.arange(texts)
        likely = np.maximum(bounds[each, grades] - bounds[each, grades + 1], 1e-9)
        pull = np.zeros((texts, levels + 2))
        pull[each, grades] += slope[each, grades] / likely
        pull[each, grades + 1] -= slope[each, grades + 1] / likely
        pull = pull[:, 1:-1]
        signal = pull.sum(1)
        slant = np.bincount(at, signal[rows] * values, width) / texts - penalty * weight
        down = -pull.sum(0) / texts
        later = np.cumsum(down[::-1])[::-1]
        gradient = np.concatenate((slant, later[:1], later[1:] * gaps))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return state[:width], state[width] + np.concatenate(([0.0], np.cumsum(np.exp(state[width + 1:]))))


def severity_grade(spark: SparkSession, model: SeverityModel, slice_bytes: int = 2 << 20) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``severity`` (expected grade) and ``grade``."""
    shared = spark.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> pa.Array:
        above = shared.value.above(texts)
        columns = [pa.array(above.sum(1), pa.float64()), pa.array((above >= 0.5).sum(1), pa.int32())]
        return pa.StructArray.from_arrays(columns, ["severity", "grade"])

    @F.arrow_udf("severity double, grade int")
    def graded(texts: pa.Array) -> pa.Array:
        return by_slices(texts, slice_bytes, grade)

    return graded


def grade_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every whole text: the id column, ``severity`` (expected grade), ``grade`` (thresholds that the text
    likely passes) and ``toxic`` (grade above 0).

    Null and empty texts hold no word and get the base severity; other columns are ignored.
    """
    grade = severity_grade(docs.sparkSession, model)
    found = docs.select(F.col(id_col), grade(F.col(text_col).cast("string")).alias("found"))
    return found.select(id_col, "found.severity", "found.grade", (F.col("found.grade") > 0).alias("toxic"))
