"""Texts as flat numpy arrays: word borders, distinct words and ragged gathers for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WHITESPACE = bytes([9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def bounded_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold at most ``max_bytes`` (one longer text makes its own slice)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            used = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, used + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def by_slices(texts: pa.Array, max_bytes: int, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` on slices of at most ``max_bytes`` of text, its results on end."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [work(part.column(0)) for part in bounded_slices(iter([batch]), 0, max_bytes)]
    return pa.concat_arrays(parts) if parts else work(texts)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end and the texts' borders in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    borders = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
    return (_LOWER[data] if lower else data), borders - borders[0]


def runs(kind: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of one non-zero ``kind``; no run crosses a text's border."""
    cut = np.ones(len(kind) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[borders] = True
    at = np.flatnonzero(cut)
    inside = kind[at[:-1]] != 0
    return at[:-1][inside], at[1:][inside]


def cut_apart(data: np.ndarray, borders: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places to cut: all text borders, and between two bytes unless ``joined[first, second]``."""
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~joined[data[:-1], data[1:]]
    cut[borders] = True
    return np.flatnonzero(cut)


def distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct byte strings among ``data[start:end]`` and, for each span, the index of its string."""
    if not len(starts):
        return pa.array([], pa.binary()), np.zeros(0, np.int32)
    if gaps := not np.array_equal(starts[1:], ends[:-1]):
        offsets = np.empty(2 * len(starts), np.int32)
        offsets[::2], offsets[1::2] = starts, ends
    else:
        offsets = np.append(starts, ends[-1]).astype(np.int32)
    spans = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return spans.dictionary, spans.indices.to_numpy()[::2 if gaps else 1]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of all rows on end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat((starts - ends + lengths).astype(np.int32), lengths)
    shift += np.arange(total, dtype=np.int32)
    return values[shift]


def list_array(values: np.ndarray, borders: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values, kind))


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows to Python at once in the jobs that run inside; for rows of megabytes each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
