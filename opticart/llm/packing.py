"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are cut into whole windows and one shorter rest.  The rests are dealt into shards by a hash.  In a
shard, length classes are combined into patterns of a few parts that fill a window; non-negative least squares
finds how often to repeat each pattern so that their parts match the histogram of the rests.  The rounded
repeats are packed first and a best-fit pass places what is left over.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.llm.flat import WHITESPACE, bounded_slices, cut_apart, distinct, gather, text_bytes
from opticart.session import checkpoint_root

CLASSES = 32
MOST_PARTS = 4
WORDS_AT_ONCE = 1000
TEXTS_AT_ONCE = 16

#: Pairs of neighbouring bytes to keep together: words are cut at white space and between an ASCII letter and a
#: stop or mark, where the word pattern of the tokenizer cuts as well.
_JOINED = np.ones((256, 256), bool)
_SPACES, _MARKS = list(WHITESPACE), list(b'.,;:!?()"#$%&*')
_LETTERS = [b for b in range(128) if chr(b).isalpha()]
for _left, _right in ((_LETTERS, _MARKS), (_SPACES, [b for b in range(256) if b not in _SPACES])):
    _JOINED[np.ix_(_left, _right)] = False
    _JOINED[np.ix_(_right, _left)] = False


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode_words(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words on end, and the number of ids of each word.

    Words are encoded in long texts, kept apart by a special token, which no word pattern reaches across.  Of a few texts
    at a time only the ids are kept: the library's results hold many times their size in tokens and offsets.
    """
    tokenizer = load_tokenizer(path)
    mark_id, mark = next((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special)
    words = words.cast(pa.string())
    alone = pc.match_substring(words, mark).to_numpy(zero_copy_only=False)
    listed = pc.if_else(pa.array(alone), "", words).to_pylist()
    texts = [mark.join(listed[at:at + WORDS_AT_ONCE]) + mark for at in range(0, len(listed), WORDS_AT_ONCE)]
    coded = (tokenizer.encode_batch_fast(texts[at:at + TEXTS_AT_ONCE], add_special_tokens=False) for at in range(0, len(texts), TEXTS_AT_ONCE))
    ids = np.concatenate([np.array(x.ids, np.uint32) for some in coded for x in some] or [np.zeros(0, np.uint32)])
    marks = ids == mark_id
    lengths = np.diff(np.flatnonzero(marks), prepend=-1) - 1
    ids = ids[~marks]
    for row in np.flatnonzero(alone):
        own = np.array(tokenizer.encode(words[int(row)].as_py(), add_special_tokens=False).ids, np.uint32)
        ids = np.insert(ids, int(lengths[:row].sum()), own)
        lengths[row] = len(own)
    return ids, lengths


def encode_by_word(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts on end and their borders.

    Each distinct word is encoded once: for tokenizers that drop white space and never join words, such as
    byte-pair models with word ends, this equals encoding the whole texts without special tokens.
    """
    data, borders = text_bytes(texts)
    at = cut_apart(data, borders, _JOINED)
    words, which = distinct(data, at[:-1], at[1:])
    flat, lengths = encode_words(words, path)
    counts = lengths[which]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return gather(flat, (np.cumsum(lengths) - lengths)[which], counts), ends[np.searchsorted(at, borders)]


def cut_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
    text_col: str = "text", keep_ids: bool = False, slice_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and cut it into windows and one rest.

    Returns per piece: the id column, start, length, ids_crc32 (of little-endian unsigned 32-bit ids),
    doc_tokens and, with ``keep_ids``, the ids.  Null and empty texts make one piece that holds the end id.
    """
    chosen = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, slice_bytes):
            ids, borders = encode_by_word(batch.column(1), tokenizer)
            rows, starts, sums, pieces = [], [], [], []
            tokens = np.diff(borders) + 1
            for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), window):
                    rows.append(row)
                    starts.append(start)
                    piece = own[start:start + window]
                    sums.append(zlib.crc32(piece))
                    if keep_ids:
                        pieces.append(piece.astype(np.int32))
            rows, starts = np.array(rows, np.int64), np.array(starts, np.int64)
            columns = [
                batch.column(0).take(pa.array(rows)), pa.array(starts),
                pa.array(np.minimum(tokens[rows] - starts, window)), pa.array(sums, pa.int64()), pa.array(tokens[rows]),
            ] + ([pa.array(pieces, pa.list_(pa.int32()))] if keep_ids else [])
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])

    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + (", ids array<int>" if keep_ids else "")
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", id_col)


@lru_cache(maxsize=4)
def window_patterns(classes: int = CLASSES, most_parts: int = MOST_PARTS) -> np.ndarray:
    """All ways to fill ``classes`` units with at most ``most_parts`` parts, as columns of counts per class."""
    found = []

    def extend(parts: tuple[int, ...], room: int) -> None:
        if room == 0:
            found.append(np.bincount(parts, minlength=classes + 1)[1:])
        elif len(parts) < most_parts:
            for part in range(min(room, parts[-1] if parts else room), 0, -1):
                extend((*parts, part), room - part)

    extend((), classes)
    return np.array(found, float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by an active set of columns."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            wanted = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (wanted > 0).all():
                x[:] = 0
                x[at] = wanted
                break
            low = wanted <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - wanted[low], 1e-12))
            x[at] += step * (wanted - x[at])
            x[at[low & (x[at] <= 1e-9)]] = 0
            active &= x > 0
            if not active.any():
                return x
    return x


class _Shelf:
    """Pieces by length, to take the longest one that fits."""

    def __init__(self, lengths: np.ndarray, window: int):
        order = np.argsort(lengths, kind="stable")
        cuts = np.searchsorted(lengths[order], np.arange(window + 2))
        self.rows = [order[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
        self.used = sum(1 << n for n, rows in enumerate(self.rows) if rows)

    def take(self, room: int, least: int = 0) -> tuple[int, int] | None:
        fit = self.used & ((1 << (room + 1)) - 1)
        length = fit.bit_length() - 1
        if length < max(least, 1):
            return None
        row = self.rows[length].pop()
        if not self.rows[length]:
            self.used ^= 1 << length
        return row, length


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, so that no sequence exceeds ``window``."""
    unit = -(-window // CLASSES)
    shelf = _Shelf(lengths, window)
    patterns = window_patterns()
    histogram = np.bincount((lengths[lengths < window] - 1) // unit, minlength=CLASSES)[:CLASSES].astype(float)
    repeats = np.floor(non_negative_least_squares(patterns, histogram) + 0.5).astype(int)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0

    def place(first: list[int]) -> bool:
        """Fill one sequence: parts of the given largest lengths, then whatever fits best."""
        nonlocal number
        used = 0
        for most in first:
            if piece := shelf.take(min(most, window - used), most - unit + 1):
                sequence[piece[0]], offset[piece[0]] = number, used
                used += piece[1]
        while used < window and (piece := shelf.take(window - used)):
            sequence[piece[0]], offset[piece[0]] = number, used
            used += piece[1]
        number += used > 0
        return used > 0

    while shelf.used >> window & 1:
        place([window])
    for column in np.flatnonzero(repeats):
        parts = np.repeat(np.arange(CLASSES, 0, -1), patterns[::-1, column].astype(int)) * unit
        for _ in range(repeats[column]):
            place(parts[:-1].tolist())
    while place([]):
        pass
    return sequence, offset


def pack_pieces(pieces: DataFrame, window: int = 2048, shard_rows: int = 3000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``window``.

    Pieces are read from a checkpoint and packed in shards of about ``shard_rows``, each in one task's memory;
    sequence ids are unique but leave gaps between shards.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    shards = max(1, pieces.count() // shard_rows)
    names = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[names].sort_values(names[:2], ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), window)
        return rows.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    shard = F.pmod(F.xxhash64(*names[:2]), F.lit(shards))
    return pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(run, schema)
