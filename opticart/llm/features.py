"""Hashed token features of whole texts, for the linear text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from opticart.llm.flat import distinct, runs, text_bytes

#: Kinds of bytes that make tokens: letters with all bytes of non-ASCII characters (1), digits (2), marks (3).
_KIND = np.full(256, 3, np.uint8)
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = 1
_KIND[[b for b in range(128) if chr(b).isdigit()]] = 2
_KIND[[b for b in range(33)] + [127]] = 0


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _shape(token: bytes) -> int:
    text = token.decode("utf-8", "ignore")
    return 1 if text.isupper() and len(text) > 1 else 2 if text[:1].isupper() else 3 if text[:1].isalpha() else 4 if text.isdigit() else 5


def tokens(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Text of each token, the distinct tokens and the index of each token among them."""
    data, borders = text_bytes(texts)
    starts, ends = runs(_KIND[data], borders)
    words, which = distinct(data, starts, ends)
    return np.searchsorted(borders, starts, "right") - 1, words.to_pylist(), which


def unique_pairs(rows: np.ndarray, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of hashed features, sorted."""
    keys = np.unique(rows.astype(np.int64) << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64))
    return keys >> bits, keys & (1 << bits) - 1


def ngram_indicators(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams occur in each text: distinct (row, bucket) pairs.

    N-grams are taken over lower-cased tokens (one and two) and over token shapes (three), where a shape says
    how a token is written and whether it repeats the one before.
    """
    row, words, which = tokens(texts)
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in words), np.uint64, len(words))[which]
    shape = np.fromiter(map(_shape, words), np.uint64, len(words))[which]
    shape[1:] += np.uint64(8) * (which[1:] == which[:-1]).astype(np.uint64)
    two = np.flatnonzero(row[1:] == row[:-1])
    three = np.flatnonzero(row[2:] == row[:-2])
    pair = _mix(word[two] + np.uint64(3) * word[two + 1])
    shapes = _mix(_mix(shape[three] + np.uint64(16) * shape[three + 1] + np.uint64(256) * shape[three + 2] + np.uint64(1 << 40)))
    return unique_pairs(np.concatenate((row, row[two], row[three])), np.concatenate((_mix(word), pair, shapes)), bits)


def stem_counts(texts: pa.Array, bits: int, stems: tuple[int, ...] = (4, 5)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each lower-cased word and word beginning occurs in each text: (row, bucket, count)."""
    row, words, which = tokens(texts)
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowered = [w.decode("utf-8", "ignore").lower() for w in words]
    parts = [np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in lowered), np.uint64, len(words))]
    for n in stems:
        parts.append(np.fromiter((xxhash.xxh3_64_intdigest(w[:n].encode(), n) if len(w) > n else 0 for w in lowered), np.uint64, len(words)))
    hashes = np.concatenate([p[which] for p in parts])
    rows = np.tile(row, len(parts))
    kept = hashes != 0
    keys = rows[kept].astype(np.int64) << bits | (hashes[kept] >> np.uint64(64 - bits)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> bits, keys & (1 << bits) - 1, counts
