"""Turns of conversations as light rows, and digests of texts taken in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that do not count as text.
BLANKS = " \t\n\x0b\x0c\r"


def turn_order() -> tuple[Column, ...]:
    """Turns go by number (null first); those that share one go by role, then by text, of which the first 64
    characters and then its fingerprint decide."""
    return F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("content")


def light_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, **more: Column) -> DataFrame:
    """A row without its text for every turn: conv, turn, role, opening, content (SHA-256 of role and text) and ``more``.

    Null role and text count as empty.  ``more`` may use the columns ``role`` and ``text``.
    """
    named = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return named.select(
        "conv", "turn", "role", F.substring("text", 1, 64).alias("opening"), content("role", "text").alias("content"),
        *(column.alias(name) for name, column in more.items()))


def content(role: str, text: str) -> Column:
    """A fingerprint that two turns share only if both role and text are equal."""
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


def ordered_digests(rows: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """Per key the SHA-256 of its texts, joined by ``separator`` in the given order: the keys and ``sha256``.

    Texts stream through the hash one after another, so a key with very many of them needs no more memory; a hash
    has to see its whole text in order, which keeps each key in one task.
    """
    kept = rows.select(*keys, *order, text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, types = None, None, None
        for batch in batches:
            done = []
            columns = [batch.column(name) for name in keys]
            types = types or [c.type for c in columns]
            for found, value in zip(zip(*(c.to_pylist() for c in columns)), batch.column(text).to_pylist()):
                if state is None or found != key:
                    if state is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = found, hashlib.sha256((value or "").encode())
                else:
                    state.update((separator + (value or "")).encode())
            if done:
                yield listed(done, types)
        if state is not None:
            yield listed([(*key, state.hexdigest())], types)

    def listed(done: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [*types, pa.string()])], [*keys, "sha256"])

    return kept.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, f"{fields}, sha256 string")
