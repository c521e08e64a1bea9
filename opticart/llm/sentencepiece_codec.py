"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut between bytes that no piece joins, so that merges stay inside the parts, called words here.  All
distinct words of an Arrow batch lie on end in one flat symbol array.  Each round finds the best-ranked
pair of every word with a segmented minimum, merges all its occurrences from the left at once and compacts
the array, until no pair is left.  Ids equal those of the sentencepiece library for BPE models with byte
fallback and identity normalisation; other models are refused.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.llm.flat import bounded_slices, cut_apart, distinct, gather, list_array, text_bytes

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Lookup arrays of one model: symbols of characters, ranks of mergeable pairs, bytes of pieces.

    A symbol is a piece id, or the vocabulary size plus the code point for a character without a piece.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if model.normalize(" Ａ  b ") != SPACE * 2 + "Ａ" + SPACE * 2 + "b" + SPACE:
            raise ValueError("only models with identity normalisation and a dummy prefix are supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {pieces[i]: i for i in plain}

        self.char = np.arange(0x110000, dtype=np.int32) + self.size
        for text, i in ids.items():
            if len(text) == 1:
                self.char[ord(text)] = i
        self.char[ord(" ")] = self.char[ord(SPACE)]

        def symbol(text: str) -> int | None:
            return ids.get(text, int(self.char[ord(text)]) if len(text) == 1 else None)

        order = sorted((i for i in plain if len(pieces[i]) > 1), key=lambda i: -model.get_score(i))
        self.piece_of_rank = np.array(order, np.int32)
        pairs = {}
        for rank, i in enumerate(order):
            text = pieces[i]
            for at in range(1, len(text)):
                left, right = symbol(text[:at]), symbol(text[at:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        #: Pairs of neighbouring bytes that stand inside some piece, or inside a character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for i in order:
            spelled = np.frombuffer(pieces[i].replace(SPACE, " ").encode(), np.uint8)
            self.joined[spelled[:-1], spelled[1:]] = True

        shown = [b"" if model.is_control(i) else bytes([int(pieces[i][3:5], 16)]) if model.is_byte(i)
                 else " ⁇ ".encode() if model.is_unknown(i) else pieces[i].replace(SPACE, " ").encode()
                 for i in range(self.size)]
        self.piece_length = np.array([len(x) for x in shown], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(shown), np.uint8)
        self.starts_with_space = np.zeros(self.size, bool)
        self.starts_with_space[[i for i in plain if pieces[i][0] == SPACE]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NEVER`` where the pair makes no piece."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and the number of ids of each word."""
        words = words.cast(pa.string())
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols = self.char[codes]
        owner = np.repeat(np.arange(len(words)), lengths)
        merged = self._merge(symbols, owner, np.arange(len(symbols)))
        return self._with_bytes(merged, owner, len(words))

    def _merge(self, symbols: np.ndarray, part: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Merge rounds; returns the symbol at each original place, -1 where a symbol was merged away."""
        out = np.full(len(symbols), -1, np.int32)
        rank = np.full(len(symbols), NEVER, np.int32)
        if len(symbols) > 1:
            same = np.flatnonzero(part[1:] == part[:-1])
            rank[same] = self.ranks(symbols[same], symbols[same + 1])
        while len(symbols):
            first = np.concatenate(([True], part[1:] != part[:-1]))
            heads = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, heads)
            best = np.repeat(best, np.diff(np.append(heads, len(symbols))))
            done = best == NEVER
            out[place[done]] = symbols[done]
            left = ~done
            symbols, part, place, rank, best = symbols[left], part[left], place[left], rank[left], best[left]
            if not len(symbols):
                break
            at = self._leftmost(np.flatnonzero(rank == best))
            at = at[~self._waits(symbols, part, best, at)]
            symbols[at] = self.piece_of_rank[best[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, part, place, rank, changed = (x[keep] for x in (symbols, part, place, rank, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            rank[at] = NEVER
            at = at[at + 1 < len(symbols)]
            at = at[part[at] == part[at + 1]]
            rank[at] = self.ranks(symbols[at], symbols[at + 1])
        return out

    @staticmethod
    def _leftmost(at: np.ndarray) -> np.ndarray:
        """Of overlapping pairs (neighbouring places), every second one from the left."""
        run = np.concatenate(([True], at[1:] != at[:-1] + 1))
        begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - begin) % 2 == 0]

    def _waits(self, symbols: np.ndarray, part: np.ndarray, best: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merges to put off: all but a word's first where a merge makes a pair that ranks before the rest."""
        again = np.concatenate(([False], part[at[1:]] == part[at[:-1]]))
        if not again.any():
            return again
        made = self.piece_of_rank[best[at]]
        after = np.minimum(at + 2, len(symbols) - 1)
        risky = (part[after] == part[at]) & (after == at + 2) & (self.ranks(made, symbols[after]) < best[at])
        before = np.maximum(at - 1, 0)
        joined = np.concatenate(([False], at[1:] == at[:-1] + 2))
        previous = np.where(joined, np.concatenate((made[:1], made[:-1])), symbols[before])
        risky |= (part[before] == part[at]) & (before == at - 1) & (self.ranks(previous, made) < best[at])
        return again & np.isin(part[at], part[at[risky]])

    def _with_bytes(self, merged: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        kept = merged >= 0
        merged, owner = merged[kept], owner[kept]
        unknown = np.flatnonzero(merged >= self.size)
        if len(unknown):
            codes, which = np.unique(merged[unknown] - self.size, return_inverse=True)
            spelled = [self.byte_ids[list(chr(c).encode())] for c in codes.tolist()]
            sizes = np.array([len(x) for x in spelled])
            count = np.ones(len(merged), np.int64)
            count[unknown] = sizes[which]
            start = np.cumsum(count) - count
            merged, owner = np.repeat(merged, count), np.repeat(owner, count)
            for k in range(int(sizes.max())):
                has = sizes[which] > k
                byte = np.array([x[k] if len(x) > k else 0 for x in spelled], np.int32)
                merged[start[unknown[has]] + k] = byte[which[has]]
        return merged, np.bincount(owner, minlength=words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end and the texts' borders in them."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), SPACE, " ")
        prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        data, borders = text_bytes(pc.binary_join_element_wise(prefix, texts, ""))
        at = cut_apart(data, borders, self.joined)
        words, which = distinct(data, at[:-1], at[1:])
        ids, lengths = self.encode_words(words)
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate(([0], np.cumsum(lengths[which])))
        return gather(ids, starts[which], lengths[which]), ends[np.searchsorted(at, borders)]

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> pa.Array:
        """The texts of id lists; bytes that are no UTF-8 become U+FFFD each."""
        lengths = self.piece_length[ids]
        first = borders[:-1][borders[:-1] < borders[1:]]
        starts = self.piece_start[ids]
        spaced = first[self.starts_with_space[ids[first]]]
        starts[spaced] += 1
        lengths[spaced] -= 1
        data = gather(self.piece_bytes, starts, lengths)
        offsets = np.concatenate(([0], np.cumsum(lengths)))[borders].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        texts = pa.Array.from_buffers(pa.string(), len(borders) - 1, buffers)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = pa.Array.from_buffers(pa.binary(), len(borders) - 1, buffers)
            texts = pa.array([x.decode("utf-8", "each_byte") for x in raw.to_pylist()], pa.string())
        return texts


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False,
    slice_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode every whole text with the model file ``model``; optionally decode the ids again.

    Returns the id column, ``ids`` (array of int, without begin or end ids) and, with ``decode``, ``decoded``.
    Null and empty texts give an empty array and an empty text; repeated rows are encoded each; other columns
    of ``docs`` are ignored, whatever their names.  ``slice_bytes`` bounds the text a task handles at once.
    """
    chosen = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in bounded_slices(batches, 1, slice_bytes):
            ids, borders = pieces.encode(batch.column(1))
            columns = [batch.column(0), list_array(ids, borders, pa.int32())]
            if decode:
                columns.append(pieces.decode(ids, borders))
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"][:len(columns)])

    schema = f"key {kind}, ids array<int>" + (", decoded string" if decode else "")
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", id_col)


def decode_ids(
    encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode id lists to texts: the id column and ``decoded``.  A null list gives an empty text."""
    chosen = encoded.select(F.col(id_col).alias("key"), F.coalesce(F.col(ids_col).cast("array<int>"), F.array().cast("array<int>")).alias("ids"))
    kind = chosen.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            column = batch.column(1)
            borders = column.offsets.to_numpy().astype(np.int64)
            ids = column.flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces.decode(ids, borders - borders[0])], ["key", "decoded"])

    return chosen.mapInArrow(run, f"key {kind}, decoded string").withColumnRenamed("key", id_col)
