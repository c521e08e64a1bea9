"""Exact Jaccard join of documents on word n-grams.

The document by n-gram incidence matrix is multiplied with its transpose in blocks of columns.  Only the columns
that can decide are multiplied: with common n-grams ordered last, two sets that reach the similarity share ``k`` of
their first ``n - ceil(t n) + k`` n-grams, where ``k`` grows with the smaller set.  Documents and products with fewer
shared columns than their sizes demand are discarded, the others are checked on the whole sets.  Before that, one
pass over all n-grams drops every document whose n-grams are mostly its own.

Groups of near copies never become pairs of rows: documents gather in clusters around hubs, the central ones of
those that share a column.  Within a cluster the whole incidence matrix is multiplied in tiles, and only links that
connect documents leave a tile.  Documents of different clusters meet in tiles too where many of them share a column,
so that pairs of rows come from columns of few documents only and grow no faster than the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opticart.llm.components import connected_components
from opticart.llm.flat import WHITESPACE, bounded_slices, distinct, rows_per_batch, runs, text_bytes
from opticart.session import work_dir

GRAM_BITS = 40
ORDER_BITS = 32
BLOCK_COLUMNS = 2_000_000
MEMBER_BITS = 1 << 26
HUBS = 2
#: Documents that share a column become pairs of rows only if they are no more than this.
FEW_SHARERS = 16
_KIND = np.ones(256, np.uint8)
_KIND[list(WHITESPACE)] = 0
_PLACE = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word n-grams of each text.

    Words are separated by ASCII white space, with A-Z lower-cased; a shorter text is one n-gram, a text without
    words none.
    """
    data, borders = text_bytes(texts, lower=True)
    starts, ends = runs(_KIND[data], borders)
    spelled, which = distinct(data, starts, ends)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled.to_pylist()), np.uint64, len(spelled))[which]
    cuts = np.searchsorted(starts, borders)
    grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        grams += word[k:len(grams) + k] * _PLACE[k]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    found = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a:b - words + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            found.append(np.array([xxhash.xxh3_64_intdigest(word[a:b].tobytes(), b - a)], np.uint64))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def pack_set(grams: np.ndarray) -> bytes:
    """Sorted hashes by differences in byte planes, which compress well."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64)[:, 0], dtype=np.uint64)


def parity_sketch(grams: np.ndarray) -> bytes:
    """Whether the n-grams in each class of hashes are odd in number; about as many classes as n-grams."""
    size = min(max(64, 1 << len(grams).bit_length()), 1 << 24)
    classes = (grams >> np.uint64(64 - GRAM_BITS)) & np.uint64(size - 1)
    return np.packbits((np.bincount(classes.astype(np.int64), minlength=size) & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound, by their sketches, of the number of n-grams that only one of two sets holds."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def _slot(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(MEMBER_BITS))


def member_bits(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of each id, 8 MB in all however many ids there are."""
    slot = _slot("id") + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    found = np.zeros((MEMBER_BITS >> 15, 4096), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        found[part - 1] = np.frombuffer(bits.as_buffer(), np.uint8)
    return found.reshape(-1)


def _map_texts(docs: DataFrame, members: np.ndarray, run: Callable, schema: str) -> DataFrame:
    """``run`` on the texts whose ids are members, and on a few others whose ids have the same hash."""
    shared = docs.sparkSession.sparkContext.broadcast(members)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy()
            yield batch.select(["id", "text"]).filter(pa.array(shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0, pa.bool_()))

    return docs.select("id", "text", _slot("id").alias("slot")).mapInArrow(lambda batches: run(chosen(batches)), schema)


def _sets(docs: DataFrame, members: np.ndarray, words: int, slice_bytes: int) -> DataFrame:
    """Set size, parity sketch and packed set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, slice_bytes):
            sets = ngram_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([parity_sketch(x) for x in sets], pa.binary()), pa.array([pack_set(x) for x in sets], pa.binary())],
                ["id", "n", "sketch", "grams"])

    return _map_texts(docs, members, run, "id long, n long, sketch binary, grams binary")


def _summaries(docs: DataFrame, words: int, slice_bytes: int) -> DataFrame:
    """Each document's set size and fingerprint (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, slice_bytes):
            sets = ngram_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary())], ["id", "n", "fingerprint"])

    return docs.mapInArrow(run, "id long, n long, fingerprint binary")


def _met_elsewhere(docs: DataFrame, members: np.ndarray, words: int, bits: int, least: int, slice_bytes: int) -> DataFrame:
    """Which n-grams occur in more than one document, in rows of two kinds.

    Slices of texts deal their n-grams to blocks by hash, each n-gram once.  Rows of the first kind say for a slice
    which of its documents hold n-grams met elsewhere: ``ids``, ``n`` and ``own`` (n-grams that the slice itself
    repeats) come from the slice, packed ``hits`` (a document's place, from 1, for each further n-gram) from every block.
    Rows of the second kind list the first bits of n-grams in ``least`` documents or more: ``mark`` and ``met``.
    """
    rest = np.uint64(GRAM_BITS - bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, slice_bytes):
            sets = ngram_sets(batch.column(1), words)
            ids, sizes = batch.column(0).to_numpy(), np.array([len(x) for x in sets])
            grams, which = np.concatenate(sets) >> np.uint64(64 - GRAM_BITS), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(grams, kind="stable")
            grams, which = grams[order], which[order]
            first = np.concatenate((np.ones(min(len(grams), 1), bool), grams[1:] != grams[:-1]))
            alone = first & np.append(first[1:], np.ones(min(len(grams), 1), bool))
            own = np.bincount(which[~alone], minlength=len(sets))
            # An n-gram of one document carries its place, any other the number of documents.
            times = np.minimum(np.diff(np.flatnonzero(first), append=len(grams)), least)
            known = np.where(alone[first], 2 * which[first] + 3, 2 * times)
            grams, entries = grams[first], np.array([grams[first] & np.uint64((1 << int(rest)) - 1), known], np.uint64)
            cuts = np.flatnonzero(np.diff((grams >> rest).astype(np.int64), prepend=-1))
            packed = []
            for part in np.split(entries, cuts[1:], 1) if len(cuts) else []:
                part[0] = np.diff(part[0], prepend=np.uint64(0))
                packed.append(pack_entries(part))
            key = xxhash.xxh3_64_intdigest(ids.tobytes()) >> 1
            lists = [pa.array([x.tolist()] + [None] * len(cuts), pa.list_(pa.int64())) for x in (ids, sizes, own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(-1 - key % (1 << bits), grams[cuts] >> rest).astype(np.int64)), pa.array([key] * (len(cuts) + 1), pa.int64()),
                 *lists, pa.array([None, *packed], pa.binary())], ["bucket", "slice", "ids", "n", "own", "entries"])

    def match(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["slice", "ids", "n", "own", "hits", "mark", "met"]
        row = lambda count, **columns: pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(count, t)) for c, t in zip(names, types)], names)
        types = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.int64(), pa.int64()]
        slices, parts = [], []
        for batch in batches:
            if key[0].as_py() < 0:
                yield row(batch.num_rows, **{c: batch.column(c) for c in names[:4]})
                continue
            slices += batch.column("slice").to_pylist()
            parts += [unpack_entries(x.as_buffer(), 2) for x in batch.column("entries")]
        if parts:
            grams = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts])
            places = np.concatenate([p[1] for p in parts])
            source = np.repeat(np.arange(len(parts), dtype=np.int32), [p.shape[1] for p in parts])
            order = np.argsort(grams, kind="stable")
            starts = np.flatnonzero(np.concatenate(([True], np.diff(grams[order]) != 0)))
            alone = places & np.uint64(1) > 0
            met = np.add.reduceat(np.where(alone, 1, places >> np.uint64(1)).astype(np.int64)[order], starts)
            hit = np.zeros(len(grams), bool)
            hit[order] = np.repeat(met > 1, np.diff(starts, append=len(grams)))
            hit &= alone
            cuts = np.searchsorted(source[hit], np.arange(len(parts) + 1))
            places = places[hit] >> np.uint64(1)
            found = [np.sort(places[x:y]) for x, y in zip(cuts[:-1], cuts[1:])]
            kept = [i for i, x in enumerate(found) if len(x)]
            yield row(len(kept), slice=pa.array([slices[i] for i in kept], pa.int64()),
                      hits=pa.array([pack_entries(np.diff(found[i], prepend=np.uint64(0))[None]) for i in kept], pa.binary()))
            often = np.flatnonzero(met >= least)
            marks = (np.uint64(key[0].as_py()) << rest | grams[order][starts[often]]) >> np.uint64(GRAM_BITS - ORDER_BITS)
            yield row(len(often), mark=pa.array(marks.astype(np.int64)), met=pa.array(met[often]))

    dealt = _map_texts(docs, members, deal, "bucket long, slice long, ids array<long>, n array<long>, own array<long>, entries binary")
    return dealt.groupBy("bucket").applyInArrow(
        match, "slice long, ids array<long>, n array<long>, own array<long>, hits binary, mark long, met long")


def _shared_enough(found: DataFrame, percent: int) -> DataFrame:
    """The documents of which other documents hold so many n-grams that a partner is possible: id and ``centre``, the
    share of such n-grams in thousandths."""

    def tally(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sizes = own = None
        hits = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] is not None:
                    ids, sizes, own = (np.array(row[c], np.int64) for c in ("ids", "n", "own"))
                else:
                    counts = np.bincount(np.cumsum(unpack_entries(row["hits"], 1)[0]).astype(np.int64))[1:]
                    hits = np.pad(hits, (0, max(0, len(counts) - len(hits))))
                    hits[:len(counts)] += counts
        met = own + np.pad(hits, (0, len(own) - len(hits)))
        kept = (sizes > 0) & (100 * met >= percent * sizes)
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(1000 * met[kept] // sizes[kept])], ["id", "centre"])

    return found.where("slice IS NOT NULL").select("slice", "ids", "n", "own", "hits").groupBy("slice").applyInArrow(tally, "id long, centre long")


def common_ngrams(found: DataFrame, most: int) -> np.ndarray:
    """The first bits of the ``most`` most frequent n-grams among those met often.

    They only decide the order of columns, never the result, so that the bound costs time at most.
    """
    top = found.where("mark IS NOT NULL").groupBy("mark").agg(F.max("met").alias("met")).orderBy(F.desc("met"), "mark").limit(most).select("mark").toArrow()
    return np.sort(top["mark"].to_numpy().astype(np.uint64))


def deciding_columns(sets: list[np.ndarray], percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each set that decide, with common ones ordered last: n-gram, index of its set, place in the order."""
    sizes = np.array([len(x) for x in sets], np.int64)
    grams = np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(64 - GRAM_BITS)
    which = np.repeat(np.arange(len(sets)), sizes)
    if len(common):
        marks = grams >> np.uint64(GRAM_BITS - ORDER_BITS)
        last = common[np.minimum(np.searchsorted(common, marks), len(common) - 1)] == marks
        grams = grams[np.argsort(2 * which + last, kind="stable")]
    place = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    taken = place < (sizes - (sizes * percent + 99) // 100 + 1 + sizes * percent // 1600)[which]
    return grams[taken], which[taken], place[taken]


def pack_entries(entries: np.ndarray) -> bytes:
    """Rows of 64-bit numbers in byte planes, without the planes that hold zeros only; a bit for each plane leads."""
    planes = np.ascontiguousarray(entries).view(np.uint8).reshape(len(entries), -1, 8).transpose(0, 2, 1).reshape(8 * len(entries), -1)
    used = planes.any(1)
    return np.packbits(used).tobytes() + planes[used].tobytes()


def unpack_entries(packed: bytes, rows: int) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    used = np.unpackbits(data[:rows]).astype(bool)
    planes = np.zeros((8 * rows, (len(data) - rows) // used.sum()), np.uint8)
    planes[used] = data[rows:].reshape(used.sum(), -1)
    return planes.reshape(rows, 8, -1).transpose(0, 2, 1).copy("C").view(np.uint64)[:, :, 0]


def _columns(
    docs: DataFrame, members: np.ndarray, words: int, percent: int, common: np.ndarray, buckets: int, slice_bytes: int,
) -> DataFrame:
    """The deciding columns that several documents share: n-gram, id, size of the set ``n`` and place in the order.

    Blocks of columns travel packed.  Of a column that a slice of texts holds repeatedly, only one entry goes to the
    column's block; the others are known to be shared and are spread, so that no block grows with a group of copies.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, slice_bytes):
            ids, sets, known = batch.column(0).to_numpy(), ngram_sets(batch.column(1), words), {}
            for i in np.argsort(ids, kind="stable").tolist():
                known.setdefault(xxhash.xxh3_128_digest(sets[i].tobytes()), i)
            chosen = list(known.values())
            sets = [sets[i] for i in chosen]
            grams, which, place = deciding_columns(sets, percent, shared.value)
            order = np.argsort(grams, kind="stable")
            same = np.concatenate((grams[order][1:] == grams[order][:-1], [False]))[:len(grams)]
            again, repeated = np.zeros(len(grams), bool), np.zeros(len(grams), bool)
            again[order[1:]], repeated[order] = same[:-1], same
            bucket = ((grams >> np.uint64(GRAM_BITS - 24)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
            bucket[again] = buckets + int(ids[0]) % buckets
            order = np.argsort(bucket, kind="stable")
            own = ids[chosen][which[order]].astype(np.uint64)
            sizes = np.array([len(x) for x in sets], np.uint64)[which[order]]
            entries = np.array([grams[order], own, sizes, 2 * place[order] + repeated[order]], np.uint64)
            starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            packed = []
            for part in np.split(entries, starts[1:], 1) if len(starts) else []:
                part[1] = np.diff(part[1], prepend=np.uint64(0))
                packed.append(pack_entries(part))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][starts]), pa.array(packed, pa.binary())], ["bucket", "entries"])

    def match(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for packed in (x for batch in batches for x in batch.column(1)):
            parts.append(unpack_entries(packed.as_buffer(), 4))
            parts[-1][1] = np.cumsum(parts[-1][1], dtype=np.uint64)
        entries = np.concatenate(parts, 1)
        if key[0].as_py() < buckets:
            entries = entries[:, np.argsort(entries[0], kind="stable")]
            same = entries[0, 1:] == entries[0, :-1]
            entries = entries[:, np.append(same, False) | np.append(False, same) | (entries[3] & np.uint64(1) > 0)]
        entries[3] >>= np.uint64(1)
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in entries], ["gram", "id", "n", "place"])

    return _map_texts(docs, members, deal, "bucket long, entries binary").groupBy("bucket").applyInArrow(match, "gram long, id long, n long, place long")


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose sketches prove that they miss the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_difference(one.as_buffer(), two.as_buffer()) for one, two in zip(batch.column(3), batch.column(4))]
            kept = (100 + percent) * np.array(apart, np.int64) <= (100 - percent) * batch.column(2).to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n1"), F.col("sketch").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n2"), F.col("sketch").alias("y"))
    return pairs.join(one, "a").join(two, "b").selectExpr("a", "b", "n1 + n2 AS n", "x", "y").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, two in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate((unpack_set(one.as_buffer()), unpack_set(two.as_buffer()))), kind="stable")
                met = int((both[1:] == both[:-1]).sum())
                kept.append(100 * met >= percent * (len(both) - met))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _tile_links(clusters: DataFrame, sets: DataFrame, percent: int, most_grams: int = 500_000, most_docs: int = 500) -> DataFrame:
    """Links (a, b) that connect all documents of a cluster (id, cluster, group) which reach the similarity.

    Clusters are cut into blocks of bounded size, and every two blocks meet in one task, unless all their documents
    are already in one ``group``.  There a product of the documents' incidence matrices counts all overlaps at once,
    so that pairs of documents are numbers in memory and never rows.
    """
    order = Window.partitionBy("cluster").orderBy("group", "id").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.greatest(F.col("n") / most_grams, F.lit(1 / most_docs))
    dealt = clusters.join(sets.select("id", "n"), "id").withColumn("block", F.floor(F.sum(weight).over(order))).checkpoint()
    blocks = dealt.groupBy("cluster", "block").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    tiles = blocks.alias("x").join(blocks.alias("y"), F.expr(
        "x.cluster = y.cluster AND x.block <= y.block AND (x.low != y.high OR x.high != y.low)")).select(
        "x.cluster", F.col("x.block").alias("x"), F.col("y.block").alias("y"), F.explode(F.array_distinct(F.array("x.block", "y.block"))).alias("block"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            found += [unpack_set(x.as_buffer()) for x in batch.column(1)]
        sizes = np.array([len(x) for x in found])
        grams, row = np.concatenate(found), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(grams, kind="stable")
        column = np.cumsum(np.concatenate(([0], grams[order][1:] != grams[order][:-1])))
        often = np.bincount(column) > 1
        kept, column = often[column], (np.cumsum(often) - 1)[column]
        row, column = row[order][kept], column[kept]
        matrix = np.zeros((len(ids), (int(often.sum()) >> 6) + 1), np.uint64)
        np.bitwise_or.at(matrix, (row, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
        both = np.array([np.bitwise_count(matrix & own).sum(1, dtype=np.int64) for own in matrix]) + np.diag(sizes - np.bincount(row, minlength=len(ids)))
        linked = (100 + percent) * both >= percent * (sizes[:, None] + sizes)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, len(ids)).min(1)
        ids, apart = np.array(ids, np.int64), label != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[label[apart]])], ["a", "b"])

    rows = tiles.join(dealt, ["cluster", "block"]).join(sets.select("id", "grams"), "id")
    return rows.select("id", "grams", "cluster", "x", "y").groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")


def crowds_and_rest(columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents of crowded columns (id and ``crowd``, the smallest id of those so joined), and the other columns.

    All documents of a crowded column are in one crowd, so that those of different crowds share other columns only.
    """
    crowded = columns.groupBy("gram").agg(F.count("*").alias("sharers"), F.min("id").alias("b")).where(F.col("sharers") > FEW_SHARERS)
    met = columns.join(crowded, "gram").select(F.col("id").alias("a"), "b")
    return connected_components(met).select("id", F.col("component_id").alias("crowd")), columns.join(crowded, "gram", "left_anti")


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
    common_least: int = 16, common_most: int = 1_000_000, slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more, directly or in steps.

    Returns per row of ``docs`` with an integer id: the id column, ``n_shingles`` (set size) and ``component_id``
    (smallest id of the group).  Null or blank texts have no n-gram and link with nothing; equal sets always link;
    rows with a null id are left out, rows that repeat an id are taken as one document each and share its group;
    other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram-join")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = stored(_summaries(texts, words, slice_bytes), "summaries")
    classes = stored(every.where("n > 0").groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")
    total = every.agg(F.sum("n")).first()[0] or 0
    bits = min(max(partitions, total // BLOCK_COLUMNS).bit_length(), 24)
    found = stored(_met_elsewhere(texts, member_bits(classes.select("id")), words, bits, common_least, slice_bytes), "met")
    likely = stored(_shared_enough(found, percent).join(classes.select("id"), "id", "left_semi").groupBy("id").agg(F.max("centre").alias("centre")), "likely")
    members = member_bits(likely.select("id"))
    buckets = max(partitions, total * (100 - percent) // 100 // BLOCK_COLUMNS)
    columns = _columns(texts, members, words, percent, common_ngrams(found, common_most), buckets, slice_bytes)
    columns = stored(columns.join(likely, "id"), "shared")
    # A partner has at least ceil(t n) n-grams and so shares at least this many columns.
    enough = columns.groupBy("id").agg(F.count("*").alias("met"), F.max("n").alias("n")).where(
        f"met > (n * {percent} + 99) div 100 * {percent} div 1600").select("id")
    columns = stored(columns.join(enough, "id", "left_semi"), "columns")
    # Only these documents are compared; the checkpoint keeps their sets dealt by id.
    sets = _sets(texts, members, words, slice_bytes).repartition(partitions, "id").checkpoint()

    def possible(a: str, b: str) -> str:
        """Whether two sets that share a column can still reach the similarity, by sizes and places."""
        most = f"least({a}.place, {b}.place) + 1 + least({a}.n - {a}.place, {b}.n - {b}.place) - 1"
        return f"{100 + percent} * ({most}) >= {percent} * ({a}.n + {b}.n)"

    # Each document meets the hub that it shares most columns with.  The first hub of a column is central: most of its
    # n-grams occur elsewhere, as in the text that a group's copies come from.
    orders = [F.struct(-F.col("centre") if i == 0 else F.lit(0).cast("long"), F.xxhash64("id", F.lit(i))) for i in range(HUBS)]
    hubs = columns.groupBy("gram").agg(F.array(*(F.min(F.struct(order.alias("order"), "id", "n", "place")) for order in orders)).alias("hubs"))
    a, b = columns.alias("a"), hubs.select("gram", F.inline("hubs")).alias("b")
    met = a.join(b, F.expr(f"a.gram = b.gram AND a.id != b.id AND {possible('a', 'b')}")).groupBy(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), "b.order").agg(F.count("*").alias("met"), F.max("a.n").alias("n"))
    best = met.groupBy("a", "n").agg(F.max(F.struct("met", "order", "b")).alias("best"))
    # A hub with a fifth of a document's deciding columns puts both into one cluster.
    near = stored(best.where(f"5 * best.met > n - (n * {percent} + 99) div 100 + n * {percent} div 1600").select("a", "best.b"), "hubs")
    with rows_per_batch(spark, 1000):
        links = stored(_linked(_near(near, sets, percent), sets, percent), "near-links")
    groups = connected_components(links).select(F.col("id").alias("own"), F.col("component_id").alias("group"))
    clusters = stored(connected_components(near).select("id", F.col("component_id").alias("cluster")), "clusters")
    grouped = clusters.join(groups, F.col("id") == F.col("own"), "left").select("id", "cluster", F.coalesce("group", "id").alias("group"))
    links = links.union(_tile_links(grouped, sets, percent))

    # Documents of different clusters are compared where they share enough columns.
    placed = stored(columns.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id")), "placed")
    mixed = placed.groupBy("gram").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low != high").select("gram")
    placed = placed.join(mixed, "gram", "left_semi")
    enough = placed.groupBy("id").agg(F.count("*").alias("met"), F.max("n").alias("n")).where(f"met > (n * {percent} + 99) div 100 * {percent} div 1600")
    placed = stored(placed.join(enough.select("id"), "id", "left_semi"), "mixed")
    crowds, rest = crowds_and_rest(placed)
    crowds = stored(crowds, "crowds")
    # Documents of one cluster have met already.
    members = placed.select("id", F.col("cluster").alias("group")).distinct().join(crowds.withColumnRenamed("crowd", "cluster"), "id")
    links = links.union(_tile_links(members, sets, percent))
    placed = rest.join(crowds, "id", "left").withColumn("crowd", F.coalesce("crowd", "id"))
    a, b = placed.alias("a"), placed.alias("b")
    pairs = a.join(b, F.expr(
        f"a.gram = b.gram AND a.id < b.id AND a.cluster != b.cluster AND a.crowd != b.crowd AND {possible('a', 'b')}")).groupBy(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count("*").alias("met"), F.min(F.least("a.n", "b.n")).alias("n")).where(
        f"met > n * {percent} div 1600").select("a", "b")
    pairs = stored(_near(pairs, sets, percent), "pairs")
    with rows_per_batch(spark, 1000):
        links = stored(links.union(_linked(pairs, sets, percent)), "links")

    groups = connected_components(links).withColumnRenamed("id", "own")
    classes = classes.join(groups, F.col("id") == F.col("own"), "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return every.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
