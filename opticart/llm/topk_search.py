"""Exact top-k search by inner product.

Queries and candidates are packed into tiles.  Every pair of a query tile and a candidate tile is one matrix
product with a partial selection; the short lists of each query are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opticart.llm.flat import rows_per_batch
from opticart.session import checkpoint_root

MERGED_AT_ONCE = 32


def _tiles(rows: DataFrame, width: int, tile_rows: int) -> DataFrame:
    """Rows (id, vector of longs) packed into numbered tiles of ids and matrices, ids ascending in each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for start in range(0, batch.num_rows, tile_rows):
                part = batch.slice(start, tile_rows).sort_by("id")
                values = np.zeros((part.num_rows, width), np.int64)
                for row, own in enumerate(part.column("vector")):
                    values[row, :len(own)] = own.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column("id").to_numpy().tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                    ["tile", "ids", "vectors"])
                number += 1

    return rows.mapInArrow(pack, "tile long, ids binary, vectors binary")


def _best(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a tile: the ids and scores of its k best candidates of the other tile, best first."""
    (query_ids, q), (ids, c) = queries, candidates
    size = int(np.abs(q).max(initial=0)) * int(np.abs(c).max(initial=0)) * q.shape[1]
    exact = size * len(ids) < 1 << 52
    scores = (q.astype(float) @ c.T.astype(float)).astype(np.int64) if exact else q @ c.T
    for row, own in enumerate(query_ids.tolist()):
        line = scores[row]
        other = np.flatnonzero(ids != own)
        if len(other) > k:
            limit = np.partition(line[other], len(other) - k)[len(other) - k]
            other = other[line[other] >= limit]
        other = other[np.lexsort((ids[other], -line[other]))][:k]
        yield own, ids[other], line[other]


def search_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 256, tile_rows: int = 2048,
) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row that ``is_query`` marks.

    Components x become floor(scale x).  Returns query_id, rank (from 1), the id column and score (long); ties go
    to the smaller id, the query's own row is left out, and fewer candidates give fewer rows.  Null and empty
    vectors and those with null or non-finite components take no part; shorter vectors count as filled up with
    zeros.  Ids are expected to be unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(whole).select("id", F.expr(f"transform(vector, x -> cast(floor({scale} * x) AS long))").alias("vector"), "asks")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    shards = _tiles(rows.select("id", "vector"), width, tile_rows).checkpoint()
    asking = _tiles(rows.where("asks").select("id", "vector").coalesce(max(1, shards.count() // 16)), width, tile_rows).checkpoint()

    pairs = shards.select("tile").withColumn("asking", F.explode(F.lit([r.tile for r in asking.select("tile").collect()]).cast("array<long>")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda ids, values: (np.frombuffer(ids, np.int64), np.frombuffer(values, np.int64).reshape(-1, width))
        for batch in batches:
            for row in batch.to_pylist():
                found = list(_best(read(row["query_ids"], row["queries"]), read(row["ids"], row["vectors"]), k))
                top = [[{"loss": -int(s), "id": int(i)} for i, s in zip(ids, scores)] for _, ids, scores in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own for own, _, _ in found], pa.int64()), pa.array([row["tile"]] * len(found), pa.int64()),
                     pa.array(top, pa.list_(pa.struct([("loss", pa.int64()), ("id", pa.int64())])))], ["query_id", "part", "top"])

    queries = asking.select(F.col("tile").alias("asking"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    with rows_per_batch(spark, 8):
        lists = pairs.join(queries, "asking").join(shards, "tile").mapInArrow(
            multiply, "query_id long, part long, top array<struct<loss: long, id: long>>").checkpoint()
    parts = shards.count()
    while parts > 1:
        parts = -(-parts // MERGED_AT_ONCE)
        lists = lists.groupBy("query_id", F.pmod(F.xxhash64("part"), F.lit(parts)).alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return lists.select("query_id", F.posexplode("top").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.loss")).alias("score"))
