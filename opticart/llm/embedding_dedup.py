"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are projected on their leading principal dimensions and sorted by grid cells as wide as the largest
distance of a link.  The sorted sequence is cut into blocks, and pairs of blocks whose bounding boxes lie farther
apart than that distance are skipped.  The pairs that remain are compared in full.

Each task reads two stretches of blocks from where they are stored and compares them, so that no vector is shuffled
or written again for the blocks it is compared with: disk use grows with the vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.llm.components import connected_components
from opticart.llm.flat import rows_per_batch
from opticart.session import checkpoint_root

MARGIN = 1e-4
#: Blocks that one stretch holds at most, and stretches that few vectors are cut into, so that all cores get pairs.
STRETCH_BLOCKS = 32
LEAST_STRETCHES = 8


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int, axes: int, most_rows: int = 4096) -> np.ndarray:
    """Leading principal axes of at most ``most_rows`` unit vectors; they set the order only, never the result."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(most_rows).select("vector").toArrow()["vector"].combine_chunks()
    unit = _unit(_matrix(sample, width))
    return np.linalg.eigh(np.cov(unit.T).reshape(width, width))[1][:, ::-1][:, :axes] if len(unit) > 1 else np.eye(width)[:, :axes]


def spanning_roots(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0..size-1 joined by edges (one, two): the smallest node of each node's component."""
    root = np.arange(size)
    while len(one):
        a, b = root[one], root[two]
        open_ = a != b
        one, two, a, b = one[open_], two[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(one: dict, two: dict | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links, the weight of their links, and an id that each is connected with."""
    a, b = one["unit"], (two or one)["unit"]
    close = a.astype(np.float32) @ b.astype(np.float32).T
    linked = close >= threshold + MARGIN
    i, j = np.nonzero((close >= threshold - MARGIN) & ~linked)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        linked[i[part], j[part]] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
    if two is None:
        np.fill_diagonal(linked, False)
    i, j = np.nonzero(linked)
    if two is None:
        ids = one["ids"]
        links = np.bincount(i, one["copies"][j], len(ids))
    else:
        ids = np.concatenate((one["ids"], two["ids"]))
        links = np.concatenate((np.bincount(i, two["copies"][j], len(a)), np.bincount(j, one["copies"][i], len(b))))
        j = j + len(a)
    root = ids[spanning_roots(i, j, len(ids))]
    met = links > 0
    return ids[met], links[met], root[met]


def cosine_components(
    vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
    axes: int = 6, block_rows: int = 2048,
) -> DataFrame:
    """Link all vectors with a cosine of ``threshold`` (above 0) or more and group them by their links.

    Returns per row: the id column, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is the row itself).  Null, empty and zero vectors and those with null or
    non-finite components link with nothing.  Shorter vectors count as filled up with zeros.  Ids are expected to
    be unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = F.expr("exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usable = F.coalesce(usable, F.lit(False))
    groups = rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    count, width = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    everyone = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    if not count:
        return everyone.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    axes = min(axes, width)
    main = principal_axes(groups, width, axes)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = _unit(_matrix(batch.column(0), width)) @ main
                cells = np.floor(at / reach).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(c) for c in cells.T), *(pa.array(c) for c in at.T)],
                    ["vector", "id", "copies", *(f"c{k}" for k in range(axes)), *(f"p{k}" for k in range(axes))])

    kind = groups.schema["vector"].dataType.simpleString()
    cells, places = [f"c{k}" for k in range(axes)], [f"p{k}" for k in range(axes)]
    placed = groups.mapInArrow(project, f"vector {kind}, id long, copies long, " + ", ".join([f"{c} int" for c in cells] + [f"{p} double" for p in places]))
    blocks_needed = -(-count // block_rows)
    stretches = max(min(LEAST_STRETCHES, blocks_needed), -(-blocks_needed // STRETCH_BLOCKS))
    ordered = placed.repartitionByRange(stretches, *cells, *places).sortWithinPartitions(*cells, *places).coalesce(stretches)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                at = np.array([part.column(p).to_numpy() for p in places])
                packed = [part.column("id").to_numpy().tobytes(), part.column("copies").to_numpy().tobytes(),
                          _unit(_matrix(part.column("vector"), width)).tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *(pa.array([x], pa.binary()) for x in packed), *(pa.array([x]) for x in (*at.min(1), *at.max(1)))],
                    ["block", "ids", "copies", "unit", *(f"lo{k}" for k in range(axes)), *(f"hi{k}" for k in range(axes))])
                number += 1

    bounds = [f"{side}{k}" for side in ("lo", "hi") for k in range(axes)]
    blocks = ordered.mapInArrow(block, "block long, ids binary, copies binary, unit binary, " + ", ".join(f"{x} double" for x in bounds)).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(row: dict, side: str) -> dict:
            ids = np.frombuffer(row[f"ids{side}"], np.int64)
            return {"ids": ids, "copies": np.frombuffer(row[f"copies{side}"], np.int64),
                    "unit": np.frombuffer(row[f"unit{side}"]).reshape(len(ids), width)}

        for batch in batches:
            for row in batch.to_pylist():
                found = _compare(read(row, "1"), None if row["a"] == row["b"] else read(row, "2"), threshold)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1].astype(np.int64)), pa.array(found[2])], ["id", "links", "root"])

    one, two = (blocks.select(F.col("block").alias(name), *(F.col(c).alias(c + side) for c in ("ids", "copies", "unit", *bounds))) for name, side in (("a", "1"), ("b", "2")))
    gap = " + ".join(f"power(greatest(0, lo{k}1 - hi{k}2, lo{k}2 - hi{k}1), 2)" for k in range(axes))
    pairs = one.join(two.hint("shuffle_replicate_nl"), F.expr(f"a <= b AND {gap} <= {reach * reach}"))
    with rows_per_batch(spark, 8):
        links = pairs.drop(*(c + side for c in bounds for side in "12")).mapInArrow(compare, "id long, links long, root long").checkpoint()
    found = connected_components(links, "id", "root").select("id", F.col("component_id").alias("found"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = groups.join(counts, "id", "left").join(found, "id", "left").select(
        F.col("vector").alias("own"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("found", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return everyone.join(groups, F.col("vector") == F.col("own"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))

