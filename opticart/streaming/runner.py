"""Plumbing shared by the streaming jobs: sources, idempotent sinks and running to completion.

Progress lives in the query's checkpoint folder (offsets, commits and aggregation state), so a stopped job
resumes where it stopped.  Sinks written from ``foreachBatch`` overwrite the folder of their batch id:
when a batch is replayed after a failure it rewrites the same folder with the same rows, which makes the
output exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opticart.sources.schema import TABLES


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream what arrives in ``source_dir`` as ``<table>*.parquet``, files or folders of part files, declared schema.

    Refuses a folder that holds neither, so that a wrong path is not taken for an empty stream.
    """
    arriving = f"{source_dir.rstrip('/')}/{table}*.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(arriving)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(f"nothing matches {arriving}")
    reader = spark.readStream.schema(TABLES[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arriving)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    State is kept in RocksDB, on disk rather than on the executors' heap.
    """
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers N of the ``v=N`` folders under ``root`` whose write completed (a ``_SUCCESS`` marker)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class Changelog:
    """Rows emitted per micro-batch, keyed; the current value of a key is its row from the latest batch.

    Fed by a stateful aggregation in update mode, it holds every key's running result without rewriting
    unchanged keys.  Every ``compact_every`` batches the current values are also written as a snapshot, so
    reading the current state touches one snapshot and the batches after it (pruned by batch id), not the
    whole history.  Snapshots are rebuilt identically when a batch is replayed.
    """

    def __init__(self, path: str, key: Sequence[str], schema: T.StructType, compact_every: int = 50):
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def _log(self) -> str:
        return os.path.join(self.path, "log")

    @property
    def _snapshots(self) -> str:
        return os.path.join(self.path, "snapshots")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self._log, f"batch_id={batch_id}"))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            snapshot = self.current(spark, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(os.path.join(self._snapshots, f"v={batch_id:012d}"))

    def current(self, spark: SparkSession, upto: int | None = None, together: str | None = None) -> DataFrame:
        """Every key's latest values; rows equal in ``together``, a part of the key, come in one partition."""
        with_batch = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            log = spark.read.schema(with_batch).parquet(self._log)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        bases = [v for v in committed_versions(spark, self._snapshots) if upto is None or v < upto]
        if bases:
            base = bases[-1]
            snapshot = spark.read.schema(self.schema).parquet(os.path.join(self._snapshots, f"v={base:012d}"))
            log = snapshot.withColumn("batch_id", F.lit(base).cast("long")).unionByName(log.where(F.col("batch_id") > base))
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        if together:
            log = log.repartition(together)
        latest = log.groupBy(*self.key).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])


def changelog_sink(log: Changelog) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*log.schema.fieldNames()), batch_id)

    return sink


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a file sink; its metadata log makes only committed files visible."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
