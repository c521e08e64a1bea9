"""Prepare a corpus of documents for training: filter, deduplicate and pack it.

Each stage takes the documents that the one before kept and is written as Parquet, so that a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.llm import ngram_join, packing, quality, toxicity
from opticart.llm.jobs import table, tokenizer_file
from opticart.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    texts, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    score = quality.quality_score(spark, quality.fit_quality(texts, labels))
    return docs.where(score("text") >= 0.5)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is not graded as toxic."""
    texts, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    grade = toxicity.severity_grade(spark, toxicity.fit_severity(texts, labels))
    return docs.where(grade("text")["grade"] == 0)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Where ids are missing or repeated, each different text under an id is a document of its own.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        # Longer than every column's name, so that it overwrites none.
        key, path = "row_number".ljust(max(map(len, docs.columns)) + 1, "_"), f"{work_dir(spark, 'numbered')}/rows"
        ordered = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        ordered.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    groups = ngram_join.jaccard_components(rows, key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(copies, key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens placed in sequences of 2048."""
    pieces = packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), slice_bytes=2 << 20)
    return packing.pack_pieces(pieces)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("n-gram Jaccard join", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
