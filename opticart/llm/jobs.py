"""Entry points over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.llm import (
    embedding_dedup, license_scan, ngram_join, packing, quality, secret_scan, sentencepiece_codec, topk_search, toxicity,
    url_rules, warc,
)
from opticart.session import share_package, work_dir

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose Python workers can import this library."""
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their ids, whose labels no classifier learns from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by cosine similarity of 0.95 or more."""
    return embedding_dedup.cosine_components(table(spark, tables_dir, "embeddings"), 0.95)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = sentencepiece_codec.encode_texts(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL, by the standing rules and by rules mined from what those decide."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), URL_RULES).drop("tokens")


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language for every document."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.grade_severity(docs, toxicity.fit_severity(docs, labels))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with their places."""
    found = license_scan.scan_licenses(table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["basic"])
    names = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))
    places = F.transform("base", lambda s: s["first_word"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        names(F.col("base")).alias("base_labels"), names(F.col("spans")).alias("labels"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth embedding."""
    return topk_search.search_top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.8 or more of their five-word shingles."""
    return ngram_join.jaccard_components(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw the held-out third's labels."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC bundles and read back: type, size and digest of every record."""
    index = warc.write_archives(table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    return warc.read_archives(index).select(
        "page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"), "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    pieces = packing.cut_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places in every document that look like passwords, keys or tokens, with counts of the standing kinds."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"))
    standing = [rule.kind for rule in secret_scan.RULES[:3]]
    of_kinds = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    counts = [F.size(of_kinds([k])).cast("long").alias(f"n_{k}") for k in standing]
    return found.select(
        "doc_id", *counts, F.sha2(listed(of_kinds(standing)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
