"""The corpus operators applied to whole tables; each job takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import (clustering, dimension_scan, metric_tree, mixing, packing, pitman_yor, repeated_passages, resampling,
                            secret_spans, sharding, simhash, toxicity, url_filter)
from moodstream.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a curriculum of 1.5 times the corpus takes from each document, in order of first use."""
    first = F.get("passes", 0)["position"]
    return (mixing.mixing_plan(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
            .select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", first.alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def pack_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of up to 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = secret_spans.with_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("formatted", lambda s: s["rank"] == rank)).cast("long")
    return found.select("row.doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(secret_spans.KINDS)],
                        F.sha2(secret_spans.span_list(F.col("formatted")).cast("binary"), 256).alias("base_sha256"),
                        secret_spans.span_list(F.array_sort(F.concat("formatted", "random"))).alias("spans"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model of the training folds."""
    return pitman_yor.score_texts(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth embedding."""
    return dimension_scan.nearest_neighbours(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def highest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding."""
    return metric_tree.highest_products(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, table(spark, tables_dir, "labels")).select("row.doc_id", "held_out", "score", "predicted")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each document that other documents hold too."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the rank of the tenth drawn by it."""
    drawn = resampling.importance_draw(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("row.doc_id", "n_features", "weight", "score", "rank")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster around 16 centroids."""
    return clustering.cluster_vectors(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    text = F.coalesce("row.text", F.lit(""))
    return sharding.balanced_shards(table(spark, tables_dir, "documents")).select(
        "row.doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
