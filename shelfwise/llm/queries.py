"""The operators applied to the tables of a data folder, ``<source_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    clustering,
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    pii,
    repeats,
    sharding,
    toxicity,
    warc,
)
from shelfwise.sources.tables import table_path


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of each document: three-word shingles, similarity of 0.9 or more."""
    return jaccard_join.near_duplicate_components(read(spark, source_dir, "documents"), width=3, percent=90)


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document in eight shards of near-equal bytes, with a checksum of its text."""
    placed = sharding.shard_documents(read(spark, source_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def common_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents share them, and a digest of the rest."""
    kept = line_dedup.without_common_lines(read(spark, source_dir, "documents"), min_documents=10, min_length=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mixing.words_taken(read(spark, source_dir, "documents"), weights=(5, 2, 1), most=3)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copy that stays for each document, of those equal up to white space."""
    return exact_dedup.exact_duplicates(read(spark, source_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document because a run of twenty words repeats, and a digest of the rest."""
    kept = repeats.remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item that a document holds at least half of, in whatever order."""
    return decontamination.contaminated(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of a held-out quarter."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the standard kinds and all spans."""
    standard = ["email", "ip", "card", "phone"]
    found = pii.find_personal_data(read(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(standard))
    return found.select("doc_id", *map(count, standard), F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page as read back from the web archive it was written to."""
    index = warc.write_archive(read(spark, source_dir, "pages"), warc.archive_folder(spark))
    return warc.read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of each embedding of 64 components, of eight, after ten steps of their centroids."""
    return clustering.centroid_clusters(read(spark, source_dir, "embeddings"), clusters=8, rounds=10, width=64)
