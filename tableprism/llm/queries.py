"""The operators of this package applied to whole tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.llm import (centroid_clustering, decontamination, embeddings, jaccard_join, line_dedup, mixing, personal_data, repeated_passages,
                            secret_scan, source_divergence, toxicity, warc)
from tableprism.sources.tables import read_table


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and describe each record as it reads back."""
    records = warc.archive_pages(spark, read_table(spark, tables_dir, "pages"))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of 4-word n-grams have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with weak candidates linked to an access identifier nearby."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents")).drop("found")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items found."""
    found = decontamination.decontaminate(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix whose sources weigh 5, 2 and 1 in turn, none taken more than three times."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.93 or more."""
    return embeddings.embedding_components(read_table(spark, tables_dir, "embeddings"), 0.93)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or place already has, exactly or nearly."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, chosen by id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    tagger = toxicity.fit_tagger(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes of 50-byte strings that an earlier document has too."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), 50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's words stray from the other sources of its language, and the terms it overuses."""
    return source_divergence.divergence_report(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every embedding of 64 components to one of 40 centroids."""
    return centroid_clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def document_privacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that would give it away."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(listed(of(*personal_data.KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
