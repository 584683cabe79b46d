"""Turn the raw documents table into a training mix.

Five stages, each working on everything its predecessor kept: toxic documents go, repeated lines go,
one document of each group of near-copies stays, documents with benchmark passages go, and the rest is
mixed to the sources' target weights. Every stage is stored as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.llm.decontamination import decontaminate
from tableprism.llm.jaccard_join import jaccard_components
from tableprism.llm.line_dedup import dedup_lines
from tableprism.llm.mixing import mix_sources
from tableprism.llm.toxicity import fit_tagger, without_toxic
from tableprism.session import materialize
from tableprism.sources.tables import read_table


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` of id and text, since different texts may share an id."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a tagger trained on the labelled ones scores below 0.3."""
    return without_toxic(docs, fit_tagger(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that have nothing else go. ``n_chars`` follows the text."""
    left = dedup_lines(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies (five-word n-grams, similarity 0.8), once."""
    keyed = told_apart(docs)
    groups = jaccard_components(keyed, words=5, percent=80, id_col="_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    members = materialize(keyed.groupBy("_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).join(groups, "_key"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    copies = members.join(first, "component_id").where("_key != first._key").select("_key")
    left, repeated = keyed.join(copies, "_key", "left_anti"), members.where("n > 1").select("_key")
    return left.join(repeated, "_key", "left_anti").unionByName(left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    keyed = told_apart(docs)
    found = decontaminate(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_key").where("n_hit > 0").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each; repeated rows are taken alike."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text", "source"))
    taken = mix_sources(keyed, id_col="_key").groupBy(F.col("doc_id").alias("_key")).agg(F.min("copies").alias("copies")).where("copies > 0")
    return keyed.join(taken, "_key").select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
