"""Prepare a document corpus for training: filter, deduplicate, redact and pack.

Each stage reads what the stage before it kept. ``run`` writes every result as
Parquet below the session's shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm import near_duplicates, packing, personal_data, quality_rules
from wirelens.llm.token_ids import tokenizer_path
from wirelens.session import job_folder
from wirelens.sources.tables import read_table


def row_key() -> Column:
    """Names a document by its id and text, so that null and repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Only rows equal in id, text and language share a verdict."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text", "lang"))
    judged = quality_rules.judge(spark, keyed, read_table(spark, sf_dir, "labels"), keep=("_key",))
    return keyed.join(judged.where("kept").select("_key").distinct(), "_key", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every group of near duplicates; a null id counts as the greatest.

    Of rows that repeat both id and text, one stays.
    """
    keyed = docs.withColumn("_key", row_key())
    placed = near_duplicates.similar_components(keyed.select(F.col("_key").alias("doc_id"), "text")).distinct()
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("count"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_key", "count")).alias("first")
    kept = (placed.join(ids, F.col("doc_id") == F.col("_key")).groupBy("component_id").agg(first)
            .select("first._key", "first.count").checkpoint())
    once = keyed.join(kept.where("count = 1").select("_key"), "_key", "left_semi")
    repeated = keyed.join(kept.where("count > 1").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    redacted = personal_data.redact(personal_data.find(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.packed_pieces(packing.pack(spark, docs, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
