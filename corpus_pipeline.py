"""Turns raw documents into training data in five stages.

Toxic documents go, one document of each group of near copies stays, documents with benchmark
passages go, personal data is blanked out, and what is left becomes token ids.
Each stage works on what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import byte_bpe, decontamination, jobs, personal_data, simhash, toxicity
from wardflow.sources.tables import read_table, run_dir, stored

#: What the encoder remembers stays in the workers; a later run's other stages need that memory.
ENCODER_BYTES = 32 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.assess_documents(docs, model).where(F.col("toxicity") < jobs.TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; of rows that share it, or have none, a single one."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    keyed = numbered.select(F.struct("doc_id", "_row").alias("doc_id"), "text")
    copies = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4).where("doc_id != component_id")
    return numbered.join(copies.select("doc_id._row"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each piece of personal data."""
    clean = docs.withColumn("text", personal_data.without_personal_data(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with the text that they decode to."""
    coded = byte_bpe.encode_documents(docs, byte_bpe.ranks_path(), limit=ENCODER_BYTES)
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark),
    ("personal_data", blank_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
