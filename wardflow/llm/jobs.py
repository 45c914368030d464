"""Corpus jobs over the tables of a folder: ``documents``, ``embeddings``, ``labels`` and ``benchmark``.

Each applies one operator, with the parameters that production uses, to its whole table and
derives compact columns from the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (
    alignment,
    byte_bpe,
    credentials,
    decontamination,
    embedding_join,
    language,
    personal_data,
    resampling,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from wardflow.sources.tables import read_table, run_dir

#: Toxicity scores from here on count as toxic.
TOXIC = 0.7
SHARDS = 24


def fold(n: int) -> Column:
    """A document's fold out of ``n``, by the checksum of its id as text; NULL for a NULL id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.98 or more: links, component and whether the vector stays."""
    return embedding_join.near_vectors(read_table(spark, tables, "embeddings"), 0.98)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on labelled documents outside fold 1 of 3, which is left for measuring it."""
    return toxicity.fit(docs, labels, fold(3) != 1)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and prediction, with the number of its toxic passages."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.assess_documents(docs, toxicity_model(docs, read_table(spark, tables, "labels")))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def write_tokens(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(
        read_table(spark, tables, "documents"), run_dir(spark, "token_files"),
        lambda texts: token_files.library_encoder(path).encode(texts), end_id=0)
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt out to 24 shards whose row counts differ by one at most."""
    placed = sharding.shard_rows(read_table(spark, tables, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encode_and_decode(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again and give checksums of both."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_documents(docs, byte_bpe.ranks_path(tokenizer_dir))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of benchmark items in documents, at a shingle similarity of 0.8 or more."""
    return decontamination.benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learnt from the documents outside fold 2 of 4."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit(docs, fold(4) != 2))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"),
                        F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"), F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Of ``doc_id`` and its spans ``found``: the number of each of ``kinds``, a checksum of these, and all spans as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("found", lambda s: s["kind"].isin(*kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables, "documents")
    return _span_digest(docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found")), personal_data.KINDS[:4])


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document, with formats learned from those that rules find."""
    docs = read_table(spark, tables, "documents")
    found = credentials.secrets(F.col("text"), credentials.fit(docs))
    return _span_digest(docs.select("doc_id", found.alias("found")), credentials.KINDS[:3])


def align_tokenizers(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's links between the tokens of two vocabularies, rated by how common they are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.link_tokens(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                 os.path.join(folder, "piece_bpe_32k.model"))


def resample_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark's texts, with every document's weight and score."""
    drawn = resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
