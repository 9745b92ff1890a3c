"""Runnable jobs over the corpus tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chosen_path import similar_documents
from .decontamination import leaked_items
from .divergence import source_divergence
from .filter_audit import audit_filters
from .packing import pack_documents
from .pieces import encode_and_decode
from .repeats import remove_repeats
from .sharding import rendezvous_shard, shard_records
from .surrogates import replace_personal_data
from .toxicity import fit_severity, score_severity

END_OF_TEXT = 2
#: For runs of these jobs; a caller with real data passes a secret of their own.
SURROGATE_KEY = "corpus"
#: Expected grade from which a document counts as toxic.
REJECTED_SEVERITY = 0.3
SHARDS = {shard: 1.0 for shard in range(16)}


def vocabulary() -> str:
    """The vocabulary file of the jobs that count or pack tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4,096 tokens; one row per piece, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary(), END_OF_TEXT)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents out to 16 equal shards, and shows where a 17th shard would take them."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    grown = rendezvous_shard(F.col("doc_id"), SHARDS | {len(SHARDS): 1.0})
    return shard_records(docs, "doc_id", SHARDS).withColumn("grown_shard", grown)


def replace_corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data, and how many values were replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, SURROGATE_KEY)


def score_corpus_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document, and whether it is rejected for it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= REJECTED_SEVERITY).alias("toxic"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def find_leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def remove_corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings, as counts and a digest."""
    span_bytes = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", span_bytes.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def audit_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and which words mark them."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def encode_corpus_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of all documents and the texts decoded from them, as counts and digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, tables_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def audit_corpus_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from all documents, in each of the 120 orders."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
