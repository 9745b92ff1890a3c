"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, so a lost executor or a stopped
run costs no more than the stage it happened in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetraits.llm.chosen_path import one_of_each_class
from placetraits.llm.decontamination import remove_leaks
from placetraits.llm.packing import pack_documents
from placetraits.llm.queries import END_OF_TEXT, REJECTED_SEVERITY, SURROGATE_KEY, vocabulary
from placetraits.llm.surrogates import replace_personal_data
from placetraits.llm.tables import Workspace
from placetraits.llm.toxicity import fit_severity, score_severity
from placetraits.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose expected severity is below the limit."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return score_severity(docs, model).filter(F.col("severity") < REJECTED_SEVERITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every class of near-duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents, with surrogates for personal data."""
    replaced = replace_personal_data(docs, SURROGATE_KEY)
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as training sequences; one row per piece of a document, with its token ids."""
    return pack_documents(docs, vocabulary(), END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the packed sequences."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
