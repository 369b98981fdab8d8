"""Prepares a document corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents its predecessor kept and the folder with the other
tables, and returns a table that is written and read again as the next stage's input. All stages
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrenchwork.llm.decontamination import drop_contaminated
from wrenchwork.llm.exact_dedup import drop_duplicates
from wrenchwork.llm.frames import read_documents, stored
from wrenchwork.llm.language_id import keep_identified, train_language_model
from wrenchwork.llm.ngram_join import drop_near_duplicates
from wrenchwork.llm.packing import pack_texts


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without text or letters."""
    return keep_identified(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents made up of benchmark passages to one word in twenty or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents that are left into training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
