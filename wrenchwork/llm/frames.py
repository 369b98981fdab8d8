"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.functions.frames import stored

__all__ = ["holdout", "read_documents", "stored"]


def read_documents(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def holdout(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the CRC of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
