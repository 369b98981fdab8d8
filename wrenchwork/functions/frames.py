"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchwork.session import output_dir

#: Whether Spark removes the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_values(joined: DataFrame, columns: list[str], values: dict[str, Column], *extra: Column | str) -> DataFrame:
    """Selects ``columns`` in order from ``joined``, taking ``values[c]`` for the replaced ones.

    Used after joining a table with its changes, to keep the table's own column order.
    """
    return joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in columns], *extra)


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Writes ``df`` beneath the cluster's shared folder and reads it back.

    What follows starts from the written table, so a lost executor costs a reread and no
    recomputation, and the shuffle files that led to the table are given back at once. ``options``
    are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = output_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
