"""Typed scans and writes of the workshop tables.

A table lives at ``{location}/{name}.parquet`` (a file or a folder of part files) or, for
other formats, at ``{location}/{name}``. It is always read with its declared schema, so a
value that does not fit its type fails the read instead of turning into null, and Catalyst
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.schemas import SCHEMAS


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    location = location.rstrip("/")
    return f"{location}/{name}.parquet" if fmt == "parquet" else f"{location}/{name}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one workshop table with its declared schema.

    ``fmt`` is any Spark source (parquet, orc, json, csv, ...). For ``jdbc``, ``location`` is
    the connection URL and ``name`` the database table; the declared columns are selected
    and cast. A CSV or JSON value that does not fit its column fails the read, unless ``mode``
    says otherwise.
    """
    schema = SCHEMAS[name]
    if fmt == "jdbc":
        raw = spark.read.format("jdbc").option("url", location).option("dbtable", name).options(**options).load()
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt in ("csv", "json"):
        options = {"mode": "FAILFAST", **options}
    return spark.read.schema(schema).options(**options).format(fmt).load(table_path(location, name, fmt))


class Tables:
    """Lazy access to the tables of one data set: ``tables["jobs"]`` reads on first use."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._cache[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._cache[name] = df

    def get_many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def write_table(
    df: DataFrame,
    location: str,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> str:
    """Write a table to a new path and return the path.

    By default an existing path is an error rather than replaced, so a job never removes files
    it did not make; jobs write into a fresh run folder (``session.output_dir``).
    """
    path = table_path(location, name, fmt)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
