"""Runnable data-maintenance jobs: loading typed tables, conforming, validating and checking keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchwork.operators import integrity as chk
from wrenchwork.schemas import TABLE_NAMES
from wrenchwork.session import latest_run, mark_complete, output_dir
from wrenchwork.sources.documents import document_headers, document_lines
from wrenchwork.sources.tables import Tables, read_table, write_table

# Stored tables that are checked (the request log is checked by ingestion).
CHECKED_TABLES = tuple(n for n in TABLE_NAMES if n != "requests")
# Tables written partitioned by the month of this date column.
MONTH_PARTITIONED = {"invoices": "date_issued", "expenses": "date"}


def run_load_workshop_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Reads the twelve raw tables with their declared schemas and writes them as typed tables.

    Invoices get their legacy tax defaults. Invoices and expenses are partitioned by month, so
    report filters on a date prune whole folders when they also filter the month. Each run writes a
    new folder beneath ``out_dir``; once all tables are there it replaces the earlier run as what
    ``loaded_tables`` reads. Returns the row count written per table, read back.
    """
    out = output_dir(spark, "workshop_tables", out_dir)
    counts = []
    for name in TABLE_NAMES:
        df = read_table(spark, tables_dir, name, fmt)
        if name == "invoices":
            df = chk.conform_invoices(df)
        partition = None
        if name in MONTH_PARTITIONED:
            df = df.withColumn("month", F.date_format(MONTH_PARTITIONED[name], "yyyy-MM"))
            partition = ["month"]
        path = write_table(df, out, name, partition)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    mark_complete(spark, out)
    return reduce(DataFrame.unionByName, counts)


def loaded_tables(spark: SparkSession, out_dir: str) -> Tables:
    """The tables of the last complete load into ``out_dir``."""
    run = latest_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no complete load in {out_dir}")
    return Tables(spark, run)


def run_conform_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chk.conform_invoices(Tables(spark, tables_dir)["invoices"])


def run_validate_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each table's valid rows and a quarantine of failing rows with their reasons."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "validate_rows", out_dir)
    for name in CHECKED_TABLES:
        checked = chk.validate_table(t[name], name)
        write_table(checked.filter(F.size("reasons") == 0).drop("reasons"), f"{out}/valid", name)
    report = chk.validate_rows(t.get_many(CHECKED_TABLES))
    path = write_table(report, out, "quarantine")
    return spark.read.parquet(path)


def run_check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chk.check_unique_keys(Tables(spark, tables_dir).get_many(CHECKED_TABLES))


def run_check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chk.check_references(Tables(spark, tables_dir).get_many(CHECKED_TABLES))


def run_resolve_request_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = ("inventory", "fixed_costs", "jobs", "invoices", "purchase_bills", "customers", "vehicles", "staff", "expenses")
    return chk.resolve_request_targets(t.get_many(names), t["requests"])


def run_split_request_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one header row per estimate or bill document and returns their line rows."""
    requests = Tables(spark, tables_dir)["requests"]
    out = output_dir(spark, "split_request_documents", out_dir)
    write_table(document_headers(requests), out, "document_headers")
    path = write_table(document_lines(requests), out, "document_lines")
    return spark.read.parquet(path)


# DuckDB statement with the row count of every table, as the loader reports it.
LOAD_WORKSHOP_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}" for name in TABLE_NAMES
)
