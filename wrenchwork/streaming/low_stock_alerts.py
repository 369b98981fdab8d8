"""Alerts from the running adjustment stream when a stock item falls to its reorder level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wrenchwork.sources.tables import read_table
from wrenchwork.streaming.requests_ingest import CATCH_UP_FILES_PER_TRIGGER, read_request_stream, stream_folder
from wrenchwork.streaming.stock_balances import APPLIED, STATE_LAYOUT, latest_versions, ledger_stream, start_stream


def alert_stream(stream: DataFrame, inventory: DataFrame) -> DataFrame:
    """Movements that take an item from above its reorder level to that level or below, with ``raised`` true.

    A late movement can change the balances after it. A movement that is corrected is reported again with a
    higher ``version``, and ``raised`` tells whether it is an alert now.
    """
    levels = inventory.groupBy(F.col("id").alias("item_id")).agg(
        F.max_by("reorder_qty", F.struct("created_at", "qty")).alias("reorder_qty")
    )
    falls = (F.col("outcome") == APPLIED) & (F.col("qty_before") > F.col("reorder_qty")) & (F.col("qty_after") <= F.col("reorder_qty"))
    return (
        ledger_stream(stream, inventory)
        .join(levels, "item_id", "left")
        .withColumn("raised", F.coalesce(falls, F.lit(False)))
        .where("raised or corrects")
        .select("seq", "item_id", F.col("ts").alias("alerted_at"), "qty_after", "reorder_qty", "version", "raised")
    )


def start_alerts(
    spark: SparkSession, source: str, inventory: DataFrame, out_dir: str, available_now: bool = True, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Starts the alerts into ``out_dir/alerts``; stopped and started again, it goes on where it was."""
    rows = alert_stream(read_request_stream(spark, source, max_files_per_trigger), inventory)
    return start_stream(rows, f"{out_dir}/alerts", f"{out_dir}/_checkpoint", available_now)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold after everything that has arrived so far."""
    return latest_versions(spark.read.parquet(f"{out_dir}/alerts")).where("raised").drop("version", "raised")


def run_stream_low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the alerts over the request log until they have caught up."""
    source = f"{tables_dir.rstrip('/')}/requests*.parquet"
    out = stream_folder(spark, f"low_stock_alerts_{STATE_LAYOUT}", source)
    inventory = read_table(spark, tables_dir, "inventory")
    start_alerts(spark, source, inventory, out, max_files_per_trigger=CATCH_UP_FILES_PER_TRIGGER).awaitTermination()
    return current_alerts(spark, out)
