"""Continuous ingestion of the request log.

A redelivered copy repeats an earlier row, and rows may arrive in any order and at any distance.
The stream keeps every ``seq`` it has seen, so each request is written once and none is lost. Such
state lies in RocksDB, on disk and not in memory, whatever the session's own setting is.

Output goes to Spark's parquet file sink, whose metadata log makes each micro-batch commit
exactly once, so a restart from the checkpoint neither loses nor repeats a row and nothing is
ever overwritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wrenchwork.schemas import SCHEMAS
from wrenchwork.session import RECOMMENDED_CONF, job_dir
from wrenchwork.sources.requests import OK, request_outcome

# Files per micro-batch when a job catches up with a backlog (larger batches, fewer commits).
CATCH_UP_FILES_PER_TRIGGER = 64

#: Where a stream keeps its state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The request log as a stream of parquet files (a folder, a file or a glob)."""
    return (
        spark.readStream.schema(SCHEMAS["requests"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def ingest_stream(stream: DataFrame) -> DataFrame:
    """Distinct requests with their outcome (``ok``, ``bad_payload`` or ``unknown_kind``) and payload."""
    return stream.dropDuplicates(["seq"]).withColumn("outcome", request_outcome(F.col("kind"), F.col("payload")))


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable job folder per source (checkpoint and sink), so two sources never share one."""
    return job_dir(spark, f"{job}/{hashlib.sha1(source.encode()).hexdigest()[:12]}")


def start_on_disk(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Starts a stream with its state in RocksDB; the session's own setting stays as it was.

    A stream takes its settings from the session when it starts, and its checkpoint keeps this one.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def start_requests_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Starts the ingestion stream into ``out_dir/requests``, partitioned by outcome.

    The parquet file sink commits each micro-batch in its metadata log, so a batch replayed after
    a failure is not written twice and readers see only committed files: accepted requests are
    the ``outcome=ok`` partition, the quarantine the other outcomes.
    """
    writer = (
        ingest_stream(read_request_stream(spark, source, max_files_per_trigger))
        .select("seq", "ts", "kind", "target_id", "payload", "outcome")
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{out_dir}/requests")
        .option("checkpointLocation", checkpoint_dir or f"{out_dir}/_checkpoint")
        .outputMode("append")
    )
    return start_on_disk(spark, writer, available_now)


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has committed so far, one row per seq."""
    return spark.read.parquet(f"{out_dir}/requests").select("seq", "ts", "kind", "target_id", "outcome")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed requests refused at ingestion, with their outcome as the reason."""
    return spark.read.parquet(f"{out_dir}/requests").filter(F.col("outcome") != OK)


def run_stream_requests_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ingestion over the request log until it has caught up, then returns its output."""
    source = f"{tables_dir.rstrip('/')}/requests*.parquet"
    out = stream_folder(spark, "stream_requests_ingest", source)
    query = start_requests_ingest(spark, source, out, max_files_per_trigger=CATCH_UP_FILES_PER_TRIGGER)
    query.awaitTermination()
    return ingested(spark, out)
