"""Session set-up and shared storage for intermediate and written results."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings a workshop job expects; the cluster's own values win where they are already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wrenchwork", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Scratch folders chosen for single-machine sessions that name no checkpoint folder.
_LOCAL_SCRATCH: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Jobs write intermediate tables and report outputs beneath it, so executors on any node
    can read them back after a failure. On a cluster it must be set (``spark.checkpoint.dir``);
    a single-machine session without one gets a fresh scratch folder, since its only executor
    shares the machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    try:
        ctx = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        ctx = None
    ctx_dir = ctx.getCheckpointDir() if ctx is not None else None
    if ctx_dir:
        # the context adds a random subfolder; keep our outputs beside it
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    master = ctx.master if ctx is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    key = id(spark)
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="run-")
        if ctx is not None:
            ctx.setCheckpointDir(f"{_LOCAL_SCRATCH[key]}/checkpoints")
    return _LOCAL_SCRATCH[key]


def new_run_id() -> str:
    """A sortable, unique name for one run of a job: ``run-<UTC time>-<random>``."""
    return time.strftime("run-%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of a job, beneath ``out_dir`` or the job's shared folder.

    Nothing is ever overwritten or removed: a rerun writes a new run folder beside the earlier ones.
    Jobs whose output replaces the earlier one end with ``mark_complete``, from when on ``latest_run`` gives it.
    """
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/{job}"
    return f"{base}/{new_run_id()}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for a long-running job (a stream's checkpoint and sink), resumed on restart."""
    return f"{shared_dir(spark)}/{job}"


#: Lies in a run folder once all of its tables are written.
COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The store that holds ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def mark_complete(spark: SparkSession, run: str) -> None:
    """Makes a run the current output of its job. One small file decides, so no reader sees half a run."""
    files, path = _file_system(spark, run)
    files.create(path(f"{run}/{COMPLETE}")).close()


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder beneath ``base``, or None when no run has finished there."""
    files, path = _file_system(spark, base)
    if not files.exists(path(base)):
        return None
    names = (s.getPath().getName() for s in files.listStatus(path(base)))
    runs = (f"{base.rstrip('/')}/{n}" for n in sorted(names, reverse=True) if n.startswith("run-"))
    return next((r for r in runs if files.exists(path(f"{r}/{COMPLETE}"))), None)
