"""Session settings the jobs rely on, and the shared folder for durable outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from verdictflow.functions.replies import PARSE_CONF

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that remember every reply id keep them on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
    **PARSE_CONF,
}


def make_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "verdictflow",
                 extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on, UTC time and strict verdict parsing.

    In local mode the driver JVM is the only executor, so its heap is sized here.
    """
    b = SparkSession.builder.master(master).appName(app)
    conf = {**SESSION_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.driver.memory": driver_memory, **(extra or {})}
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Durable job outputs (results tables, stream checkpoints, exports) go
    under it. When it is unset, a local-mode session gets a fresh folder of
    its own; a cluster session must be given one, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="verdictflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of a job: under `out_dir` when given, else under the
    shared checkpoint folder. Jobs write only inside folders made this way, so
    nothing that existed before the run is ever replaced. Spark's writers create
    the folder, so it may lie in any store that they can reach."""
    return f"{(out_dir or checkpoint_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return run_folder(spark, name)


_SHIPPED_KEY = "verdictflow.shipped"
# Set to true when the package is installed on the executors; nothing is shipped then.
_INSTALLED_KEY = "verdictflow.installedOnExecutors"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whatever their working directory.

    Jobs that run Python on executors (pandas UDFs, applyInPandas) pickle
    functions by reference to this package; the package is zipped once per
    application and shipped with addPyFile.
    """
    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_KEY, "0") == "1" or spark.conf.get(_INSTALLED_KEY, "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    folder = tempfile.mkdtemp(prefix="verdictflow-code-")
    archive = os.path.join(folder, "verdictflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "1")
