"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: instants are handled in UTC, adaptive
# execution re-plans joins and skewed partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "pitchline") -> SparkSession:
    """Create a session with the job settings.

    ``master=None`` leaves the master to the launcher (``spark-submit`` on a
    cluster); ``shuffle_partitions=None`` leaves the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Jobs build large plans; capturing a Python call site for every
        # DataFrame call is a debugging aid that costs a JVM round trip each.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python import this package, as ``--py-files`` would."""
    package = Path(__file__).parent
    if any(name.endswith(f"/{package.name}.zip") for name in spark.sparkContext.listFiles):
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.
    Only when the session names none (local runs, tests) is a fresh
    scratch folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="pitchline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    base = shared_root(spark).rstrip("/")
    stamp = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{base}/{stamp}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    Later steps start from the files: the work behind them is done once,
    and a lost executor does not repeat it.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_by_key(frame: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Write ``frame`` as a table bucketed and sorted by ``keys`` and read it back.

    Jobs that group or join the table by all these keys need no shuffle. The table is
    registered in the session's catalog under a name that starts with ``name``.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task for each bucket, so that each is one file.
    (frame.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
