"""Session settings and the shared work folder.

Jobs write their tables (baseline, counters, slices, snapshots, stream checkpoints) under the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor. Each job run takes a fresh sub-folder, so a run only ever replaces what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC clock for stamps and windows, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``)."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ratewatch/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _file_status(spark: SparkSession, path: str):
    """(exists, is_directory) of ``path`` on its file system (local, HDFS or an object store)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:  # no JVM handle (Spark Connect): ask a file listing instead
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            rows = files.select("path").limit(2).collect()
        except Exception:
            return False, False
        return True, len(rows) != 1 or rows[0].path.rstrip("/") != path.rstrip("/")
    if not fs.exists(hpath):
        return False, False
    return True, bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    return _file_status(spark, path)[0]


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    return _file_status(spark, path)[1]


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder`` whose write has finished (Spark then adds ``_SUCCESS``)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getParent().getName() for found in fs.globStatus(hpath) or []]
