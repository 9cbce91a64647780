"""Spark session settings and the shared work folder for job outputs.

Jobs that write tables or keep streaming checkpoints put them under the
cluster's shared ``spark.checkpoint.dir``. Only a local session without that
setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "flowsentry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext). A local session without one gets a fresh scratch folder;
    anywhere else the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            root = existing.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="flowsentry-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def path_status(spark: SparkSession, path: str):
    """The file system's status of a path on any store Spark reads; null if there is none."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(at) if store.exists(at) else None


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the shared root."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one job run, written under the shared root.

    Writing a round's result and reading it back cuts the lineage, like a
    reliable checkpoint, but computes the plan once instead of twice.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = job_folder(spark, job)
        self.n = 0
        self.paths: dict[int, tuple] = {}

    def materialize(self, df):
        self.n += 1
        path = os.path.join(self.root, f"step-{self.n:05d}")
        df.write.mode("error").parquet(path)
        # Spark deletes the shuffle files of a plan once the JVM has collected it
        self.spark._jvm.System.gc()
        made = self.spark.read.parquet(path)
        self.paths[id(made)] = made, path
        return made

    def path(self, table) -> str:
        """Where a step's table is stored."""
        return self.paths[id(table)][1]

    def drop(self, *tables) -> None:
        """Delete steps of this run that nothing reads any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table))[1])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
