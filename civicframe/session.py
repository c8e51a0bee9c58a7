"""Session helpers and the shared scratch workspace.

Intermediate tables that must survive executor loss (exact ranks, multi-pass
pipelines) are written as Parquet under the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "civicframe") -> SparkSession:
    """A session tuned for these jobs: AQE on (coalescing and skew-join
    splitting), ANSI on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A local
    session without one gets a fresh temporary folder, registered as its
    checkpoint dir so later calls agree.  A cluster session without one is an
    error: a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """Fresh, uniquely named folders under the checkpoint root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/civicframe").rstrip("/")
        self.created: list[str] = []

    def path(self, name: str) -> str:
        p = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        self.created.append(p)
        return p

    def discard(self) -> None:
        """Delete the folders this workspace handed out (and nothing else).
        Call only when no DataFrame still reads them."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for p in self.created:
            path = jvm.org.apache.hadoop.fs.Path(p)
            fs = path.getFileSystem(conf)
            if fs.exists(path):
                fs.delete(path, True)
        self.created = []

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back: cuts lineage, so later passes
        neither recompute it nor see a different result after a task retry."""
        out = self.path(name)
        df.write.mode("errorifexists").parquet(out)
        return self.spark.read.parquet(out)


def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark)


def finished_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """Folders ``root/name=<number>`` whose write finished, by number.  Spark sets
    the ``_SUCCESS`` marker last; a folder without it is not taken for data."""
    if not path_exists(spark, root):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    folders = [f.getPath().toString() for f in found if f.getPath().getName().startswith(f"{name}=")]
    return {int(f.rsplit("=", 1)[1]): f for f in folders if path_exists(spark, f"{f}/_SUCCESS")}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
