"""Where jobs keep the tables they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``. When a
local session has none, a fresh folder is made for it; on a cluster the
setting is required, since a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tickframe-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``."""
    return f"{work_root(spark)}/tickframe/{name}/{uuid.uuid4().hex}"


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run pandas functions on executors call this first: the package
    is zipped on the driver and registered with ``addPyFile``, which copies it
    to every executor. It also limits the workers' BLAS to one thread, as
    every core already runs a task of its own.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    # Spark runs one task per core, so each task's linear algebra keeps to one thread.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tickframe-py-"), "tickframe.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED[key] = out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder ``path``, or none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


@contextmanager
def written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder and read back, for as long as the block lasts; then the folder is removed."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def mark_done(spark: SparkSession, path: str) -> None:
    """Record a finished step as an empty marker file at ``path`` on the shared file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def spread_groups(df, *keys: str):
    """Hash ``df`` by ``keys`` into many small partitions for compute-heavy grouped work.

    Adaptive execution merges small shuffle partitions by bytes, which would
    put many model fits (small in rows, heavy in compute) into one task; a
    repartition with an explicit count is kept as it is, and it already
    clusters the rows by the grouping keys, so the grouped call adds no
    further exchange. The count is the session's shuffle parallelism, set for
    the size of its data, and at least four tasks a core, so that a core that
    drew few groups takes another task.
    """
    spark = df.sparkSession
    n = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
