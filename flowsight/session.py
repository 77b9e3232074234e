"""Session helpers: building a session and naming shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "flowsight") -> SparkSession:
    """Return a session tuned for flowsight jobs.

    On a cluster, pass the cluster master and a shuffle partition count sized so
    that one partition holds roughly 128-256 MB; adaptive execution then
    coalesces small partitions and splits skewed joins at run time.
    """
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, archives and lineage cuts live below it, so it must be
    a file system every executor sees.  A local session without the setting gets
    a private folder; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="flowsight-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/flowsight/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cut_lineage(df, purpose: str = "stage"):
    """Materialise ``df`` once as Parquet below the checkpoint root and return
    a frame that reads it back.

    Used where a result feeds several later actions: the rows are computed
    once, stored on the shared file system (so a lost executor does not force
    recomputation from the sources), and read column-pruned afterwards.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowsight`` importable in Python workers, once per application.

    Jobs with Arrow kernels (``mapInPandas``, ``applyInPandas``) unpickle
    flowsight objects inside the workers.  When the package is not installed
    on the executors, this zips it on the driver and adds it with
    ``addPyFile``, Spark's own way to ship Python code to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package):  # already running from an archive
        _SHIPPED.add(sc.applicationId)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="flowsight-code-"), "flowsight.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
