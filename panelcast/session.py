"""Session helpers: building a session for command-line use and finding the
shared folder that jobs write their tables and checkpoints into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "panelcast") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass no master and let spark-submit decide; locally the
    shuffle partition count follows the core count instead of Spark's 200.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh private folder; on a cluster an unset value is an error,
    because a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table that is needed more than once to the shared folder, and read it back."""
    path = fresh_output_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators that run grouped pandas functions call this before building
    their plan.  The package is zipped once per application and added with
    ``addPyFile``, so the executors do not depend on how the calling process
    found it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import panelcast

    pkg = os.path.dirname(os.path.abspath(panelcast.__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="panelcast-pyfiles-"), "panelcast.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for dirpath, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(app)
