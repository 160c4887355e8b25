"""Session settings and shared scratch locations for the jobs."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# for skewed keys and small shuffles, and lenient JSON objects (a repeated
# key keeps its last value, as the gateway's own parser does).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on; returns the same session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session that has neither gets a private folder; on a cluster a
    missing setting is an error, since workers do not see each other's disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="switchyard-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


# Scratch tables written by this process and not yet removed.
_written: dict[str, SparkSession] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs with Python steps (Arrow-batched folds and UDFs) pickle functions
    that refer to this package; like ``--py-files``, the package is zipped on
    the driver and distributed by Spark to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_switchyard_shipped", False):
        return
    # Clusters that install the package on every executor turn shipping off.
    if spark.conf.get("spark.switchyard.shipPackage", "true").lower() == "false":
        sc._switchyard_shipped = True
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="switchyard-pkg-"), "switchyard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._switchyard_shipped = True


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where an expensive intermediate feeds several branches or rounds:
    the table is computed once, survives lost executors, and the plans that
    read it no longer carry the work that produced it.  The table is removed
    by ``discard``, or when the process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if not _written:
        atexit.register(_discard_all)
    _written[path] = spark
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._scratch_path = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``materialize`` wrote, once nothing reads it any more."""
    _remove(getattr(table, "_scratch_path", ""))


def _remove(path: str) -> None:
    spark = _written.pop(path, None)
    if spark is not None and spark.sparkContext._jsc is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _discard_all() -> None:
    for path in list(_written):
        _remove(path)
