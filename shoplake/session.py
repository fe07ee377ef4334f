"""Session settings and shared working folders.

Every job expects ANSI casts (an overflowing integer cast is an error, not a silent NULL) and a
UTC session time zone (calendar dates and month partitions are UTC dates). ``configure`` sets
both, plus adaptive execution, which re-plans joins from runtime sizes and splits skewed
partitions.

Jobs that stage intermediate data put it under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors. Only when the session names none (a
laptop or a test) is a local folder chosen and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot product's lines even where the join's result is then grouped by the product.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``). When neither is
    set, a local session gets a new temporary folder, registered as its checkpoint folder; on a
    cluster that is an error, because executors on other machines could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="shoplake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplake/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe identifier that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the cluster's Hadoop configuration can reach."""
    jpath, fs = _file_system(spark, path)
    return bool(fs.exists(jpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath, fs = _file_system(spark, path)
    return sorted(f"{path.rstrip('/')}/{s.getPath().getName()}" for s in fs.listStatus(jpath) if s.isDirectory())


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller created under ``scratch_path`` in the same run."""
    if "/shoplake/" not in path:
        raise ValueError(f"Not a scratch folder: {path}")
    jpath, fs = _file_system(spark, path)
    fs.delete(jpath, True)
