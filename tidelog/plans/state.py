"""Where jobs keep their outputs, checkpoints and saved positions.

Everything a job writes goes under one shared root: the session's
``spark.checkpoint.dir`` (the folder the cluster names for checkpoints). When
the session has none, the root becomes a folder in the session's warehouse
directory, which is shared storage on a cluster, and it is also set as the
checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

FALLBACK_FOLDER = "_tidelog_checkpoints"


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not sc.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = os.path.join(warehouse, FALLBACK_FOLDER)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``: ``<root>/tidelog/<name>/<stamp>-<id>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(work_root(spark), "tidelog", name, f"{stamp}-{uuid.uuid4().hex[:8]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, path: str, prefix: str = "seq=") -> list[int]:
    """Version numbers of the sub-folders ``<prefix>N`` of ``path`` whose write completed."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(prefix):]))
    return sorted(out)
