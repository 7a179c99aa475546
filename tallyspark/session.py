"""Session-level helpers: shared work folders and table paths.

Jobs that must write intermediate or output data (exports, compaction,
lineage cuts) place it under the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage visible to every executor.
A machine-local folder is only chosen when the session runs in local mode and
no checkpoint folder is configured, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    If neither is set and the session runs in local mode, a fresh folder is
    created and registered; on a cluster an unset folder is an error, since a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster"
        )
    root = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))
