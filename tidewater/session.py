"""Shared folders for checkpoints and job outputs.

Lineage is cut and stream state is kept under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3, ...),
never a machine-local path, because executors can be lost at any time.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    A session on a cluster must name one in ``spark.checkpoint.dir``. A local session
    without it uses a folder inside the SQL warehouse.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tidewater_checkpoints"
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
