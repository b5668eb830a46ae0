"""Where jobs keep their checkpoints, keyed tables and outputs.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext handle (such as Spark Connect) only have the setting.
        base = None
    base = base or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state and outputs")
    return base.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/emporia/{job}-{uuid.uuid4().hex}"
