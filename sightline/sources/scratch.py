"""Shared scratch storage that survives executor loss."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "SIGHTLINE_SCRATCH"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then works in the folder that the environment variable
    ``SIGHTLINE_SCRATCH`` names, or else within its SQL warehouse.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = (
            os.environ.get(LOCAL_SCRATCH_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the scratch directory so that every later read sees the same rows."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
