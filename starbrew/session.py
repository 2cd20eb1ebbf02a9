"""Session-level helpers: the shared scratch folder and one-pass materialisation."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from ``spark.checkpoint.dir``.

    Jobs that need to write intermediate tables put them below this folder, never in a
    machine-local temporary folder, so that any executor can read them after a failure.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        # Set at run time through SparkContext.setCheckpointDir rather than the conf.
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/starbrew/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, purpose: str, metrics: list[Column] | None = None, compression: str = "snappy"
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute ``df`` once, write it below the shared folder and read it back.

    The written table cuts the lineage: later readers (and retried tasks after a lost
    executor) read the files instead of recomputing shuffles whose outcome could differ,
    such as sampled range bounds. ``metrics`` are aggregate expressions observed during
    the same write, so counts and sizes need no extra pass; they are returned by name. Large
    tables of text take less room with the ``compression`` zstd.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    observation = None
    if metrics:
        observation = Observation(f"{purpose}-{uuid.uuid4().hex}")
        df = df.observe(observation, *metrics)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    back = spark.read.schema(df.schema).parquet(path)
    return back, (dict(observation.get) if observation is not None else {})


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
