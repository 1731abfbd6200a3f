"""Run context and the shared working folder.

Every job that writes takes its output folder from the caller.  Jobs called
only with a data folder write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; a machine-local
temporary folder would be lost with its executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

PIPELINE_VERSION = "1.0.0"


@dataclass(frozen=True)
class RunContext:
    """Values fixed once per run, so every row of a run carries the same stamp."""

    as_of: _dt.date = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).date())
    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: _dt.datetime = field(
        default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    )
    pipeline_version: str = PIPELINE_VERSION
    environment: str = "dev"
    triggered_by: str = "manual"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    Raises when neither is set: a job must never fall back to local disk.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/sparkwell/{job}/{uuid.uuid4().hex}"
