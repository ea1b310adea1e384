"""Where jobs write: a fresh run folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (read from the session)."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: <shared root>/brewledger/<job>/<time>-<random>."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/brewledger/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
