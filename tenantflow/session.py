"""Session helpers: A session on one machine for development and the checkpoint folder."""

from __future__ import annotations

import os
import re
from typing import Callable

from pyspark.sql import SparkSession


def dev_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tenantflow") -> SparkSession:
    """A session on one machine configured the way the reports expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession, fallback: str | Callable[[], str] | None = None) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    The setting is read from the session. A fallback (a folder, or a function
    making one) is used only where the session names none, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    # Executors on other machines would not see a temporary folder.
    if fallback is None or not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if callable(fallback):
        fallback = fallback()
    os.makedirs(fallback, exist_ok=True)
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback
