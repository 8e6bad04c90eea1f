"""Session settings the jobs rely on, and where jobs may write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    * UTC session time zone: hours, epoch conversions and key texts are defined in UTC.
    * ANSI casts: text that is not a number (such as 'None') fails a numeric cast instead of
      silently becoming NULL, as staging requires.
    * Adaptive execution with skew-join splitting: hot posts (a megathread can hold a large share
      of all comments) are split at runtime, small build sides are broadcast only after their
      measured size is known, and tiny shuffles are coalesced.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs keep their outputs under it.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one set with
    ``setCheckpointDir``). Only a session that runs on one machine, with a local master, gets a
    fresh temporary folder where none is set: on a cluster such a folder is not visible to other
    executors and vanishes with them, so there a missing setting is an error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickertide-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can reach"
        )
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: when the context has no checkpoint directory yet
    (``spark.checkpoint.dir`` set after the context started), point it at the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run's outputs; never reused."""
    return f"{shared_root(spark)}/tickertide-{label}-{uuid.uuid4().hex[:12]}"
