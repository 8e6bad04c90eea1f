"""Joining a small table to a large one without moving the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.session import ensure_checkpoint_dir

#: A few dozen bytes a row keep this far below what an executor can hold.
MOST_BROADCAST_ROWS = 200_000


def stored_small(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """``df`` stored in the shared folder, and marked for broadcasting if it has few enough rows.

    Meant for aggregates with a row per load or batch: counting the stored rows is cheap, and the
    table joined to them stays where it is. With more rows Spark joins as it does otherwise.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most_rows else df
