"""Sinks: append-only raw logs, whole-table replacement of marts, named views."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_raw(batch: DataFrame, path: str, skip_empty: bool = False) -> int:
    """Append ``batch`` to the Parquet log at ``path`` as it is (no deduplication); returns the
    number of rows appended.

    The batch is persisted, counted, then written, so the count is exact even when tasks or stages
    are retried after a lost executor (a retried write task replaces its own output file). Spark
    rebalances the batch by size in bytes before the write, so that many small runs don't leave a
    heap of tiny files and a large batch is written by many tasks. With ``skip_empty`` an empty batch writes nothing at all, not even an
    empty file. Plans and views defined over the log list its files again on their next run.
    """
    owned = not batch.is_cached  # a batch the caller keeps stays kept
    if owned:
        batch = batch.persist()
    try:
        rows = batch.count()
        if rows == 0 and skip_empty:
            return 0
        batch.hint("rebalance").write.mode("append").parquet(path)
    finally:
        if owned:
            batch.unpersist()
    batch.sparkSession.catalog.refreshByPath(path)
    return rows


def append_if_nonempty(batch: DataFrame, path: str) -> int:
    """Append only when ``batch`` has at least one row; an empty batch writes no file at all."""
    return append_raw(batch, path, skip_empty=True)


def publish_view(df: DataFrame, name: str) -> str:
    """Name a DataFrame without storing it; readers of the name re-run its plan.

    The plan keeps the file listing of the moment it was built, so rows appended to its inputs
    later are not seen; ``tickertide.plans.views`` registers SQL views that do follow appends.
    """
    df.createOrReplaceTempView(name)
    return name


def publish_table(df: DataFrame, path: str, input_roots: Sequence[str] | None = None) -> str:
    """Replace the table at ``path`` in full with ``df``.

    Refuses to overwrite a path that the plan itself reads, which would destroy its own input.
    Callers that know the folders the plan reads pass them as ``input_roots``; otherwise the
    plan's input files are listed (which, for a plan over millions of files, moves every file
    name to the driver).
    """
    target = _bare(path)
    sources = input_roots if input_roots is not None else df.inputFiles()
    for f in sources:
        src = _bare(f)
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    df.write.mode("overwrite").parquet(path)
    return path


def _bare(path: str) -> str:
    """Path without scheme or authority, for comparing locations written in different forms."""
    parsed = urlparse(path)
    return (parsed.path if parsed.scheme else path).rstrip("/")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stringify_nested(df: DataFrame) -> DataFrame:
    """Turn every struct, array and map column into JSON text; other columns keep their type."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
