"""Whole-log scans of the append-only raw tables with declared types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickertide import schemas


def scan_raw(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read every row of a raw log at ``path`` (one folder, or several that make up the log) with ``schema``.

    A declared schema means no schema inference pass, only the declared columns are read, and a
    log written in several appends (with columns added over time) reads as one table.
    """
    return spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))


def scan_raw_posts(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return scan_raw(spark, path, schemas.RAW_POSTS)


def scan_raw_comments(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return scan_raw(spark, path, schemas.RAW_COMMENTS)


def scan_raw_candles(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return scan_raw(spark, path, schemas.RAW_CANDLES)
