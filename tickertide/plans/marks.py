"""High-water marks kept beside the raw logs.

A collection run resumes from each log's newest stored time. Computing that from the log is a
scan of a whole column of an ever-growing table (Spark's Parquet source does not answer ``max``
from file footers). Since the logs are append-only, the newest time is also the maximum over the
marks of every appended batch: the lake keeps one small row set per append, shaped like the log's
time columns, so the resume-point operators read it in place of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.plans.lake import RAW_TABLES, Lake
from tickertide.sources import append_raw, scan_raw

MARK_SCHEMAS = {
    "raw_posts": "created_utc double",
    "raw_comments": "created_utc double",
    "raw_candles": "symbol string, open_time timestamp_ntz",
}


def mark_rows(log: str, rows: DataFrame) -> DataFrame:
    """The marks of a batch (or a whole log): its newest time, per symbol for candles."""
    if log == "raw_candles":
        return rows.groupBy("symbol").agg(F.max("open_time").alias("open_time"))
    return rows.agg(F.max("created_utc").alias("created_utc")).where(F.col("created_utc").isNotNull())


def init_marks(spark: SparkSession, lake: Lake, logs=RAW_TABLES) -> None:
    """Compute the marks of existing logs once (one column scan each) and store them."""
    for log in logs:
        rows = scan_raw(spark, lake.logs(log), spark.createDataFrame([], MARK_SCHEMAS[log]).schema)
        append_raw(mark_rows(log, rows), lake.marks(log))


def record_marks(lake: Lake, log: str, batch: DataFrame) -> None:
    """Extend the marks with those of a batch just appended to ``log``."""
    append_raw(mark_rows(log, batch), lake.marks(log), skip_empty=True)


def read_marks(spark: SparkSession, lake: Lake, log: str) -> DataFrame:
    """The stored marks of ``log``, shaped like its time columns."""
    return scan_raw(spark, lake.marks(log), spark.createDataFrame([], MARK_SCHEMAS[log]).schema)
