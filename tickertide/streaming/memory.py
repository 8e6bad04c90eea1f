"""What a stream has stored so far, in a folder for each micro-batch and each day of record time.

A stream that must know its earlier records looks them up here instead of keeping them in its state.
A watermark would forget by how far the stream has got, so that files arriving out of order lose
records. The stored rows are found by the records' own times, in whatever order the files come, and
a micro-batch reads only the days that its records belong to. An attempt that failed is replaced
as a whole, so restarts store nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _layout(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField("micro_batch", T.LongType()), T.StructField("day", T.DateType())])


def prepare(spark: SparkSession, schema: T.StructType, folder: str) -> None:
    """Make ``folder`` readable before anything is stored in it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/micro_batch=-1/day=1970-01-01")


def store(rows: DataFrame, folder: str, micro_batch: int, time_col: str) -> None:
    """Store a micro-batch's rows by the day of ``time_col``, instead of what an earlier attempt stored."""
    rows = rows.withColumn("day", F.to_date(time_col)).hint("rebalance", "day")
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/micro_batch={micro_batch}")


def stored(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    """All rows stored in ``folder``, with their micro_batch and day."""
    return spark.read.schema(_layout(schema)).parquet(folder)


def stored_near(batch: DataFrame, schema: T.StructType, folder: str, micro_batch: int, time_col: str, delay: str) -> DataFrame:
    """Rows of earlier micro-batches on the days that lie within ``delay`` of the batch's records.

    Rows without a time are always among them. Only the days of the batch, not its records, go
    through the driver.
    """
    time, gap = F.col(time_col), F.expr(f"INTERVAL {delay}")
    near = F.explode(F.sequence(F.to_date(time - gap), F.to_date(time + gap))).alias("day")
    days = [r.day for r in batch.where(time.isNotNull()).select(near).distinct().collect()]
    earlier = stored(batch.sparkSession, schema, folder).where(F.col("micro_batch") < micro_batch)
    return earlier.where(F.col("day").isin(days) | F.col("day").isNull())
