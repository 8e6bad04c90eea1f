"""Intermediate tables in the shared folder, which survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.session import new_run_dir

BATCH_BYTES = 4 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage: later steps, and tasks that run again, read files instead of computing
    ``df`` anew.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder.

    From then on the session hands texts to Python in batches of a few megabytes, since a batch
    is held several times over: by Spark, by Arrow and by the Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
