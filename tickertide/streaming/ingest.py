"""Continuous ingest of landed pages and candle responses into raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickertide import schemas
from tickertide.sources import decode_candles, flatten_listing


def read_landing_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing under ``landing`` (a folder or a glob) with a declared
    schema; new files are picked up once each, tracked in the query's checkpoint."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _append(decoded: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def ingest_listing_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    base_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode newly landed listing pages into one row per record and append them to ``target``.

    The file sink commits each micro-batch together with the source offsets in ``checkpoint``, so a
    restart neither repeats nor loses pages. With ``available_now`` the query processes what has
    landed and stops.
    """
    pages = read_landing_stream(spark, landing, schemas.LISTING_PAGES, base_path)
    return _append(flatten_listing(pages), target, checkpoint, available_now)


def ingest_candles_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    base_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode newly landed candle responses and append their candles to a raw candle log.

    Error objects, empty arrays and invalid JSON decode to no rows and do not stop the stream.
    """
    payloads = read_landing_stream(spark, landing, schemas.KLINE_PAYLOADS, base_path)
    return _append(decode_candles(payloads), target, checkpoint, available_now)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, surfacing its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
