"""Dropping repeated records from a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.operators.dedup import keep_first
from tickertide.streaming.memory import prepare, store, stored_near


def write_new_records(
    stream: DataFrame, target: str, checkpoint: str, keys: Sequence[str], time_col: str, delay: str = "24 hours"
) -> StreamingQuery:
    """Store the records of ``stream`` whose ``keys`` are not yet in ``target``, and stop when all
    that has landed is in; ``memory.stored`` reads them.

    ``time_col`` is the record's own time, such as when a comment was written, which its copies
    share whenever they were loaded. It may differ between them by ``delay``. A record is kept once
    whatever the order in which files arrive, and none is lost. The first copy to arrive stays; of
    copies that arrive together the earliest does. Records without a time are compared with each
    other only.
    """
    schema = stream.schema
    prepare(stream.sparkSession, schema, target)

    def add(batch: DataFrame, micro_batch: int) -> None:
        batch = batch.persist()
        try:
            known = stored_near(batch, schema, target, micro_batch, time_col, delay).select(*keys)
            first = keep_first(batch, keys, [F.col(time_col), F.xxhash64(*batch.columns)])
            store(first.join(known, list(keys), "left_anti").select(*schema.names), target, micro_batch, time_col)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
