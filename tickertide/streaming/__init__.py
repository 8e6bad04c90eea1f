"""Structured Streaming versions of the collection and roll-up cycle.

Streams give exactly-once appends across stops and restarts through their checkpoints, and their
results don't depend on the order in which files arrive.
"""

from tickertide.streaming.dedup import write_new_records
from tickertide.streaming.ingest import (
    ingest_candles_stream,
    ingest_listing_stream,
    read_landing_stream,
    run_available,
)
from tickertide.streaming.memory import stored
from tickertide.streaming.mentions import mention_events, read_hourly_mentions, write_hourly_mentions

__all__ = [
    "ingest_candles_stream",
    "ingest_listing_stream",
    "mention_events",
    "read_hourly_mentions",
    "read_landing_stream",
    "run_available",
    "stored",
    "write_hourly_mentions",
    "write_new_records",
]
