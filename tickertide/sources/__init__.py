"""Scans of the raw logs, decoders for landed JSON, and table sinks."""

from tickertide.sources.landing import (
    candle_arrays,
    decode_candles,
    explode_candles,
    flatten_listing,
    listing_records,
    nested_values,
    parse_listing,
    record_keys,
    records_of,
    infer_records,
)
from tickertide.sources.raw import scan_raw, scan_raw_candles, scan_raw_comments, scan_raw_posts
from tickertide.sources.sinks import (
    append_if_nonempty,
    append_raw,
    publish_table,
    publish_view,
    read_table,
    stringify_nested,
)

__all__ = [
    "append_if_nonempty",
    "append_raw",
    "candle_arrays",
    "decode_candles",
    "explode_candles",
    "flatten_listing",
    "infer_records",
    "listing_records",
    "nested_values",
    "parse_listing",
    "publish_table",
    "publish_view",
    "read_table",
    "record_keys",
    "records_of",
    "scan_raw",
    "scan_raw_candles",
    "scan_raw_comments",
    "scan_raw_posts",
    "stringify_nested",
]
