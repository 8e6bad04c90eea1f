"""Scalar Column builders. Each takes Columns and returns a Column made of Spark built-ins, so it
stays inside whole-stage code generation; none of them is a Python UDF."""

from tickertide.functions.keys import surrogate_key, symbol_name
from tickertide.functions.numbers import add_counts, cast_numeric, round_half_away
from tickertide.functions.text import (
    WHITESPACE,
    alias_pattern,
    clean_string,
    count_mentions,
    search_text,
    strip_prefix,
    unicode_lower,
)
from tickertide.functions.time import (
    as_instant,
    from_epoch_millis,
    from_epoch_seconds,
    hour_bucket,
    look_back,
    to_epoch_millis,
    to_epoch_seconds,
    utc_wall_time,
)

__all__ = [
    "WHITESPACE",
    "add_counts",
    "alias_pattern",
    "as_instant",
    "cast_numeric",
    "clean_string",
    "count_mentions",
    "from_epoch_millis",
    "from_epoch_seconds",
    "hour_bucket",
    "look_back",
    "round_half_away",
    "search_text",
    "strip_prefix",
    "surrogate_key",
    "symbol_name",
    "to_epoch_millis",
    "to_epoch_seconds",
    "unicode_lower",
    "utc_wall_time",
]
