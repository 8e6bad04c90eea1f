"""One collection run over landed responses: what each feed appends to its raw log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.lexicon import TRACKED_SYMBOLS
from tickertide.operators.ingest import (
    DEFAULT_CAP,
    DEFAULT_LOOKBACK_HOURS,
    cap_per_symbol,
    filter_symbols,
    forum_start_seconds,
    landing_now,
    select_new_candles,
    symbol_starts,
    page_info,
    take_while_recent,
)
from tickertide.sources import candle_arrays, explode_candles, parse_listing, records_of

POST_COLUMNS = [f.name for f in schemas.POST_RECORD.fields] + ["_batch_id"]
COMMENT_COLUMNS = [f.name for f in schemas.COMMENT_RECORD.fields] + ["_batch_id"]


RECORDS = {"posts": schemas.POST_RECORD, "comments": schemas.COMMENT_RECORD}


def parsed_feed(listing_pages: DataFrame, feed: str) -> DataFrame:
    """The landed pages of one feed, each parsed once with that feed's declared record schema.
    Keep (persist) it when it feeds several outputs."""
    return parse_listing(listing_pages.where(F.col("feed") == feed), RECORDS[feed])


def _collect_feed(
    listing_pages: DataFrame,
    parsed: DataFrame,
    raw_log: DataFrame,
    hours: int,
) -> DataFrame:
    now = landing_now(listing_pages)
    start = forum_start_seconds(raw_log, now, hours)
    recs = records_of(parsed).select(
        "feed",
        "_batch_id",
        "page_no",
        "position",
        "record.*",
        start.alias("start_seconds"),
    )
    return take_while_recent(recs, page_info(parsed))


def collect_posts(
    listing_pages: DataFrame,
    raw_posts: DataFrame,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """New post records: each landed batch walked newest first until the first record older than
    the newest stored post (or without a time). Nested fields come as JSON text, the optional
    ``author_cakeday`` is dropped (it is not part of the declared record), repeats are kept.

    ``raw_posts`` only needs ``created_utc`` (a log, or its high-water marks); ``parsed`` may be a
    kept ``parsed_feed(listing_pages, "posts")``.
    """
    if parsed is None:
        parsed = parsed_feed(listing_pages, "posts")
    kept = _collect_feed(listing_pages, parsed, raw_posts, hours)
    return kept.select(*POST_COLUMNS)


def log_text(v) -> F.Column:
    """A JSON scalar as the raw logs store it: booleans as 'True'/'False', whole numbers with a
    trailing '.0' (as epoch floats print), other values as their text."""
    text = v.cast("string")
    return (
        F.when(text == "true", F.lit("True"))
        .when(text == "false", F.lit("False"))
        .when(text.rlike("^-?[0-9]+$"), F.concat(text, F.lit(".0")))
        .otherwise(text)
    )


def collect_comments(
    listing_pages: DataFrame,
    raw_comments: DataFrame,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """New comment records, walked like posts; nothing is dropped from comment records."""
    if parsed is None:
        parsed = parsed_feed(listing_pages, "comments")
    kept = _collect_feed(listing_pages, parsed, raw_comments, hours)
    return kept.withColumn("edited", log_text(F.col("edited"))).select(*COMMENT_COLUMNS)


def collect_candles(
    spark: SparkSession,
    kline_payloads: DataFrame,
    raw_candles: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """New candles of the tracked pairs: per landed response, the candles from the symbol's resume
    point through ``now`` (both included), at most ``cap`` of them, earliest first."""
    now = landing_now(kline_payloads)
    arrays = candle_arrays(filter_symbols(kline_payloads, symbols))
    starts = symbol_starts(spark, raw_candles, now, symbols, hours)
    return explode_candles(cap_per_symbol(select_new_candles(arrays, starts, now), cap))
