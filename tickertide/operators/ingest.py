"""Incremental-collection operators: high-water marks, resume points and landing filters.

A collection run resumes from the newest stored time of each feed (inclusive, so the boundary
record is collected again and an unfinished candle gets refreshed), or from ``now - 24 h`` for a
feed with nothing stored. ``now`` is the landing's greatest ``fetched_at``, never the machine
clock, so a rerun over the same landing gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.functions import as_instant, look_back, to_epoch_seconds, utc_wall_time
from tickertide.lexicon import TRACKED_SYMBOLS
from tickertide.operators.small import stored_small
from tickertide.sources.landing import parse_listing

DEFAULT_LOOKBACK_HOURS = 24
DEFAULT_CAP = 1000


# ---------------------------------------------------------------- high-water marks


def candle_high_water(raw_candles: DataFrame) -> DataFrame:
    """Greatest stored ``open_time`` per exact (untrimmed, case-sensitive) raw symbol."""
    return raw_candles.groupBy("symbol").agg(F.max("open_time").alias("max_open_time"))


def feed_high_water(raw: DataFrame, time_col: str = "created_utc") -> DataFrame:
    """Exactly one row: the greatest non-NULL ``time_col`` (NULL for an empty log)."""
    return raw.agg(F.max(time_col).alias("max_created_utc"))


def landing_now(landing: DataFrame) -> Column:
    """The landing's greatest ``fetched_at`` as a scalar subquery Column."""
    return landing.agg(F.max("fetched_at")).scalar()


def epoch_seconds_to_instant(c: Column) -> Column:
    """Float epoch seconds to an instant at microsecond precision."""
    return F.timestamp_micros(F.round(c * F.lit(1_000_000.0)).cast("long"))


# ---------------------------------------------------------------- resume points


def forum_start_seconds(raw: DataFrame, now: Column, hours: int = DEFAULT_LOOKBACK_HOURS) -> Column:
    """Resume point of a forum feed in epoch seconds: the stored maximum, or ``now - hours``.

    Kept in the log's own unit so the boundary record compares equal to it.
    """
    stored = raw.agg(F.max("created_utc")).scalar()
    return F.coalesce(stored, to_epoch_seconds(look_back(now, hours)))


def feed_starts(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    now: Column,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """One row per forum feed: ``feed`` and its resume point ``start_seconds`` (epoch seconds)."""
    parts = [
        feed_high_water(raw).select(
            F.lit(feed).alias("feed"),
            F.coalesce(
                F.col("max_created_utc"), to_epoch_seconds(look_back(now, hours))
            ).alias("start_seconds"),
        )
        for feed, raw in logs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def symbol_starts(
    spark: SparkSession,
    raw_candles: DataFrame,
    now: Column,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """One row per tracked symbol: ``start`` (UTC instant) and ``from_log``.

    The marks are filtered to the tracked symbols before the join, so the joined side has at most
    ``len(symbols)`` rows.
    """
    keys = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    marks = candle_high_water(raw_candles.where(F.col("symbol").isin(list(symbols))))
    joined = keys.join(marks, "symbol", "left")
    return joined.select(
        "symbol",
        F.coalesce(as_instant(F.col("max_open_time")), look_back(now, hours)).alias("start"),
        F.col("max_open_time").isNotNull().alias("from_log"),
    )


def resume_points(
    spark: SparkSession,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    raw_candles: DataFrame,
    listing_pages: DataFrame,
    kline_payloads: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Where each feed's next collection starts: feed_key, start (UTC instant), from_log."""
    forum_now = landing_now(listing_pages)

    def forum(key: str, raw: DataFrame) -> DataFrame:
        m = feed_high_water(raw).select(F.col("max_created_utc").alias("m"))
        return m.select(
            F.lit(key).alias("feed_key"),
            F.coalesce(epoch_seconds_to_instant(F.col("m")), look_back(forum_now, hours)).alias(
                "start"
            ),
            F.col("m").isNotNull().alias("from_log"),
        )

    candles = symbol_starts(spark, raw_candles, landing_now(kline_payloads), symbols, hours)
    return reduce(
        DataFrame.unionByName,
        [
            forum("posts", raw_posts),
            forum("comments", raw_comments),
            candles.select(F.col("symbol").alias("feed_key"), "start", "from_log"),
        ],
    )


# ---------------------------------------------------------------- candle filters


def filter_symbols(df: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS) -> DataFrame:
    """Rows of the configured trading pairs (exact match); pushed down into the Parquet scan."""
    return df.where(F.col("symbol").isin(list(symbols)))


def select_new_candles(arrays: DataFrame, starts: DataFrame, now: Column) -> DataFrame:
    """Keep, inside each response's candle array, the candles with start <= open_time <= now.

    ``starts`` has one row per tracked symbol, so broadcasting it is bounded by the symbol list.
    Times compare as UTC wall times.
    """
    joined = arrays.join(F.broadcast(starts.select("symbol", "start")), "symbol").select(
        "*", utc_wall_time(F.col("start")).alias("_lo"), utc_wall_time(now).alias("_hi")
    )
    kept = F.filter(
        "candles", lambda c: (c["open_time"] >= F.col("_lo")) & (c["open_time"] <= F.col("_hi"))
    )
    return joined.select("symbol", "_batch_id", "fetched_at", kept.alias("candles"))


def cap_per_symbol(arrays: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """At most ``n`` candles per landed response, earliest open time first (ties by position in
    the response), as one request of the collector returns. Sorting and slicing happen inside the
    row, so capping needs no shuffle."""
    if n < 1:
        raise ValueError("cap must be at least 1")
    return arrays.select(
        "symbol", "_batch_id", "fetched_at", F.slice(F.array_sort("candles"), 1, n).alias("candles")
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate per-request candle batches, keeping repeats."""
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- listing walk


def page_info(parsed: DataFrame) -> DataFrame:
    """Per parsed page (see ``parse_listing``): how many records it lists and its next cursor."""
    return parsed.select(
        "feed",
        "_batch_id",
        "page_no",
        F.coalesce(F.size("children"), F.lit(0)).alias("n_records"),
        "next_cursor",
    )


def page_summary(pages: DataFrame) -> DataFrame:
    """``page_info`` of landed pages, parsing only the page envelope."""
    return page_info(parse_listing(pages, T.StringType()))


def take_while_recent(
    records: DataFrame, pages_info: DataFrame, start_col: str = "start_seconds"
) -> DataFrame:
    """Keep records in fetch order (page, then position, per feed and batch) while every record so
    far has a non-NULL ``created_utc`` >= its ``start_col``; stop for good at the first that does
    not. Pages after an empty page or after a page without a next cursor are never visited;
    ``pages_info`` (from ``page_info`` or ``page_summary``) says which pages those are.

    Instead of a running window over each batch (one task per batch), two small per-batch
    aggregates give the last visited page and the first failing record. They are stored and, as long
    as they are few, broadcast to the records, which so are filtered without a shuffle however many
    a batch holds.
    """
    keys = ["feed", "_batch_id"]
    last_page = (
        pages_info.where((F.col("n_records") == 0) | F.col("next_cursor").isNull())
        .groupBy(*keys)
        .agg(F.min("page_no").alias("_last_page"))
    )
    first_stop = (
        records.where(F.col("created_utc").isNull() | (F.col("created_utc") < F.col(start_col)))
        .groupBy(*keys)
        .agg(F.min(F.struct("page_no", "position")).alias("_first_stop"))
    )
    cuts = stored_small(last_page.join(first_stop, keys, "full"))
    here = F.struct("page_no", "position")
    kept = (
        records.join(cuts, keys, "left")
        .where(F.col("_last_page").isNull() | (F.col("page_no") <= F.col("_last_page")))
        .where(F.col("_first_stop").isNull() | (here < F.col("_first_stop")))
    )
    return kept.drop("_last_page", "_first_stop")


# ---------------------------------------------------------------- record fields


def drop_optional(df: DataFrame, names: Sequence[str] = ("author_cakeday",)) -> DataFrame:
    """Drop optional fields when present; absent names are ignored."""
    return df.drop(*names)
