"""Staged models: deduplicated, trimmed, typed and renamed raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions import (
    as_instant,
    cast_numeric,
    clean_string,
    from_epoch_seconds,
    strip_prefix,
    surrogate_key,
)
from tickertide.operators.dedup import dedup_candles, dedup_earliest, dedup_latest

# Text form of a candle's zone-less open time inside its key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def stage_posts(raw_posts: DataFrame) -> DataFrame:
    """One row per raw post id: the latest copy, trimmed, typed and renamed.

    Deduplication runs on the untrimmed id, so ids differing only by padding stay separate rows.
    """
    p = dedup_latest(raw_posts)
    return p.select(
        clean_string(F.col("id")).alias("post_id"),
        from_epoch_seconds(F.col("created_utc")).alias("post_time"),
        clean_string(F.col("author")).alias("post_author"),
        clean_string(F.col("title")).alias("post_title"),
        clean_string(F.col("selftext")).alias("body_text"),
        clean_string(F.col("link_flair_text")).alias("flair"),
        cast_numeric(F.col("upvote_ratio"), "double").alias("upvote_ratio"),
        cast_numeric(F.col("score"), "long").alias("total_votes"),
        cast_numeric(F.col("num_comments"), "long").alias("num_comments"),
    )


def stage_comments(raw_comments: DataFrame) -> DataFrame:
    """One row per raw comment id: the earliest copy, with its post id derived from ``link_id``.

    The 't3_' prefix is removed before trimming, so a link id with a leading space keeps it.
    """
    c = dedup_earliest(raw_comments)
    return c.select(
        clean_string(F.col("id")).alias("comment_id"),
        clean_string(strip_prefix(F.col("link_id"))).alias("post_id"),
        from_epoch_seconds(F.col("created_utc")).alias("comment_time"),
        clean_string(F.col("author")).alias("comment_author"),
        clean_string(F.col("body")).alias("comment_text"),
        cast_numeric(F.col("ups"), "long").alias("num_comment_upvotes"),
        clean_string(F.col("link_title")).alias("post_title"),
    )


def candle_key(symbol, open_time):
    """Hashed candle key from the raw (untrimmed) symbol and the open time's text."""
    return surrogate_key(symbol, F.date_format(open_time, KEY_TIME_FORMAT))


def stage_candles(raw_candles: DataFrame) -> DataFrame:
    """One row per (raw symbol, open_time) with a hashed key, trimmed symbol and UTC open hour.

    ' ETHUSDT' and 'ETHUSDT' at the same hour stay two rows with equal symbols and distinct keys.
    """
    k = dedup_candles(raw_candles)
    return k.select(
        candle_key(F.col("symbol"), F.col("open_time")).alias("crypto_id"),
        clean_string(F.col("symbol")).alias("symbol"),
        as_instant(F.col("open_time")).alias("open_hour"),
        cast_numeric(F.col("open"), "double").alias("open"),
        cast_numeric(F.col("high"), "double").alias("high"),
        cast_numeric(F.col("low"), "double").alias("low"),
        cast_numeric(F.col("close"), "double").alias("close"),
    )
