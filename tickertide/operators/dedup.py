"""Keep one copy per key of an append-only log.

All three dedups are ``row_number() = 1`` over a key window. Spark plans this as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so every map task keeps only its
best copy of each key: a hot key (a retried load repeated many times) is cut down before it moves,
and no reducer ever sees more than one row per key per map task.

Orders end in enough columns that the winner is fixed whatever the input partitioning or order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Tie-breakers after time and load, smallest first (NULL first), in order of precedence.
POST_TIES = ("score", "num_comments", "upvote_ratio", "title", "selftext", "author", "link_flair_text")
COMMENT_TIES = ("ups", "body", "author", "link_id", "link_title")


def latest_order(ties: Sequence[str] = POST_TIES) -> list[Column]:
    return [
        F.col("created_utc").desc_nulls_last(),
        F.col("_batch_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ties],
    ]


def earliest_order(ties: Sequence[str] = COMMENT_TIES) -> list[Column]:
    return [
        F.col("created_utc").asc_nulls_first(),
        F.col("_batch_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ties],
    ]


def dedup_latest(posts: DataFrame, ties: Sequence[str] = POST_TIES) -> DataFrame:
    """Latest copy of each raw post id (exact, untrimmed): greatest ``created_utc`` with NULL
    lowest, then the latest load, then the smallest ``ties`` (NULL first).

    A caller that only needs columns fixed by a prefix of ``POST_TIES`` may pass that prefix:
    copies tied on it agree on those columns, so any of them gives the same output, and the
    remaining columns need not be read or shuffled.
    """
    return keep_first(posts, ["id"], latest_order(ties))


def dedup_earliest(comments: DataFrame, ties: Sequence[str] = COMMENT_TIES) -> DataFrame:
    """Earliest copy of each raw comment id: least ``created_utc`` with NULL lowest (a copy without
    a time wins), then the latest load, then the smallest ``ties`` (NULL first). A prefix of
    ``COMMENT_TIES`` may be passed as for ``dedup_latest``."""
    return keep_first(comments, ["id"], earliest_order(ties))


def dedup_candles(candles: DataFrame) -> DataFrame:
    """One copy per (symbol, open_time), symbol untrimmed: the latest load wins, so a finished
    candle replaces the unfinished one collected earlier. Copies within a load are equal."""
    order = [
        F.col("_batch_id").desc_nulls_last(),
        *[
            F.col(c).asc_nulls_first()
            for c in ("close", "high", "low", "open", "volume", "number_of_trades")
        ],
    ]
    return keep_first(candles, ["symbol", "open_time"], order)
