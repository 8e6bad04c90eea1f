"""What replies talk about: a comment that names no coin is about those of the comment it answers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions import hour_bucket
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators.dedup import COMMENT_TIES, dedup_earliest
from tickertide.operators.mentions import comment_fact_columns, post_facts
from tickertide.session import ensure_checkpoint_dir


def _named(coins: Sequence[Coin]) -> Column:
    """The coins with a count above 0, as one bit each."""
    return reduce(Column.bitwiseOR, [F.when(F.col(f"{c.code}_mention_count") > 0, 1 << k).otherwise(0) for k, c in enumerate(coins)])


def _inherited(comments: DataFrame) -> DataFrame:
    """The comments (id, parent, coins) with the coins of the nearest comment upwards that names any.

    Each pass doubles how far a comment looks up: it takes its answer from the comment that it has
    reached, or goes on from where that one has got to. So a thread of a million levels takes twenty
    passes. When a pass settles nothing, the rest go round in circles and have no answer.
    """
    state = comments.select("id", "coins", F.when(F.col("coins") == 0, F.col("parent")).alias("up")).checkpoint()
    open_before, still_open = None, state.where("up IS NOT NULL").count()
    while still_open and still_open != open_before:
        reached = state.select(F.col("id").alias("up"), F.col("coins").alias("found"), F.col("up").alias("further"))
        moved = state.where("up IS NOT NULL").join(reached, "up", "left")  # a comment with many replies can be split
        moved = moved.select("id", F.coalesce("found", F.lit(0)).alias("coins"), F.col("further").alias("up"))
        state = state.where("up IS NULL").unionByName(moved).checkpoint()
        open_before, still_open = still_open, state.where("up IS NOT NULL").count()
    return state.select("id", "coins")


def implied_mentions(raw_posts: DataFrame, raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Per coin and hour: comments that name the coin (``named``), and others that are about it (``implied``).

    ``raw_comments`` also needs parent_id. A comment that names no coin is about those of its nearest
    ancestor that names any, or else about those of its post. Counted are comments with a time whose
    post was collected; their ancestors need neither.
    """
    ensure_checkpoint_dir(raw_comments.sparkSession)
    copies = dedup_earliest(raw_comments, [*COMMENT_TIES, "parent_id"])
    parent = F.regexp_replace("parent_id", "^t1_", "").alias("parent")
    comments = copies.select("id", parent, *comment_fact_columns(coins)).where("id IS NOT NULL")
    comments = comments.select("id", "parent", "post_id", "comment_time", _named(coins).alias("coins")).checkpoint()
    posts = post_facts(raw_posts, coins).groupBy("post_id").agg(F.bit_or(_named(coins)).alias("post_coins"))

    about = _inherited(comments).withColumnRenamed("coins", "thread_coins")
    counted = comments.where("comment_time IS NOT NULL").join(about, "id").join(posts, "post_id")
    mask = F.when(F.col("thread_coins") > 0, F.col("thread_coins")).otherwise(F.col("post_coins"))
    rows = counted.select(hour_bucket(F.col("comment_time")).alias("hour"), (F.col("coins") > 0).alias("named"), mask.alias("mask"))
    listed = F.filter(F.array(*[F.when(F.col("mask").bitwiseAND(1 << k) > 0, F.lit(c.code)) for k, c in enumerate(coins)]), lambda c: c.isNotNull())
    return rows.select("hour", "named", F.explode(listed).alias("coin")).groupBy("hour", "coin").agg(
        F.count_if("named").alias("named"), F.count_if(~F.col("named")).alias("implied")
    )
