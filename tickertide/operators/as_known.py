"""Hourly mention totals as they stood after each load.

A load changes totals in few ways: a copy becomes the one that counts for its post or comment, the
copy before it stops counting, or a post arrives whose comments were there already. Each is a plus
or minus in one hour at one load, so the totals known at any time are running sums of the changes.
No load is ever computed anew, and a later load adds changes without touching earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions import clean_string, hour_bucket
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators.dedup import earliest_order, keep_first, latest_order
from tickertide.operators.mentions import COMMENT_FACT_TIES, POST_FACT_TIES, comment_fact_columns, post_fact_columns


def _reigns(copies: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The copies that count for their id at some time: from ``_loaded_at`` until ``replaced_at``.

    A copy counts from its load on if it comes first in ``order`` among all that were loaded by then.
    """
    best = keep_first(copies, ["id", "_loaded_at"], order)  # no other copy of a load ever counts
    own = Window.partitionBy("id")
    loaded = own.orderBy("_loaded_at")
    ranked = best.withColumn("place", F.row_number().over(own.orderBy(*order)))
    first = F.min("place").over(loaded.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counting = ranked.withColumn("first", first).where("place = first")
    return counting.withColumn("replaced_at", F.lead("_loaded_at").over(loaded)).drop("place", "first")


def _changes(facts: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """What each copy adds at its load and takes back when it is replaced, summed per key and load."""
    signed = F.inline(F.array(
        F.struct(F.col("_loaded_at").alias("known_at"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_at").alias("known_at"), F.lit(-1).alias("sign")),
    ))
    rows = facts.select(*keys, *counts, signed).where("known_at IS NOT NULL")
    return rows.groupBy(*keys, "known_at").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts])


def mentions_as_known(raw_posts: DataFrame, raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Per hour and load (``known_at``) that changed any of its totals: the totals known from then on.

    They equal the mention fact over the rows loaded until then, without its NULL hours. Rows without
    ``_loaded_at`` were known at no time and take no part.
    """
    counts = [f"{c.code}_mention_count" for c in coins]
    raw_posts, raw_comments = (df.where("_loaded_at IS NOT NULL") for df in (raw_posts, raw_comments))
    loads = ("id", "created_utc", "_batch_id", "_loaded_at")

    posts = _reigns(raw_posts.select(*loads, *POST_FACT_TIES), latest_order(POST_FACT_TIES))
    posts = posts.select("_loaded_at", "replaced_at", *post_fact_columns(coins)).where("post_time IS NOT NULL")
    post_changes = _changes(posts.withColumn("hour", hour_bucket(F.col("post_time"))), ["hour"], counts)

    comments = _reigns(raw_comments.select(*loads, *COMMENT_FACT_TIES), earliest_order(COMMENT_FACT_TIES))
    comments = comments.select("_loaded_at", "replaced_at", *comment_fact_columns(coins)).where("comment_time IS NOT NULL")
    comment_changes = _changes(comments.withColumn("hour", hour_bucket(F.col("comment_time"))), ["post_id", "hour"], counts)
    # A comment counts once for each raw id of its post, and from that post's first load at the earliest.
    arrivals = raw_posts.groupBy("id").agg(F.min("_loaded_at").alias("arrived_at"))
    arrivals = arrivals.groupBy(clean_string(F.col("id")).alias("post_id"), "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
    comment_changes = comment_changes.join(arrivals, "post_id").select(
        "hour", F.greatest("known_at", "arrived_at").alias("known_at"), *[(F.col(c) * F.col("copies")).alias(c) for c in counts]
    )

    changes = post_changes.unionByName(comment_changes).groupBy("hour", "known_at").agg(*[F.sum(c).alias(c) for c in counts])
    changes = changes.where(" OR ".join(f"{c} <> 0" for c in counts))
    so_far = Window.partitionBy("hour").orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("hour", "known_at", *[F.sum(f"{c.code}_mention_count").over(so_far).alias(f"total_{c.code}_mentions") for c in coins])
