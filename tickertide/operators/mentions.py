"""Mention counting and the hourly mention fact.

Row-level models (post_mentions, comment_mentions, attach_comments) keep the shapes of the
published models. The hourly fact avoids the row-level post/comment join altogether: comments are
counted and summed per (post, hour) first, so the join moves at most one row per post and hour
instead of every comment, and a megathread holding a large share of all comments is collapsed by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions import (
    add_counts,
    clean_string,
    count_mentions,
    from_epoch_seconds,
    hour_bucket,
    search_text,
    strip_prefix,
    unicode_lower,
)
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators.dedup import dedup_earliest, dedup_latest


def count_columns(text: Column, coins: Sequence[Coin] = DEFAULT_COINS) -> list[Column]:
    """``{coin}_mention_count`` for each coin, counted in already lower-cased ``text``."""
    return [count_mentions(text, c.aliases).alias(f"{c.code}_mention_count") for c in coins]


def _counts(coins: Sequence[Coin]) -> list[str]:
    return [f"{c.code}_mention_count" for c in coins]


def post_mentions(staged_posts: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Per staged post: its search text (title, one space, body; lower case) and coin counts.

    An alias may span the title and the body, since the search text joins them with one space.
    """
    p = staged_posts.select(
        "post_id",
        "post_time",
        "post_title",
        "upvote_ratio",
        search_text(F.col("post_title"), F.col("body_text")).alias("full_post_text"),
    )
    return p.select("*", *count_columns(F.col("full_post_text"), coins))


def counted_comments(staged_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Per staged comment: lower-cased text (NULL as empty) and coin counts, before any join."""
    c = staged_comments.select(
        "comment_id",
        "post_id",
        "comment_time",
        "num_comment_upvotes",
        unicode_lower(F.coalesce(F.col("comment_text"), F.lit(""))).alias("full_comment_text"),
    )
    return c.select("*", *count_columns(F.col("full_comment_text"), coins))


def left_join_hot_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` for a right side with very hot keys.

    Spark cannot split a skewed partition on the right of a left outer join. Written as an inner
    join (whose skewed partitions adaptive execution splits and replicates) plus the left rows
    with no partner (an anti join against the distinct right keys, which partial aggregation
    shrinks to one row per key per task), the result is the same and no task holds a whole hot key.
    """
    matched = left.join(right, key, "inner")
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def attach_comments(staged_posts: DataFrame, staged_comments: DataFrame) -> DataFrame:
    """Every staged post with each of its staged comments, or once with NULL comment columns.

    Orphan comments (post never collected) are dropped; a NULL post id matches nothing.
    """
    posts = staged_posts.select("post_id", "post_title")
    comments = staged_comments.select("post_id", "comment_id", "comment_time", "comment_text")
    joined = left_join_hot_right(posts, comments, "post_id")
    return joined.select("post_id", "post_title", "comment_id", "comment_time", "comment_text")


def comment_mentions(
    staged_posts: DataFrame, staged_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Counted comments on collected posts; a post without comments keeps one all-NULL row.

    Counting happens before the join, so the join moves five numbers per comment, not its text
    twice over.
    """
    posts = staged_posts.select("post_id")
    joined = left_join_hot_right(posts, counted_comments(staged_comments, coins), "post_id")
    return joined.select(
        "comment_id",
        "post_id",
        "comment_time",
        "num_comment_upvotes",
        "full_comment_text",
        *_counts(coins),
    )


def _hour_sums(df: DataFrame, time_col: str, coins: Sequence[Coin], suffix: str) -> DataFrame:
    return df.groupBy(hour_bucket(F.col(time_col)).alias("hour")).agg(
        *[
            F.sum(F.coalesce(F.col(f"{c.code}_mention_count"), F.lit(0))).alias(f"{c.code}{suffix}")
            for c in coins
        ]
    )


def hourly_post_mentions(post_mentions_df: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Sum of each coin's post counts per UTC hour of the post; NULL times form a NULL hour."""
    return _hour_sums(post_mentions_df, "post_time", coins, "_ment")


def hourly_comment_mentions(
    comment_mentions_df: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Sum of each coin's comment counts per UTC hour of the comment, from row-level
    comment_mentions; posts without comments and untimed comments form the NULL hour."""
    return _hour_sums(comment_mentions_df, "comment_time", coins, "_comment_ment")


def _comment_hours(copies: DataFrame, counted: DataFrame, coins: Sequence[Coin]) -> DataFrame:
    """Comment sums per UTC hour from post multiplicities (post_id, copies) and counted comments
    (post_id, comment_time, counts), without joining comment rows to posts."""
    counts = _counts(coins)
    per_post_hour = (
        counted.select("post_id", hour_bucket(F.col("comment_time")).alias("hour"), *counts)
        .groupBy("post_id", "hour")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    joined = copies.join(per_post_hour, "post_id", "left")
    return joined.groupBy("hour").agg(
        *[
            F.sum(F.coalesce(F.col(f"{c.code}_mention_count") * F.col("copies"), F.lit(0))).alias(
                f"{c.code}_comment_ment"
            )
            for c in coins
        ]
    )


def comment_hour_totals(
    staged_posts: DataFrame, staged_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """The same result as ``hourly_comment_mentions(comment_mentions(...))`` without the
    row-level join.

    1. Count comments and sum them per (post_id, hour): partial aggregation runs in the map
       tasks, so a hot post shrinks to one row per hour per task before the shuffle.
    2. Count staged posts per post_id (ids differing only by padding share a post_id, and each
       such post repeats the comment rows).
    3. Left-join posts to the per-(post, hour) sums and weight the sums by the post count; a post
       without comments lands in the NULL hour with zeros, like its all-NULL row.
    """
    copies = staged_posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("copies"))
    return _comment_hours(copies, counted_comments(staged_comments, coins), coins)


# What the mention fact reads of a staged copy is fixed by these prefixes of the tie-breakers:
# a post's counts come from its title and body, a comment's from its body, its post from its link
# and its hour from its time. Copies tied on a prefix agree on all of those, so the later
# tie-breakers (author and flair; link_title) are neither read nor shuffled.
POST_FACT_TIES = ("score", "num_comments", "upvote_ratio", "title", "selftext")
COMMENT_FACT_TIES = ("ups", "body", "author", "link_id")


def _compared(log: DataFrame, ties: Sequence[str]) -> DataFrame:
    """The columns of a log by which a dedup compares its copies, in the log's own order."""
    return log.select(*[c for c in log.columns if c in ("id", "created_utc", "_batch_id", *ties)])


def post_facts(
    raw_posts: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS, keep: Sequence[str] = (), ties: Sequence[str] = POST_FACT_TIES
) -> DataFrame:
    """Per raw post id: post_id, post_time and coin counts of its latest copy, after its columns to ``keep``.

    With all ``POST_TIES`` the dedup is that of the staged posts, and a plan that has both shuffles the log once.
    """
    return dedup_latest(_compared(raw_posts, ties), ties).select(*keep, *post_fact_columns(coins))


def post_fact_columns(coins: Sequence[Coin] = DEFAULT_COINS) -> list[Column]:
    """post_id, post_time and coin counts of a copy in the raw post log."""
    text = search_text(clean_string(F.col("title")), clean_string(F.col("selftext")))
    return [
        clean_string(F.col("id")).alias("post_id"),
        from_epoch_seconds(F.col("created_utc")).alias("post_time"),
        *count_columns(text, coins),
    ]


def comment_facts(
    raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS, keep: Sequence[str] = (), ties: Sequence[str] = COMMENT_FACT_TIES
) -> DataFrame:
    """Per raw comment id: post_id, comment_time and coin counts of its earliest copy, after its columns to ``keep``.

    ``ties`` as for ``post_facts``, with ``COMMENT_TIES`` for the dedup of the staged comments.
    """
    return dedup_earliest(_compared(raw_comments, ties), ties).select(*keep, *comment_fact_columns(coins))


def comment_fact_columns(coins: Sequence[Coin] = DEFAULT_COINS) -> list[Column]:
    """post_id, comment_time and coin counts of a copy in the raw comment log."""
    text = unicode_lower(F.coalesce(clean_string(F.col("body")), F.lit("")))
    return [
        clean_string(strip_prefix(F.col("link_id"))).alias("post_id"),
        from_epoch_seconds(F.col("created_utc")).alias("comment_time"),
        *count_columns(text, coins),
    ]


def staged_comments_narrow(raw_comments: DataFrame) -> DataFrame:
    """The staged comment columns other than post_title, deduplicated without link_title (the last
    tie-breaker, on which none of these columns depends), so post titles are never shuffled."""
    narrow = raw_comments.select("id", "created_utc", "_batch_id", *COMMENT_FACT_TIES)
    w = dedup_earliest(narrow, COMMENT_FACT_TIES)
    return w.select(
        clean_string(F.col("id")).alias("comment_id"),
        clean_string(strip_prefix(F.col("link_id"))).alias("post_id"),
        from_epoch_seconds(F.col("created_utc")).alias("comment_time"),
        clean_string(F.col("author")).alias("comment_author"),
        clean_string(F.col("body")).alias("comment_text"),
        F.col("ups").cast("long").alias("num_comment_upvotes"),
    )


def staged_post_ids(raw_posts: DataFrame) -> DataFrame:
    """The post_id of every staged post: one staged post per distinct raw id, so no dedup."""
    return raw_posts.select("id").distinct().select(clean_string(F.col("id")).alias("post_id"))


def comment_mentions_from_logs(
    raw_posts: DataFrame, raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """``comment_mentions(stage_posts(raw_posts), stage_comments(raw_comments))`` computed
    narrowly: staged post ids need no post dedup, and the comment dedup leaves out link_title."""
    post_ids = staged_post_ids(raw_posts)
    counted = counted_comments(staged_comments_narrow(raw_comments), coins)
    joined = left_join_hot_right(post_ids, counted, "post_id")
    return joined.select(
        "comment_id",
        "post_id",
        "comment_time",
        "num_comment_upvotes",
        "full_comment_text",
        *_counts(coins),
    )


def post_copies(raw_posts: DataFrame) -> DataFrame:
    """How many staged posts share each post_id: one staged post per distinct raw id, and raw ids
    differing only by padding trim to the same post_id. A distinct over one column, not a dedup."""
    ids = raw_posts.select("id").distinct()
    return ids.groupBy(clean_string(F.col("id")).alias("post_id")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def mention_fact_from_facts(
    copies: DataFrame, posts: DataFrame, comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """The mention fact from ``post_copies``, ``post_facts`` and ``comment_facts``."""
    post_hours, comment_hours = _hours_from_facts(copies, posts, comments, coins)
    return order_by_hour(total_mentions(align_hours(post_hours, comment_hours, coins), coins))


def _hours_from_facts(
    copies: DataFrame, posts: DataFrame, comments: DataFrame, coins: Sequence[Coin]
) -> tuple[DataFrame, DataFrame]:
    return _hour_sums(posts, "post_time", coins, "_ment"), _comment_hours(copies, comments, coins)


def hourly_from_logs(
    raw_posts: DataFrame, raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> tuple[DataFrame, DataFrame]:
    """(hourly post sums, hourly comment sums) straight from the raw logs, reading and shuffling
    only what the sums depend on."""
    return _hours_from_facts(
        post_copies(raw_posts), post_facts(raw_posts, coins), comment_facts(raw_comments, coins), coins
    )


def mention_fact_from_logs(
    raw_posts: DataFrame, raw_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """``mention_fact(stage_posts(raw_posts), stage_comments(raw_comments))``, computed with
    narrow dedups: the comment dedup shuffles no post titles and the post multiplicities need no
    dedup at all."""
    return mention_fact_from_facts(
        post_copies(raw_posts), post_facts(raw_posts, coins), comment_facts(raw_comments, coins), coins
    )


def align_hours(
    post_hours: DataFrame, comment_hours: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Full outer join of the two hourly sums on equal non-NULL hour.

    NULL hours never match, so each side's NULL-hour row stays a row of its own. Both inputs come
    out of an aggregation hash-partitioned by hour, so the join adds no shuffle of its own.
    """
    p = post_hours.alias("p")
    c = comment_hours.alias("c")
    j = p.join(c, F.col("p.hour") == F.col("c.hour"), "full")
    return j.select(
        F.coalesce(F.col("p.hour"), F.col("c.hour")).alias("hour"),
        *[F.col(f"p.{x.code}_ment").alias(f"{x.code}_ment") for x in coins],
        *[F.col(f"c.{x.code}_comment_ment").alias(f"{x.code}_comment_ment") for x in coins],
    )


def total_mentions(aligned: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Post plus comment sums per aligned row, a missing side counting as zero."""
    return aligned.select(
        "hour",
        *[
            add_counts(F.col(f"{c.code}_ment"), F.col(f"{c.code}_comment_ment")).alias(
                f"total_{c.code}_mentions"
            )
            for c in coins
        ],
    )


def order_by_hour(df: DataFrame) -> DataFrame:
    """Ascending hour with NULL hours first."""
    return df.orderBy(F.col("hour").asc_nulls_first())


def mention_fact(
    staged_posts: DataFrame, staged_comments: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Hourly mentions of each coin in posts and in comments on collected posts.

    One row per active hour plus up to two NULL-hour rows (posts without a time; posts without
    comments and comments without a time), ordered by hour with NULL first.
    """
    post_hours = hourly_post_mentions(post_mentions(staged_posts, coins), coins)
    comment_hours = comment_hour_totals(staged_posts, staged_comments, coins)
    return order_by_hour(total_mentions(align_hours(post_hours, comment_hours, coins), coins))
