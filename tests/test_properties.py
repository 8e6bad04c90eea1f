"""Properties: brute-force equivalence, partitioning and replay invariance, non-vacuity."""

import os

from pyspark.sql import functions as F

import rows
from tickertide.operators import mentions, staging
from tickertide.plans.models import build_models
from tickertide.sources import scan_raw_comments, scan_raw_posts


def _raw(spark, folder):
    return (
        scan_raw_posts(spark, os.path.join(folder, "raw_posts.parquet")),
        scan_raw_comments(spark, os.path.join(folder, "raw_comments.parquet")),
    )


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_comment_hour_totals_equal_row_level_grouping(spark, odd):
    p, c = _raw(spark, odd)
    sp, sc = staging.stage_posts(p), staging.stage_comments(c)
    fast = mentions.comment_hour_totals(sp, sc)
    slow = mentions.hourly_comment_mentions(mentions.comment_mentions(sp, sc))
    assert rowset(fast) == rowset(slow)


def test_skew_safe_left_join_equals_plain_left_join(spark, odd):
    p, c = _raw(spark, odd)
    sp, sc = staging.stage_posts(p), staging.stage_comments(c)
    ours = mentions.attach_comments(sp, sc)
    plain = sp.select("post_id", "post_title").join(
        sc.select("post_id", "comment_id", "comment_time", "comment_text"), "post_id", "left"
    )
    assert rowset(ours) == rowset(plain.select(*ours.columns))


def test_mention_fact_ignores_partitioning_and_replays(spark, sf001):
    p, c = _raw(spark, sf001)
    base = rowset(mentions.mention_fact(staging.stage_posts(p), staging.stage_comments(c)))
    shuffled_p = p.repartition(13, F.rand(7)).unionByName(p.sample(fraction=0.3, seed=3))
    shuffled_c = c.repartition(5, "created_utc").unionByName(c)
    again = rowset(
        mentions.mention_fact(staging.stage_posts(shuffled_p), staging.stage_comments(shuffled_c))
    )
    assert again == base


def test_hourly_totals_add_up_to_row_counts(spark, sf001):
    p, c = _raw(spark, sf001)
    m = build_models(p, c, spark.createDataFrame([], "symbol string, open_time timestamp_ntz, open double, high double, low double, close double, volume double, number_of_trades bigint, _batch_id bigint"))
    totals = m.mention_fact.agg(*[F.sum(f"total_{x}_mentions") for x in ("btc", "eth", "sol", "xrp", "bnb")]).first()
    per_post = m.post_mentions.agg(*[F.sum(f"{x}_mention_count") for x in ("btc", "eth", "sol", "xrp", "bnb")]).first()
    per_comment = m.comment_mentions.agg(*[F.sum(f"{x}_mention_count") for x in ("btc", "eth", "sol", "xrp", "bnb")]).first()
    for i in range(5):
        assert totals[i] == per_post[i] + per_comment[i]
        assert totals[i] > 0


def test_dedup_keeps_some_and_drops_some(spark, sf001):
    p, c = _raw(spark, sf001)
    n_raw, n_staged = c.count(), staging.stage_comments(c).count()
    assert 0 < n_staged < n_raw


def test_filters_keep_some_and_drop_some(spark, sf001):
    from tickertide import jobs

    decoded = jobs.decode_candles_job(spark, sf001).count()
    for name in ("filter_symbols", "select_new_candles", "collect_candles"):
        kept = getattr(jobs, f"{name}_job")(spark, sf001).count()
        assert 0 < kept < decoded, name
    flat = jobs.flatten_listing_job(spark, sf001).count()
    walked = jobs.take_while_recent_job(spark, sf001).count()
    assert 0 < walked < flat
    posts = jobs.collect_posts_job(spark, sf001).count()
    comments = jobs.collect_comments_job(spark, sf001).count()
    assert 0 < posts and 0 < comments and posts + comments == walked


def test_hot_id_dedup_keeps_the_right_copy(spark):
    from pyspark.sql import functions as F

    from tickertide.operators.dedup import dedup_latest
    from tickertide import schemas

    # made-up log: one post id repeated 50,000 times across many partitions, plus ordinary posts
    hot = spark.range(50000).select(
        F.lit("hot").alias("id"),
        (F.col("id") % 1000).cast("double").alias("created_utc"),
        F.lit("u").alias("author"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("title"),
        F.lit(None).cast("string").alias("selftext"),
        F.lit(None).cast("string").alias("link_flair_text"),
        F.lit(0.5).alias("upvote_ratio"),
        (F.col("id") % 7).alias("score"),
        F.lit(0).cast("long").alias("num_comments"),
        (F.col("id") % 3).alias("_batch_id"),
    )
    cold = spark.range(1000).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"),
        F.lit(1.0).alias("created_utc"), F.lit("u").alias("author"), F.lit("x").alias("title"),
        F.lit(None).cast("string").alias("selftext"), F.lit(None).cast("string").alias("link_flair_text"),
        F.lit(0.5).alias("upvote_ratio"), F.lit(1).cast("long").alias("score"),
        F.lit(0).cast("long").alias("num_comments"), F.lit(1).cast("long").alias("_batch_id"),
    )
    raw = hot.unionByName(cold).repartition(16).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.RAW_POSTS.fields]
    )
    out = dedup_latest(raw)
    assert out.count() == 1001
    winner = out.where("id = 'hot'").first()
    # greatest time 999, then greatest batch, then smallest score, then smallest title
    best = (
        hot.where("created_utc = 999")
        .orderBy(F.col("_batch_id").desc(), F.col("score").asc(), F.col("title").asc())
        .first()
    )
    assert (winner["_batch_id"], winner["score"], winner["title"]) == (best["_batch_id"], best["score"], best["title"])


def test_narrow_mention_fact_equals_staged_form(spark, odd, sf001):
    for folder in (odd, sf001):
        p, c = _raw(spark, folder)
        narrow = mentions.mention_fact_from_logs(p, c)
        staged = mentions.mention_fact(staging.stage_posts(p), staging.stage_comments(c))
        assert [tuple(r) for r in narrow.collect()] == [tuple(r) for r in staged.collect()]


def test_narrow_form_breaks_late_ties_the_same_way(spark):
    # made-up copies tied on everything the sums read, differing only in the later tie-breakers
    p = rows.posts(
        spark,
        [
            ("a", rows.T0, "u1", "btc", "eth", "f1", 0.5, 1, 0, 1),
            ("a", rows.T0, "u0", "btc", "eth", "f0", 0.5, 1, 0, 1),
            (" a", rows.T0 + 3600, "u0", "sol", None, None, 0.5, 1, 0, 1),
        ],
    )
    c = rows.comments(
        spark,
        [
            ("c", "t3_a", rows.T0 + 5, "x", "xrp", 1, "title one", 1),
            ("c", "t3_a", rows.T0 + 5, "x", "xrp", 1, "title two", 1),
            ("d", "t3_a", rows.T0 + 5, "y", "bnb", 1, "t", 1),
            ("d", " t3_a", rows.T0 + 5, "a", "bnb", 1, "t", 1),
        ],
    )
    narrow = mentions.mention_fact_from_logs(p, c)
    staged = mentions.mention_fact(staging.stage_posts(p), staging.stage_comments(c))
    assert [tuple(r) for r in narrow.collect()] == [tuple(r) for r in staged.collect()]


def test_price_marts_ignore_replayed_loads(spark, sf001):
    from tickertide.operators import prices
    from tickertide.sources import scan_raw_candles

    k = scan_raw_candles(spark, os.path.join(sf001, "raw_candles.parquet"))
    base = prices.price_fact(staging.stage_candles(k))
    replay = prices.price_fact(staging.stage_candles(k.unionByName(k).repartition(7)))
    assert rowset(base) == rowset(replay)
    assert base.count() == staging.stage_candles(k).count()


def test_narrow_comment_mentions_equal_staged_form(spark, odd):
    p, c = _raw(spark, odd)
    narrow = mentions.comment_mentions_from_logs(p, c)
    staged = mentions.comment_mentions(staging.stage_posts(p), staging.stage_comments(c))
    assert narrow.columns == staged.columns
    assert rowset(narrow) == rowset(staged)
