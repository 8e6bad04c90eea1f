"""Physical-plan checks: no Python in the hot path, partial dedup before the shuffle, pushdown."""


from tickertide import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan(jobs.stage_comments_job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_symbol_filter_reaches_the_scan(spark, sf001):
    df = jobs.filter_symbols_job(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(symbol" in text or "PushedFilters: [IsNotNull(symbol), In(symbol" in text


def test_scans_read_only_consumed_columns(spark, sf001):
    text = plan(jobs.order_by_hour_job(spark, sf001))
    assert "permalink" not in text and "_loaded_at" not in text


def test_mention_fact_does_not_join_comment_rows(spark, sf001):
    # the comment side is aggregated per (post, hour) before it meets the posts
    text = plan(jobs.order_by_hour_job(spark, sf001))
    assert text.count("HashAggregate") >= 6


def test_hot_post_is_split_at_runtime(spark):
    # made-up comments: one post holds most of them
    from pyspark.sql import functions as F

    from tickertide.operators.mentions import left_join_hot_right

    posts = spark.range(2000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("post_id"))
    hot = spark.range(200000).select(F.lit("p0").alias("post_id"), F.col("id").alias("comment_id"))
    rest = spark.range(20000).select(
        F.concat(F.lit("p"), (F.col("id") % 2000).cast("string")).alias("post_id"), (F.col("id") + 10**6).alias("comment_id")
    )
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = left_join_hot_right(posts, hot.unionByName(rest), "post_id")
        assert len(joined.collect()) == 200000 + 20000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final.replace(" ", "")
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
