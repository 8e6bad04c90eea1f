import datetime as dt

from pyspark.sql import functions as F

import rows
from tickertide.operators import mentions, prices, quality, staging
from tickertide.plans.models import build_models


def test_mention_fact_on_golden_rows(spark):
    sp = staging.stage_posts(rows.golden_posts(spark))
    sc = staging.stage_comments(rows.golden_comments(spark))
    got = [tuple(r) for r in mentions.mention_fact(sp, sc).collect()]

    def h(n):
        return dt.datetime(2024, 1, 1, n)

    assert got == [
        (None, 0, 0, 0, 0, 0),
        (h(0), 4, 2, 1, 0, 0),
        (h(1), 0, 1, 0, 0, 1),
        (h(2), 0, 0, 0, 2, 0),
        (h(4), 0, 0, 0, 0, 0),
    ]


def test_two_null_hours_stay_apart(spark):
    p = rows.posts(
        spark,
        [
            ("a", None, "u", "btc", None, None, 0.5, 1, 0, 1),
            ("b", rows.T0, "u", "eth", None, None, 0.5, 1, 0, 1),
        ],
    )
    c = rows.comments(spark, [("c", "t3_b", None, "u", "sol sol", 1, "t", 1)])
    got = mentions.mention_fact(staging.stage_posts(p), staging.stage_comments(c)).collect()
    nulls = sorted(tuple(r)[1:] for r in got if r["hour"] is None)
    # the untimed post (1 btc) and the comment side's NULL hour (post a has no comments; the
    # untimed comment on b has 2 sol) are separate rows
    assert nulls == [(0, 0, 2, 0, 0), (1, 0, 0, 0, 0)]


def test_candle_keys_and_names(spark):
    sk = staging.stage_candles(rows.golden_candles(spark))
    dim = {r["crypto_id"]: r["crypto_name"] for r in prices.coin_dimension(sk).collect()}
    assert dim == {
        "3e5fcf9528ceeff3a99a7c8c25f688cc": "Bitcoin",
        "4c382545c0c5b2d94f0a0714976ed587": "Bitcoin",
        "b94b761790e989a9fcc59a20072bf8ad": "Ethereum",
        "c64973539bdfcf4f1e5d579da46f7a0c": None,
    }
    price = {r["crypto_id"]: r["price_id"] for r in prices.price_fact(sk).collect()}
    assert price["3e5fcf9528ceeff3a99a7c8c25f688cc"] == "82258071e3590cfc8264e0d8fb6ca345"
    assert price["4c382545c0c5b2d94f0a0714976ed587"] == "720ce3898f5b0dd55f35b3afa2e81100"
    assert price["b94b761790e989a9fcc59a20072bf8ad"] == "bdea8b39cb30182f47ee5cf048ee530a"
    assert price["c64973539bdfcf4f1e5d579da46f7a0c"] == "10dd452955336e48da92a07f73f07bf0"
    closes = {r["crypto_id"]: r["close"] for r in prices.price_fact(sk).collect()}
    assert closes["3e5fcf9528ceeff3a99a7c8c25f688cc"] == 108.0  # the later load wins


def test_quality_report_on_golden_rows(spark):
    m = build_models(rows.golden_posts(spark), rows.golden_comments(spark), rows.golden_candles(spark))
    report = {(r["model"], r["column_name"], r["check"]): r for r in quality.quality_report(spark, m.as_dict()).collect()}
    assert len(report) == 17
    statuses = sorted(r["status"] for r in report.values())
    assert statuses.count("pass") == 14 and statuses.count("fail") == 1 and statuses.count("error") == 2
    assert report[("comment_mentions", "comment_id", "not_null")]["failures"] == 1
    assert report[("mention_fact", "post_id", "unique")]["failures"] is None


def test_check_unique_reports_repeats_only(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [("a", 2)]


def test_padded_ids_dedup_separately(spark):
    p = rows.posts(
        spark,
        [
            ("x", rows.T0, "u", "btc", None, None, 0.5, 1, 0, 1),
            (" x", rows.T0 + 5, "u", "btc", None, None, 0.5, 1, 0, 1),
        ],
    )
    sp = staging.stage_posts(p)
    assert sorted(r["post_id"] for r in sp.collect()) == ["x", "x"]
    assert [tuple(r) for r in quality.check_unique(sp, "post_id").collect()] == [("x", 2)]


def test_staged_posts_keep_null_text(spark):
    sp = staging.stage_posts(rows.golden_posts(spark)).where(F.col("post_id") == "p3").first()
    assert sp["post_title"] == "Solar" and sp["body_text"] is None


def test_late_rows_per_load(spark):
    # made-up loads: batch 1 sets the mark at T0+100; batch 2 brings one older row, one untimed
    # row and one newer row; batch 3 brings a row older than batch 2's newest
    p = rows.posts(
        spark,
        [
            ("a", rows.T0 + 100, "u", "t", None, None, 0.5, 1, 0, 1),
            ("b", rows.T0 + 50, "u", "t", None, None, 0.5, 1, 0, 1),
            ("c", rows.T0 + 90, "u", "t", None, None, 0.5, 1, 0, 2),
            ("d", None, "u", "t", None, None, 0.5, 1, 0, 2),
            ("e", rows.T0 + 200, "u", "t", None, None, 0.5, 1, 0, 2),
            ("f", rows.T0 + 150, "u", "t", None, None, 0.5, 1, 0, 3),
        ],
    )
    got = {r["_batch_id"]: (r["rows"], r["late_rows"], r["prior_high_water"]) for r in quality.late_rows(p, "raw_posts").collect()}
    assert got == {1: (2, 0, None), 2: (3, 1, rows.T0 + 100), 3: (1, 1, rows.T0 + 200)}
