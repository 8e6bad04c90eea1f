"""Incremental collection: resume points, the listing walk, candle decoding and capping.

The listing pages and candle responses built here are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.operators import ingest
from tickertide.plans import collect
from tickertide.sources import candle_arrays, decode_candles, explode_candles, flatten_listing

NOW = dt.datetime(2024, 1, 30, 12, 0, tzinfo=dt.timezone.utc)


def pages_df(spark, pages):
    """pages: list of (feed, page_no, batch, after, [records])."""
    rows = [
        (feed, page_no, json.dumps({"kind": "Listing", "data": {"after": after, "dist": len(recs), "children": [{"kind": "t3", "data": r} for r in recs]}}), batch, NOW)
        for feed, page_no, batch, after, recs in pages
    ]
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def payloads_df(spark, rows):
    return spark.createDataFrame([(s, b, batch, NOW) for s, b, batch in rows], schemas.KLINE_PAYLOADS)


def candle(ms, close="108.0"):
    return [ms, "100.0", "110.0", "95.0", close, "12.5", ms + 3599999, "0", 42, "0", "0", "0"]


def test_resume_point_falls_back_to_look_back(spark):
    empty = spark.createDataFrame([], schemas.RAW_POSTS)
    now = F.lit(NOW)
    got = spark.range(1).select(ingest.forum_start_seconds(empty, now)).first()[0]
    assert got == NOW.timestamp() - 24 * 3600
    starts = ingest.symbol_starts(spark, spark.createDataFrame([], schemas.RAW_CANDLES), now)
    assert {r["start"] for r in starts.collect()} == {NOW.replace(tzinfo=None) - dt.timedelta(hours=24)}
    assert not any(r["from_log"] for r in starts.collect())


def test_take_while_recent_stops_for_good(spark):
    recs = [{"id": str(t), "created_utc": float(t)} for t in (300, 200, 100, 250)]
    pages = pages_df(spark, [("posts", 1, 7, "t3_x", recs)])
    flat = flatten_listing(pages).withColumn("start_seconds", F.lit(200.0))
    kept = ingest.take_while_recent(flat, ingest.page_summary(pages))
    assert sorted(r["id"] for r in kept.collect()) == ["200", "300"]


def test_walk_stops_after_empty_page_or_missing_cursor(spark):
    pages = pages_df(
        spark,
        [
            ("posts", 1, 1, "c1", [{"id": "a", "created_utc": 500.0}]),
            ("posts", 2, 1, None, [{"id": "b", "created_utc": 490.0}]),
            ("posts", 3, 1, "c3", [{"id": "c", "created_utc": 480.0}]),
            ("posts", 1, 2, "c1", []),
            ("posts", 2, 2, "c2", [{"id": "d", "created_utc": 470.0}]),
            ("posts", 1, 3, "c1", [{"id": "e", "created_utc": None}, {"id": "f", "created_utc": 900.0}]),
        ],
    )
    flat = flatten_listing(pages).withColumn("start_seconds", F.lit(0.0))
    kept = ingest.take_while_recent(flat, ingest.page_summary(pages))
    assert sorted(r["id"] for r in kept.collect()) == ["a", "b"]


def test_collected_posts_keep_boundary_and_json_fields(spark):
    recs = [
        {"id": "n", "created_utc": 300.0, "title": "t", "all_awardings": [{"a": 1}], "media": None, "author_cakeday": True},
        {"id": "b", "created_utc": 200.0, "title": "t", "all_awardings": [], "media": {"k": "v"}},
        {"id": "o", "created_utc": 100.0, "title": "t"},
    ]
    pages = pages_df(spark, [("posts", 1, 9, None, recs)])
    raw = spark.createDataFrame([("b", 200.0, None, None, None, None, None, None, None, 1)], schemas.RAW_POSTS)
    got = {r["id"]: r for r in collect.collect_posts(pages, raw).collect()}
    assert sorted(got) == ["b", "n"]
    assert json.loads(got["n"]["all_awardings"]) == [{"a": 1}]
    assert got["n"]["media"] is None
    assert json.loads(got["b"]["media"]) == {"k": "v"}
    assert "author_cakeday" not in collect.collect_posts(pages, raw).columns
    assert got["n"]["_batch_id"] == 9


def test_decode_skips_errors_and_empty_bodies(spark):
    p = payloads_df(
        spark,
        [
            ("BTCUSDT", "[]", 1),
            ("BTCUSDT", '{"code": -1, "msg": "x"}', 1),
            ("BTCUSDT", "not json", 1),
            ("BTCUSDT", json.dumps([candle(1704067200000), [1704070800000, 1.5, 2, 1, 1.25, 3, 0, 0, 7, 0, 0, 0]]), 2),
        ],
    )
    got = decode_candles(p).orderBy("open_time").collect()
    assert [r["open_time"] for r in got] == [dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 1)]
    assert got[1]["open"] == 1.5 and got[1]["close"] == 1.25 and got[1]["number_of_trades"] == 7


def test_cap_keeps_earliest_per_response(spark):
    base = 1704067200000
    body = json.dumps([candle(base + h * 3600000) for h in (5, 1, 3, 0, 4, 2)])
    arrays = candle_arrays(payloads_df(spark, [("BTCUSDT", body, 1), ("ETHUSDT", body, 1)]))
    got = explode_candles(ingest.cap_per_symbol(arrays, 2)).collect()
    assert sorted((r["symbol"], r["open_time"].hour) for r in got) == [
        ("BTCUSDT", 0), ("BTCUSDT", 1), ("ETHUSDT", 0), ("ETHUSDT", 1)
    ]


def test_collect_candles_window_is_inclusive(spark):
    start = dt.datetime(2024, 1, 30, 9)
    body = json.dumps([candle(int((start + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for h in (-1, 0, 1, 3, 4)])
    raw = spark.createDataFrame([("BTCUSDT", start, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1)], schemas.RAW_CANDLES)
    p = payloads_df(spark, [("BTCUSDT", body, 5), ("ADAUSDT", body, 5), (" ETHUSDT", body, 5)])
    got = collect.collect_candles(spark, p, raw).collect()
    # 08:00 is before the stored mark, 13:00 is after now (12:00); the stored 09:00 is taken again
    assert sorted(r["open_time"].hour for r in got) == [9, 10, 12]
    assert {r["symbol"] for r in got} == {"BTCUSDT"}


def test_resume_points_cover_every_feed(spark, sf001):
    rp = ingest.resume_points(
        spark,
        spark.read.schema(schemas.RAW_POSTS).parquet(os.path.join(sf001, "raw_posts.parquet")),
        spark.read.schema(schemas.RAW_COMMENTS).parquet(os.path.join(sf001, "raw_comments.parquet")),
        spark.read.schema(schemas.RAW_CANDLES).parquet(os.path.join(sf001, "raw_candles.parquet")),
        spark.read.schema(schemas.LISTING_PAGES).parquet(os.path.join(sf001, "listing_pages.parquet")),
        spark.read.schema(schemas.KLINE_PAYLOADS).parquet(os.path.join(sf001, "kline_payloads.parquet")),
    )
    keys = {r["feed_key"]: r for r in rp.collect()}
    assert set(keys) == {"posts", "comments", "BTCUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT", "BNBUSDT"}
    assert keys["posts"]["from_log"]
