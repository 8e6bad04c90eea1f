"""Small hand-built inputs shared by the tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide import schemas

T0 = 1704067200.0  # 2024-01-01 00:00:00 UTC


def posts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_POSTS)


def comments(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_COMMENTS)


def candles(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_CANDLES)


def golden_posts(spark: SparkSession) -> DataFrame:
    # id, created_utc, author, title, selftext, flair, ratio, score, num_comments, batch
    return posts(
        spark,
        [
            ("p1", T0 + 10, "u1", "old title", "eth", None, 0.5, 1, 0, 1),
            ("p1", T0 + 20, "u1", "BTC and Bitcoin", "$btc BTCUSDT btc_x", None, 0.5, 2, 0, 2),
            ("p2", T0 + 3599.5, "u2", "Buy Binance", "coin or ETH", None, 0.5, 3, 0, 1),
            ("p3", T0 + 30, "u3", "\tSolar\n", None, None, 0.5, 4, 0, 1),
        ],
    )


def golden_comments(spark: SparkSession) -> DataFrame:
    # id, link_id, created_utc, author, body, ups, link_title, batch
    return comments(
        spark,
        [
            ("c1", "t3_p1", T0 + 60, "a", "ETH/ethereum solé", 1, "t", 1),
            ("c1", "t3_p1", T0 + 70, "a", "btc", 1, "t", 2),
            ("c2", "t3_p1", T0 + 7200, "b", "Ripple XRP", 1, "t", 1),
            ("c3", "t3_zz", T0 + 90, "c", "btc btc", 1, "t", 1),
            ("c4", "t3_p3", T0 + 14400, "d", None, 1, "t", 1),
        ],
    )


def golden_candles(spark: SparkSession) -> DataFrame:
    import datetime as dt

    h0 = dt.datetime(2024, 1, 1, 0, 0)
    h1 = dt.datetime(2024, 1, 1, 1, 0)
    return candles(
        spark,
        [
            ("BTCUSDT", h0, 100.0, 105.0, 99.0, 101.0, 1.0, 1, 1),
            ("BTCUSDT", h0, 100.0, 110.0, 95.0, 108.0, 1.0, 1, 2),
            ("BTCUSDT", h1, 108.0, 109.0, 104.0, 105.0, 1.0, 1, 2),
            (" ETHUSDT", h0, 20.0, 22.0, 19.0, 21.0, 1.0, 1, 2),
            ("ADAUSDT", h0, 1.0, 2.0, 1.0, 2.0, 1.0, 1, 2),
        ],
    )
