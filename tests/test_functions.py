import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickertide.functions import (
    alias_pattern,
    as_instant,
    cast_numeric,
    clean_string,
    count_mentions,
    from_epoch_millis,
    from_epoch_seconds,
    hour_bucket,
    search_text,
    strip_prefix,
    surrogate_key,
    symbol_name,
    to_epoch_millis,
    unicode_lower,
)
from tickertide.lexicon import DEFAULT_COINS

SOL = DEFAULT_COINS[2].aliases
BNB = DEFAULT_COINS[4].aliases


def one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("sol sol", 2),
        ("sol/sol", 2),
        ("$sol", 1),
        ("solé", 1),
        ("ésol", 1),
        ("sol中", 1),
        ("solar", 0),
        ("sol2", 0),
        ("sol_x", 0),
        ("", 0),
        ("solana solusdt", 2),
    ],
)
def test_sol_mentions(spark, text, expected):
    assert one(spark, text, lambda c: count_mentions(c, SOL)) == expected


@pytest.mark.parametrize(
    "sep,expected",
    [(" ", 1), ("\n", 1), ("\t", 1), ("\r", 1), ("\f", 1), ("  ", 0), ("\u000b", 0), (" ", 0)],
)
def test_binance_coin_separator(spark, sep, expected):
    assert one(spark, f"binance{sep}coin", lambda c: count_mentions(c, BNB)) == expected


def test_mentions_of_null_are_null(spark):
    assert one(spark, None, lambda c: count_mentions(c, SOL)) is None


def test_btcusdt_counts_once(spark):
    assert one(spark, "btcusdt", lambda c: count_mentions(c, DEFAULT_COINS[0].aliases)) == 1


def test_alias_pattern_escapes_punctuation():
    assert "a\\.b" in alias_pattern(["a.b"])


def test_clean_string_strips_unicode_whitespace(spark):
    assert one(spark, "\t\n\u3000a b\u00a0\u000b\u2003", clean_string) == "a b"
    assert one(spark, " \u200b a", clean_string) == "\u200b a"
    assert one(spark, "\t  ", clean_string) == ""
    assert one(spark, None, clean_string) is None


@pytest.mark.parametrize("value,expected", [(2.5, 3), (-2.5, -3), (3599.5, 3600), (1.49, 1)])
def test_cast_numeric_rounds_half_away(spark, value, expected):
    assert one(spark, value, lambda c: cast_numeric(c, "long"), "v double") == expected


def test_cast_numeric_rejects_text(spark):
    with pytest.raises(Exception):
        one(spark, "None", lambda c: cast_numeric(c, "long"))


@pytest.mark.parametrize(
    "value,expected", [("t3_a", "a"), ("t3_t3_a", "t3_a"), (" t3_a", "t3_a"), ("x", "x"), (None, None)]
)
def test_strip_prefix_then_trim(spark, value, expected):
    assert one(spark, value, lambda c: clean_string(strip_prefix(c))) == expected


def test_strip_prefix_keeps_leading_space(spark):
    assert one(spark, " t3_a", strip_prefix) == " t3_a"


def test_search_text_keeps_the_space(spark):
    df = spark.createDataFrame([("A", None), (None, None), ("Bin", "ance")], "t string, b string")
    got = [r[0] for r in df.select(search_text(F.col("t"), F.col("b"))).collect()]
    assert got == ["a ", " ", "bin ance"]


def test_unicode_lower_is_per_character(spark):
    assert one(spark, "İSTANBUL ΟΔΟΣ", unicode_lower) == "istanbul οδοσ"


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ms = 1711886400000  # 2024-03-31 12:00 UTC
        wall = one(spark, ms, from_epoch_millis, "v long")
        assert wall == dt.datetime(2024, 3, 31, 12, 0)
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 12, 0),)], "v timestamp_ntz")
        secs = df.select(F.unix_seconds(as_instant(F.col("v")))).first()[0]
        assert secs == 1711886400
        # 12:40 in Kolkata is 07:10 UTC; the UTC hour starts at 07:00, not 07:30
        inst = spark.createDataFrame([(1711869000 + 600,)], "v long").select(
            F.unix_seconds(hour_bucket(F.timestamp_seconds("v")))
        )
        assert inst.first()[0] == 1711868400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_from_epoch_seconds_rounds(spark):
    got = spark.createDataFrame([(1704067200.5,), (None,)], "v double").select(
        F.unix_seconds(from_epoch_seconds(F.col("v")))
    )
    assert [r[0] for r in got.collect()] == [1704067201, None]


def test_to_epoch_millis_floors(spark):
    df = spark.createDataFrame([(1704067200123456,)], "v long").select(
        to_epoch_millis(F.timestamp_micros("v"))
    )
    assert df.first()[0] == 1704067200123


def test_surrogate_key_null_parts_differ_from_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "v string").select(surrogate_key(F.col("v"), F.lit("x")))
    a, b = [r[0] for r in df.collect()]
    assert a != b and len(a) == 32


def test_symbol_name_exact_match(spark):
    df = spark.createDataFrame([("BNBUSDT",), ("btcusdt",), (" ETHUSDT",), ("ADAUSDT",)], "v string")
    got = [r[0] for r in df.select(symbol_name(F.col("v"))).collect()]
    assert got == ["Binance Coin", None, None, None]
