"""Price fact and coin dimension over staged candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions import hour_bucket, surrogate_key, symbol_name, utc_wall_time
from tickertide.lexicon import DEFAULT_COINS, Coin

# Text form of a UTC hour inside the price key.
KEY_HOUR_FORMAT = "yyyy-MM-dd HH:mm:ss"
KEY_HOUR_SUFFIX = "+00"


def coin_dimension(staged_candles: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS) -> DataFrame:
    """Each staged candle key with the display name of its (trimmed) symbol; no further dedup."""
    return staged_candles.select(
        "crypto_id", "symbol", symbol_name(F.col("symbol"), coins).alias("crypto_name")
    )


def price_fact(staged_candles: DataFrame) -> DataFrame:
    """One price row per staged candle: hashed price key, hour, open, high and close.

    No aggregation: candles of different or padded symbols in one hour stay separate rows.
    """
    hour = hour_bucket(F.col("open_hour"))
    hour_text = F.concat(
        F.date_format(utc_wall_time(hour), KEY_HOUR_FORMAT), F.lit(KEY_HOUR_SUFFIX)
    )
    return staged_candles.select(
        surrogate_key(F.col("crypto_id"), hour_text).alias("price_id"),
        "crypto_id",
        hour.alias("hour"),
        "open",
        "high",
        "close",
    )
