"""Hashed keys and the symbol-to-name lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertide.lexicon import DEFAULT_COINS, Coin

# Text hashed in place of a NULL part, so that NULL and '' give different keys (the convention
# of the widely used SQL surrogate-key macro).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text forms joined by '-'.

    Parts must already be text (format times before passing them); NULL parts hash as
    ``NULL_KEY_PART``.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def symbol_name(symbol: Column, coins: Iterable[Coin] = DEFAULT_COINS) -> Column:
    """Display name by exact, case-sensitive match of the trading pair; NULL for anything else."""
    expr = None
    for coin in coins:
        cond = symbol == F.lit(coin.symbol)
        expr = F.when(cond, F.lit(coin.display_name)) if expr is None else expr.when(
            cond, F.lit(coin.display_name)
        )
    return expr if expr is not None else F.lit(None).cast("string")
