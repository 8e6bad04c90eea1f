"""The tracked coins: codes, trading pairs, display names and mention aliases."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Coin:
    code: str
    symbol: str
    display_name: str
    aliases: tuple[str, ...]


# The five tracked coins, in output column order: coin code, trading pair, display name and the
# lower-case aliases counted as mentions. A space inside an alias stands for exactly one
# white-space character (tab, newline, form feed, carriage return or space).
DEFAULT_COINS: tuple[Coin, ...] = (
    Coin("btc", "BTCUSDT", "Bitcoin", ("btc", "bitcoin", "btcusdt")),
    Coin("eth", "ETHUSDT", "Ethereum", ("eth", "ethereum", "ethusdt")),
    Coin("sol", "SOLUSDT", "Solana", ("sol", "solana", "solusdt")),
    Coin("xrp", "XRPUSDT", "XRP", ("xrp", "ripple", "xrpusdt")),
    Coin("bnb", "BNBUSDT", "Binance Coin", ("bnb", "binance coin", "bnbusdt")),
)

TRACKED_SYMBOLS: tuple[str, ...] = tuple(c.symbol for c in DEFAULT_COINS)
