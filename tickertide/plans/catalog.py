"""Publish the models under lasting names in the catalog, for every session that shares it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.plans.lake import RAW_TABLES, Lake
from tickertide.plans.models import MART_NAMES, build_models, publish_marts
from tickertide.plans.views import model_sql, raw_sql
from tickertide.sources import scan_raw_candles, scan_raw_comments, scan_raw_posts

FORUM_VIEWS = ("staged_posts", "staged_comments", "post_mentions", "comment_mentions")
MARKET_VIEWS = ("staged_candles",)
#: The logs and views that each view selects from.
_READS = {
    "staged_posts": ("raw_posts",),
    "staged_comments": ("raw_comments",),
    "staged_candles": ("raw_candles",),
    "post_mentions": ("staged_posts",),
    "comment_mentions": ("staged_posts", "staged_comments"),
}


def _quoted(namespace: str, name: str | None = None) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in (namespace, name) if part)


def publish_catalog(
    spark: SparkSession,
    lake: Lake,
    forum_namespace: str = "forum_data",
    market_namespace: str = "crypto_data",
    coins: Sequence[Coin] = DEFAULT_COINS,
) -> dict[str, tuple[str, str]]:
    """Publish all eight models over the lake's raw logs; returns each one's (namespace, kind).

    The four forum views go to ``forum_namespace``, the candle view and the three marts to
    ``market_namespace``. Views store nothing and follow the logs; marts are tables that keep their
    contents until they are published again, which replaces them in full. A table of the same name
    that the catalog itself stores is not replaced but refused, since dropping it would delete data
    that this library did not write.
    """
    home = dict.fromkeys(FORUM_VIEWS, forum_namespace) | dict.fromkeys(MARKET_VIEWS + MART_NAMES, market_namespace)
    for namespace in sorted(set(home.values())):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}")
    names = {m: _quoted(home[m], m) for m in home}
    for mart in MART_NAMES:
        if spark.catalog.tableExists(names[mart]) and spark.catalog.getTable(names[mart]).tableType != "EXTERNAL":
            raise ValueError(f"{names[mart]} exists and is not a table over files of its own folder")

    # Each view names what it reads itself, so a session's temporary views can't get in its way.
    sources = {log: raw_sql(spark, log, lake.raw(log)) for log in RAW_TABLES}
    sources |= {view: f"SELECT * FROM {names[view]}" for view in FORUM_VIEWS}
    for view, select in model_sql(coins).items():
        reads = ", ".join(f"{source} AS ({sources[source]})" for source in _READS[view])
        spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS WITH {reads} SELECT * FROM ({select})")

    models = build_models(
        scan_raw_posts(spark, lake.raw("raw_posts")),
        scan_raw_comments(spark, lake.raw("raw_comments")),
        scan_raw_candles(spark, lake.raw("raw_candles")),
        coins,
        input_roots=[lake.raw(t) for t in RAW_TABLES],
    )
    with models.facts_kept():
        paths = publish_marts(models, lake, market_namespace)
    for mart, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS {names[mart]}")  # the entry only: its files are its own folder's
        spark.catalog.createTable(names[mart], path=path, source="parquet")
    return {m: (home[m], "table" if m in MART_NAMES else "view") for m in home}
