"""Marts stored by day, and brought up to date by recomputing only the hours that a load touches.

A load touches an hour if one of its records, or an older copy of one, lies in it. A post that is
collected for the first time also touches the hours of all comments on it, which count from then
on. Records without a time share the NULL hour, which is always recomputed. Days without a touched
hour are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions import as_instant, clean_string, from_epoch_seconds, hour_bucket, strip_prefix
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators import mentions
from tickertide.plans.collect import collect_candles, collect_comments, collect_posts
from tickertide.plans.lake import Lake
from tickertide.plans.marks import read_marks, record_marks
from tickertide.plans.models import MART_NAMES, build_models
from tickertide.session import ensure_checkpoint_dir
from tickertide.sources import append_if_nonempty, scan_raw

NAMESPACE = "daily_marts"
_LOGS = {"raw_posts": schemas.RAW_POSTS, "raw_comments": schemas.RAW_COMMENTS, "raw_candles": schemas.RAW_CANDLES}


def _logs(spark: SparkSession, lake: Lake) -> list[DataFrame]:
    return [scan_raw(spark, lake.logs(name), schema) for name, schema in _LOGS.items()]


def _dated(models) -> dict[str, DataFrame]:
    """The marts with the hour that each row belongs to."""
    prices = models.price_fact
    hours = prices.select("crypto_id", F.col("hour").alias("row_hour"))
    return {
        "coin_dimension": models.coin_dimension.join(hours, "crypto_id"),
        "price_fact": prices.withColumn("row_hour", F.col("hour")),
        "mention_fact": models.mention_fact.withColumn("row_hour", F.col("hour")),
    }


def _write(rows: DataFrame, path: str) -> None:
    """Replace the days that ``rows`` has; others stay as they are."""
    rows = rows.withColumn("day", F.to_date("row_hour")).hint("rebalance", "day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def publish(spark: SparkSession, lake: Lake, coins: Sequence[Coin] = DEFAULT_COINS) -> None:
    """Build the three marts from the whole logs and store them by day."""
    for name, rows in _dated(build_models(*_logs(spark, lake), coins)).items():
        _write(rows, lake.table(name, NAMESPACE))


def read(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A published mart."""
    return spark.read.parquet(lake.table(name, NAMESPACE)).drop("row_hour", "day")


def _hour(created: str) -> Column:
    return hour_bucket(from_epoch_seconds(F.col(created)))


def _listed(hours: DataFrame) -> list[int]:
    """The distinct values of an hour column, as epoch seconds; as many as the data spans hours."""
    return [r[0] for r in hours.where(F.col("hour").isNotNull()).select(F.unix_seconds("hour")).distinct().collect()]


def _within(hour: Column, hours: list[int]) -> Column:
    """Whether ``hour`` is NULL or one of ``hours``."""
    return hour.isNull() | F.unix_seconds(hour).isin(hours)


def _copies(log: DataFrame, hours: list[int]) -> DataFrame:
    """All copies of the records of which a copy lies in one of the hours or has no time.

    Ids and times alone tell how far the copies spread, so texts are only read for that time.
    """
    ids = log.where(_within(_hour("created_utc"), hours)).select("id").distinct()
    first, last = log.select("id", "created_utc").join(ids, "id", "left_semi").agg(F.min("created_utc"), F.max("created_utc")).first()
    spread = F.col("created_utc").isNull()
    if first is not None:
        spread |= F.col("created_utc").between(first, last)
    return log.where(spread).join(ids, "id", "left_semi")


def _touched(posts: DataFrame, comments: DataFrame, new_posts: DataFrame, new_comments: DataFrame, first_seen: DataFrame) -> list[int]:
    """The hours whose mentions may have changed."""
    post_id = clean_string(strip_prefix(F.col("link_id")))
    parts = [
        posts.join(new_posts.select("id").distinct(), "id", "left_semi"),
        comments.join(new_comments.select("id").distinct(), "id", "left_semi"),
        comments.withColumn("post_id", post_id).join(first_seen, "post_id", "left_semi"),
    ]
    hours = [p.select(_hour("created_utc").alias("hour")) for p in parts]
    return _listed(hours[0].union(hours[1]).union(hours[2]))


def _mentions(posts: DataFrame, comments: DataFrame, hours: list[int], coins: Sequence[Coin]) -> DataFrame:
    """The mention fact's rows of the given hours and of the NULL hour."""
    copies = mentions.post_copies(posts)
    counted = mentions.comment_facts(_copies(comments, hours), coins)
    # Posts whose comments all lie in other hours must not look like posts without comments.
    commented = comments.select(clean_string(strip_prefix(F.col("link_id"))).alias("post_id")).distinct()
    silent = copies.join(commented, "post_id", "left_anti")
    counting = copies.join(counted.select("post_id").distinct(), "post_id", "left_semi").unionByName(silent)
    fact = mentions.mention_fact_from_facts(counting, mentions.post_facts(_copies(posts, hours), coins), counted, coins)
    return fact.where(_within(F.col("hour"), hours)).withColumn("row_hour", F.col("hour"))


def refresh(
    spark: SparkSession, lake: Lake, listing_pages: DataFrame, kline_payloads: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Append one collection run to the raw logs and bring the published marts up to date.

    Returns per mart and hour how many rows were removed and added, for hours that changed; a
    changed row is one of each. The marts then equal those built anew from the extended logs.
    """
    ensure_checkpoint_dir(spark)
    marks = {name: read_marks(spark, lake, name) for name in _LOGS}
    new = {
        "raw_posts": collect_posts(listing_pages, marks["raw_posts"]),
        "raw_comments": collect_comments(listing_pages, marks["raw_comments"]),
        "raw_candles": collect_candles(spark, kline_payloads, marks["raw_candles"], [c.symbol for c in coins]),
    }
    new = {name: rows.checkpoint() for name, rows in new.items()}
    unseen = new["raw_posts"].select("id").distinct().join(_logs(spark, lake)[0].select("id"), "id", "left_anti")
    first_seen = unseen.select(clean_string(F.col("id")).alias("post_id")).checkpoint()
    for name, rows in new.items():
        if append_if_nonempty(rows, lake.raw(name)):
            record_marks(lake, name, rows)

    posts, comments, candles = _logs(spark, lake)
    hours = _touched(posts, comments, new["raw_posts"], new["raw_comments"], first_seen)
    traded_hour = hour_bucket(as_instant(F.col("open_time")))
    traded = _listed(new["raw_candles"].select(traded_hour.alias("hour")))
    priced = _dated(build_models(posts, comments, candles.where(_within(traded_hour, traded)), coins))
    fresh = {
        "coin_dimension": (priced["coin_dimension"], traded),
        "price_fact": (priced["price_fact"], traded),
        "mention_fact": (_mentions(posts, comments, hours, coins), hours),
    }
    changes = [_replace(spark, lake, name, *fresh[name]) for name in MART_NAMES]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])


def _replace(spark: SparkSession, lake: Lake, name: str, fresh: DataFrame, hours: list[int]) -> DataFrame:
    """Put ``fresh`` in place of a mart's rows of the given hours; returns what changed."""
    path = lake.table(name, NAMESPACE)
    days = F.col("day").isin(sorted({datetime.fromtimestamp(h, timezone.utc).date() for h in hours})) | F.col("day").isNull()
    # Stored apart first: a table can't be read while it is written to.
    stored = spark.read.parquet(path).where(days).drop("day").checkpoint()
    fresh = fresh.select(stored.columns).checkpoint()
    inside = _within(F.col("row_hour"), hours)
    rows = stored.where(~inside).unionByName(fresh)
    _write(rows, path)
    left = rows.select(F.to_date("row_hour").alias("day")).distinct()
    emptied = stored.select(F.to_date("row_hour").alias("day")).distinct().join(left, "day", "left_anti").where("day IS NOT NULL")
    for r in emptied.collect():
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/day={r.day}")  # no rows are left to replace the old ones
    spark.catalog.refreshByPath(path)
    both = stored.where(inside).withColumn("n", F.lit(-1)).unionByName(fresh.withColumn("n", F.lit(1)))
    rows = both.groupBy(*stored.columns).agg(F.sum("n").alias("n")).where("n <> 0")
    changed = rows.groupBy(F.col("row_hour").alias("hour")).agg(
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("n", F.lit(0))).alias("rows_added")
    )
    return changed.select(F.lit(name).alias("mart"), "hour", "rows_removed", "rows_added")
