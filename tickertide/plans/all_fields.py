"""Collect forum records with every field they carry, widening the raw logs as fields appear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.operators.ingest import (
    DEFAULT_LOOKBACK_HOURS,
    forum_start_seconds,
    landing_now,
    page_info,
    take_while_recent,
)
from tickertide.plans.collect import log_text
from tickertide.plans.lake import Lake
from tickertide.plans.marks import read_marks, record_marks
from tickertide.sources import append_if_nonempty, parse_listing, record_keys, records_of

FEEDS = {"raw_posts": "posts", "raw_comments": "comments"}
#: Fields that are not stored, by log.
DROPPED = {"raw_posts": ("author_cakeday",), "raw_comments": ()}


def new_records(
    listing_pages: DataFrame, feed: str, log: DataFrame, hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """The feed's records that a collection run keeps, each as its JSON text ``record``, with the
    ``_batch_id`` and ``fetched_at`` of its page. ``log`` only needs ``created_utc``."""
    parsed = parse_listing(listing_pages.where(F.col("feed") == feed), T.StringType())
    records = records_of(parsed).withColumns(
        {
            "created_utc": F.from_json("record", "created_utc double")["created_utc"],
            "start_seconds": forum_start_seconds(log, landing_now(listing_pages), hours),
        }
    )
    return take_while_recent(records, page_info(parsed)).select("_batch_id", "fetched_at", "record")


def _stored(text: Column, name: str, kind: T.DataType) -> Column:
    """A field's text as the log's type for it; text that is no such value gives NULL."""
    if isinstance(kind, T.StringType):
        return log_text(text) if name == "edited" else text
    if isinstance(kind, T.IntegralType):
        return F.coalesce(text.try_cast(kind), F.round(text.try_cast("double")).try_cast(kind))
    return text.try_cast(kind)


def widen(records: DataFrame, log: T.StructType, dropped: tuple[str, ...] = ()) -> DataFrame:
    """One column for every top-level key of ``records`` (see ``new_records``), whatever their number.

    A column that the log has keeps its type. A new one is text, with lists and objects as JSON, so
    that a field whose values change type from load to load still fits its column. JSON null gives
    NULL. Keys that differ only in case share a column. The page's ``_batch_id`` and, as
    ``_loaded_at``, ``fetched_at`` take precedence over keys of those names.
    """
    found = records.select(F.explode(record_keys(F.col("record"))).alias("key")).distinct().orderBy("key")
    own = {"_batch_id", "_loaded_at"}
    keys = [r["key"] for r in found.collect() if r["key"] not in dropped and r["key"].lower() not in own]
    known = {f.name.lower(): f for f in log}
    columns: dict[str, list[int]] = {}
    for k, key in enumerate(keys):
        columns.setdefault(key.lower(), []).append(k)
    page = [F.col("_batch_id"), F.col("fetched_at").alias("_loaded_at")]
    if not keys:
        return records.select(*page)
    values = records.select(
        "_batch_id", "fetched_at", F.json_tuple("record", *keys).alias(*[f"field_{k}" for k in range(len(keys))])
    )
    out = []
    for name, places in columns.items():
        field = known.get(name, T.StructField(keys[places[0]], T.StringType()))
        text = F.coalesce(*[F.col(f"field_{k}") for k in places])
        out.append(_stored(text, field.name, field.dataType).alias(field.name))
    return values.select(*out, *page)


def _filled(df: DataFrame) -> dict[str, int]:
    """How many values of each column are not NULL."""
    numbered = df.toDF(*[f"c{k}" for k in range(len(df.columns))])  # names may hold dots or quotes
    return dict(zip(df.columns, numbered.agg(*[F.count(c) for c in numbered.columns]).first()))


def land_all_fields(spark: SparkSession, lake: Lake, listing_pages: DataFrame) -> DataFrame:
    """Append the landing's new posts and comments to their raw logs with all their fields.

    Older files stay as they are; they read as NULL in new columns. A feed without new records
    writes nothing. Returns one row per column of each log: table_name, column_name, is_new, and
    the non-NULL values among older (filled_before) and appended rows (filled_added).
    """
    report = []
    for name, feed in FEEDS.items():
        log = spark.read.option("mergeSchema", True).parquet(lake.raw(name))
        before = _filled(log)
        records = new_records(listing_pages, feed, read_marks(spark, lake, name)).persist()
        batch = widen(records, log.schema, DROPPED[name]).persist()
        try:
            added = _filled(batch) if append_if_nonempty(batch, lake.raw(name)) else {}
            if added:
                record_marks(lake, name, batch)
        finally:
            batch.unpersist()
            records.unpersist()
        report += [(name, c, c not in before, before.get(c, 0), added.get(c, 0)) for c in {**before, **added}]
    return spark.createDataFrame(
        report, "table_name string, column_name string, is_new boolean, filled_before bigint, filled_added bigint"
    )
