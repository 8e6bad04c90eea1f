"""Hourly coin mentions maintained on streams of posts and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions import (
    clean_string,
    from_epoch_seconds,
    search_text,
    strip_prefix,
    unicode_lower,
)
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators.dedup import keep_first
from tickertide.operators.mentions import count_columns
from tickertide.streaming.memory import prepare, store, stored, stored_near


def mention_events(
    raw_posts: DataFrame, raw_comments: DataFrame, known_post_ids: DataFrame, coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Stream of mention counts, one row for every copy of a post and of a comment on a known post.

    Comments are kept only when their post id is among ``known_post_ids`` (a static table, joined
    stream to static as a left semi join). ``precedence`` orders the copies of a record as the batch
    tables do: the latest version of a post and the earliest of a comment come first.
    """

    def event(kind: str, log: DataFrame, text: str, sign: int) -> DataFrame:
        return log.select(
            F.lit(kind).alias("kind"), "id", "_loaded_at", "_batch_id",
            from_epoch_seconds(F.col("created_utc")).alias("event_time"),
            (sign * F.col("created_utc")).alias("precedence"), *count_columns(F.col(text), coins),
        )

    posts = raw_posts.withColumn("text", search_text(clean_string(F.col("title")), clean_string(F.col("selftext"))))
    comments = raw_comments.withColumns({
        "post_id": clean_string(strip_prefix(F.col("link_id"))),
        "text": unicode_lower(F.coalesce(clean_string(F.col("body")), F.lit(""))),
    })
    comments = comments.join(known_post_ids.select("post_id").distinct(), "post_id", "left_semi")
    return event("post", posts, "text", -1).unionByName(event("comment", comments, "text", 1))


def write_hourly_mentions(
    events: DataFrame, target: str, checkpoint: str, delay: str = "24 hours", coins: Sequence[Coin] = DEFAULT_COINS
) -> StreamingQuery:
    """Keep the hourly sums under ``target`` up to date, and stop when all that has landed is in.

    Every record counts once, by the copy that takes precedence. When a better copy arrives after
    a worse one, an entry takes the old counts back and another adds the new ones, so the sums don't
    depend on the order in which files arrive. Times of a record's copies may differ by ``delay``.
    Records without a time are left out.
    """
    counts = [f"{c.code}_mention_count" for c in coins]
    names = ["kind", "id", "_batch_id", "event_time", "precedence", *counts]
    schema = events.select(*names, F.lit(1).alias("sign")).schema
    entries, hours, loads = (f"{target}/{name}" for name in ("entries", "hours", "loads"))
    prepare(events.sparkSession, schema, entries)
    best = [F.col("precedence"), F.col("_batch_id").desc(), *map(F.col, counts)]

    def rank(side: str):
        return F.struct(F.col(f"{side}.precedence"), -F.col(f"{side}._batch_id"), *[F.col(f"{side}.{c}") for c in counts])

    def row(side: str, sign: int):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in names], F.lit(sign).alias("sign"))

    def add(batch: DataFrame, micro_batch: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        try:
            batch.groupBy("kind").agg(F.max("_loaded_at").alias("loaded")).write.mode("overwrite").parquet(f"{loads}/micro_batch={micro_batch}")
            timed = batch.where(F.col("event_time").isNotNull())
            known = stored_near(timed, schema, entries, micro_batch, "event_time", delay).where("sign = 1")
            new, old = keep_first(timed, ["kind", "id"], best).alias("new"), keep_first(known, ["kind", "id"], best).alias("old")
            same = (F.col("new.kind") == F.col("old.kind")) & (F.col("new.id") == F.col("old.id"))
            better = new.join(old, same, "left").where(F.col("old.id").isNull() | (rank("new") < rank("old")))
            changes = F.when(F.col("old.id").isNull(), F.array(row("new", 1))).otherwise(F.array(row("new", 1), row("old", -1)))
            store(better.select(F.inline(changes)), entries, micro_batch, "event_time")
        finally:
            batch.unpersist()
        added = stored(spark, schema, entries).where(F.col("micro_batch") == micro_batch)
        sums = [F.sum(F.col("sign") * F.col(c)).alias(c) for c in counts]
        hourly = added.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(F.sum("sign").alias("records"), *sums)
        hourly.write.mode("overwrite").parquet(f"{hours}/micro_batch={micro_batch}")

    return events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_hourly_mentions(
    spark: SparkSession, target: str, delay: str = "24 hours", coins: Sequence[Coin] = DEFAULT_COINS
) -> DataFrame:
    """Mention totals per hour over all micro-batches so far, and whether the hour is ``closed``.

    An hour closes once every feed has been loaded to ``delay`` after its end. Records of a closed
    hour that arrive later still count.
    """
    totals = [F.sum(f"{c.code}_mention_count").alias(f"total_{c.code}_mentions") for c in coins]
    sums = spark.read.parquet(f"{target}/hours").groupBy("hour").agg(F.sum("records").alias("records"), *totals)
    feeds = spark.read.parquet(f"{target}/loads").groupBy("kind").agg(F.max("loaded").alias("loaded"))
    loaded = feeds.agg(F.min("loaded")).first()[0]
    closed = F.col("hour") + F.expr(f"INTERVAL 1 hour + INTERVAL {delay}") <= F.lit(loaded)
    return sums.where("records > 0").drop("records").withColumn("closed", closed)
