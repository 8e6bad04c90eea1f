"""Collection cycles that append to the raw logs, then rebuild the marts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions import utc_wall_time
from tickertide.lexicon import DEFAULT_COINS, TRACKED_SYMBOLS, Coin
from tickertide.operators.dedup import dedup_candles
from tickertide.operators.ingest import (
    DEFAULT_CAP,
    DEFAULT_LOOKBACK_HOURS,
    filter_symbols,
    landing_now,
    symbol_starts,
)
from tickertide.plans.collect import (
    collect_candles,
    collect_comments,
    collect_posts,
    parsed_feed,
)
from tickertide.plans.lake import RAW_TABLES, Lake
from tickertide.plans.marks import read_marks, record_marks
from tickertide.plans.models import build_models, publish_marts, publish_views, read_mart
from tickertide.session import ensure_checkpoint_dir
from tickertide.sources import (
    append_if_nonempty,
    decode_candles,
    scan_raw_candles,
    scan_raw_comments,
    scan_raw_posts,
)


def collect_all(
    spark: SparkSession,
    lake: Lake,
    listing_pages: DataFrame,
    kline_payloads: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
) -> dict[str, int]:
    """Append each feed's new records to its raw log; a feed with nothing new writes nothing.

    Resume points come from the lake's high-water marks, so the run reads the landing and the
    small marks tables, never the logs themselves. Every feed resumes from its own log only, so
    appending one feed cannot change what another collects.
    """
    posts_pages = parsed_feed(listing_pages, "posts").persist()
    comment_pages = parsed_feed(listing_pages, "comments").persist()
    batches = {
        "raw_posts": collect_posts(
            listing_pages, read_marks(spark, lake, "raw_posts"), parsed=posts_pages
        ),
        "raw_comments": collect_comments(
            listing_pages, read_marks(spark, lake, "raw_comments"), parsed=comment_pages
        ),
        "raw_candles": collect_candles(
            spark, kline_payloads, read_marks(spark, lake, "raw_candles"), symbols
        ),
    }
    appended = {}
    try:
        for log, batch in batches.items():
            batch = batch.persist()
            try:
                appended[log] = append_if_nonempty(batch, lake.raw(log))
                if appended[log]:
                    record_marks(lake, log, batch)
            finally:
                batch.unpersist()
    finally:
        posts_pages.unpersist()
        comment_pages.unpersist()
    return appended


def incremental_refresh(
    spark: SparkSession,
    lake: Lake,
    listing_pages: DataFrame,
    kline_payloads: DataFrame,
    namespace: str | None = None,
    coins: Sequence[Coin] = DEFAULT_COINS,
) -> DataFrame:
    """One full cycle: collect the landing into the raw logs, rebuild all models over the
    extended logs, replace the three marts, and return the new mention fact as published.

    Rerunning on the same landing appends the boundary records again; staging removes them, so
    the marts do not change.
    """
    collect_all(spark, lake, listing_pages, kline_payloads, [c.symbol for c in coins])
    models = build_models(
        scan_raw_posts(spark, lake.logs("raw_posts")),
        scan_raw_comments(spark, lake.logs("raw_comments")),
        scan_raw_candles(spark, lake.logs("raw_candles")),
        coins,
        input_roots=[path for t in RAW_TABLES for path in lake.logs(t)],
    )
    publish_views(spark, {t: lake.logs(t) for t in RAW_TABLES}, coins)
    with models.facts_kept():
        publish_marts(models, lake, namespace)
    return read_mart(spark, lake, "mention_fact", namespace)


def backfill_candles(
    spark: SparkSession,
    lake: Lake,
    kline_payloads: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    cap: int = DEFAULT_CAP,
    hours: int = DEFAULT_LOOKBACK_HOURS,
) -> DataFrame:
    """Repeat the capped candle collection until every tracked pair has caught up.

    Each round takes, per symbol still catching up, the ``cap`` earliest landed candles at or
    after its stored high-water mark and appends them to the raw log before the next round reads
    it. A symbol stops after a round that adds nothing later than its mark. Returns per symbol
    with a landed response: rounds that advanced, distinct open times newly stored, and the final
    high-water mark.

    The landed candles are decoded once and checkpointed to the shared folder; each round then
    reads the log afresh, so lineage never grows with the number of rounds. The loop itself only
    brings back one status row per symbol per round.
    """
    if cap < 2:
        raise ValueError("cap must be at least 2, or a round could never pass its boundary candle")
    ensure_checkpoint_dir(spark)
    log_path = lake.raw("raw_candles")
    now = landing_now(kline_payloads)
    tracked = filter_symbols(kline_payloads, symbols)
    landed = decode_candles(tracked).where(F.col("open_time") <= utc_wall_time(now))
    candidates = dedup_candles(landed).checkpoint()
    with_payload = [r["symbol"] for r in tracked.select("symbol").distinct().collect()]
    first_starts = symbol_starts(spark, read_marks(spark, lake, "raw_candles"), now, symbols, hours)
    earliest = first_starts.agg(F.min(utc_wall_time(F.col("start")))).first()[0]
    # Only stored candles at or after the earliest resume point can be collected again; the
    # literal bound lets the scan skip older row groups.
    stored_before = (
        scan_raw_candles(spark, log_path)
        .where(F.col("symbol").isin(list(symbols)) & (F.col("open_time") >= F.lit(earliest)))
        .select("symbol", "open_time")
        .distinct()
        .checkpoint()
    )
    rounds_path = lake.work(f"backfill-rounds-{uuid.uuid4().hex[:12]}")
    wrote_rounds = False
    active = [s for s in symbols if s in with_payload]
    round_no = 0
    while active:
        round_no += 1
        starts = symbol_starts(spark, read_marks(spark, lake, "raw_candles"), now, active, hours)
        w = Window.partitionBy("symbol").orderBy("open_time")
        batch = (
            candidates.join(F.broadcast(starts), "symbol")
            .where(F.col("open_time") >= utc_wall_time(F.col("start")))
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= cap)
            .select(
                *schemas.CANDLE_COLUMNS,
                (F.col("open_time") > utc_wall_time(F.col("start"))).alias("_later"),
            )
            .checkpoint()
        )
        advanced = [
            r["symbol"]
            for r in batch.groupBy("symbol").agg(F.max("_later").alias("adv")).collect()
            if r["adv"]
        ]
        if append_if_nonempty(batch.select(*schemas.CANDLE_COLUMNS), log_path):
            record_marks(lake, "raw_candles", batch)
        round_rows = batch.select("symbol", "open_time", "_later", F.lit(round_no).alias("round"))
        wrote_rounds = append_if_nonempty(round_rows, rounds_path) > 0 or wrote_rounds
        active = [s for s in active if s in advanced]
    keys = spark.createDataFrame([(s,) for s in symbols if s in with_payload], "symbol string")
    high = read_marks(spark, lake, "raw_candles").groupBy("symbol").agg(
        F.max("open_time").alias("high_water")
    )
    if wrote_rounds:
        appended = spark.read.parquet(rounds_path)
        rounds = (
            appended.where(F.col("_later"))
            .groupBy("symbol")
            .agg(F.countDistinct("round").alias("rounds"))
        )
        new = (
            appended.select("symbol", "open_time")
            .distinct()
            .join(stored_before, ["symbol", "open_time"], "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("new_candles"))
        )
    else:
        rounds = spark.createDataFrame([], "symbol string, rounds bigint")
        new = spark.createDataFrame([], "symbol string, new_candles bigint")
    return (
        keys.join(rounds, "symbol", "left")
        .join(new, "symbol", "left")
        .join(high, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
            F.coalesce("new_candles", F.lit(0)).cast("long").alias("new_candles"),
            "high_water",
        )
    )

