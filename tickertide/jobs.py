"""Published queries: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a snapshot folder holding one ``<table>.parquet`` per table: the raw logs
(raw_posts, raw_comments, raw_candles) and the landing of the next collection run
(listing_pages, kline_payloads). Each function returns a lazy DataFrame. Jobs that must write
(marts, appends, streams) write under a fresh folder inside the session's shared checkpoint
folder and return what they wrote, read back; the snapshot itself is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.functions import (
    as_instant,
    cast_numeric,
    clean_string,
    from_epoch_seconds,
    hour_bucket,
    look_back,
    search_text,
    strip_prefix,
    symbol_name,
    to_epoch_millis,
    to_epoch_seconds,
    unicode_lower,
)
from tickertide.lexicon import TRACKED_SYMBOLS
from tickertide.operators import as_known, dedup, ingest, market, mentions, quality, replies, staging
from tickertide.plans import all_fields, catalog, collect, daily_marts, models, refresh
from tickertide.plans.lake import RAW_TABLES, Lake, snapshot_table
from tickertide.session import configure, new_run_dir
from tickertide.sources import (
    append_if_nonempty,
    append_raw,
    candle_arrays,
    decode_candles,
    explode_candles,
    flatten_listing,
    listing_records,
    nested_values,
    read_table,
    record_keys,
    scan_raw,
    scan_raw_candles,
    scan_raw_comments,
    scan_raw_posts,
)
from tickertide.streaming import (
    ingest_candles_stream,
    ingest_listing_stream,
    mention_events,
    read_hourly_mentions,
    read_landing_stream,
    run_available,
    stored,
    write_hourly_mentions,
    write_new_records,
)

# ------------------------------------------------------------------ inputs


def _posts(spark: SparkSession, d: str) -> DataFrame:
    return scan_raw_posts(spark, snapshot_table(d, "raw_posts"))


def _comments(spark: SparkSession, d: str) -> DataFrame:
    return scan_raw_comments(spark, snapshot_table(d, "raw_comments"))


def _candles(spark: SparkSession, d: str) -> DataFrame:
    return scan_raw_candles(spark, snapshot_table(d, "raw_candles"))


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.schema(schemas.LISTING_PAGES).parquet(snapshot_table(d, "listing_pages"))


def _payloads(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.schema(schemas.KLINE_PAYLOADS).parquet(snapshot_table(d, "kline_payloads"))


def _models(spark: SparkSession, d: str) -> models.Models:
    return models.build_models(
        _posts(spark, d), _comments(spark, d), _candles(spark, d), input_roots=list(_raw_paths(d).values())
    )


def _raw_paths(d: str) -> dict[str, str]:
    return {t: snapshot_table(d, t) for t in RAW_TABLES}


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(new_run_dir(spark, label))


# ------------------------------------------------------------------ scans and decoders


def scan_raw_posts_job(spark: SparkSession, d: str) -> DataFrame:
    """Every raw post row with the declared types of the consumed columns."""
    configure(spark)
    return _posts(spark, d)


def scan_raw_comments_job(spark: SparkSession, d: str) -> DataFrame:
    """Every raw comment row with the declared types of the consumed columns."""
    configure(spark)
    return _comments(spark, d)


def scan_raw_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """Every raw candle row with declared types."""
    configure(spark)
    return _candles(spark, d)


def decode_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """One typed row per candle of every landed candle response."""
    configure(spark)
    return decode_candles(_payloads(spark, d))


def flatten_listing_job(spark: SparkSession, d: str) -> DataFrame:
    """One row per listed record of every landed page, with page, position and cursor."""
    configure(spark)
    return flatten_listing(_pages(spark, d))


def _post_record_texts(spark: SparkSession, d: str) -> DataFrame:
    pages = _pages(spark, d).where(F.col("feed") == "posts")
    return listing_records(pages, T.StringType())


def infer_records_job(spark: SparkSession, d: str) -> DataFrame:
    """The union of top-level keys over all landed post records, with how many records hold each."""
    configure(spark)
    keys = _post_record_texts(spark, d).select(F.explode(record_keys(F.col("record"))).alias("field"))
    return keys.groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def drop_optional_job(spark: SparkSession, d: str) -> DataFrame:
    """Per landed post record: whether it carried author_cakeday, and its fields without it."""
    configure(spark)
    recs = _post_record_texts(spark, d)
    keys = record_keys(F.col("record"))
    return recs.select(
        F.get_json_object("record", "$.id").alias("id"),
        "_batch_id",
        F.array_contains(keys, "author_cakeday").alias("had_cakeday"),
        F.array_join(F.array_sort(F.array_remove(keys, "author_cakeday")), ",").alias("fields"),
    )


def stringify_nested_job(spark: SparkSession, d: str) -> DataFrame:
    """Per landed record and nested (object or list) field: the value as JSON text."""
    configure(spark)
    recs = listing_records(_pages(spark, d), T.StringType())
    nested = nested_values(recs.select("feed", "record"))
    return nested.select(
        "feed", F.get_json_object("record", "$.id").alias("id"), "field", "value_json"
    )


# ------------------------------------------------------------------ scalar functions


def clean_string_job(spark: SparkSession, d: str) -> DataFrame:
    """Raw post titles with the 25 white-space characters stripped from both ends."""
    configure(spark)
    return _posts(spark, d).select("id", clean_string(F.col("title")).alias("title_clean"))


def cast_numeric_job(spark: SparkSession, d: str) -> DataFrame:
    """Raw post times as whole epoch seconds (halves away from zero) and typed vote columns."""
    configure(spark)
    return _posts(spark, d).select(
        "id",
        cast_numeric(F.col("created_utc"), "long").alias("seconds"),
        cast_numeric(F.col("upvote_ratio"), "double").alias("upvote_ratio"),
        cast_numeric(F.col("score"), "long").alias("score"),
    )


def strip_prefix_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw comment's post reference: its link id less one leading 't3_'."""
    configure(spark)
    return _comments(spark, d).select("id", strip_prefix(F.col("link_id")).alias("post_ref"))


def search_text_job(spark: SparkSession, d: str) -> DataFrame:
    """Each staged post's lower-cased search text (title, one space, body)."""
    configure(spark)
    sp = staging.stage_posts(_posts(spark, d))
    return sp.select(
        "post_id", search_text(F.col("post_title"), F.col("body_text")).alias("full_post_text")
    )


def count_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Whole-word coin mentions in each raw comment's lower-cased body."""
    configure(spark)
    c = _comments(spark, d)
    return c.select("id", *mentions.count_columns(unicode_lower(F.col("body"))))


def symbol_name_job(spark: SparkSession, d: str) -> DataFrame:
    """Display name of every distinct raw candle symbol (exact match; others NULL)."""
    configure(spark)
    syms = _candles(spark, d).select("symbol").distinct()
    return syms.select("symbol", symbol_name(F.col("symbol")).alias("crypto_name"))


def surrogate_key_job(spark: SparkSession, d: str) -> DataFrame:
    """Hashed candle key of every raw candle row."""
    configure(spark)
    k = _candles(spark, d)
    return k.select(
        "symbol", "open_time", staging.candle_key(F.col("symbol"), F.col("open_time")).alias("key")
    )


def from_epoch_seconds_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw comment's creation time as a UTC instant, rounded to whole seconds."""
    configure(spark)
    return _comments(spark, d).select(
        "id", from_epoch_seconds(F.col("created_utc")).alias("comment_time")
    )


def from_epoch_millis_job(spark: SparkSession, d: str) -> DataFrame:
    """Each landed candle's open time in epoch milliseconds and as a UTC wall time."""
    configure(spark)
    arrays = candle_arrays(_payloads(spark, d))
    return explode_candles(arrays, extra=["open_ms"]).select("symbol", "open_ms", "open_time")


def as_instant_job(spark: SparkSession, d: str) -> DataFrame:
    """Each raw candle's zone-less open time read as a UTC instant."""
    configure(spark)
    return _candles(spark, d).select(
        "symbol", "open_time", as_instant(F.col("open_time")).alias("open_hour")
    )


def hour_bucket_job(spark: SparkSession, d: str) -> DataFrame:
    """Each staged post's time truncated to its UTC hour."""
    configure(spark)
    sp = staging.stage_posts(_posts(spark, d))
    return sp.select("post_id", "post_time", hour_bucket(F.col("post_time")).alias("hour"))


def look_back_job(spark: SparkSession, d: str, hours: int = ingest.DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Per landing table: its landing time (greatest fetched_at) and that time less ``hours``."""
    configure(spark)
    parts = []
    for name, df in (("listing_pages", _pages(spark, d)), ("kline_payloads", _payloads(spark, d))):
        now = df.agg(F.max("fetched_at").alias("now"))
        parts.append(
            now.select(F.lit(name).alias("table_name"), "now", look_back(F.col("now"), hours).alias("start"))
        )
    return parts[0].unionByName(parts[1])


def to_epoch_millis_job(spark: SparkSession, d: str) -> DataFrame:
    """Each feed's resume point as epoch milliseconds and as epoch seconds."""
    configure(spark)
    rp = resume_points_job(spark, d)
    return rp.select(
        "feed_key",
        to_epoch_millis(F.col("start")).alias("start_ms"),
        to_epoch_seconds(F.col("start")).alias("start_seconds"),
    )


# ------------------------------------------------------------------ dedup and staging


def dedup_latest_job(spark: SparkSession, d: str) -> DataFrame:
    """The latest copy of each raw post id."""
    configure(spark)
    return dedup.dedup_latest(_posts(spark, d))


def dedup_earliest_job(spark: SparkSession, d: str) -> DataFrame:
    """The earliest copy of each raw comment id."""
    configure(spark)
    return dedup.dedup_earliest(_comments(spark, d))


def dedup_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """One copy of each raw candle per (symbol, open time), the latest load winning."""
    configure(spark)
    return dedup.dedup_candles(_candles(spark, d))


def stage_posts_job(spark: SparkSession, d: str) -> DataFrame:
    """Staged posts: deduplicated, trimmed, typed and renamed."""
    configure(spark)
    return staging.stage_posts(_posts(spark, d))


def stage_comments_job(spark: SparkSession, d: str) -> DataFrame:
    """Staged comments: deduplicated, with their post id, trimmed, typed and renamed."""
    configure(spark)
    return staging.stage_comments(_comments(spark, d))


def stage_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """Staged candles: deduplicated, keyed, with UTC open hours and prices."""
    configure(spark)
    return staging.stage_candles(_candles(spark, d))


# ------------------------------------------------------------------ mentions


def post_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Coin mention counts of every staged post's title and body."""
    configure(spark)
    return _models(spark, d).post_mentions


def comment_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Coin mention counts of every staged comment on a collected post; posts without comments
    keep an empty row."""
    configure(spark)
    return mentions.comment_mentions_from_logs(_posts(spark, d), _comments(spark, d))


def attach_comments_job(spark: SparkSession, d: str) -> DataFrame:
    """Every staged post with each of its staged comments (or once, without)."""
    configure(spark)
    return mentions.attach_comments(
        staging.stage_posts(_posts(spark, d)), mentions.staged_comments_narrow(_comments(spark, d))
    )


def _hourly(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return mentions.hourly_from_logs(_posts(spark, d), _comments(spark, d))


def hourly_post_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Post mentions of each coin summed per UTC hour."""
    configure(spark)
    return _hourly(spark, d)[0]


def hourly_comment_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Comment mentions of each coin summed per UTC hour of the comment."""
    configure(spark)
    return _hourly(spark, d)[1]


def align_hours_job(spark: SparkSession, d: str) -> DataFrame:
    """Hourly post and comment sums side by side, NULL hours kept apart."""
    configure(spark)
    return mentions.align_hours(*_hourly(spark, d))


def add_counts_job(spark: SparkSession, d: str) -> DataFrame:
    """Post plus comment mentions per aligned hour (the unordered mention fact)."""
    configure(spark)
    return mentions.total_mentions(align_hours_job(spark, d))


def order_by_hour_job(spark: SparkSession, d: str) -> DataFrame:
    """The mention fact in hour order, NULL hours first (not written)."""
    configure(spark)
    return mentions.mention_fact_from_logs(_posts(spark, d), _comments(spark, d))


def late_rows_job(spark: SparkSession, d: str) -> DataFrame:
    """Per load of the raw post and comment logs: rows, and rows older than the log's high-water
    mark before that load (what a resume-from-newest collector skips)."""
    configure(spark)
    return quality.late_rows(_posts(spark, d), "raw_posts").unionByName(
        quality.late_rows(_comments(spark, d), "raw_comments")
    )


def check_unique_job(spark: SparkSession, d: str) -> DataFrame:
    """Staged post ids occurring more than once."""
    configure(spark)
    return quality.check_unique(staging.stage_posts(_posts(spark, d)), "post_id")


def check_not_null_job(spark: SparkSession, d: str) -> DataFrame:
    """Comment-mention rows without a comment id (posts without comments)."""
    configure(spark)
    rows = mentions.comment_mentions_from_logs(_posts(spark, d), _comments(spark, d))
    return quality.check_not_null(rows, "comment_id")


# ------------------------------------------------------------------ marts


def _publish_one(spark: SparkSession, d: str, name: str) -> DataFrame:
    lake = _lake(spark, name.replace("_", "-"))
    m = _models(spark, d)
    models.publish_marts_named(m, lake, [name])
    return models.read_mart(spark, lake, name)


def mention_fact_job(spark: SparkSession, d: str) -> DataFrame:
    """Hourly coin mentions in posts and comments; written as the mention fact table (replacing
    any earlier one) and returned as published, ordered by hour with NULL first."""
    configure(spark)
    return _publish_one(spark, d, "mention_fact")


def price_fact_job(spark: SparkSession, d: str) -> DataFrame:
    """One price row per deduplicated candle; written as the price fact table and read back."""
    configure(spark)
    return _publish_one(spark, d, "price_fact")


def coin_dimension_job(spark: SparkSession, d: str) -> DataFrame:
    """Display names of the deduplicated candle keys; written as the dimension and read back."""
    configure(spark)
    return _publish_one(spark, d, "coin_dimension")


def quality_report_job(spark: SparkSession, d: str) -> DataFrame:
    """The seventeen declared rules evaluated on the eight models.

    The rules read every model, so the columns they check are kept for the run and the seventeen
    result rows are returned once evaluated.
    """
    configure(spark)
    m = _models(spark, d)
    with m.keys_kept() as checked:
        rows = quality.quality_report(spark, checked).collect()
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)


def build_models_job(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild all eight models (five views, three replaced tables); row count per model."""
    configure(spark)
    return models.build_and_publish(spark, _raw_paths(d), _lake(spark, "build"))


def publish_views_job(spark: SparkSession, d: str) -> DataFrame:
    """Register the five staged and intermediate models as views; row count read through each."""
    configure(spark)
    names = models.publish_views(spark, _raw_paths(d))
    return models.row_counts({n: spark.table(n) for n in names}, label="view_name")


def publish_marts_job(spark: SparkSession, d: str, namespace: str | None = None) -> DataFrame:
    """Replace the three marts in ``namespace`` twice in a row; row counts read back after."""
    configure(spark)
    lake = _lake(spark, "marts")
    m = _models(spark, d)
    with m.facts_kept():
        models.publish_marts(m, lake, namespace)
        models.publish_marts(m, lake, namespace)
    counts = models.row_counts(
        {n: read_table(spark, lake.table(n, namespace)) for n in models.MART_NAMES}, label="table_name"
    )
    return counts.select(F.lit(lake.namespace(namespace)).alias("namespace"), "table_name", "rows")


# ------------------------------------------------------------------ collection


def resume_points_job(spark: SparkSession, d: str) -> DataFrame:
    """Where each feed's next collection starts, and whether that came from the log."""
    configure(spark)
    return ingest.resume_points(
        spark,
        _posts(spark, d),
        _comments(spark, d),
        _candles(spark, d),
        _pages(spark, d),
        _payloads(spark, d),
    )


def post_high_water_job(spark: SparkSession, d: str) -> DataFrame:
    """Newest stored post creation time."""
    configure(spark)
    return ingest.feed_high_water(_posts(spark, d))


def comment_high_water_job(spark: SparkSession, d: str) -> DataFrame:
    """Newest stored comment creation time."""
    configure(spark)
    return ingest.feed_high_water(_comments(spark, d))


def candle_high_water_job(spark: SparkSession, d: str) -> DataFrame:
    """Newest stored candle open time per raw symbol."""
    configure(spark)
    return ingest.candle_high_water(_candles(spark, d))


def filter_symbols_job(spark: SparkSession, d: str) -> DataFrame:
    """Landed candles of the five tracked pairs."""
    configure(spark)
    return decode_candles(ingest.filter_symbols(_payloads(spark, d)))


def select_new_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """Landed candles of the tracked pairs from each resume point through the landing time."""
    configure(spark)
    payloads = _payloads(spark, d)
    now = ingest.landing_now(payloads)
    starts = ingest.symbol_starts(spark, _candles(spark, d), now)
    arrays = candle_arrays(ingest.filter_symbols(payloads))
    return explode_candles(ingest.select_new_candles(arrays, starts, now))


def cap_per_symbol_job(spark: SparkSession, d: str, n: int = ingest.DEFAULT_CAP) -> DataFrame:
    """At most ``n`` earliest candles per landed response."""
    configure(spark)
    return explode_candles(ingest.cap_per_symbol(candle_arrays(_payloads(spark, d)), n))


def union_batches_job(spark: SparkSession, d: str, n: int = ingest.DEFAULT_CAP) -> DataFrame:
    """The capped batches of the tracked pairs and of every other landed pair, concatenated."""
    configure(spark)
    arrays = candle_arrays(_payloads(spark, d))
    tracked = F.col("symbol").isin(list(TRACKED_SYMBOLS))
    per_group = [
        explode_candles(ingest.cap_per_symbol(arrays.where(cond), n))
        for cond in (tracked, ~tracked | F.col("symbol").isNull())
    ]
    return ingest.union_batches(*per_group)


def take_while_recent_job(spark: SparkSession, d: str) -> DataFrame:
    """Landed listing records kept by the newest-first walk down to each feed's resume point."""
    configure(spark)
    pages = _pages(spark, d)
    now = ingest.landing_now(pages)
    starts = ingest.feed_starts(spark, {"posts": _posts(spark, d), "comments": _comments(spark, d)}, now)
    recs = flatten_listing(pages).join(F.broadcast(starts), "feed")
    kept = ingest.take_while_recent(recs, ingest.page_summary(pages))
    return kept.select("feed", "_batch_id", "page_no", "position", "id", "created_utc")


def collect_posts_job(spark: SparkSession, d: str) -> DataFrame:
    """The post records one collection run appends to the raw post log."""
    configure(spark)
    return collect.collect_posts(_pages(spark, d), _posts(spark, d))


def collect_comments_job(spark: SparkSession, d: str) -> DataFrame:
    """The comment records one collection run appends to the raw comment log."""
    configure(spark)
    return collect.collect_comments(_pages(spark, d), _comments(spark, d))


def collect_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """The candles one collection run appends to the raw candle log."""
    configure(spark)
    return collect.collect_candles(spark, _payloads(spark, d), _candles(spark, d))


def append_raw_job(spark: SparkSession, d: str) -> DataFrame:
    """Append the collected posts to a copy of the raw post log; counts before, added, after."""
    configure(spark)
    lake = _lake(spark, "append").bootstrap(spark, d, ["raw_posts"])
    path = lake.raw("raw_posts")
    before = scan_raw_posts(spark, path).count()
    added = append_raw(collect.collect_posts(_pages(spark, d), scan_raw_posts(spark, path)), path)
    after = scan_raw_posts(spark, path).agg(F.count(F.lit(1)).alias("rows_after"))
    return after.select(
        F.lit("raw_posts").alias("table_name"),
        F.lit(before).cast("long").alias("rows_before"),
        F.lit(added).cast("long").alias("rows_appended"),
        "rows_after",
    )


def append_if_nonempty_job(spark: SparkSession, d: str) -> DataFrame:
    """Collect candles twice against one landing into a copy of the candle log, each run
    appending only when it found candles; one row per run."""
    configure(spark)
    lake = _lake(spark, "append-candles").bootstrap(spark, d, ["raw_candles"])
    path = lake.raw("raw_candles")
    runs = []
    for run in (1, 2):
        batch = collect.collect_candles(spark, _payloads(spark, d), scan_raw_candles(spark, path))
        runs.append((run, append_if_nonempty(batch, path)))
    report = spark.createDataFrame(runs, "run int, rows_appended bigint")
    return report.select("run", "rows_appended", (F.col("rows_appended") > 0).alias("wrote"))


def incremental_refresh_job(spark: SparkSession, d: str) -> DataFrame:
    """One collection cycle that extends the raw logs, then the rebuilt mention fact."""
    configure(spark)
    lake = _lake(spark, "refresh").attach(spark, d)
    return refresh.incremental_refresh(spark, lake, _pages(spark, d), _payloads(spark, d))


def refresh_marts_job(spark: SparkSession, d: str) -> DataFrame:
    """The marts after one collection run, recomputed for the hours it touched; per mart and hour, the rows replaced."""
    configure(spark)
    lake = _lake(spark, "refresh-marts").attach(spark, d)
    daily_marts.publish(spark, lake)
    return daily_marts.refresh(spark, lake, _pages(spark, d), _payloads(spark, d))


def land_all_fields_job(spark: SparkSession, d: str) -> DataFrame:
    """New posts and comments appended to copies of their logs with every field they carry."""
    configure(spark)
    lake = _lake(spark, "fields").bootstrap(spark, d, list(all_fields.FEEDS))
    return all_fields.land_all_fields(spark, lake, _pages(spark, d))


def shared_catalog_job(
    spark: SparkSession, d: str, forum_namespace: str = "forum_data", market_namespace: str = "crypto_data"
) -> DataFrame:
    """All eight models published by name; their rows as another session reads them, before and
    after one collection run extends the logs."""
    configure(spark)
    lake = _lake(spark, "catalog").bootstrap(spark, d)
    published = catalog.publish_catalog(spark, lake, forum_namespace, market_namespace)
    reader = configure(spark.newSession())

    def rows() -> dict[str, int]:
        named = {m: reader.table(f"`{namespace}`.{m}") for m, (namespace, _) in published.items()}
        return {r["model"]: r["rows"] for r in models.row_counts(named).collect()}

    before = rows()
    refresh.collect_all(spark, lake, _pages(spark, d), _payloads(spark, d))
    after = rows()
    return spark.createDataFrame(
        [(namespace, m, kind, before[m], after[m]) for m, (namespace, kind) in published.items()],
        "namespace string, model string, kind string, rows_published bigint, rows_after_load bigint",
    )


def backfill_candles_job(spark: SparkSession, d: str, cap: int = ingest.DEFAULT_CAP) -> DataFrame:
    """Capped candle collection repeated over a copy of the candle log until caught up."""
    configure(spark)
    lake = _lake(spark, "backfill").bootstrap(spark, d, ["raw_candles"])
    return refresh.backfill_candles(spark, lake, _payloads(spark, d), cap=cap)


# ------------------------------------------------------------------ streams


def _glob(d: str, name: str) -> tuple[str, str]:
    # A snapshot table may be a single file; streaming sources need a folder or a glob, so the
    # table is streamed through a glob that matches its own name only.
    path = snapshot_table(d, name)
    return f"{path[:-1]}[{path[-1]}]", d.rstrip("/")


def stream_ingest_listing_job(spark: SparkSession, d: str) -> DataFrame:
    """Stream the landed pages into a raw record log (available-now), then read the log back."""
    configure(spark)
    lake = _lake(spark, "stream-listing")
    landing, base = _glob(d, "listing_pages")
    target = lake.raw("listing_records")
    run_available(ingest_listing_stream(spark, landing, target, lake.work("listing-ckpt"), base))
    return spark.read.parquet(target)


def stream_ingest_candles_job(spark: SparkSession, d: str) -> DataFrame:
    """Stream the landed candle responses into a raw candle log, then read the log back."""
    configure(spark)
    lake = _lake(spark, "stream-candles")
    landing, base = _glob(d, "kline_payloads")
    target = lake.raw("raw_candles")
    run_available(ingest_candles_stream(spark, landing, target, lake.work("candles-ckpt"), base))
    return spark.read.parquet(target)


# Bounds what one micro-batch of the forum streams reads, also on the first run over a long log.
FILES_PER_TRIGGER = 64


def _forum_stream(spark: SparkSession, d: str, name: str) -> DataFrame:
    landing, base = _glob(d, name)
    schema = schemas.RAW_POSTS if name == "raw_posts" else schemas.RAW_COMMENTS
    schema = T.StructType([*schema, T.StructField("_loaded_at", T.TimestampType())])
    return read_landing_stream(spark, landing, schema, base, max_files_per_trigger=FILES_PER_TRIGGER)


def stream_dedup_comments_job(spark: SparkSession, d: str, delay: str = "24 hours") -> DataFrame:
    """Stream the raw comment log, dropping comments that were stored before; their times may differ by ``delay``."""
    configure(spark)
    lake = _lake(spark, "stream-dedup")
    stream = _forum_stream(spark, d, "raw_comments").withColumn("comment_time", from_epoch_seconds(F.col("created_utc")))
    out = lake.raw("comments_dedup")
    run_available(write_new_records(stream, out, lake.work("dedup-ckpt"), ["id"], "comment_time", delay))
    return stored(spark, stream.schema, out).select(*stream.columns)


def stream_hourly_mentions_job(spark: SparkSession, d: str, delay: str = "24 hours") -> DataFrame:
    """Hourly mention totals kept up to date by streams of raw posts and comments, and which hours are closed."""
    configure(spark)
    lake = _lake(spark, "stream-mentions")
    # The stream-static join reads the known post ids on every micro-batch, so they are written
    # once as a narrow table instead of re-deduplicating the post log each time.
    known_path = lake.table("known_post_ids")
    staging.stage_posts(_posts(spark, d)).select("post_id").distinct().write.parquet(known_path)
    known = spark.read.parquet(known_path)
    events = mention_events(_forum_stream(spark, d, "raw_posts"), _forum_stream(spark, d, "raw_comments"), known)
    out = lake.table("stream_mention_fact")
    run_available(write_hourly_mentions(events, out, lake.work("mentions-ckpt"), delay))
    return mentions.order_by_hour(read_hourly_mentions(spark, out, delay))


# ------------------------------------------------------------------ mentions and prices


def mention_price_hourly_job(spark: SparkSession, d: str) -> DataFrame:
    """Each coin's hourly mentions beside the close price of its trading pair in that hour."""
    configure(spark)
    return market.mention_price_hourly(_models(spark, d).mention_fact, _candles(spark, d))


def mention_spikes_job(spark: SparkSession, d: str) -> DataFrame:
    """Hours in which a coin is mentioned far more than in the week before, with its price then and a day later."""
    configure(spark)
    return market.mention_spikes(_models(spark, d).mention_fact, _candles(spark, d))


def spike_backtest_job(spark: SparkSession, d: str, delay: int = 6, hold: int = 24, fee: float = 0.001) -> DataFrame:
    """Trade by trade, what buying each coin after its mention spikes would have gained after fees."""
    configure(spark)
    candles = _candles(spark, d)
    spikes = market.mention_spikes(_models(spark, d).mention_fact, candles)
    return market.spike_backtest(spikes, market.hourly_closes(candles), delay, hold, fee)


def mentions_as_known_job(spark: SparkSession, d: str) -> DataFrame:
    """Hourly mention totals as they stood after each load, for tests on what was known at the time."""
    configure(spark)
    loaded = T.StructField("_loaded_at", T.TimestampType())
    posts, comments = (
        scan_raw(spark, snapshot_table(d, name), T.StructType([*schema, loaded]))
        for name, schema in (("raw_posts", schemas.RAW_POSTS), ("raw_comments", schemas.RAW_COMMENTS))
    )
    return as_known.mentions_as_known(posts, comments)


def mention_forecast_job(spark: SparkSession, d: str, days: int = 14, history: int = 28) -> DataFrame:
    """Each coin's hourly mentions over the last two weeks, beside what was forecast at the start of each day."""
    configure(spark)
    return market.mention_forecast(_models(spark, d).mention_fact, days=days, history=history)


def implied_mentions_job(spark: SparkSession, d: str) -> DataFrame:
    """Hourly comments about each coin, counting replies that name none by the coin they answer to."""
    configure(spark)
    answered = T.StructType([*schemas.RAW_COMMENTS, T.StructField("parent_id", T.StringType())])
    return replies.implied_mentions(_posts(spark, d), scan_raw(spark, snapshot_table(d, "raw_comments"), answered))


def mention_price_lags_job(spark: SparkSession, d: str) -> DataFrame:
    """How each coin's mentions correlate with its price moves up to a day earlier or later."""
    configure(spark)
    return market.mention_price_lags(_models(spark, d).mention_fact, _candles(spark, d))


def trending_threads_job(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The ``k`` threads in which each coin is mentioned most on each day."""
    configure(spark)
    m = _models(spark, d)
    return market.trending_threads(m.staged_posts, m.post_mentions, m.comment_mentions, k)


def bull_bear_hourly_job(spark: SparkSession, d: str) -> DataFrame:
    """Per coin and hour: the texts that mention it, and how many of them sound bullish or bearish."""
    configure(spark)
    m = _models(spark, d)
    return market.bull_bear_hourly(m.post_mentions, m.comment_mentions)


def daily_coin_summary_job(spark: SparkSession, d: str) -> DataFrame:
    """Per coin and day: the day's candle, traded volume, mentions and the number of their authors."""
    configure(spark)
    m = _models(spark, d).with_staged_copies()
    return market.daily_coin_summary(m.staged_posts, m.staged_comments, m.mention_fact, _candles(spark, d))
