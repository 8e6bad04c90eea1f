"""Streams: exactly-once ingest across restarts, dedup within a delay, hourly totals."""

import os
import shutil
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.sources import decode_candles, flatten_listing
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


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_listing_stream_restarts_without_repeats(spark, tmp_path, sf001):
    pages = spark.read.schema(schemas.LISTING_PAGES).parquet(os.path.join(sf001, "listing_pages.parquet"))
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    first, second = pages.where("page_no <= 5"), pages.where("page_no > 5")
    first.write.mode("append").parquet(landing)
    run_available(ingest_listing_stream(spark, landing, target, ckpt))
    run_available(ingest_listing_stream(spark, landing, target, ckpt))  # restart, nothing new
    n_after_restart = spark.read.parquet(target).count()
    second.write.mode("append").parquet(landing)
    run_available(ingest_listing_stream(spark, landing, target, ckpt))
    got = spark.read.parquet(target).select(*flatten_listing(pages).columns)
    assert n_after_restart == flatten_listing(first).count()
    assert rowset(got) == rowset(flatten_listing(pages))


def test_candle_stream_equals_batch_decode(spark, tmp_path, sf001):
    payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(os.path.join(sf001, "kline_payloads.parquet"))
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    payloads.where(F.col("symbol") < "M").write.mode("append").parquet(landing)
    run_available(ingest_candles_stream(spark, landing, target, ckpt))
    payloads.where(F.col("symbol") >= "M").write.mode("append").parquet(landing)
    run_available(ingest_candles_stream(spark, landing, target, ckpt))
    assert rowset(spark.read.parquet(target)) == rowset(decode_candles(payloads))


POSTS = T.StructType([*schemas.RAW_POSTS, T.StructField("_loaded_at", T.TimestampType())])
COMMENTS = T.StructType([*schemas.RAW_COMMENTS, T.StructField("_loaded_at", T.TimestampType())])


def hourly(spark, folder, known, files=1):
    """Run the hourly roll-up over all that has landed under ``folder``, so many files per micro-batch."""
    streams = [read_landing_stream(spark, f"{folder}/{t}", k, max_files_per_trigger=files) for t, k in (("posts", POSTS), ("comments", COMMENTS))]
    run_available(write_hourly_mentions(mention_events(*streams, known), f"{folder}/out{files}", f"{folder}/ckpt{files}"))
    return {r["hour"]: tuple(r)[1:] for r in read_hourly_mentions(spark, f"{folder}/out{files}").collect()}


def newest_first(log, folder, parts=4):
    """Write the log as files that hold its loads from the newest to the oldest."""
    loads = [r[0] for r in log.select("_batch_id").distinct().orderBy(F.desc("_batch_id")).collect()]
    size = -(-len(loads) // parts)
    for k in range(0, len(loads), size):
        log.where(F.col("_batch_id").isin(loads[k : k + size])).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # files are taken in the order of their times, which are whole seconds


def test_hourly_totals_count_late_records_once(spark, tmp_path):
    # made-up forum rows, loaded three days apart: c3 was written on day one but arrives last, the
    # second load repeats c1, and a third has an earlier version of c2, which then counts instead
    t0, day = 1704067200.0, [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (2, 5)]
    posts = [("p1", t0 + 10, "u", "btc", "eth", None, 0.5, 1, 0, 1, day[1])]
    late = t0 + 3 * 86400 + 7200
    loads = [
        [("c1", "t3_p1", t0 + 20, "a", "btc btc", 1, "t", 1, day[0]), ("c2", "t3_p1", late, "a", "xrp", 1, "t", 1, day[0])],
        [("c1", "t3_p1", t0 + 20, "a", "btc btc", 1, "t", 2, day[0]), ("c3", "t3_p1", t0 + 60, "a", "sol", 1, "t", 2, day[1])],
        [("c2", "t3_p1", late - 3600, "a", "bnb", 1, "t", 3, day[1]), ("c4", "t3_p1", None, "a", "bnb", 1, "t", 3, day[1])],
    ]
    folder = str(tmp_path)
    spark.createDataFrame(posts, POSTS).coalesce(1).write.parquet(f"{folder}/posts")
    known = spark.createDataFrame([("p1",)], "post_id string")
    for rows in loads:
        spark.createDataFrame(rows, COMMENTS).coalesce(1).write.mode("append").parquet(f"{folder}/comments")
    got = hourly(spark, folder, known)
    assert [got[h] for h in sorted(got)] == [(3, 1, 1, 0, 0, True), (0, 0, 0, 0, 1, False)]
    assert hourly(spark, folder, known) == got  # a restart adds nothing


def test_streams_give_the_same_in_any_file_order(spark, tmp_path, data_root):
    folder, snapshot = str(tmp_path), os.path.join(data_root, "sf0.001")
    logs = {t: spark.read.schema(k).parquet(f"{snapshot}/raw_{t}.parquet") for t, k in (("posts", POSTS), ("comments", COMMENTS))}
    for name, log in logs.items():
        newest_first(log, f"{folder}/{name}")
    known = logs["posts"].select(F.col("id").alias("post_id")).distinct()
    assert hourly(spark, folder, known) == hourly(spark, folder, known, files=100)

    stream = read_landing_stream(spark, f"{folder}/comments", COMMENTS, max_files_per_trigger=1)
    stream = stream.withColumn("written", F.timestamp_seconds("created_utc"))
    run_available(write_new_records(stream, f"{folder}/new", f"{folder}/new-ckpt", ["id"], "written"))
    got = stored(spark, stream.schema, f"{folder}/new")
    assert got.select("micro_batch").distinct().count() == 4
    assert got.count() == logs["comments"].select("id").distinct().count() == got.select("id").distinct().count()


def test_streams_read_their_own_table_only(spark, tmp_path, sf001):
    from tickertide import jobs

    for name in ("listing_pages.parquet", "listing_pages.parquet.old"):
        shutil.copy(os.path.join(sf001, "listing_pages.parquet"), tmp_path / name)
    want = flatten_listing(spark.read.parquet(str(tmp_path / "listing_pages.parquet"))).count()
    assert jobs.stream_ingest_listing_job(spark, str(tmp_path)).count() == want


def test_two_candle_runs_both_write(spark, data_root):
    from tickertide import jobs

    runs = {r["run"]: r for r in jobs.append_if_nonempty_job(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert runs[1]["rows_appended"] > 0 and runs[1]["wrote"]
    # the second run collects each tracked pair's boundary candle again
    assert 0 < runs[2]["rows_appended"] < runs[1]["rows_appended"] + 1 and runs[2]["wrote"]
