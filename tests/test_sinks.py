"""Appends, whole-table replacement, views and the collection cycle on a private lake."""

import os

import pytest
from pyspark.sql import functions as F

from tickertide.plans import refresh
from tickertide.plans.lake import Lake
from tickertide.plans.models import build_models, publish_marts, publish_views, read_mart
from tickertide.sources import append_if_nonempty, append_raw, publish_table, scan_raw_posts
from tickertide import schemas


def test_append_if_nonempty_writes_nothing_for_empty(spark, tmp_path):
    target = str(tmp_path / "log")
    empty = spark.createDataFrame([], schemas.RAW_CANDLES)
    assert append_if_nonempty(empty, target) == 0
    assert not os.path.exists(target)


def test_append_keeps_rows_and_new_columns(spark, tmp_path):
    target = str(tmp_path / "log")
    append_raw(spark.createDataFrame([("a", 1.0, 1)], "id string, created_utc double, _batch_id bigint"), target)
    n = append_raw(spark.createDataFrame([("b", 2.0, "x", 2)], "id string, created_utc double, media string, _batch_id bigint"), target)
    assert n == 1
    back = spark.read.option("mergeSchema", True).parquet(target)
    assert back.count() == 2 and back.where(F.col("media").isNull()).count() == 1
    assert scan_raw_posts(spark, target).count() == 2


def test_publish_replaces_and_refuses_its_own_input(spark, tmp_path):
    target = str(tmp_path / "mart")
    publish_table(spark.range(5), target)
    publish_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3
    with pytest.raises(ValueError):
        publish_table(spark.read.parquet(target), target)


def test_views_see_appended_rows(spark, tmp_path, sf001):
    lake = Lake(str(tmp_path / "lake")).bootstrap(spark, sf001, ["raw_posts"])
    path = lake.raw("raw_posts")
    publish_views(spark, {"raw_posts": path, "raw_comments": os.path.join(sf001, "raw_comments.parquet"), "raw_candles": os.path.join(sf001, "raw_candles.parquet")})
    before = spark.table("staged_posts").count()
    extra = spark.createDataFrame([("brand-new", 1.0, "u", "t", None, None, 0.5, 1, 0, 99)], schemas.RAW_POSTS)
    append_raw(extra, path)
    assert spark.table("staged_posts").count() == before + 1


def test_marts_in_a_namespace(spark, tmp_path, sf001):
    lake = Lake(str(tmp_path / "lake"))
    p = scan_raw_posts(spark, os.path.join(sf001, "raw_posts.parquet"))
    m = build_models(p, spark.createDataFrame([], schemas.RAW_COMMENTS), spark.createDataFrame([], schemas.RAW_CANDLES))
    publish_marts(m, lake, "analytics")
    publish_marts(m, lake, "analytics")
    assert read_mart(spark, lake, "mention_fact", "analytics").count() == m.mention_fact.count()
    assert os.path.isdir(lake.table("price_fact", "analytics"))


def test_refresh_twice_changes_no_mart(spark, tmp_path, data_root):
    snap = os.path.join(data_root, "sf0.001")
    lake = Lake(str(tmp_path / "lake")).bootstrap(spark, snap)
    pages = spark.read.schema(schemas.LISTING_PAGES).parquet(os.path.join(snap, "listing_pages.parquet"))
    payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(os.path.join(snap, "kline_payloads.parquet"))
    first = [tuple(r) for r in refresh.incremental_refresh(spark, lake, pages, payloads).collect()]
    prices = sorted(tuple(r) for r in read_mart(spark, lake, "price_fact").collect())
    second = [tuple(r) for r in refresh.incremental_refresh(spark, lake, pages, payloads).collect()]
    assert first == second
    assert sorted(tuple(r) for r in read_mart(spark, lake, "price_fact").collect()) == prices


def test_backfill_reaches_latest_candle(spark, tmp_path, data_root):
    snap = os.path.join(data_root, "sf0.01")
    payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(os.path.join(snap, "kline_payloads.parquet"))
    small = refresh.backfill_candles(spark, Lake(str(tmp_path / "a")).bootstrap(spark, snap, ["raw_candles"]), payloads, cap=4)
    large = refresh.backfill_candles(spark, Lake(str(tmp_path / "b")).bootstrap(spark, snap, ["raw_candles"]), payloads, cap=1000)
    s = {r["symbol"]: r for r in small.collect()}
    big = {r["symbol"]: r for r in large.collect()}
    assert set(s) == set(big) and s
    for sym in s:
        assert s[sym]["high_water"] == big[sym]["high_water"]
        assert s[sym]["new_candles"] == big[sym]["new_candles"]
        assert s[sym]["rounds"] >= big[sym]["rounds"]


def test_sql_views_equal_dataframe_models(spark, odd):
    paths = {t: os.path.join(odd, f"{t}.parquet") for t in ("raw_posts", "raw_comments", "raw_candles")}
    names = publish_views(spark, paths)
    m = build_models(
        scan_raw_posts(spark, paths["raw_posts"]),
        spark.read.schema(schemas.RAW_COMMENTS).parquet(paths["raw_comments"]),
        spark.read.schema(schemas.RAW_CANDLES).parquet(paths["raw_candles"]),
    )
    for name in names:
        view, model = spark.table(name), getattr(m, name)
        assert view.columns == model.columns
        assert view.exceptAll(model).count() == 0 and model.exceptAll(view).count() == 0, name


def test_refresh_equals_mention_fact_over_extended_logs(spark, tmp_path, data_root):
    from tickertide.operators import mentions, staging
    from tickertide.plans import collect
    from tickertide.sources import scan_raw_comments

    snap = os.path.join(data_root, "sf0.01")
    pages = spark.read.schema(schemas.LISTING_PAGES).parquet(os.path.join(snap, "listing_pages.parquet"))
    payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(os.path.join(snap, "kline_payloads.parquet"))
    raw_p = scan_raw_posts(spark, os.path.join(snap, "raw_posts.parquet"))
    raw_c = scan_raw_comments(spark, os.path.join(snap, "raw_comments.parquet"))
    new_p = collect.collect_posts(pages, raw_p).select(*raw_p.columns)
    new_c = collect.collect_comments(pages, raw_c).select(*raw_c.columns)
    assert new_p.count() > 0 and new_c.count() > 0
    want = mentions.mention_fact(
        staging.stage_posts(raw_p.unionByName(new_p)), staging.stage_comments(raw_c.unionByName(new_c))
    )
    lake = Lake(str(tmp_path / "lake")).bootstrap(spark, snap)
    got = refresh.incremental_refresh(spark, lake, pages, payloads)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_publish_refuses_known_input_roots(spark, tmp_path):
    root = str(tmp_path / "lake")
    publish_table(spark.range(2), root + "/raw/x")
    with pytest.raises(ValueError):
        publish_table(spark.range(2), root + "/raw/x", input_roots=[root + "/raw/x"])
    with pytest.raises(ValueError):
        publish_table(spark.range(2), root + "/raw", input_roots=["file://" + root + "/raw/x"])
    publish_table(spark.range(2), root + "/marts/y", input_roots=[root + "/raw/x"])


def test_namespace_cannot_take_lake_folders(tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    for bad in ("raw", "_marks", "_work", "a/b"):
        with pytest.raises(ValueError):
            lake.table("price_fact", bad)
    assert lake.table("price_fact").endswith("/marts/price_fact")


def test_views_read_files_that_lack_columns(spark, tmp_path, sf001):
    wide = spark.read.parquet(os.path.join(sf001, "raw_comments.parquet"))
    for k, parts in enumerate(([wide.drop("link_title"), wide], [wide, wide.drop("link_title")], [wide.drop("link_title")])):
        path = str(tmp_path / f"log{k}")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(path)
        publish_views(spark, {"raw_comments": path, **{t: os.path.join(sf001, f"{t}.parquet") for t in ("raw_posts", "raw_candles")}})
        assert spark.table("staged_comments").count() == wide.select("id").distinct().count()


def test_large_text_is_appended_by_several_tasks(spark, tmp_path):
    target = str(tmp_path / "log")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        append_raw(spark.range(400).select("id", F.expr("array_join(transform(sequence(1, 200), x -> sha2(string(id * 1000 + x), 512)), ' ')").alias("body")).coalesce(1), target)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert sum(f.endswith(".parquet") for f in os.listdir(target)) > 1
    assert spark.read.parquet(target).count() == 400
