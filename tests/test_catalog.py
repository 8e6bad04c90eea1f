"""Models published by name, and raw logs that gain a column for every new field."""

import json

import pytest
from pyspark.sql import functions as F

from tickertide import jobs
from tickertide.operators import quality
from tickertide.plans.all_fields import widen
from tickertide.plans.catalog import publish_catalog
from tickertide.plans.lake import Lake
from tickertide.session import new_run_dir


def test_another_session_reads_all_models_while_the_logs_grow(spark, odd):
    got = {r["model"]: r for r in jobs.shared_catalog_job(spark, odd, "forum_test", "market_test").collect()}
    built = {r["model"]: r["rows"] for r in jobs.build_models_job(spark, odd).collect()}
    assert {m: r["rows_published"] for m, r in got.items()} == built
    for r in got.values():
        assert (r["rows_after_load"] > r["rows_published"]) == (r["kind"] == "view")
    assert got["staged_posts"]["namespace"] == "forum_test" and got["staged_candles"]["namespace"] == "market_test"


def test_published_views_equal_the_models(spark, odd):
    lake = Lake(new_run_dir(spark, "test-catalog")).bootstrap(spark, odd)
    publish_catalog(spark, lake, "forum_equal", "market_equal")
    models = jobs._models(spark, odd)
    for name, namespace in (("comment_mentions", "forum_equal"), ("staged_candles", "market_equal"), ("mention_fact", "market_equal")):
        published, model = spark.newSession().table(f"{namespace}.{name}"), getattr(models, name)
        assert published.columns == model.columns
        assert sorted(map(repr, published.collect())) == sorted(map(repr, model.collect()))


def test_a_table_stored_by_the_catalog_is_not_replaced(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS market_taken")
    spark.range(3).write.saveAsTable("market_taken.price_fact")
    with pytest.raises(ValueError, match="price_fact"):
        publish_catalog(spark, Lake(new_run_dir(spark, "test-taken")), "forum_taken", "market_taken")
    assert spark.table("market_taken.price_fact").count() == 3


def test_views_are_counted_by_frames_of_as_many_rows(spark, odd):
    models = jobs._models(spark, odd)
    for name, frame in models.views_by_rows().items():
        assert frame.count() == getattr(models, name).count(), name


def test_quality_report_on_keys_equals_that_on_whole_models(spark, odd):
    models = jobs._models(spark, odd)
    whole = quality.quality_report(spark, models.as_dict()).collect()
    assert jobs.quality_report_job(spark, odd).collect() == whole


def test_all_fields_land_for_the_records_that_collection_keeps(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.land_all_fields_job(spark, odd).collect()}
    for table, collected in (("raw_posts", jobs.collect_posts_job), ("raw_comments", jobs.collect_comments_job)):
        kept = collected(spark, odd)
        filled = kept.agg(*[F.count(c).alias(c) for c in kept.columns]).first().asDict()
        assert {c: got[table, c]["filled_added"] for c in filled if (table, c) in got} == {c: n for c, n in filled.items() if (table, c) in got}
        assert got[table, "name"]["is_new"] and got[table, "name"]["filled_added"] == kept.count()
    assert ("raw_posts", "author_cakeday") not in got
    assert got["raw_posts", "permalink"]["filled_added"] == 0


def test_fields_keep_the_logs_types_and_new_ones_are_text(spark):
    # made-up records: odd key names, a null, empty values, and keys that differ only in case
    records = [
        {"id": "a", "score": 3.0, "created_utc": 20.0, "a.b `c`": "", "gone": None, "tags": [], "_batch_id": 99},
        {"id": "b", "score": "many", "created_utc": 19.5, "Tags": {"k": 1}, "author_cakeday": True},
    ]
    log = spark.createDataFrame([("x", 1, 5.0)], "id string, score bigint, created_utc double")
    kept = spark.createDataFrame([(7, None, json.dumps(r)) for r in records], "_batch_id bigint, fetched_at timestamp, record string")
    wide = widen(kept, log.schema, ("author_cakeday",))
    assert {f.name: f.dataType.simpleString() for f in wide.schema} == {
        "id": "string", "score": "bigint", "created_utc": "double", "a.b `c`": "string", "gone": "string", "Tags": "string",
        "_batch_id": "bigint", "_loaded_at": "timestamp",
    }
    first, second = sorted(wide.collect(), key=lambda r: r["id"])
    assert (first["score"], first["a.b `c`"], first["gone"], first["Tags"], first["_batch_id"]) == (3, "", None, "[]", 7)
    assert (second["score"], second["Tags"]) == (None, '{"k":1}')
