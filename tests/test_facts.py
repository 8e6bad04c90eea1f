"""Stored facts after a load: equal to facts made anew, but only the loaded records are counted."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickertide.plans.facts import facts_after_load, store_facts

# Made-up records: id, time, load, text.
OLD = [("a", 100.0, 1, "btc"), ("a", 200.0, 1, "eth"), ("b", 300.0, 1, "btc btc"), ("c", None, 1, "eth"), ("d", 9000.0, 1, "sol"), (None, 50.0, 1, "btc"), (" a", 70.0, 1, "xrp")]
NEW = [("a", 50.0, 2, "sol"), ("a", 250.0, 2, "xrp"), ("c", 400.0, 2, "btc"), ("e", 500.0, 2, "eth eth"), ("e", 500.0, 2, "eth eth"), (None, 40.0, 2, "eth"), (None, 60.0, 2, "sol")]


def log_rows(spark, log, rows):
    df = spark.createDataFrame(rows, "id string, created_utc double, _batch_id long, text string")
    if log == "raw_posts":
        return df.select("id", "created_utc", "_batch_id", F.col("text").alias("title"), F.lit("").alias("selftext"), *[F.lit(1.0).alias(c) for c in ("score", "num_comments", "upvote_ratio")])
    return df.select("id", "created_utc", "_batch_id", F.col("text").alias("body"), F.lit("x").alias("author"), F.lit("t3_p").alias("link_id"), F.lit(1.0).alias("ups"))


@pytest.mark.parametrize("log", ["raw_posts", "raw_comments"])
@pytest.mark.parametrize("loaded", [NEW, NEW[3:5], [("c", None, 3, "sol")], [("b", 300.0, 1, "a btc")], [("d", 8999.6, 2, "xrp")], []])
def test_facts_after_a_load_equal_facts_made_anew(spark, tmp_path, log, loaded):
    old, new = log_rows(spark, log, OLD), log_rows(spark, log, loaded)
    stored = store_facts(log, old, str(tmp_path / "before"))
    got = facts_after_load(log, stored, old.unionByName(new), new)
    assert Counter(got.collect()) == Counter(store_facts(log, old.unionByName(new), str(tmp_path / "anew")).collect())


def test_records_without_a_loaded_copy_are_not_counted_again(spark, tmp_path):
    old, new = log_rows(spark, "raw_comments", OLD), log_rows(spark, "raw_comments", NEW)
    stored = store_facts("raw_comments", old, str(tmp_path / "before")).withColumn("post_id", F.lit("as stored"))
    got = facts_after_load("raw_comments", stored, old.unionByName(new), new)
    assert {r.id for r in got.where("post_id = 'as stored'").collect()} == {"b", "d", " a"}


def test_the_old_log_is_only_read_for_records_loaded_again(spark, tmp_path):
    for name, rows in (("old", OLD), ("new", [("e", 500.0, 2, "eth"), ("f", None, 2, "btc")]), ("again", [("b", 990.0, 3, "eth")])):
        log_rows(spark, "raw_comments", rows).write.parquet(f"{tmp_path}/{name}")
    stored = store_facts("raw_comments", spark.read.parquet(f"{tmp_path}/old"), f"{tmp_path}/facts")

    def folders(loaded):
        whole = spark.read.parquet(f"{tmp_path}/old", f"{tmp_path}/{loaded}")
        got = facts_after_load("raw_comments", stored, whole, spark.read.parquet(f"{tmp_path}/{loaded}"))
        return {f.split("/")[-2] for f in got.inputFiles()}

    assert folders("new") == {"facts", "new"} and folders("again") == {"facts", "old", "again"}
