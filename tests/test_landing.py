"""Landed JSON: nested values as JSON text, key inventories and the union-of-keys table."""

import json
import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import jobs, schemas
from tickertide.sources import decode_candles, infer_records, listing_records


def test_nested_values_parse_back_to_the_source(spark, sf001):
    got = jobs.stringify_nested_job(spark, sf001).collect()
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT feed, body FROM read_parquet('{os.path.join(sf001, 'listing_pages.parquet')}')"
    ).fetchall()
    want = []
    for feed, body in pages:
        for child in json.loads(body)["data"]["children"]:
            rec = child["data"]
            for k, v in rec.items():
                if isinstance(v, (dict, list)):
                    want.append((feed, rec.get("id"), k, json.dumps(v, sort_keys=True)))
    mine = sorted((r["feed"], r["id"], r["field"], json.dumps(json.loads(r["value_json"]), sort_keys=True)) for r in got)
    assert mine == sorted(want) and mine


def test_string_that_looks_like_a_list_is_not_nested(spark):
    # made-up listing page
    body = json.dumps({"data": {"after": None, "children": [{"data": {"id": "x", "selftext": "[removed]", "media": None, "all_awardings": []}}]}})
    pages = spark.createDataFrame([("posts", 1, body, 1, None)], schemas.LISTING_PAGES)
    recs = listing_records(pages, T.StringType())
    from tickertide.sources import nested_values

    got = [(r["field"], r["value_json"]) for r in nested_values(recs.select("feed", "record")).collect()]
    assert got == [("all_awardings", "[]")]


def test_infer_records_unions_all_keys(spark):
    # made-up records with drifting keys
    recs = spark.createDataFrame([('{"id": "a", "x": 1}',), ('{"id": "b", "y": {"k": true}}',), ('{"id": "c", "x": null}',)], "record string")
    table = infer_records(recs)
    assert sorted(table.columns) == ["id", "x", "y"]
    rows = {r["id"]: r for r in table.collect()}
    assert rows["a"]["x"] == 1 and rows["b"]["x"] is None and rows["c"]["x"] is None
    assert rows["b"]["y"].toPython() == {"k": True}


def test_key_inventory_counts_optional_keys(spark, sf001):
    counts = {r["field"]: r["records"] for r in jobs.infer_records_job(spark, sf001).collect()}
    n = jobs.drop_optional_job(spark, sf001).count()
    assert counts["id"] == n and 0 < counts.get("author_cakeday", 0) < n
    dropped = jobs.drop_optional_job(spark, sf001)
    assert dropped.where(F.col("fields").contains("author_cakeday")).count() == 0


def test_only_whole_valid_candle_bodies_decode(spark):
    # made-up responses: all but the first two are no valid list of lists
    candle = '[1704067200000,"1","2","0.5","1.5","9",0,"0",7,"0","0","0"]'
    bodies = [f"[{candle}]", f" [{candle},null] ", f"[{candle}] x", f"[{candle}][{candle}]", f"[{candle}],[{candle}]", f"[{candle}]}}",
              f"[{candle}]".replace('"', "'"), "[[NaN]]", "[null]", "null", "", '{"code":-7}', None]
    rows = spark.createDataFrame([("BTCUSDT", b, k, None) for k, b in enumerate(bodies)], schemas.KLINE_PAYLOADS)
    assert sorted(r["_batch_id"] for r in decode_candles(rows).collect()) == [0, 1]


def test_record_tables_have_no_key_limit(spark):
    # made-up record with more keys than any forum record has
    text = "{" + ",".join(f'"k{i}":{i}' for i in range(300)) + ',"list":[1],"none":null}'
    table = infer_records(spark.createDataFrame([(text,), ('{"k0":1.5}',)], "record string"))
    assert len(table.columns) == 302 and table.where("k1 IS NULL").count() == 1
