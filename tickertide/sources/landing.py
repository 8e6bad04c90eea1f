"""Decoders for landed JSON: candle responses and forum listing pages.

Everything is parsed with ``from_json`` against declared schemas, so a payload that is an error
object, an empty array or invalid JSON yields no rows instead of failing the job, and parsing runs
in the executors, one landed row at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide import schemas
from tickertide.functions.time import from_epoch_millis

# Positions inside one candle array: open time (epoch ms), open, high, low, close, volume, close
# time, quote volume, trade count, and three unused fields.
_OPEN_MS, _OPEN, _HIGH, _LOW, _CLOSE, _VOLUME, _TRADES = 0, 1, 2, 3, 4, 5, 8

_CANDLE_FIELDS = ["open_time", "open", "high", "low", "close", "volume", "number_of_trades"]


def _candle(a: Column, i: Column) -> Column:
    # open_time and position lead the struct so that sorting the array orders candles by time,
    # then by their place in the response.
    return F.struct(
        from_epoch_millis(F.get(a, _OPEN_MS)).alias("open_time"),
        i.alias("position"),
        F.get(a, _OPEN).cast("double").alias("open"),
        F.get(a, _HIGH).cast("double").alias("high"),
        F.get(a, _LOW).cast("double").alias("low"),
        F.get(a, _CLOSE).cast("double").alias("close"),
        F.get(a, _VOLUME).cast("double").alias("volume"),
        F.get(a, _TRADES).cast("long").alias("number_of_trades"),
        F.get(a, _OPEN_MS).cast("long").alias("open_ms"),
    )


def candle_arrays(payloads: DataFrame) -> DataFrame:
    """One row per landed response with ``candles``, its decoded candles as an array of structs.

    Keeping a response's candles together lets per-response work (time filters, the per-request
    cap) run as array functions inside the row, with no shuffle.
    """
    candles = F.filter(_strict_json(F.col("body"), schemas.KLINE_BODY), lambda a: a.isNotNull())
    return payloads.select(
        "symbol", "_batch_id", "fetched_at", F.transform(candles, _candle).alias("candles")
    )


def _strict_json(text: Column, kind: T.DataType) -> Column:
    """``text`` parsed as ``kind``, or NULL unless all of it is one valid JSON value.

    The parser stops at the end of a value and ignores what follows. Inside a list, trailing text is
    an error or a second element; inside an object, a second value is an error.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), strict)
    held = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), T.StructType([T.StructField("value", kind)]), strict)
    return F.when((F.size(listed) == 1) & held["value"].isNotNull(), F.get(listed, F.lit(0)))


def explode_candles(arrays: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per candle, in the raw candle log's column order (plus ``extra`` candle fields)."""
    fields = _CANDLE_FIELDS + list(extra or [])
    exploded = arrays.select("symbol", "_batch_id", F.explode("candles").alias("c"))
    return exploded.select(
        "symbol", *[F.col(f"c.{f}").alias(f) for f in fields], "_batch_id"
    ).select("symbol", *fields, "_batch_id")


def decode_candles(payloads: DataFrame) -> DataFrame:
    """One typed row per candle of every landed response; repeats across responses are kept."""
    return explode_candles(candle_arrays(payloads))


def parse_listing(pages: DataFrame, record: T.DataType) -> DataFrame:
    """One row per landed page with its JSON parsed once: ``next_cursor`` (``data.after``) and
    ``children``, the listed records parsed as ``record`` (a struct schema, or ``StringType`` for
    their JSON text). Records and per-page facts are both derived from this frame, so a caller
    that keeps it parses each page only once."""
    env = F.from_json(F.col("body"), schemas.listing_envelope(record))
    return pages.select(
        "feed",
        "_batch_id",
        "page_no",
        "fetched_at",
        env["data"]["after"].alias("next_cursor"),
        env["data"]["children"].alias("children"),
    )


def records_of(parsed: DataFrame) -> DataFrame:
    """One row per listed record of parsed pages, with ``position`` (0-based place in the page);
    an empty page gives no rows."""
    return parsed.select(
        "feed",
        "_batch_id",
        "page_no",
        "fetched_at",
        F.posexplode("children").alias("position", "child"),
        "next_cursor",
    ).select(
        "feed",
        "_batch_id",
        "page_no",
        "fetched_at",
        "position",
        "next_cursor",
        F.col("child.data").alias("record"),
    )


def listing_records(pages: DataFrame, record: T.DataType) -> DataFrame:
    """One row per element of ``data.children`` of every landed page, with the record parsed as
    ``record`` (a struct schema, or ``StringType`` for its JSON text).

    Adds ``position`` (0-based place in the page) and ``next_cursor`` (the page's ``data.after``);
    an empty page gives no rows.
    """
    return records_of(parse_listing(pages, record))


def flatten_listing(pages: DataFrame) -> DataFrame:
    """One row per listed record with its page, position and the fields the listing walk uses."""
    recs = listing_records(pages, schemas.LISTING_RECORD)
    return recs.select(
        "feed",
        "_batch_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        "next_cursor",
        *[F.col(f"record.{f.name}").alias(f.name) for f in schemas.LISTING_RECORD.fields],
    )


def record_keys(record_text: Column) -> Column:
    """Top-level key names of a record's JSON text (keys with null values included)."""
    return F.json_object_keys(record_text)


def nested_values(records: DataFrame, text_col: str = "record") -> DataFrame:
    """One row per record and top-level field whose value is a JSON object or array, with the
    value re-serialised as JSON text (``value_json``); scalars and nulls give no row.

    Values are parsed as VARIANT, so a string such as "[removed]" is not mistaken for a list.
    """
    fields = records.select(
        "*", F.explode(F.from_json(F.col(text_col), "map<string,variant>")).alias("field", "v")
    )
    typed = fields.withColumn("value_json", F.to_json("v")).drop("v")
    return typed.where(F.substring("value_json", 1, 1).isin("{", "["))


def infer_records(records: DataFrame, text_col: str = "record") -> DataFrame:
    """A table whose columns are the union of all record keys; absent keys read as NULL.

    One distributed aggregate merges the records' schemas, whatever their number of keys. Scalar
    fields get their merged type (text if always null); nested and mixed fields stay VARIANT.
    """
    merged = records.agg(F.schema_of_variant_agg(F.parse_json(text_col))).first()[0]
    parsed = records.select(F.from_json(F.col(text_col), "map<string,variant>").alias("m"))
    if merged is None or not merged.startswith("OBJECT<"):
        return parsed.select()
    fields = T.StructType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", merged)[len("STRUCT<") : -1])
    columns = []
    for field in fields:
        value = F.col("m")[field.name]
        if isinstance(field.dataType, T.NullType):
            value = value.cast("string")
        elif not isinstance(field.dataType, T.StructType | T.ArrayType | T.VariantType):
            value = value.cast(field.dataType)
        columns.append(value.alias(field.name))
    return parsed.select(*columns)
