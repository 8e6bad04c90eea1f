"""Declared schemas for the raw logs, the landing envelopes and the listing records.

Only consumed columns are declared for the raw logs: Parquet reads just those columns, older
appended files that lack one read it as NULL, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("_batch_id", T.LongType()),
    ]
)

RAW_COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("link_title", T.StringType()),
        T.StructField("_batch_id", T.LongType()),
    ]
)

RAW_CANDLES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("_batch_id", T.LongType()),
    ]
)

# Landed listing pages: one row per fetched page of a feed.
LISTING_PAGES = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("_batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Landed candle responses: one row per requested trading pair.
KLINE_PAYLOADS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("_batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Record fields of the post feed. Nested values are declared as text: Spark keeps the JSON text of
# an object or list, and JSON null becomes NULL.
POST_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("community", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("all_awardings", T.StringType()),
        T.StructField("media", T.StringType()),
    ]
)

# Record fields of the comment feed; ``edited`` is false or an epoch number of any JSON type, so it
# is read as VARIANT and turned into the raw log's text convention on collection.
COMMENT_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("link_title", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("edited", T.VariantType()),
        T.StructField("gildings", T.StringType()),
    ]
)

# Fields of either feed that the listing walk needs.
LISTING_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("selftext", T.StringType()),
    ]
)


def listing_envelope(record: T.DataType) -> T.StructType:
    """``{"kind":..., "data": {"after": cursor, "dist": n, "children": [{"kind":..., "data": record}]}}``."""
    child = T.StructType([T.StructField("kind", T.StringType()), T.StructField("data", record)])
    data = T.StructType(
        [
            T.StructField("after", T.StringType()),
            T.StructField("dist", T.LongType()),
            T.StructField("children", T.ArrayType(child)),
        ]
    )
    return T.StructType([T.StructField("kind", T.StringType()), T.StructField("data", data)])


# Candle response body: an array of positional arrays; elements are read as text and cast.
KLINE_BODY = T.ArrayType(T.ArrayType(T.StringType()))

CANDLE_COLUMNS = [f.name for f in RAW_CANDLES.fields]
