"""Named SQL views of the raw logs and of the five staged and intermediate models.

A view registered from a DataFrame keeps the file listing of the moment it was defined. These
views are SQL text instead, so every read re-resolves them and sees rows appended to the logs
since. The SQL is generated from the same constants as the DataFrame operators (white-space set,
alias patterns, key formats), and a test holds both forms equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tickertide import schemas
from tickertide.functions.keys import NULL_KEY_PART
from tickertide.functions.text import WHITESPACE, _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO, alias_pattern
from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators.staging import KEY_TIME_FORMAT

RAW_VIEWS = {
    "raw_posts": schemas.RAW_POSTS,
    "raw_comments": schemas.RAW_COMMENTS,
    "raw_candles": schemas.RAW_CANDLES,
}
MODEL_VIEWS = ("staged_posts", "staged_comments", "staged_candles", "post_mentions", "comment_mentions")


def _lit(text: str) -> str:
    """A Spark SQL string literal; every character outside printable ASCII is a \\u escape."""
    out = []
    for ch in text:
        if ch in "'\\" or not (32 <= ord(ch) < 127):
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _trim(col: str) -> str:
    return f"btrim(CAST({col} AS STRING), {_lit(WHITESPACE)})"


def _lower(expr: str) -> str:
    return f"lower(translate({expr}, {_lit(_SIMPLE_LOWER_FROM)}, {_lit(_SIMPLE_LOWER_TO)}))"


def _counts(text: str, coins: Sequence[Coin]) -> str:
    return ",\n  ".join(
        f"CAST(regexp_count({text}, {_lit(alias_pattern(c.aliases))}) AS BIGINT) AS {c.code}_mention_count"
        for c in coins
    )


def _secs(col: str) -> str:
    return f"timestamp_seconds(CAST(round({col}, 0) AS BIGINT))"


def model_sql(coins: Sequence[Coin] = DEFAULT_COINS) -> dict[str, str]:
    """SELECT statements of the five model views, over the views raw_posts, raw_comments and
    raw_candles."""
    return {
        "staged_posts": f"""
SELECT {_trim('id')} AS post_id, {_secs('created_utc')} AS post_time,
  {_trim('author')} AS post_author, {_trim('title')} AS post_title, {_trim('selftext')} AS body_text,
  {_trim('link_flair_text')} AS flair, CAST(upvote_ratio AS DOUBLE) AS upvote_ratio,
  CAST(round(score, 0) AS BIGINT) AS total_votes, CAST(round(num_comments, 0) AS BIGINT) AS num_comments
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_utc DESC NULLS LAST,
    _batch_id DESC NULLS LAST, score ASC NULLS FIRST, num_comments ASC NULLS FIRST,
    upvote_ratio ASC NULLS FIRST, title ASC NULLS FIRST, selftext ASC NULLS FIRST,
    author ASC NULLS FIRST, link_flair_text ASC NULLS FIRST) AS _rank
  FROM raw_posts
) WHERE _rank = 1""",
        "staged_comments": f"""
SELECT {_trim('id')} AS comment_id,
  {_trim("CASE WHEN startswith(link_id, 't3_') THEN substring(link_id, 4) ELSE link_id END")} AS post_id,
  {_secs('created_utc')} AS comment_time, {_trim('author')} AS comment_author,
  {_trim('body')} AS comment_text, CAST(round(ups, 0) AS BIGINT) AS num_comment_upvotes,
  {_trim('link_title')} AS post_title
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_utc ASC NULLS FIRST,
    _batch_id DESC NULLS LAST, ups ASC NULLS FIRST, body ASC NULLS FIRST, author ASC NULLS FIRST,
    link_id ASC NULLS FIRST, link_title ASC NULLS FIRST) AS _rank
  FROM raw_comments
) WHERE _rank = 1""",
        "staged_candles": f"""
SELECT md5(concat_ws('-', coalesce(CAST(symbol AS STRING), {_lit(NULL_KEY_PART)}),
    coalesce(date_format(open_time, {_lit(KEY_TIME_FORMAT)}), {_lit(NULL_KEY_PART)}))) AS crypto_id,
  {_trim('symbol')} AS symbol,
  make_timestamp(year(open_time), month(open_time), day(open_time), hour(open_time),
    minute(open_time), date_part('SECOND', open_time), 'UTC') AS open_hour,
  CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
  CAST(close AS DOUBLE) AS close
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY _batch_id DESC NULLS LAST,
    close ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST, open ASC NULLS FIRST,
    volume ASC NULLS FIRST, number_of_trades ASC NULLS FIRST) AS _rank
  FROM raw_candles
) WHERE _rank = 1""",
        "post_mentions": f"""
SELECT post_id, post_time, post_title, upvote_ratio, full_post_text,
  {_counts('full_post_text', coins)}
FROM (
  SELECT post_id, post_time, post_title, upvote_ratio,
    {_lower("concat_ws(' ', coalesce(post_title, ''), coalesce(body_text, ''))")} AS full_post_text
  FROM staged_posts
)""",
        "comment_mentions": f"""
WITH counted AS (
  SELECT comment_id, post_id, comment_time, num_comment_upvotes, full_comment_text,
    {_counts('full_comment_text', coins)}
  FROM (
    SELECT comment_id, post_id, comment_time, num_comment_upvotes,
      {_lower("coalesce(comment_text, '')")} AS full_comment_text
    FROM staged_comments
  )
)
SELECT c.comment_id, p.post_id, c.comment_time, c.num_comment_upvotes, c.full_comment_text,
  {", ".join(f"c.{x.code}_mention_count" for x in coins)}
FROM staged_posts p JOIN counted c ON p.post_id = c.post_id
UNION ALL
SELECT NULL, p.post_id, NULL, NULL, NULL, {", ".join("NULL" for _ in coins)}
FROM staged_posts p LEFT ANTI JOIN (SELECT DISTINCT post_id FROM counted) k ON p.post_id = k.post_id""",
    }


def raw_sql(spark: SparkSession, name: str, path: str | Sequence[str]) -> str:
    """SELECT statement for the raw log ``name`` at ``path`` (or several that make up the log): its
    consumed columns with their declared types.

    Files may differ in their columns: a column that a file, or every file, lacks reads as NULL.
    """
    if not isinstance(path, str):
        return " UNION ALL ".join(raw_sql(spark, name, p) for p in path)
    there = spark.read.option("mergeSchema", True).parquet(path).columns
    cols = ", ".join(
        f"CAST({f'`{f.name}`' if f.name in there else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in RAW_VIEWS[name].fields
    )
    location = path.replace("`", "``")
    return f"SELECT {cols} FROM parquet.`{location}` WITH (`mergeSchema` = 'true')"


def register_raw_views(spark: SparkSession, paths: Mapping[str, str | Sequence[str]]) -> list[str]:
    """Views raw_posts, raw_comments and raw_candles over the logs at ``paths`` (by view name)."""
    for name in RAW_VIEWS:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {raw_sql(spark, name, paths[name])}")
    return list(RAW_VIEWS)


def register_model_views(spark: SparkSession, coins: Sequence[Coin] = DEFAULT_COINS) -> list[str]:
    """The five staged and intermediate models as views over the raw-log views."""
    for name, sql in model_sql(coins).items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {sql}")
    return list(MODEL_VIEWS)
