-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH staged_posts AS (
  SELECT
    trim(CAST(id AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS post_id,
    make_timestamp(CAST(round(created_utc) AS BIGINT) * 1000000) AS post_time,
    trim(CAST(author AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS post_author,
    trim(CAST(title AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS post_title,
    trim(CAST(selftext AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS body_text,
    trim(CAST(link_flair_text AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS flair,
    CAST(upvote_ratio AS DOUBLE) AS upvote_ratio,
    CAST(score AS BIGINT) AS total_votes,
    CAST(num_comments AS BIGINT) AS num_comments
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY created_utc DESC NULLS LAST, _batch_id DESC NULLS LAST, score ASC NULLS FIRST,
               num_comments ASC NULLS FIRST, upvote_ratio ASC NULLS FIRST, title ASC NULLS FIRST,
               selftext ASC NULLS FIRST, author ASC NULLS FIRST, link_flair_text ASC NULLS FIRST
    ) AS rn
    FROM raw_posts
  ) WHERE rn = 1
),
staged_comments AS (
  SELECT
    trim(CAST(id AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS comment_id,
    trim(CAST(CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS post_id,
    make_timestamp(CAST(round(created_utc) AS BIGINT) * 1000000) AS comment_time,
    trim(CAST(author AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS comment_author,
    trim(CAST(body AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS comment_text,
    CAST(ups AS BIGINT) AS num_comment_upvotes,
    trim(CAST(link_title AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS post_title
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY created_utc ASC NULLS FIRST, _batch_id DESC NULLS LAST, ups ASC NULLS FIRST,
               body ASC NULLS FIRST, author ASC NULLS FIRST, link_id ASC NULLS FIRST,
               link_title ASC NULLS FIRST
    ) AS rn
    FROM raw_comments
  ) WHERE rn = 1
),
comment_text AS (
  SELECT comment_id, post_id, comment_time, num_comment_upvotes,
         lower(coalesce(comment_text, '')) AS full_comment_text
  FROM staged_comments
),
comment_mentions AS (
  SELECT c.comment_id, p.post_id, c.comment_time, c.num_comment_upvotes, c.full_comment_text,
    CAST(len(regexp_extract_all(regexp_replace(c.full_comment_text, '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:btc|bitcoin|btcusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS btc_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(c.full_comment_text, '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:eth|ethereum|ethusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS eth_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(c.full_comment_text, '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:sol|solana|solusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS sol_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(c.full_comment_text, '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:xrp|ripple|xrpusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS xrp_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(c.full_comment_text, '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:bnb|bnbusdt|binance(?:\t\t|\n\n|\f\f|\r\r|  )coin)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS bnb_mention_count
  FROM staged_posts p
  LEFT JOIN comment_text c ON p.post_id = c.post_id
)
SELECT * FROM comment_mentions WHERE comment_id IS NULL
