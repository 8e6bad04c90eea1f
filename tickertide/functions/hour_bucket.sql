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
)
SELECT post_id, post_time, date_trunc('hour', post_time) AS hour FROM staged_posts
