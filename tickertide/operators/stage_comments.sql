-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH staged_comments AS (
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
)
SELECT * FROM staged_comments
