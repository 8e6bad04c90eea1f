-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, link_id, created_utc, author, body, ups, link_title, _batch_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY created_utc ASC NULLS FIRST, _batch_id DESC NULLS LAST, ups ASC NULLS FIRST,
             body ASC NULLS FIRST, author ASC NULLS FIRST, link_id ASC NULLS FIRST, link_title ASC NULLS FIRST
  ) AS rn FROM raw_comments
) WHERE rn = 1
