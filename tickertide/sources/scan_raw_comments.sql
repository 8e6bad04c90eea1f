-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, link_id, created_utc, author, body, ups, link_title, _batch_id FROM raw_comments
