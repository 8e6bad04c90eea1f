-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, make_timestamp(CAST(round(created_utc) AS BIGINT) * 1000000) AS comment_time FROM raw_comments
