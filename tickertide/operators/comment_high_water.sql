-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT max(created_utc) AS max_created_utc FROM raw_comments
