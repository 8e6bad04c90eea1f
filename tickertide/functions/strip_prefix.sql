-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, CASE WHEN starts_with(link_id, 't3_') THEN substr(link_id, 4) ELSE link_id END AS post_ref FROM raw_comments
