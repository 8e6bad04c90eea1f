-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, CAST(round(created_utc) AS BIGINT) AS seconds, CAST(upvote_ratio AS DOUBLE) AS upvote_ratio, CAST(score AS BIGINT) AS score FROM raw_posts
