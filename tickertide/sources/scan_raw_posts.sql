-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, created_utc, author, title, selftext, link_flair_text, upvote_ratio, score, num_comments, _batch_id FROM raw_posts
