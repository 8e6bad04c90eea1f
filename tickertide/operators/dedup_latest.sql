-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id, created_utc, author, title, selftext, link_flair_text, upvote_ratio, score, num_comments, _batch_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY created_utc DESC NULLS LAST, _batch_id DESC NULLS LAST, score ASC NULLS FIRST,
             num_comments ASC NULLS FIRST, upvote_ratio ASC NULLS FIRST, title ASC NULLS FIRST,
             selftext ASC NULLS FIRST, author ASC NULLS FIRST, link_flair_text ASC NULLS FIRST
  ) AS rn FROM raw_posts
) WHERE rn = 1
