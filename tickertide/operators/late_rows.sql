-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT 'raw_posts' AS log, l._batch_id, l.rows,
  CAST((SELECT count(*) FROM raw_posts r WHERE r._batch_id = l._batch_id AND r.created_utc < l.prior) AS BIGINT) AS late_rows,
  l.prior AS prior_high_water
FROM (
  SELECT _batch_id, rows, max(m) OVER (ORDER BY _batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM (SELECT _batch_id, count(*) AS rows, max(created_utc) AS m FROM raw_posts GROUP BY _batch_id)
) l
UNION ALL
SELECT 'raw_comments' AS log, l._batch_id, l.rows,
  CAST((SELECT count(*) FROM raw_comments r WHERE r._batch_id = l._batch_id AND r.created_utc < l.prior) AS BIGINT) AS late_rows,
  l.prior AS prior_high_water
FROM (
  SELECT _batch_id, rows, max(m) OVER (ORDER BY _batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM (SELECT _batch_id, count(*) AS rows, max(created_utc) AS m FROM raw_comments GROUP BY _batch_id)
) l
