-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH page AS (
  SELECT feed, _batch_id, page_no, body,
    json_extract_string(body, '$.data.after') AS next_cursor,
    CASE WHEN json_valid(body) THEN json_transform(json_extract(body, '$.data.children'), '["JSON"]') END AS ch
  FROM listing_pages
),
rec AS (
  SELECT feed, _batch_id, page_no, next_cursor, child, CAST(pos - 1 AS INTEGER) AS position FROM (
    SELECT feed, _batch_id, page_no, next_cursor, unnest(ch) AS child, generate_subscripts(ch, 1) AS pos FROM page
  )
),
page_info AS (
  SELECT feed, _batch_id, page_no, COALESCE(len(ch), 0) AS n, next_cursor FROM page
),
last_page AS (
  SELECT feed, _batch_id, min(page_no) AS lp FROM page_info WHERE n = 0 OR next_cursor IS NULL GROUP BY ALL
),
listing_now AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' AS now FROM listing_pages),
forum_start AS (
  SELECT 'posts' AS feed, COALESCE((SELECT max(created_utc) FROM raw_posts),
         epoch_us((SELECT now FROM listing_now) - INTERVAL 24 HOURS) / 1e6) AS start
  UNION ALL
  SELECT 'comments', COALESCE((SELECT max(created_utc) FROM raw_comments),
         epoch_us((SELECT now FROM listing_now) - INTERVAL 24 HOURS) / 1e6)
),
walk AS (
  SELECT r.feed, r._batch_id, r.page_no, r.position, r.child,
    CAST(json_extract(r.child, '$.data.created_utc') AS DOUBLE) AS created_utc,
    bool_and(COALESCE(CAST(json_extract(r.child, '$.data.created_utc') AS DOUBLE) >= s.start, false)) OVER (
      PARTITION BY r.feed, r._batch_id ORDER BY r.page_no, r.position
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok
  FROM rec r
  JOIN forum_start s ON r.feed = s.feed
  LEFT JOIN last_page l ON r.feed = l.feed AND r._batch_id = l._batch_id
  WHERE (l.lp IS NULL OR r.page_no <= l.lp)
)
SELECT feed, _batch_id, page_no, position, json_extract_string(child, '$.data.id') AS id, created_utc
FROM walk WHERE ok
