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
)
SELECT json_extract_string(child, '$.data.id') AS id, _batch_id,
  list_contains(json_keys(json_extract(child, '$.data')), 'author_cakeday') AS had_cakeday,
  array_to_string(list_sort(list_filter(json_keys(json_extract(child, '$.data')), lambda k: k <> 'author_cakeday')), ',') AS fields
FROM rec WHERE feed = 'posts'
