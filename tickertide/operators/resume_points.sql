-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH kline_now AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' AS now FROM kline_payloads),
listing_now AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' AS now FROM listing_pages),
tracked(symbol) AS (VALUES ('BTCUSDT'), ('ETHUSDT'), ('SOLUSDT'), ('XRPUSDT'), ('BNBUSDT')),
marks AS (SELECT symbol, max(open_time) AS m FROM raw_candles GROUP BY symbol),
symbol_start AS (
  SELECT t.symbol, COALESCE(m.m, (SELECT now FROM kline_now) - INTERVAL 24 HOURS) AS start, m.m IS NOT NULL AS from_log
  FROM tracked t LEFT JOIN marks m ON t.symbol = m.symbol
),
forum_start AS (
  SELECT 'posts' AS feed, COALESCE((SELECT max(created_utc) FROM raw_posts),
         NULL) AS start
  UNION ALL
  SELECT 'comments', COALESCE((SELECT max(created_utc) FROM raw_comments),
         NULL)
)
SELECT 'posts' AS feed_key,
  COALESCE(make_timestamp(CAST(round((SELECT max(created_utc) FROM raw_posts) * 1000000) AS BIGINT)),
           (SELECT now FROM listing_now) - INTERVAL 24 HOURS) AS start,
  (SELECT max(created_utc) FROM raw_posts) IS NOT NULL AS from_log
UNION ALL
SELECT 'comments',
  COALESCE(make_timestamp(CAST(round((SELECT max(created_utc) FROM raw_comments) * 1000000) AS BIGINT)),
           (SELECT now FROM listing_now) - INTERVAL 24 HOURS),
  (SELECT max(created_utc) FROM raw_comments) IS NOT NULL
UNION ALL
SELECT symbol, start, from_log FROM symbol_start
