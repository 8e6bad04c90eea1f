-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT 'listing_pages' AS table_name, max(fetched_at) AT TIME ZONE 'UTC' AS now,
  max(fetched_at) AT TIME ZONE 'UTC' - INTERVAL 24 HOURS AS start FROM listing_pages
UNION ALL
SELECT 'kline_payloads', max(fetched_at) AT TIME ZONE 'UTC',
  max(fetched_at) AT TIME ZONE 'UTC' - INTERVAL 24 HOURS FROM kline_payloads
