-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH payload AS (
  SELECT symbol, _batch_id,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
         THEN json_transform(body, '[["VARCHAR"]]') END AS arr
  FROM kline_payloads
),
decoded AS (
  SELECT symbol, _batch_id, a, pos FROM (
    SELECT symbol, _batch_id, unnest(arr) AS a, generate_subscripts(arr, 1) AS pos FROM payload
  )
),
candle AS (
  SELECT symbol,
    make_timestamp(CAST(a[1] AS BIGINT) * 1000) AS open_time,
    CAST(a[2] AS DOUBLE) AS open, CAST(a[3] AS DOUBLE) AS high, CAST(a[4] AS DOUBLE) AS low,
    CAST(a[5] AS DOUBLE) AS close, CAST(a[6] AS DOUBLE) AS volume,
    CAST(a[9] AS BIGINT) AS number_of_trades, _batch_id, pos, CAST(a[1] AS BIGINT) AS open_ms
  FROM decoded
),
kline_now AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' AS now FROM kline_payloads),
listing_now AS (SELECT max(fetched_at) AT TIME ZONE 'UTC' AS now FROM listing_pages),
tracked(symbol) AS (VALUES ('BTCUSDT'), ('ETHUSDT'), ('SOLUSDT'), ('XRPUSDT'), ('BNBUSDT')),
marks AS (SELECT symbol, max(open_time) AS m FROM raw_candles GROUP BY symbol),
symbol_start AS (
  SELECT t.symbol, COALESCE(m.m, (SELECT now FROM kline_now) - INTERVAL 24 HOURS) AS start, m.m IS NOT NULL AS from_log
  FROM tracked t LEFT JOIN marks m ON t.symbol = m.symbol
)
SELECT c.symbol, c.open_time, c.open, c.high, c.low, c.close, c.volume, c.number_of_trades, c._batch_id
FROM candle c JOIN symbol_start s ON c.symbol = s.symbol
WHERE c.open_time >= s.start AND c.open_time <= (SELECT now FROM kline_now)
