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
tracked AS (SELECT DISTINCT symbol FROM kline_payloads WHERE symbol IN ('BTCUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT', 'BNBUSDT')),
marks AS (SELECT symbol, max(open_time) AS m FROM raw_candles GROUP BY symbol),
start AS (
  SELECT t.symbol, COALESCE(m.m, (SELECT now FROM kline_now) - INTERVAL 24 HOURS) AS s, m.m AS stored_max
  FROM tracked t LEFT JOIN marks m ON t.symbol = m.symbol
),
landed AS (
  SELECT DISTINCT c.symbol, c.open_time FROM candle c JOIN start s ON c.symbol = s.symbol
  WHERE c.open_time >= s.s AND c.open_time <= (SELECT now FROM kline_now)
),
fresh AS (
  SELECT l.symbol, l.open_time FROM landed l
  WHERE NOT EXISTS (SELECT 1 FROM raw_candles r WHERE r.symbol = l.symbol AND r.open_time = l.open_time)
),
later AS (SELECT l.symbol, count(*) AS n FROM landed l JOIN start s ON l.symbol = s.symbol WHERE l.open_time > s.s GROUP BY l.symbol)
SELECT s.symbol,
  CAST(CASE WHEN COALESCE(later.n, 0) = 0 THEN 0 ELSE ceil(later.n / 999.0) END AS BIGINT) AS rounds,
  CAST((SELECT count(*) FROM fresh f WHERE f.symbol = s.symbol) AS BIGINT) AS new_candles,
  greatest(s.stored_max, (SELECT max(open_time) FROM landed l WHERE l.symbol = s.symbol)) AS high_water
FROM start s LEFT JOIN later ON s.symbol = later.symbol
