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
)
SELECT symbol, open_ms, open_time FROM candle
