-- DuckDB over the snapshot tables, each registered as a view under its table name.
WITH dedup_candles AS (
  SELECT symbol, open_time, open, high, low, close, volume, number_of_trades, _batch_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, open_time
      ORDER BY _batch_id DESC NULLS LAST, close ASC NULLS FIRST, high ASC NULLS FIRST,
               low ASC NULLS FIRST, open ASC NULLS FIRST, volume ASC NULLS FIRST,
               number_of_trades ASC NULLS FIRST
    ) AS rn
    FROM raw_candles
  ) WHERE rn = 1
)
SELECT * FROM dedup_candles
