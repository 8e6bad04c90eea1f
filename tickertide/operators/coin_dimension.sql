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
),
staged_candles AS (
  SELECT
    md5(coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(strftime(open_time, '%Y-%m-%d %H:%M:%S') AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS crypto_id,
    trim(CAST(symbol AS VARCHAR), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS symbol,
    open_time AS open_hour,
    open, high, low, close
  FROM dedup_candles
),
price_fact AS (
  SELECT
    md5(crypto_id || '-' || strftime(date_trunc('hour', open_hour), '%Y-%m-%d %H:%M:%S') || '+00') AS price_id,
    crypto_id, date_trunc('hour', open_hour) AS hour, open, high, close
  FROM staged_candles
),
coin_dimension AS (
  SELECT crypto_id, symbol,
    CASE symbol WHEN 'BNBUSDT' THEN 'Binance Coin' WHEN 'BTCUSDT' THEN 'Bitcoin'
      WHEN 'ETHUSDT' THEN 'Ethereum' WHEN 'SOLUSDT' THEN 'Solana' WHEN 'XRPUSDT' THEN 'XRP' END AS crypto_name
  FROM staged_candles
)
SELECT * FROM coin_dimension
