-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT symbol,
  CASE symbol WHEN 'BNBUSDT' THEN 'Binance Coin' WHEN 'BTCUSDT' THEN 'Bitcoin' WHEN 'ETHUSDT' THEN 'Ethereum'
    WHEN 'SOLUSDT' THEN 'Solana' WHEN 'XRPUSDT' THEN 'XRP' END AS crypto_name
FROM (SELECT DISTINCT symbol FROM raw_candles)
