-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT symbol, max(open_time) AS max_open_time FROM raw_candles GROUP BY symbol
