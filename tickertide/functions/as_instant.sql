-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT symbol, open_time, open_time AS open_hour FROM raw_candles
