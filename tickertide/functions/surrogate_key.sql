-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT symbol, open_time, md5(symbol || '-' || strftime(open_time, '%Y-%m-%d %H:%M:%S')) AS key FROM raw_candles
