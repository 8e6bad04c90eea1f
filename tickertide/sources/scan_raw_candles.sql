-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT symbol, open_time, open, high, low, close, volume, number_of_trades, _batch_id FROM raw_candles
