-- DuckDB over the snapshot tables, each registered as a view under its table name.
SELECT id,
    CAST(len(regexp_extract_all(regexp_replace(lower(body), '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:btc|bitcoin|btcusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS btc_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(lower(body), '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:eth|ethereum|ethusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS eth_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(lower(body), '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:sol|solana|solusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS sol_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(lower(body), '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:xrp|ripple|xrpusdt)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS xrp_mention_count,
    CAST(len(regexp_extract_all(regexp_replace(lower(body), '([^0-9A-Za-z_])', '\1\1', 'g'), '(?:^|[^0-9A-Za-z_])(?:bnb|bnbusdt|binance(?:\t\t|\n\n|\f\f|\r\r|  )coin)(?:[^0-9A-Za-z_]|$)')) AS BIGINT) AS bnb_mention_count
FROM raw_comments
