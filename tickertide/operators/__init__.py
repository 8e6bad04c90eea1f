"""DataFrame -> DataFrame operators: dedup, staging, mentions, prices, quality and ingest filters."""
