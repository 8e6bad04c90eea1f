"""tickertide: hourly coin-mention and price tables from forum posts and exchange candles.

The library is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``tickertide.functions``  scalar Column builders (trimming, epoch conversions, keys, mention counts)
* ``tickertide.sources``    declared-schema scans, JSON landing decoders, append/overwrite sinks
* ``tickertide.operators``  deduplication, staging, mention counting, prices, quality checks,
                            incremental-collection filters
* ``tickertide.plans``      whole jobs: model builds, collection cycles, back-fills
* ``tickertide.streaming``  Structured Streaming ingest, dedup and hourly roll-ups
* ``tickertide.jobs``       one function per published query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
