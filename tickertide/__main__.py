"""Command line for scheduled runs, e.g.

    spark-submit --py-files tickertide.zip tickertide/__main__.py refresh --lake s3a://bucket/coins \\
        --pages s3a://landing/listing_pages --payloads s3a://landing/kline_payloads
    spark-submit tickertide/__main__.py build --lake s3a://bucket/coins --namespace analytics
    spark-submit tickertide/__main__.py backfill --lake s3a://bucket/coins --payloads ... --cap 1000
    spark-submit tickertide/__main__.py quality --lake s3a://bucket/coins
    spark-submit tickertide/__main__.py init --lake s3a://bucket/coins

The lake keeps raw logs under ``raw/`` and marts under one folder per namespace; ``init`` computes
the high-water marks of logs that were loaded into the lake by other means.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickertide import schemas
from tickertide.operators import quality
from tickertide.plans import models, refresh
from tickertide.plans.lake import RAW_TABLES, Lake
from tickertide.plans.marks import init_marks
from tickertide.session import configure


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickertide")
    sub = p.add_subparsers(dest="command", required=True)
    helps = {
        "refresh": "collect a landing into the raw logs, then rebuild views and marts",
        "build": "rebuild views and marts from the raw logs",
        "backfill": "repeat the capped candle collection until every pair has caught up",
        "quality": "evaluate the seventeen declared rules on the models",
        "init": "compute the high-water marks of logs loaded by other means",
    }
    for name, text in helps.items():
        s = sub.add_parser(name, help=text)
        s.add_argument("--lake", required=True, help="lake root folder")
        s.add_argument("--namespace", default=None, help="namespace of the marts")
        if name in ("refresh",):
            s.add_argument("--pages", required=True, help="landed listing pages (Parquet)")
        if name in ("refresh", "backfill"):
            s.add_argument("--payloads", required=True, help="landed candle responses (Parquet)")
        if name == "backfill":
            s.add_argument("--cap", type=int, default=1000, help="candles per request")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"tickertide-{args.command}").getOrCreate())
    lake = Lake(args.lake.rstrip("/"))
    raw = {t: lake.raw(t) for t in RAW_TABLES}
    if args.command == "init":
        init_marks(spark, lake)
    elif args.command == "refresh":
        pages = spark.read.schema(schemas.LISTING_PAGES).parquet(args.pages)
        payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(args.payloads)
        refresh.incremental_refresh(spark, lake, pages, payloads, args.namespace).show(24, False)
    elif args.command == "build":
        models.build_and_publish(spark, raw, lake, args.namespace).show(truncate=False)
    elif args.command == "backfill":
        payloads = spark.read.schema(schemas.KLINE_PAYLOADS).parquet(args.payloads)
        refresh.backfill_candles(spark, lake, payloads, cap=args.cap).show(truncate=False)
    elif args.command == "quality":
        from tickertide.sources import scan_raw_candles, scan_raw_comments, scan_raw_posts

        m = models.build_models(
            scan_raw_posts(spark, raw["raw_posts"]),
            scan_raw_comments(spark, raw["raw_comments"]),
            scan_raw_candles(spark, raw["raw_candles"]),
            input_roots=list(raw.values()),
        )
        with m.keys_kept() as checked:
            quality.quality_report(spark, checked).show(truncate=False)


if __name__ == "__main__":
    main()
