"""Marts refreshed by touched hours equal marts built anew, and the report says what changed."""

import os
from collections import Counter

import pytest

from tickertide import jobs, schemas
from tickertide.plans import daily_marts
from tickertide.plans.lake import Lake
from tickertide.plans.models import MART_NAMES, build_models
from tickertide.sources import scan_raw_candles, scan_raw_comments, scan_raw_posts


def built(spark, lake):
    models = build_models(
        scan_raw_posts(spark, lake.logs("raw_posts")), scan_raw_comments(spark, lake.logs("raw_comments")), scan_raw_candles(spark, lake.logs("raw_candles"))
    )
    return {m: Counter(map(tuple, getattr(models, m).collect())) for m in MART_NAMES}


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_refreshed_marts_equal_a_rebuild(spark, tmp_path, data_root, snapshot):
    folder = os.path.join(data_root, snapshot)
    lake = Lake(str(tmp_path)).attach(spark, folder)
    old = built(spark, lake)
    daily_marts.publish(spark, lake)
    stored = {m: Counter(map(tuple, daily_marts.read(spark, lake, m).select(*columns(m, spark, lake)).collect())) for m in MART_NAMES}
    assert stored == old
    tables = {t: spark.read.schema(k).parquet(f"{folder}/{t}.parquet") for t, k in (("listing_pages", schemas.LISTING_PAGES), ("kline_payloads", schemas.KLINE_PAYLOADS))}
    report = daily_marts.refresh(spark, lake, tables["listing_pages"], tables["kline_payloads"]).collect()
    new = built(spark, lake)
    for m in MART_NAMES:
        assert Counter(map(tuple, daily_marts.read(spark, lake, m).select(*columns(m, spark, lake)).collect())) == new[m]
        own = [r for r in report if r.mart == m]
        assert sum(r.rows_removed for r in own) == (old[m] - new[m]).total()
        assert sum(r.rows_added for r in own) == (new[m] - old[m]).total() > 0
    assert len({(r.mart, r.hour) for r in report}) == len(report)


def columns(mart, spark, lake):
    models = build_models(*(scan(spark, lake.logs(t)) for scan, t in ((scan_raw_posts, "raw_posts"), (scan_raw_comments, "raw_comments"), (scan_raw_candles, "raw_candles"))))
    return getattr(models, mart).columns


def test_a_large_landing_is_not_shuffled(spark, sf001):
    plan = jobs.take_while_recent_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    walk = plan[: plan.index("BroadcastHashJoin") + 1] if "BroadcastHashJoin" in plan else plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in walk
