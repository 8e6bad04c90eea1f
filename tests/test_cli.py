"""The command line runs a full cycle on a lake started from a snapshot."""

import os

from tickertide.__main__ import main
from tickertide.plans.lake import Lake
from tickertide.plans.models import read_mart


def test_init_refresh_build_backfill_quality(spark, tmp_path, data_root, capsys):
    snap = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "lake")
    Lake(root).bootstrap(spark, snap)
    pages = os.path.join(snap, "listing_pages.parquet")
    payloads = os.path.join(snap, "kline_payloads.parquet")
    main(["refresh", "--lake", root, "--pages", pages, "--payloads", payloads])
    first = read_mart(spark, Lake(root), "mention_fact").count()
    main(["build", "--lake", root, "--namespace", "rebuilt"])
    assert read_mart(spark, Lake(root), "mention_fact", "rebuilt").count() == first
    main(["backfill", "--lake", root, "--payloads", payloads, "--cap", "10"])
    main(["quality", "--lake", root])
    out = capsys.readouterr().out
    assert "mention_fact" in out and "error" in out
