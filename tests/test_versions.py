"""Mart versions: readers see one whole version, and failures and returns change nothing else."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickertide.plans.lake import Lake
from tickertide.plans.models import MART_NAMES
from tickertide.plans.versions import MartVersions


def marts(spark, rows):
    """Made-up marts of so many rows each."""
    return {m: spark.range(rows).select(F.timestamp_seconds("id").alias("hour")) for m in MART_NAMES}


def counts(opened):
    return {df.count() for df in opened.values()}


def test_readers_get_whole_versions(spark, tmp_path):
    versions = MartVersions(spark, Lake(str(tmp_path)))
    assert versions.current() is None
    with pytest.raises(ValueError, match="nothing was published"):
        versions.open()
    assert versions.write(marts(spark, 3)) == 1 and versions.current() is None
    versions.publish(1)
    opened = versions.open()
    assert versions.write(marts(spark, 5)) == 2 and counts(versions.open()) == {3}
    versions.publish(2)
    assert (versions.current(), counts(versions.open()), counts(opened), counts(versions.open(1))) == (2, {5}, {3}, {3})
    files = sorted(tmp_path.rglob("version-*/**/*.parquet"))
    versions.publish(1)
    assert versions.current() == 1 and counts(versions.open()) == {3}
    assert sorted(tmp_path.rglob("version-*/**/*.parquet")) == files  # nothing was built again


def test_a_write_that_breaks_off_changes_nothing(spark, tmp_path):
    versions = MartVersions(spark, Lake(str(tmp_path)))
    versions.publish(versions.write(marts(spark, 2)))
    bad = marts(spark, 4)
    bad[MART_NAMES[1]] = bad[MART_NAMES[1]].withColumn("x", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(PySparkException):
        versions.write(bad)
    assert len(list(tmp_path.rglob(f"version-*/{MART_NAMES[0]}"))) == 2  # the first mart was written
    with pytest.raises(ValueError, match="never completely written"):
        versions.publish(2)
    assert versions.current() == 1 and counts(versions.open()) == {2}
    assert versions.write(marts(spark, 4)) == 2
    with pytest.raises(ValueError, match="exactly"):
        versions.write({MART_NAMES[0]: spark.range(1)})
