"""Versions of the marts that readers see whole: all three change at once, and earlier ones stay.

A version is written to folders of its own, which nothing changes afterwards. Two small logs say
what counts: ``written`` names a version's folder once all its marts are complete, and ``published``
gets one row, in one file, for each publication. Since that file appears at once or not at all,
readers find either the old version of all marts or the new one. A write that breaks off is in
neither log, so it changes nothing for anyone. Going back publishes an earlier version again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickertide.operators.mentions import order_by_hour
from tickertide.plans.lake import Lake
from tickertide.plans.models import MART_NAMES

_LOGS = {"written": "version int, folder string", "published": "turn int, version int"}


@dataclass(frozen=True)
class MartVersions:
    """The versions kept in one namespace of a lake. One process at a time may write and publish."""

    spark: SparkSession
    lake: Lake
    namespace: str | None = None

    def write(self, marts: Mapping[str, DataFrame]) -> int:
        """Store all three marts as a new version that isn't published yet; returns its number."""
        if set(marts) != set(MART_NAMES):
            raise ValueError(f"a version holds exactly {', '.join(MART_NAMES)}")
        folder = f"version-{uuid.uuid4().hex[:12]}"
        for name in MART_NAMES:
            marts[name].write.parquet(self._path(folder, name))
        version = max(self.folders(), default=0) + 1
        self._append("written", (version, folder))
        return version

    def publish(self, version: int) -> None:
        """Make a completely written version, new or old, the one that readers get from now on."""
        if version not in self.folders():
            raise ValueError(f"version {version} was never completely written")
        turns = [r.turn for r in self._log("published")]
        self._append("published", (max(turns, default=0) + 1, version))

    def folders(self) -> dict[int, str]:
        """The folder of each complete version."""
        return {r.version: r.folder for r in self._log("written")}

    def current(self) -> int | None:
        """The version that readers get now, if any was published."""
        last = max(self._log("published"), key=lambda r: r.turn, default=None)
        return last and last.version

    def open(self, version: int | None = None) -> dict[str, DataFrame]:
        """All marts by name, from the current version or the one asked for.

        The DataFrames keep to that version, whatever is published later.
        """
        version = version or self.current()
        folder = self.folders().get(version)
        if folder is None:
            raise ValueError("nothing was published yet" if version is None else f"there is no version {version}")
        marts = {name: self.spark.read.parquet(self._path(folder, name)) for name in MART_NAMES}
        return marts | {"mention_fact": order_by_hour(marts["mention_fact"])}

    def _path(self, *parts: str) -> str:
        return "/".join([self.lake.table("versions", self.namespace), *parts])

    def _append(self, log: str, row: tuple) -> None:
        self.spark.createDataFrame([row], _LOGS[log]).coalesce(1).write.mode("append").parquet(self._path(log))

    def _log(self, log: str) -> list:
        """A log's rows: one for each version or publication."""
        try:
            return self.spark.read.schema(_LOGS[log]).parquet(self._path(log)).collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
