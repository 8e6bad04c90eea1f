"""Where a deployment keeps its raw logs and published tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_posts", "raw_comments", "raw_candles")
DEFAULT_NAMESPACE = "marts"
# Folders of the lake itself, which no namespace of published tables may take.
RESERVED = ("raw", "_marks", "_work")


def snapshot_table(folder: str, name: str) -> str:
    """Path of table ``name`` in a snapshot folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Lake:
    """A root folder with the append-only raw logs under ``raw/`` and one folder per namespace of
    published tables."""

    root: str
    default_namespace: str = DEFAULT_NAMESPACE
    snapshot: str | None = None

    def raw(self, table: str) -> str:
        """Where rows of a raw log are appended."""
        return f"{self.root}/raw/{table}"

    def logs(self, table: str) -> list[str]:
        """All folders that make up a raw log: an attached snapshot's table, and what was appended."""
        attached = [snapshot_table(self.snapshot, table)] if self.snapshot else []
        return [*attached, self.raw(table)]

    def namespace(self, namespace: str | None = None) -> str:
        name = namespace or self.default_namespace
        if name in RESERVED or "/" in name:
            raise ValueError(f"namespace {name!r} is reserved or not a single folder name")
        return name

    def table(self, name: str, namespace: str | None = None) -> str:
        return f"{self.root}/{self.namespace(namespace)}/{name}"

    def marks(self, log: str) -> str:
        """Where the high-water marks of raw log ``log`` are kept."""
        return f"{self.root}/_marks/{log}"

    def work(self, name: str) -> str:
        """A private folder for a job's own state (stream checkpoints, scratch tables)."""
        return f"{self.root}/_work/{name}"

    def attach(self, spark: SparkSession, snapshot: str, tables=RAW_TABLES) -> "Lake":
        """The lake with its raw logs continuing those of a read-only snapshot folder.

        The snapshot is read where it lies and never copied or changed.
        """
        from tickertide.plans.marks import init_marks

        lake = replace(self, snapshot=snapshot)
        for t in tables:
            spark.read.parquet(snapshot_table(snapshot, t)).limit(0).write.mode("errorifexists").parquet(self.raw(t))
        init_marks(spark, lake, tables)
        return lake

    def bootstrap(self, spark: SparkSession, snapshot: str, tables=RAW_TABLES) -> "Lake":
        """Start the raw logs from a read-only snapshot folder by copying its tables in.

        The copy is a distributed read and write; afterwards the lake's logs are appended to in
        place while the snapshot stays untouched.
        """
        from tickertide.plans.marks import init_marks

        for t in tables:
            df: DataFrame = spark.read.parquet(snapshot_table(snapshot, t))
            df.write.mode("errorifexists").parquet(self.raw(t))
        init_marks(spark, self, tables)
        return self
