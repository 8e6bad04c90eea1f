"""Declared uniqueness and not-null rules over the built models.

Each (model, column) pair is checked in one aggregation that serves both of its rules: grouping
by the column yields the per-value row counts, and the NULL group's count is the not-null failure
count. Partial aggregation keeps the shuffle to one row per distinct value per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide.operators.small import stored_small

UNIQUE = "unique"
NOT_NULL = "not_null"

# The seventeen declared rules: (model, column, check).
RULES: tuple[tuple[str, str, str], ...] = (
    ("staged_posts", "post_id", UNIQUE),
    ("staged_posts", "post_id", NOT_NULL),
    ("staged_comments", "comment_id", UNIQUE),
    ("staged_comments", "comment_id", NOT_NULL),
    ("staged_comments", "post_title", NOT_NULL),
    ("staged_candles", "crypto_id", UNIQUE),
    ("staged_candles", "crypto_id", NOT_NULL),
    ("comment_mentions", "comment_id", UNIQUE),
    ("comment_mentions", "comment_id", NOT_NULL),
    ("post_mentions", "post_id", UNIQUE),
    ("post_mentions", "post_id", NOT_NULL),
    ("coin_dimension", "crypto_id", UNIQUE),
    ("coin_dimension", "crypto_id", NOT_NULL),
    ("price_fact", "price_id", UNIQUE),
    ("price_fact", "price_id", NOT_NULL),
    ("mention_fact", "post_id", UNIQUE),
    ("mention_fact", "post_id", NOT_NULL),
)

REPORT_SCHEMA = "model string, column_name string, check string, failures bigint, status string"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def _column_failures(df: DataFrame, column: str) -> DataFrame:
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).cast("long").alias(UNIQUE),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias(NOT_NULL),
    )


def _status(failures):
    return F.when(failures.isNull(), F.lit("error")).when(failures > 0, F.lit("fail")).otherwise(
        F.lit("pass")
    )


def quality_report(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    rules: Sequence[tuple[str, str, str]] = RULES,
) -> DataFrame:
    """One row per rule: model, column_name, check, failures and status.

    status is 'pass' with no failures, 'fail' above zero, and 'error' (failures NULL) when the
    model lacks the column or is missing.
    """
    parts: list[DataFrame] = []
    pairs = list(dict.fromkeys((m, c) for m, c, _ in rules))
    for model, column in pairs:
        checks = [k for m, c, k in rules if (m, c) == (model, column)]
        df = models.get(model)
        if df is not None and column in df.columns:
            rows = [
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check"),
                    F.col(check).alias("failures"),
                )
                for check in checks
            ]
            parts.append(_column_failures(df, column).select(F.inline(F.array(*rows))))
        else:
            for check in checks:
                parts.append(
                    spark.range(1).select(
                        F.lit(model).alias("model"),
                        F.lit(column).alias("column_name"),
                        F.lit(check).alias("check"),
                        F.lit(None).cast("long").alias("failures"),
                    )
                )
    report = reduce(DataFrame.unionByName, parts)
    return report.select("*", _status(F.col("failures")).alias("status"))


def late_rows(raw: DataFrame, log: str, time_col: str = "created_utc") -> DataFrame:
    """Per load of an append-only log (``_batch_id`` in load order): its rows, and how many are
    older than the log's high-water mark before that load, i.e. the records a collector resuming
    from that mark would have skipped (or a retried load repeated).

    The log is first reduced to one row per load (partial aggregation), and the running maximum over
    earlier loads is a window over those. They are stored and broadcast to the rows, which are
    counted where they lie.
    """
    per_load = raw.groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(time_col).alias("_load_max")
    )
    earlier = Window.orderBy("_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = stored_small(
        per_load.select("_batch_id", "rows", F.max("_load_max").over(earlier).alias("prior_high_water"))
    )
    late = (
        raw.select("_batch_id", time_col)
        .join(marks.select("_batch_id", "prior_high_water"), "_batch_id")
        .where(F.col(time_col) < F.col("prior_high_water"))
        .groupBy("_batch_id")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return marks.join(late, "_batch_id", "left").select(
        F.lit(log).alias("log"),
        "_batch_id",
        "rows",
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "prior_high_water",
    )
