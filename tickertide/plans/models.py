"""Build the eight models from the raw logs and publish them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.lexicon import DEFAULT_COINS, Coin
from tickertide.operators import dedup, mentions, prices, staging
from tickertide.plans.lake import Lake
from tickertide.plans.views import register_model_views, register_raw_views
from tickertide.sources import (
    publish_table,
    read_table,
    scan_raw_candles,
    scan_raw_comments,
    scan_raw_posts,
)

VIEW_NAMES = ("staged_posts", "staged_comments", "staged_candles", "post_mentions", "comment_mentions")
MART_NAMES = ("coin_dimension", "price_fact", "mention_fact")
MODEL_NAMES = VIEW_NAMES + MART_NAMES


class Models:
    """The eight models as lazy DataFrames over the given raw logs.

    Each model is built on first use (building a DataFrame analyses its plan on the driver), and
    downstream models share their staged inputs, so one run's outputs form one set of plans.
    """

    def __init__(
        self,
        raw_posts: DataFrame,
        raw_comments: DataFrame,
        raw_candles: DataFrame,
        coins: Sequence[Coin] = DEFAULT_COINS,
        input_roots: Sequence[str] | None = None,
    ):
        self._raw = (raw_posts, raw_comments, raw_candles)
        self.coins = tuple(coins)
        # Folders the raw logs are read from, when known; used to refuse overwriting them.
        self.input_roots = list(input_roots) if input_roots is not None else None

    @cached_property
    def staged_posts(self) -> DataFrame:
        return staging.stage_posts(self._raw[0])

    @cached_property
    def staged_comments(self) -> DataFrame:
        return staging.stage_comments(self._raw[1])

    @cached_property
    def staged_candles(self) -> DataFrame:
        return staging.stage_candles(self._raw[2])

    @cached_property
    def post_mentions(self) -> DataFrame:
        return mentions.post_mentions(self.staged_posts, self.coins)

    @cached_property
    def comment_mentions(self) -> DataFrame:
        return mentions.comment_mentions(self.staged_posts, self.staged_comments, self.coins)

    @cached_property
    def coin_dimension(self) -> DataFrame:
        return prices.coin_dimension(self.staged_candles, self.coins)

    @cached_property
    def price_fact(self) -> DataFrame:
        return prices.price_fact(self.staged_candles)

    @cached_property
    def mention_fact(self) -> DataFrame:
        # Equal to mention_fact(staged_posts, staged_comments); the narrow form reads and
        # shuffles only the columns the hourly sums depend on.
        return mentions.mention_fact_from_facts(
            mentions.post_copies(self._raw[0]), self.post_facts, self.comment_facts, self.coins
        )

    @cached_property
    def post_facts(self) -> DataFrame:
        """Every staged post's id, time and mention counts, without its texts."""
        return mentions.post_facts(self._raw[0], self.coins)

    @cached_property
    def comment_facts(self) -> DataFrame:
        """Every staged comment's post, time and mention counts, without its text."""
        return mentions.comment_facts(self._raw[1], self.coins)

    def views_by_rows(self) -> dict[str, DataFrame]:
        """For each view a narrow DataFrame with as many rows, to count them by."""
        comments = self.comment_facts.select("post_id")
        return {
            "staged_posts": self.post_facts,
            "staged_comments": comments,
            "staged_candles": self.staged_candles,
            "post_mentions": self.post_facts,
            "comment_mentions": mentions.left_join_hot_right(self.post_facts.select("post_id"), comments, "post_id"),
        }

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}

    def with_facts(self, posts: DataFrame, comments: DataFrame) -> "Models":
        """These models, taking the post and comment facts from where they were stored (``plans.facts``)."""
        self.post_facts, self.comment_facts = posts, comments
        return self

    def with_staged_copies(self) -> "Models":
        """These models, with facts of the copies just as they are staged.

        For a query on both staged texts and facts: the dedups are then equal, so Spark shuffles each
        log once for both. Facts alone need fewer columns and are cheaper without.
        """
        posts, comments, _ = self._raw
        return self.with_facts(
            mentions.post_facts(posts, self.coins, ties=dedup.POST_TIES),
            mentions.comment_facts(comments, self.coins, ties=dedup.COMMENT_TIES),
        )

    @contextmanager
    def candles_kept(self):
        """Keep the staged candles, which two marts are made of. The third reads all facts just once."""
        with _kept(self.staged_candles):
            yield self

    @contextmanager
    def facts_kept(self):
        """Keep what the marts are made of (narrow facts and candles, no texts) in executor memory
        and disk while one run derives several outputs, so each log is deduplicated once. A lost
        executor only means its blocks are recomputed from the plan."""
        with _kept(self.post_facts, self.comment_facts, self.staged_candles):
            yield self

    @contextmanager
    def keys_kept(self):
        """The models by name, the staged and mention models with their key columns (and the staged
        comments' post_title) only, kept while the rules on them are checked."""
        posts = self.staged_posts.select("post_id")
        comments = self.staged_comments.select("comment_id", "post_id", "post_title")
        with _kept(posts, comments, self.staged_candles):
            yield self.as_dict() | {
                "staged_posts": posts,
                "staged_comments": comments,
                "post_mentions": posts,
                "comment_mentions": mentions.left_join_hot_right(posts, comments.drop("post_title"), "post_id"),
            }


@contextmanager
def _kept(*frames: DataFrame):
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def build_models(
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    raw_candles: DataFrame,
    coins: Sequence[Coin] = DEFAULT_COINS,
    input_roots: Sequence[str] | None = None,
) -> Models:
    """The eight models over the given raw logs, built lazily."""
    return Models(raw_posts, raw_comments, raw_candles, coins, input_roots)


def publish_views(
    spark: SparkSession, raw_paths: Mapping[str, str | Sequence[str]], coins: Sequence[Coin] = DEFAULT_COINS
) -> list[str]:
    """Register the staged and intermediate models as named views over the raw logs at
    ``raw_paths`` (keyed raw_posts, raw_comments, raw_candles); nothing is stored, and reads
    through the names see rows appended to the logs later."""
    register_raw_views(spark, raw_paths)
    return register_model_views(spark, coins)


def publish_marts(models: Models, lake: Lake, namespace: str | None = None) -> dict[str, str]:
    """Replace the three mart tables in full under ``namespace`` (the lake default if None)."""
    return publish_marts_named(models, lake, MART_NAMES, namespace)


def publish_marts_named(
    models: Models, lake: Lake, names: Sequence[str], namespace: str | None = None
) -> dict[str, str]:
    """Replace only the named marts; the models read only the raw logs given to them."""
    return {
        name: publish_table(getattr(models, name), lake.table(name, namespace), models.input_roots)
        for name in names
    }


def read_mart(spark: SparkSession, lake: Lake, name: str, namespace: str | None = None) -> DataFrame:
    """A published mart read back; the mention fact comes back in its hour order."""
    df = read_table(spark, lake.table(name, namespace))
    return mentions.order_by_hour(df) if name == "mention_fact" else df


def row_counts(named: dict[str, DataFrame], label: str = "model") -> DataFrame:
    """One row per named DataFrame with its row count (each count is a distributed aggregate)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def build_and_publish(
    spark: SparkSession,
    raw_paths: Mapping[str, str],
    lake: Lake,
    namespace: str | None = None,
    coins: Sequence[Coin] = DEFAULT_COINS,
) -> DataFrame:
    """Rebuild every model from the raw logs at ``raw_paths``: views for the five staged and
    intermediate models, full replacement of the three marts. Returns one row per model with its
    row count (the views' from the facts that the marts are made of, marts as read back)."""
    models = build_models(
        scan_raw_posts(spark, raw_paths["raw_posts"]),
        scan_raw_comments(spark, raw_paths["raw_comments"]),
        scan_raw_candles(spark, raw_paths["raw_candles"]),
        coins,
        input_roots=list(raw_paths.values()),
    )
    publish_views(spark, raw_paths, coins)
    with models.facts_kept():
        publish_marts(models, lake, namespace)
        named = models.views_by_rows()
        named.update({name: read_table(spark, lake.table(name, namespace)) for name in MART_NAMES})
        counts = row_counts({name: named[name] for name in MODEL_NAMES}).collect()
    # The counts were computed while the facts were kept; the report is those eight rows.
    return spark.createDataFrame([(r["model"], r["rows"]) for r in counts], "model string, rows bigint")
