"""From raw documents to token files: the stages that prepare a training corpus.

Every stage takes (spark, docs, data_dir), works on all that the stage before it kept, and returns
the documents that go on, with their columns unchanged; the last one writes the token files and
returns what they hold. ``run`` applies them to the documents table of a data folder, each result
written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.decontaminate import find_benchmark_passages
from tickertide.llm.jobs import METADATA, tokenizer_path
from tickertide.llm.mix_sources import mix_sources
from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.quality import learn_quality, score_quality
from tickertide.llm.tables import table, written
from tickertide.llm.token_files import read_token_files, write_token_files
from tickertide.session import new_run_dir


#: Columns that stages add for themselves.
OWN_COLUMNS = ("text_score", "metadata_score", "quality_score", "accepted", "row_key", "copies", "copy", "least", "most")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeps_columns(stage: Stage) -> Stage:
    """Sets aside the documents' columns that are named like a stage's own, and returns all as they came."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aside = {c: f"{c} of the document" for c in docs.columns if c in OWN_COLUMNS}
        out = stage(spark, docs.withColumnsRenamed(aside), data_dir)
        return out.select(*[out[f"`{aside[c]}`"].alias(c) if c in aside else out[f"`{c}`"] for c in docs.columns])

    return run


def _row_key() -> Column:
    """Tells rows apart that have no doc_id, too."""
    return F.xxhash64("doc_id", "text")


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Adds row_key: the doc_id, or another number for further texts of the same doc_id."""
    text = F.xxhash64("text")
    several = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("least"), F.max(text).alias("most"))
    several = written(several.filter("least < most").drop("most"), "repeated-ids")
    if several.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    other = F.shiftrightunsigned(text, 2).bitwiseOR(F.lit(1 << 62))  # after all ids, so that these stay
    joined = docs.join(several, "doc_id", "left")
    return joined.withColumn("row_key", F.when(F.col("least") < text, other).otherwise(F.col("doc_id").cast("long"))).drop("least")


@_keeps_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = learn_quality(docs, table(spark, data_dir, "labels"), METADATA)
    return score_quality(docs, model, METADATA).filter("accepted")


@_keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest doc_id, once.

    Rows that share a doc_id but not their text are documents of their own; documents without one all stay.
    """
    keyed = _with_own_ids(docs)
    groups = written(near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")), "groups")
    gone = groups.filter("NOT kept").select(F.col("doc_id").alias("row_key")).distinct()
    kept = keyed.join(gone.hint("shuffle_hash"), "row_key", "left_anti")
    repeated = groups.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.filter("row_key IS NOT NULL").dropDuplicates(["row_key"]).unionByName(kept.filter("row_key IS NULL"))


@_keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that repeat a passage of a benchmark item."""
    found = find_benchmark_passages(docs.select(_row_key().alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    found = written(found.filter(F.size("spans") > 0).select(F.col("doc_id").alias("row_key")).distinct(), "leaks")
    return docs.withColumn("row_key", _row_key()).join(found, "row_key", "left_anti")


@_keeps_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    keyed = docs.withColumn("row_key", _row_key())
    copies = mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "source", "text"))
    copies = written(copies.filter("copies > 0").select(F.col("doc_id").alias("row_key"), "copies").dropDuplicates(["row_key"]), "copies")
    return keyed.join(copies.hint("shuffle_hash"), "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files; returns each one's place in them, length and checksum."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_path())
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder")
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns what the last one does."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
