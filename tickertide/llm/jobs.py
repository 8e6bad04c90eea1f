"""Published jobs on text corpora: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` for each table. Every job applies one operation of this
subpackage to a whole table, with the parameters that production runs use.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.decontaminate import find_benchmark_passages
from tickertide.llm.fill_in_middle import fill_in_middle, restored
from tickertide.llm.language import label_languages, learn_languages
from tickertide.llm.line_dedup import LineIndex, drop_common_lines
from tickertide.llm.mix_sources import mix_sources
from tickertide.llm.near_duplicates import near_duplicates
from tickertide.llm.nearest import nearest_neighbours
from tickertide.llm.quality import learn_quality, score_quality
from tickertide.llm.repeats import drop_repeated_passages
from tickertide.llm.secrets import Ledger, secrets_by_document
from tickertide.llm.tables import table
from tickertide.llm.token_files import read_token_files, write_token_files
from tickertide.llm.wrappers import extract_main_text
from tickertide.session import new_run_dir


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = table(spark, data_dir, "documents")
    out = drop_common_lines(docs, LineIndex(min_docs=10).insert(docs))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near-equal texts it belongs to, and whether it is the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words repeat ten-word passages of benchmark items, and of which."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def tokenizer_path() -> str:
    """The tokenizer file that token ids come from, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place, length and checksum."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_path())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where they all lie."""
    docs = table(spark, data_dir, "documents")
    found = secrets_by_document(docs, Ledger().scan(docs))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by cosine."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by its text, from a model that never saw a quarter of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = label_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: What the documents table says of a document besides its text.
METADATA = ["lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality by text, by metadata and by both, and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    model = learn_quality(docs, table(spark, data_dir, "labels"), METADATA)
    scored = score_quality(docs, model, METADATA)
    return scored.select("doc_id", "text_score", "metadata_score", "quality_score", "accepted")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    found = extract_main_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def drop_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them belong to 200-byte passages that occur again, and a digest of the rest."""
    found = drop_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it was cut for fill-in-the-middle training, and digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix").alias("prefix_chars"), F.col("middle").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
