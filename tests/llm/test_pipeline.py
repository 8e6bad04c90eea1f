"""Each pipeline stage on small made-up documents, with repeated ids and clashing column names."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

WORDS = "the of and river stone light paper garden winter window music bridge forest market letter silver".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, accepted string, copies int, row_key string"


def prose(k, n=60):
    return " ".join(WORDS[(k * 7 + j * j * (k + 3)) % len(WORDS)] + str((k * j) % 11) for j in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "ab"[(i or 0) % 2], len(t or ""), "own", 7, "key") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(f"q{k}" for k in range(12)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, int(k % 4 > 0), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rows = [(k, prose(k) if k % 4 else "@@ ## 0000 ## " * (5 + k % 9)) for k in range(240)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def own_columns_stay(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", "accepted", "copies", "row_key"]
    assert {(r.accepted, r.copies, r.row_key) for r in df.collect()} == {("own", 7, "key")}


def test_quality_stage_drops_what_the_labels_call_bad(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.keep_good_quality(spark, docs, folder)
    own_columns_stay(kept)
    assert {r.doc_id for r in kept.collect()} == {k for k in range(240) if k % 4}


def test_near_duplicate_stage_keeps_different_texts_of_one_id(spark, folder):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (2, prose(2)), (3, prose(2) + " end"), (4, prose(4)), (None, prose(1)), (None, prose(1)), (5, None)]
    kept = pipeline.keep_one_of_each_group(spark, documents(spark, rows), folder)
    own_columns_stay(kept)
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got[(1, prose(1))] == 1 and got[(4, prose(4))] == 1 and got[(5, None)] == 1 and got[(None, prose(1))] == 2
    assert sum(n for (_, t), n in got.items() if t in (prose(2), prose(2) + " end")) == 1 and sum(got.values()) == 6


def test_benchmark_stage_drops_leaks_only(spark, folder):
    leak = "see " + " ".join(f"q{k}" for k in range(12))
    kept = pipeline.drop_benchmark_leaks(spark, documents(spark, [(1, leak), (2, "q1 q2 q3"), (3, None), (None, leak), (None, "fine")]), folder)
    own_columns_stay(kept)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == {(2, "q1 q2 q3"): 1, (3, None): 1, (None, "fine"): 1}


def test_mixing_stage_repeats_documents_of_wanted_sources(spark, folder):
    docs = documents(spark, [(k, prose(k, 20 + k)) for k in range(100)])
    mixed = pipeline.mix_by_source(spark, docs, folder)
    own_columns_stay(mixed)
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words["a"] / words["b"] == pytest.approx(5 / 2, rel=0.05)


def test_whole_run_writes_what_the_stages_keep(spark, folder):
    out = pipeline.run(spark, folder).orderBy("start").collect()
    assert {r.doc_id for r in out} <= {k for k in range(240) if k % 4} and len(out) > 100
    assert [r.start for r in out][1:] == [r.start + r.n_tokens for r in out][:-1]
