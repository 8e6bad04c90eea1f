"""Repeated passages, infilling and manifests against brute force, on small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertide.llm.boundaries import BoundarySet, Bitmap, Places, Runs, character_boundaries, line_boundaries
from tickertide.llm.fill_in_middle import fill_in_middle, restored
from tickertide.llm.manifest import dataset_manifest
from tickertide.llm.repeats import drop_repeated_passages
from tickertide.llm.run_index import match_lengths


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_match_lengths_equal_brute_force():
    rng = np.random.default_rng(3)
    block = rng.integers(1, 4, 30)
    text = np.concatenate([block, rng.integers(1, 5, 25), block[4:], [0], block[:20], [0], np.full(40, 2), [0]]).astype(np.uint16)
    got = match_lengths(text, np.zeros(len(text), dtype=np.int64), 6)
    for i in range(len(text)):
        best = 0
        for j in range(len(text)):
            k = 0
            while i != j and max(i, j) + k < len(text) and text[i + k] == text[j + k]:
                k += 1
            best = max(best, k)
        assert got[i] == best if best >= 6 else got[i] < 6


@pytest.mark.parametrize("group_bytes", [1_000_000, 3000, 300])
def test_repeated_passages_equal_brute_force(spark, group_bytes):
    """Whole groups, and groups that are cut again because they hold too many pieces."""
    rng = random.Random(1)

    def made_up(n):
        return "".join(rng.choice("ab cdé") for _ in range(n))

    p, q, length = made_up(60), made_up(45), 40
    texts = [made_up(30) + p + made_up(20), p[5:] + made_up(9), None, "", "ab" * 300, "x" * 100, q + q, made_up(10) + q[3:] + p[3:50], p, p, "short"]
    texts += [made_up(rng.randint(0, 20)) + p + made_up(15) for _ in range(40)]
    rows = [*enumerate(texts), (None, p + "z"), (0, p + "y"), (0, p + "y")]
    data = [(t or "").encode() for _, t in rows]
    counts = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    want = []
    for (doc_id, _), b in zip(rows, data):
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc_id, len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g)))
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows], "doc_id long, text string, a int, name string")
    got = [(*r[:4], bytes(r.kept)) for r in drop_repeated_passages(docs, length, (10, 25), group_bytes).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_passages_that_repeat_only_within_themselves_are_removed(spark):
    """Short loops between other text, such as rules and stuttered words, whose copies overlap."""
    rng, length, letters = random.Random(2), 40, "abcdefghijklmnopqrstuvwxyz012345"
    texts = []
    for period in range(1, 31):
        for k, more in enumerate((-1, 0, 3)):
            loop = (letters[k:] + letters[:k])[:period] * 80
            before, after = ("".join(rng.choice("ABCDEFGH") for _ in range(30)) for _ in range(2))
            texts.append(before + loop[: length + period + more] + after)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in drop_repeated_passages(docs, length, (10, 25)).collect()}
    for k, text in enumerate(texts):
        looped = len(text) - 60
        assert got[k] == ((0, 0, text) if k % 3 == 0 else (looped, 1, text[:30] + text[-30:])), text


def test_no_documents_have_no_repeated_passages(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundary_sets_find_each_place():
    rng = np.random.default_rng(5)
    lists, bitmap = np.arange(0, 60_000, 97), np.flatnonzero(rng.random(65_536) < 0.5)
    places = np.concatenate([lists, 65_536 + bitmap, np.arange(200_000, 280_000)])
    found = BoundarySet(places)
    assert {type(c) for c in found.containers} == {Places, Bitmap, Runs}
    at = [0, 5, len(lists) - 1, len(lists), *rng.integers(0, len(places), 300), len(places) - 1]
    assert [found.select(int(n)) for n in at] == places[at].tolist()
    text = np.frombuffer("aé🙂\nb\n".encode(), dtype=np.uint8)
    characters, lines = character_boundaries(text), line_boundaries(text)
    assert [characters.select(n) for n in range(characters.size)] == [0, 1, 3, 7, 8, 9, 10]
    assert [lines.select(n) for n in range(lines.size)] == [0, 8, 10]


def test_infilling_moves_the_middle_and_back(spark):
    texts = [None, "", "a", "has <S> inside", "é🙂" * 40_000, *[f"text {k}\nof <two|lines> ünd {k}" for k in range(80)]]
    docs = spark.createDataFrame([(k, t, "f") for k, t in enumerate(texts)], "doc_id long, text string, form string")
    rows = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        h = [int(digest(f"1:{r.doc_id}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        p, m, s = text[:a], text[a:b], text[b:]
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (a, b - a)
        assert (r.n, r.form, r.prefix, r.middle, r.output, r.again) == (len(text), form, *sizes, want, text)
    by_line = fill_in_middle(docs, plain_percent=0, unit="lines").filter("form = 'psm' AND doc_id > 4").collect()
    for r in by_line:
        first, last = texts[r.doc_id].splitlines(keepends=True)
        assert r.n == 2 and set(re.split("<[PSM]>", r.output)) <= {"", first, last, first + last}
    assert by_line


def tree(nodes, members, proofs):
    while len(nodes) > 1:
        above, gathered = [], []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for j, own in enumerate(members[k : k + 3]):
                for doc_id in own:
                    proofs[doc_id] += ["".join(run[:j]), "".join(run[j + 1 :])]
            above.append(digest(*run))
            gathered.append(sum(members[k : k + 3], []))
        nodes, members = above, gathered
    return nodes[0], members[0]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_brute_force(spark, levels):
    rows = [(k, ["a", "é", None, "b"][k % 11 % 4], f"t\n{k}" if k % 7 else None) for k in range(60)] + [(60, "single", "t")]
    docs = spark.createDataFrame([(*r, (r[2] or "").replace("0", "x") if r[2] else None, 1) for r in rows], "doc_id long, source string, text string, got string, size int")

    def leaf(*values):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    proofs, tops, subroot = {r[0]: [] for r in rows}, [], {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = [r for r in rows if r[1] == source]
        tops.append(tree([leaf(r[0], r[2]) for r in own], [[r[0]] for r in own], proofs))
        subroot |= dict.fromkeys(tops[-1][1], tops[-1][0])
    root, _ = tree([t for t, _ in tops], [m for _, m in tops], proofs)
    got = {r.doc_id: r for r in dataset_manifest(docs, ["doc_id", "text"], {"text": "got"}, levels=levels).collect()}
    assert len(got) == len(rows)
    for doc_id, _, text in rows:
        r, node = got[doc_id], leaf(doc_id, text and text.replace("0", "x"))
        for left, right in zip(proofs[doc_id][::2], proofs[doc_id][1::2]):
            node = digest(left, node, right)
        assert (r.leaf, r.subroot, r.root, r.proof) == (leaf(doc_id, text), subroot[doc_id], root, proofs[doc_id])
        assert (r.folded_root, r.verified) == (node, "0" not in (text or ""))


def test_manifest_of_odd_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (None, None, None)]
    found = dataset_manifest(spark.createDataFrame(rows, "doc_id long, source string, text string"), ["doc_id", "source", "text"]).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert dataset_manifest(spark.createDataFrame([], "doc_id long, source string"), ["doc_id"]).count() == 0
