"""Learned operations, token files, pages and vectors."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertide.llm import rans
from tickertide.llm.hilbert import hilbert_keys
from tickertide.llm.html_tree import parse
from tickertide.llm.language import label_languages, learn_languages
from tickertide.llm.nearest import nearest_neighbours
from tickertide.llm.pieces import PieceEncoder
from tickertide.llm.quality import learn_quality, score_quality
from tickertide.llm.token_files import read_token_files, write_token_files
from tickertide.llm.wrappers import extract_main_text, folded, judge, main_text, merge

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held), texts_per_language=60)
    found = label_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 🙂")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in label_languages(odd, model).collect()} == {("und", 0.0)}
    nothing = learn_languages(docs.where("false"))
    assert label_languages(odd, nothing).where("lang_pred = 'und'").count() == 3


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 3 == 0
    metadata = ["lang", "source", "n_chars"]
    scored = score_quality(docs, learn_quality(docs, labels.where(~held), metadata), metadata).join(labels.where(held), "doc_id")
    good, bad = (scored.where(q) for q in ("quality = 1 AND toxic = 0", "quality = 0"))
    assert good.where("accepted").count() >= 0.97 * good.count() and bad.where("quality_score < 0.5").count() >= 0.8 * bad.count()
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "en", 0)], "doc_id long, text string, lang string, n_chars long").withColumn("source", F.lit(None).cast("string"))
    assert score_quality(odd, None, metadata).where("accepted AND quality_score = 0.5").count() == 2


def test_toxic_documents_are_rejected(spark):
    # made-up texts, a tenth of them with a word that stands for abuse
    random = np.random.default_rng(5)
    rows, marks = [], []
    for k in range(1200):
        words, toxic = [f"w{w}" for w in random.integers(0, 300, 40)], k % 10 == 0
        words[7] = "Abuse," if toxic else words[7]
        rows.append((k, " ".join(words), "en", f"s{k % 3}", 200))
        marks.append((k, 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    metadata = ["lang", "source", "n_chars"]
    scored = score_quality(docs, learn_quality(docs, labels.where("doc_id < 800"), metadata), metadata).where("doc_id >= 800")
    assert scored.where("doc_id % 10 = 0 AND accepted").count() <= 2 and scored.where("doc_id % 10 > 0 AND NOT accepted").count() <= 7


def test_blocks_decode_whole_and_from_marks():
    random = np.random.default_rng(1)
    for size in (0, 1, rans.LANES + 1, 600_001):
        symbols = np.minimum(random.zipf(1.3, size), 50_000).astype(np.uint32)
        model = rans.Model.of(np.bincount(symbols, minlength=1))
        coded = rans.encode(symbols, model)
        assert (rans.decode(coded, model) == symbols).all()
        assert (rans.decode(coded, model, size // 2 + 7, 100) == symbols[size // 2 + 7 :][:100]).all()


@needs_tokenizer
def test_pieces_encode_as_whole_texts_do():
    random = np.random.default_rng(2)
    parts = [*" \n\t\r\x0b\x1cab'st12.,!é×ß日🙂²", " ", "　", "'re", "<|endoftext|>", "  "]
    texts = ["".join(random.choice(parts, random.integers(0, 14))) for _ in range(20_000)] + [None, ""]
    encoder = PieceEncoder(TOKENIZER)
    got = [ids[a:b].tolist() for ids, ends in encoder.encode(pa.array(texts, pa.string()), 2) for a, b in zip(ends[:-1], ends[1:])]
    assert got == [e.ids + [2] for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@needs_tokenizer
def test_token_files_round_trip(spark, tmp_path):
    texts = {3: "one two", 1: None, 2: "long " * 3000, 7: "", 5: "ü 🙂\n\n x", 6: "x <|endoftext|> y"}
    rows = spark.createDataFrame([(k, t, "more") for k, t in texts.items()], "doc_id long, text string, start string")
    for name, docs in (("some", rows), ("none", rows.where("false"))):
        write_token_files(docs, str(tmp_path / name), TOKENIZER)
    got = sorted(read_token_files(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    encoder, place = Tokenizer.from_file(TOKENIZER), 0
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = np.array(encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (place, len(ids), zlib.crc32(ids.tobytes()))
        place += r.n_tokens
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_articles_without_page_furniture(spark):
    # made-up pages of one host, with a layout that no article tag marks
    def page(k):
        body = "".join(f"<p>Part {k}.{j} of   the <i>tex</i>t &amp; more" for j in range(1 + k % 3))
        form = "<form><p>Your mail <input></form>" if k % 2 else ""
        return (
            f"<html><head><title>T{k}</title><script>if (a<b) x('<p>')</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            f"<div class='sidebar'><p>Other {k}</div><div id=main-content><h1>Title {k}</h1><div class=notice>Cookies</div>{body}{form}"
            f"<div>Read more here</div></div><section id=comments><p>Nice {k}</section><footer>End</footer></body></html>"
        )

    rows = [(k, "https://Host.example/a", page(k), "extra") for k in range(8)] + [(8, None, None, ""), (9, "https://host.example/b", "", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for k in range(8):
        assert got[k].split("\n") == [f"Title {k}", *(f"Part {k}.{j} of the text & more" for j in range(1 + k % 3))]
    assert got[8] == got[9] == ""


def articles(pages):
    """The pages' texts by the wrapper of them all."""
    wrapper = None
    for page in pages:
        wrapper = merge(wrapper, folded(parse(page)[0]))
    judge(wrapper)
    return [main_text(page, wrapper).split("\n") for page in pages]


def test_articles_whose_blocks_come_in_any_order():
    # made-up articles of one host
    made = {"p": "<p>{}</p>", "h2": "<h2>{}</h2>", "ul": "<ul><li>{}</li></ul>", "figure": "<figure><figcaption>{}</figcaption></figure>"}
    random = np.random.default_rng(4)
    layouts = [["p", "figure", "p"], ["figure", "p", "figure"]]
    for n in range(150):
        pages, want = [], []
        for k, blocks in enumerate(layouts if not n else [random.choice([*made], random.integers(1, 12)) for _ in range(4)]):
            want.append([f"Title {k}", *(f"Text {k}.{j}" for j in range(len(blocks)))])
            body = "".join(made[b].format(t) for b, t in zip(blocks, want[-1][1:]))
            pages.append(f"<body><nav><p>Home</p></nav><article><h1>Title {k}</h1>{body}</article><footer>End</footer></body>")
        assert articles(pages) == want and articles(pages[::-1]) == want[::-1]


def test_only_what_most_pages_repeat_is_template_text():
    # made-up pages of one host; the last one alone has a caption, a table and a list
    more = "<figure><figcaption>Caption</figcaption></figure><table><tr><td>Cell</td></tr></table><ul><li>Item</li></ul>"
    pages = [
        f"<body><article><h1>Title {k}</h1><p>{f'Text {k} ' * 30}</p><div>Read more</div><section>{'same ' * 50}{k}</section>{more * (k == 7)}</article></body>"
        for k in range(8)
    ]
    for k, lines in enumerate(articles(pages)):
        assert lines == [f"Title {k}", (f"Text {k} " * 30).strip(), "same " * 50 + str(k), *(["Caption", "Cell", "Item"] if k == 7 else [])]


def test_self_closed_icons_end_at_once():
    # a made-up page
    icon = "<svg class='i' />"
    page = f"<body>{icon}<article><h1>Title{icon}</h1><p>One{icon}two <svg><path d='M0'/><text>no</text></svg>three</p><p>Four</p></article></body>"
    assert articles([page]) == [["Title", "One two three", "Four"]]


@pytest.mark.parametrize(
    ("body", "want"),
    [
        ("<header>Site</header><div class='post-content has-sidebar'><h1>T</h1><p>Text</p></div>", ["T", "Text"]),
        ("<article><h1>T</h1><p class='text ad-free'>Text</p><div class='ad-slot'>Buy</div></article>", ["T", "Text"]),
        ("<header>Site</header><ul><li><a href=/>Home</a></ul><h1>T</h1><p>Text</p>", ["T", "Text"]),
        ("<article><h1>T</h1><p>Text</p><ul><li><a href=/s>Source</a></li></ul></article>", ["T", "Text", "Source"]),
        ("<article><h1>T</h1>" + "<div>" * 10_000 + "Text</article>", ["T", "Text"]),
        ("<section class='comment-list'><p>Nice</p></section><main><p>Text</p></main><div id='site-footer'>End</div>", ["Text"]),
    ],
)
def test_names_and_nesting_of_blocks(body, want):
    # made-up pages
    assert articles([f"<html><body>{body}</body></html>"]) == [want]


def test_neighbours_on_a_hilbert_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    walk = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    made = random.normal(size=(4000, 8)).round(2)
    made[100:140] = made[0]  # more equal vectors than neighbours asked for
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] + [1.0] * 7), (9003, [None] * 8), (9004, []), (None, [1.0] * 8), (5, made[5].tolist())]
    rows = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(made)), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 50 == 0, least_rows=200, part_rows=100).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    norms, right = np.linalg.norm(made, axis=1), 0
    assert sorted(got) == list(range(0, 4000, 50))
    for query, found in got.items():
        cosines = (made * made[query]).sum(axis=1) / (norms * norms[query])
        cosines[query] = -2
        want = np.lexsort((np.arange(4000), -cosines))[:5]
        right += len({*want.tolist()} & {v for _, v, _ in found})
        assert all(score == cosines[v] for _, v, score in found)
    assert right >= 0.9 * 5 * len(got)
    assert [v for _, v, _ in sorted(got[0])] == [100, 101, 102, 103, 104]
