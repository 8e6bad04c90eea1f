"""Main text of web pages through wrappers learned for each host.

Pages of a host come from the same template. Their wrapper is a regular expression over blocks
without alternatives, found in the manner of RoadRunner (Crescenzi, Mecca and Merialdo, 2001): the
streams of blocks of two pages are aligned, runs that repeat become repeated groups, what only one
page has becomes optional, and texts become slots. Each slot is judged once for the whole host, by
where it lies and by what all the host's pages have in it; a page's text is what its blocks put
into the slots of the article.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.html_tree import Block, parse
from tickertide.llm.tables import written

LONGEST_REPEAT = 4
#: ``Block.repeats`` of a repeated group's last block, and of those before it; 0 outside such groups.
ENDS, GOES_ON = 1, 2
HOSTS_AT_ONCE = 5_000

#: Tags and names of page furniture.
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog head title search fieldset legend".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: What a name such as ad-slot or share-buttons says besides what the block is for.
HOLDERS = frozenset("area bar block box button buttons container group holder icons inner items links list outer panel row section slot unit wrap wrapper".split())
#: How names such as has-sidebar begin, which tell a state and not what the block is for.
STATES = frozenset("has hide is no not show with without".split())
#: Names that mark the article where no tag does.
ARTICLE_NAMES = frozenset("article articlebody body content entry main post story text".split())


def fold(blocks: list[Block]) -> list[Block]:
    """Turn runs of alike groups of blocks into one repeated group each, the groups' contents aligned."""
    for width in range(1, LONGEST_REPEAT + 1):
        if len(blocks) < 2 * width:
            break
        out: list[Block] = []
        for block in blocks:
            out.append(block)
            if len(out) >= 2 * width and all(a.label == b.label != "#" for a, b in zip(out[-2 * width : -width], out[-width:])):
                again = out[-width:]
                del out[-width:]
                for a, b in zip(out[-width:], again):
                    _join(a, b)
                    a.repeats = GOES_ON
                out[-1].repeats = max(again[-1].repeats, ENDS)
        blocks = out
    return blocks


def _join(into: Block, other: Block, apart: bool = False) -> None:
    """Take in another block, of other pages if ``apart``; else the pages of both may be the same."""
    into.children = align(into.children, other.children, apart)
    into.pages = into.pages + other.pages if apart else max(into.pages, other.pages)
    into.texts += other.texts
    into.chars += other.chars
    into.linked += other.linked
    into.constant = into.constant if into.constant == other.constant else None


def _matches(one: list[Block], two: list[Block]) -> list[int | None]:
    """For each block of ``two`` its place in ``one``, or None, so that as many as possible have one.

    Places ascend, but those in a repeated group are free to come in any order and number.
    """
    a, b = [x.label for x in one], [x.label for x in two]
    if a == b:
        return [*range(len(a))]
    parts: list[dict[str, int]] = []
    for k, block in enumerate(one):
        if not k or one[k - 1].repeats != GOES_ON:
            parts.append({})
        parts[-1].setdefault(block.label, k)
    again = [one[max(p.values())].repeats > 0 for p in parts]
    best = [[0] * (len(b) + 1) for _ in range(len(parts) + 1)]
    for i in range(len(parts) - 1, -1, -1):
        row, below, part, stay = best[i], best[i + 1], parts[i], again[i]
        for j in range(len(b) - 1, -1, -1):
            row[j] = (row if stay else below)[j + 1] + 1 if b[j] in part else max(below[j], row[j + 1])
    out: list[int | None] = [None] * len(b)
    i = j = 0
    while i < len(parts) and j < len(b):
        if b[j] in parts[i]:
            out[j] = parts[i][b[j]]
            i, j = i + (not again[i]), j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return out


def align(one: list[Block], two: list[Block], apart: bool = False) -> list[Block]:
    """Both streams in one: blocks that match are joined, the others stay as optional ones.

    The result matches whatever one of the two matches.
    """
    if len(one) == len(two) and all(a.label == b.label for a, b in zip(one, two)):
        for a, b in zip(one, two):
            _join(a, b, apart)
            a.repeats = max(a.repeats, b.repeats)
        return one  # folded before
    places = _matches(one, two)
    before: list[list[int]] = [[] for _ in range(len(one) + 1)]
    following = len(one)
    for j in range(len(two) - 1, -1, -1):
        if places[j] is None:
            before[following].append(j)
        else:
            following = places[j]
    out: list[Block] = []
    at_one, at_two = [0] * len(one), [0] * len(two)
    for i in range(len(one) + 1):
        for j in reversed(before[i]):
            at_two[j] = len(out)
            out.append(two[j])
        if i < len(one):
            at_one[i] = len(out)
            out.append(one[i])
    joined: dict[int, Block] = {}
    for j, i in enumerate(places):
        if i is not None:
            at_two[j] = at_one[i]
            if i in joined:
                _join(joined[i], two[j])
            else:
                joined[i] = two[j]
    # Blocks that follow each other in a repeated group, or against the order here, span one here.
    spans = [(at[k], at[k + 1]) for at, blocks in ((at_one, one), (at_two, two)) for k in range(len(blocks) - 1) if blocks[k].repeats == GOES_ON]
    spans += [(a, b) for a, b in zip(at_two, at_two[1:]) if b <= a]
    spans += [(at[k],) * 2 for at, blocks in ((at_one, one), (at_two, two)) for k, x in enumerate(blocks) if x.repeats]
    for i, block in joined.items():
        _join(one[i], block, apart)
    for block in out:
        block.repeats = 0
    reach = [-1] * len(out)
    for span in spans:
        reach[min(span)] = max(reach[min(span)], max(span))
    last = -1
    for k, block in enumerate(out):
        inside, last = k <= last, max(last, reach[k])
        block.repeats = GOES_ON if k < last else ENDS if inside or k == last else 0
    return fold(out)


def folded(block: Block) -> Block:
    """The block with every repetition inside it folded, from the innermost on."""
    block.children = fold([folded(c) for c in block.children])
    return block


def merge(wrapper: Block | None, page: Block) -> Block:
    """The wrapper, extended so that it also matches the page (or another wrapper of the host)."""
    if wrapper is None:
        return page
    _join(wrapper, page, apart=True)
    return wrapper


def _text_size(block: Block) -> int:
    """Characters of unlinked text below the block, page furniture aside."""
    if block.label == "#":
        return block.chars - block.linked
    return 0 if _is_furniture(block) else sum(map(_text_size, block.children))


@lru_cache(maxsize=10_000)
def _purposes(label: str) -> frozenset[str]:
    """What each of a block's names says it is for: the last word of a name that says anything."""
    found = set()
    for name in label.split(" ")[1:]:
        words = [w for w in name.replace("_", "-").split("-") if w]
        while len(words) > 1 and words[-1] in HOLDERS:
            words.pop()
        if words and words[0] not in STATES:
            found.add(words[-1])
    return frozenset(found)


def _is_furniture(block: Block, in_article: bool = False) -> bool:
    tag, names = block.tag, _purposes(block.label)
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main", "p") and not FURNITURE_NAMES.isdisjoint(names) or (
        tag == "article" and not {"comment", "comments", "reply", "related", "promo", "sponsored", "ad"}.isdisjoint(names)
    )


def _article(block: Block) -> list[Block]:
    """The blocks that hold the article: those marked by tag, or else by name, or else all."""

    def marked(at: Block, test) -> list[Block]:
        if _is_furniture(at):
            return []
        inner = [x for c in at.children for x in marked(c, test)]
        if test(at) and sum(map(_text_size, inner)) * 2 < _text_size(at):
            return [at]
        return inner

    for test in (
        lambda x: x.tag in ("article", "main") or "main" in _purposes(x.label),
        lambda x: not ARTICLE_NAMES.isdisjoint(_purposes(x.label)),
    ):
        if found := marked(block, test):
            return found
    return [block]


def judge(wrapper: Block) -> Block:
    """Mark the wrapper's text slots that belong to the article."""
    for article in _article(wrapper):
        varies = max((s for s in _slots(article)), key=lambda s: s.chars, default=None)
        template_text = wrapper.pages >= 5 and varies is not None and varies.constant is None
        _keep(article, wrapper.pages / 2 if template_text else inf, article is not wrapper, True)
    return wrapper


def _slots(block: Block) -> Iterator[Block]:
    if block.label == "#":
        yield block
    for child in block.children:
        yield from _slots(child)


def _keep(block: Block, most: float, marked: bool, top: bool = False) -> None:
    """Keep the article's texts; the same words on more than ``most`` pages are the template's.

    Unless the article is ``marked``, headers and lists of links belong to the page and not to it.
    """
    if not top and _is_furniture(block, in_article=marked):
        return
    if not marked and block.tag in ("ul", "ol") and (own := [*_slots(block)]) and sum(s.linked for s in own) >= 0.9 * sum(s.chars for s in own):
        return  # a list of links only
    block.kept = True
    prose = block.tag in ("p", "pre", "blockquote") or block.tag[:1] == "h" and block.tag[1:].isdigit()
    for child in block.children:
        if child.label != "#":
            _keep(child, most, marked)
        elif prose or child.constant is None or child.pages <= most:
            child.kept = True


def main_text(source: str | None, wrapper: Block | None) -> str:
    """The page's article by its host's wrapper, one line for each block."""
    root, texts = parse(source or "")
    page = folded(root)
    found: list[int] = []

    def collect(slots: Block, blocks: list[Block]) -> None:
        for place, block in zip(_matches(slots.children, blocks), blocks):
            slot = slots.children[place] if place is not None else None
            if slot is None and slots.kept:  # in the article, but like nothing seen there: judge it by itself
                slot = block
                if block.label == "#":
                    block.kept = True
                else:
                    _keep(block, inf, True)
            if slot is not None:
                if slot.kept:
                    found.extend(block.texts)
                collect(slot, block.children)

    collect(wrapper or judge(page), page.children)
    return "\n".join(texts[k] for k in sorted(found))


def dump(block: Block) -> list:
    return [block.label, [dump(c) for c in block.children], block.chars, block.linked, block.constant, block.pages, block.kept, block.repeats]


def load(row: list) -> Block:
    label, children, chars, linked, constant, pages, kept, repeats = row
    return Block(label, [load(c) for c in children], [], chars, linked, constant, pages, kept, repeats)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's pages of each host in one wrapper, so a host sends few rows on however many pages it has."""
    known: dict[str, Block] = {}

    def ready() -> pa.RecordBatch:
        rows = [json.dumps(dump(w)) for w in known.values()]
        return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(rows, pa.string())], ["host", "wrapper"])

    for batch in batches:
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            known[host] = merge(known.get(host), folded(parse(source.as_py() or "")[0]))
            known[host].texts = []
        if len(known) > HOSTS_AT_ONCE:
            yield ready()
            known.clear()
    yield ready()


def _finish(rows: pa.Table) -> pa.Table:
    wrapper = None
    for row in sorted(rows.column("wrapper").to_pylist()):
        wrapper = merge(wrapper, load(json.loads(row)))
    return pa.table({"host": rows.column("host").slice(0, 1), "wrapper": [json.dumps(dump(judge(wrapper)))]})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ready: dict[str, Block] = {}
    for batch in batches:
        texts = []
        for source, row in zip(batch.column("html"), batch.column("wrapper").to_pylist()):
            if row not in ready:
                if len(ready) > HOSTS_AT_ONCE:
                    ready.clear()
                ready[row] = load(json.loads(row))
            texts.append(main_text(source.as_py(), ready[row]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page (page_id, url, html), as text: page_id, url, text.

    Blocks stand in page order, one line each, with character references decoded and white space
    turned into single spaces. Left out are menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and readers' comments. A NULL or empty page has an empty text. Pages
    without a host in their url share a wrapper. One row comes out for each row that goes in; other
    columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = written(
        pages.select("host", "html").mapInArrow(_learn, "host string, wrapper string")
        .groupBy("host").applyInArrow(_finish, "host string, wrapper string"),
        "wrappers",
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, f"page_id {kind}, url string, text string"
    )
