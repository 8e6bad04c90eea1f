"""Web pages as trees of their blocks, however badly nested their tags are."""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

#: Tags that break a text into blocks; all others are part of the running text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
#: What the start of a block ends, if it is open: blocks whose own end tag may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LISTS = frozenset("ul ol dl menu dir table".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<icon>svg)\b[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|button|object)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*+>|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NOT_IN_NAMES = re.compile(r"[^a-z_-]+")
#: Blocks nested deeper than this lie side by side at this depth.
DEEPEST = 100


@dataclass(slots=True)
class Block:
    """A block or, with label ``#``, a stretch of text in one.

    ``constant`` is the text's digest if it is the same wherever the block occurs, and ``pages`` the
    number of pages that have the block, or a lower bound of it.
    """

    label: str
    children: list[Block] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    constant: str | None = None
    pages: int = 1
    kept: bool = False
    repeats: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]


@lru_cache(maxsize=10_000)
def _label(name: str, attributes: str) -> str:
    named = " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split()
    names = (_NOT_IN_NAMES.sub("", n).strip("_-") for n in named)  # numbers tell pages apart, not layouts
    return " ".join(dict.fromkeys([name, *filter(None, names)]))


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=12).hexdigest()


def parse(source: str) -> tuple[Block, list[str]]:
    """The page's tree, and its texts in page order, with white space as single spaces.

    A text's character references are decoded. Scripts, styles, form fields and comments are left
    out. A block's label is its tag with its classes, id and role.
    """
    root = Block("")
    stack, texts, pending, linked, in_link, at = [root], [], [], 0, False, 0

    def close_text() -> None:
        nonlocal pending, linked
        if text := " ".join("".join(pending).split()):
            stack[-1].children.append(
                Block("#", texts=[len(texts)], chars=len(text), linked=min(linked, len(text)), constant=_digest(text))
            )
            texts.append(text)
        pending, linked = [], 0

    for match in [*_TAG.finditer(source), None]:
        if text := source[at : match.start() if match else len(source)]:
            pending.append(html.unescape(text))
            linked += len(pending[-1]) if in_link else 0
        if match is None:
            break
        at, name = match.end(), (match["name"] or "").lower()
        if name == "a":
            in_link = not match["end"]
        elif name == "br" or match["icon"] or match["raw"]:
            pending.append(" ")
        elif name in BLOCKS:
            close_text()
            if match["end"]:
                open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name), 0)
                del stack[open_at or len(stack) :]
                continue
            if stack[-1].tag == "p":
                stack.pop()
            for k in range(len(stack) - 1, 0, -1) if name in _ENDS else ():
                if stack[k].tag in _LISTS:
                    break
                if stack[k].tag in _ENDS[name]:
                    del stack[k:]
                    break
            block = Block(_label(name, match["attributes"] or ""))
            stack[min(len(stack), DEEPEST) - 1].children.append(block)
            if name != "hr":
                stack.append(block)
    close_text()
    return root, texts
