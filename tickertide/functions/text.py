"""Text cleaning and whole-word mention counting."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from both ends of text: U+0009-000D, 0020, 0085, 00A0, 1680,
# 2000-200A, 2028, 2029, 202F, 205F and 3000. Spark's trim() removes only spaces, so the set is
# spelled out for btrim().
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A space inside an alias matches exactly one of these characters (not a vertical tab).
ALIAS_SPACE_CLASS = r"[\t\n\f\r ]"

# Word characters for mention boundaries: ASCII only, so "solé" and "$sol" still count as "sol".
# Java's \b would treat accented letters as word characters.
_NOT_BEFORE = r"(?<![0-9A-Za-z_])"
_NOT_AFTER = r"(?![0-9A-Za-z_])"


def clean_string(c: Column) -> Column:
    """Cast to text and strip the white-space characters in ``WHITESPACE`` from both ends."""
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def strip_prefix(c: Column, prefix: str = "t3_") -> Column:
    """Remove one ``prefix`` when it stands at the very start; a leading space defeats it."""
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 2**31 - 1)).otherwise(c)


# The two characters whose full Unicode lower case differs from their own per-character mapping:
# capital I with dot above (full: "i" plus a combining dot) and capital sigma (full: final sigma at
# the end of a word). Each is mapped to its per-character lower case first.
_SIMPLE_LOWER_FROM = "\u0130\u03a3"
_SIMPLE_LOWER_TO = "i\u03c3"


def unicode_lower(c: Column) -> Column:
    """Lower case by each character's own Unicode lower-case mapping (no context rules)."""
    return F.lower(F.translate(c, _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO))


def search_text(*parts: Column) -> Column:
    """Lower-cased search text: each part with NULL as empty, joined by one space. Never NULL."""
    return unicode_lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))


def _escape_alias(alias: str) -> str:
    out = []
    for ch in alias:
        if ch == " ":
            out.append(ALIAS_SPACE_CLASS)
        elif ch.isalnum() or ch == "_" or ord(ch) > 127:
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


def alias_pattern(aliases: Iterable[str]) -> str:
    """Java regex matching any alias as a whole word with ASCII word boundaries.

    Longer aliases come first so that, at one position, the longest alias is tried before its
    prefixes; boundaries make the count the same either way.
    """
    ordered = sorted(dict.fromkeys(aliases), key=lambda a: (-len(a), a))
    return _NOT_BEFORE + "(?:" + "|".join(_escape_alias(a) for a in ordered) + ")" + _NOT_AFTER


def alias_stems(aliases: Iterable[str]) -> list[str]:
    """Substrings one of which every match must contain: each alias up to its first space, minus
    those containing a shorter stem (``btcusdt`` contains ``btc``)."""
    stems: list[str] = []
    for s in sorted({a.split(" ")[0] for a in aliases}, key=lambda x: (len(x), x)):
        if not any(shorter in s for shorter in stems):
            stems.append(s)
    return stems


def count_mentions(text: Column, aliases: Iterable[str]) -> Column:
    """Number of non-overlapping whole-word alias matches in already lower-cased ``text``.

    NULL text gives NULL. Most texts do not mention a given coin, so the regex only runs on texts
    containing one of the alias stems (a plain substring search); any other text has no match and
    counts 0. The pattern is a literal, so Spark compiles it once per task.
    """
    aliases = list(aliases)
    stems = alias_stems(aliases)
    if not stems:
        return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(F.lit(0).cast("long"))
    maybe = reduce(lambda a, b: a | b, [text.contains(s) for s in stems])
    return (
        F.when(text.isNull(), F.lit(None))
        .when(maybe, F.regexp_count(text, F.lit(alias_pattern(aliases))))
        .otherwise(F.lit(0))
        .cast("long")
    )
