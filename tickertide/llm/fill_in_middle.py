"""Fill-in-the-middle training texts: a passage moves to the end, behind what surrounds it.

Each document is cut at two places drawn from its doc_id. The places a text may be cut at form a
boundary set, which gives the byte offsets of both cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.boundaries import character_boundaries, line_boundaries

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_UNITS = {"characters": character_boundaries, "lines": line_boundaries}


def _draw(seed: int, part: int) -> Column:
    """The ``part``-th of eight 32-bit numbers drawn from a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def _rearrange(unit: str, marks: tuple[str, str, str]):
    p, s, m = (x.encode() for x in marks)

    def one(text: bytes, form: str, x: int, y: int) -> tuple[int, str, int | None, int | None, bytes]:
        data = np.frombuffer(text, dtype=np.uint8)
        cuts = _UNITS[unit](data)
        n = cuts.size - 1
        if not text or form == "plain" or any(k in text for k in (p, s, m)):
            return n, "plain", None, None, text
        first, last = sorted((x % (n + 1), y % (n + 1)))
        a, b = cuts.select(first), cuts.select(last)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        parts = (s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle)
        return n, form, first, last - first, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() for t in batch.column("text").cast(pa.large_binary()))
            rows = [one(*r) for r in zip(texts, *(batch.column(c).to_pylist() for c in ("form", "x", "y")))]
            n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
            numbers = [pa.array(v, pa.int64()) for v in (n, prefix, middle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), numbers[0], pa.array(form, pa.string()), numbers[1], numbers[2], pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix", "middle", "output"],
            )

    return run


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, unit: str = "characters",
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Turn the documents (doc_id, text) into prefix, suffix and middle, or suffix, prefix and middle.

    ``plain_percent`` of the documents stay as they are, and of the others ``spm_percent`` begin with
    their suffix; empty texts and those that hold a mark always stay. Cuts fall between ``unit``
    (characters or lines), any two places being equally likely. Returns for each input row doc_id,
    n (units), form (plain, psm or spm), prefix and middle (their units; NULL if plain) and output.
    The same doc_id and seed give the same cuts again. A NULL text counts as empty, and rows
    without doc_id all get the same draws. Other columns are ignored.
    """
    form = F.when(_draw(seed, 2) % 100 >= 100 - plain_percent, "plain").when(_draw(seed, 3) % 100 < spm_percent, "spm").otherwise("psm")
    drawn = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        form.alias("form"), _draw(seed, 0).alias("x"), _draw(seed, 1).alias("y"),
    )
    return drawn.mapInArrow(_rearrange(unit, marks), "doc_id long, n long, form string, prefix long, middle long, output string")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))  # what stands before the first mark is empty
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*[F.element_at(parts, k + 1) for k in at]) for f, at in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)
