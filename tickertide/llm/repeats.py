"""Passages that occur more than once in a corpus, found by run-length indexes of its pieces.

A passage of ``length`` bytes is named by the least hash among its shorter grams, so equal passages
have equal names wherever they stand. Neighbouring passages of one name make a piece. Pieces are
counted. One whose name occurs nowhere else can only repeat itself, as a row of dashes does, and then
its least gram stands in it twice; the rest of those are left out. The bytes of the others are gathered
by name, each distinct piece once, and the run-length index of ``run_index`` tells which passages
occur elsewhere. What it finds in a piece holds for all copies of the piece.

Names that gather too many different pieces for one task (a notice that stands in countless
documents, each time in other surroundings) are cut again by longer grams. At last the grams are the
passages themselves, whose pieces are all equal, so no group stays large and none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.run_index import dense_codes, match_lengths
from tickertide.llm.tables import written
from tickertide.llm.words import EXACT_BYTES, mix, span_hashes

SLICE_BYTES = 1 << 20


def _stretches(column: pa.Array, overlap: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place in its text, bytes, offsets): whole texts together, or a part of a long one.

    The parts of a long text overlap, so that every passage lies in one of them.
    """
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        for at in range(ends[row], max(ends[stop] - overlap, ends[row] + 1), SLICE_BYTES):
            part = data[at : min(ends[stop], at + SLICE_BYTES + overlap)]
            inside = ends[row : stop + 1] - at if stop > row + 1 else np.array([0, len(part)])
            yield row, int(at - ends[row]), part, inside
        row = stop


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _repeated_names(grams: np.ndarray, names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbouring grams that are equal and both the least of a passage."""
    edge = np.zeros(width - 1, dtype=names.dtype)
    highest = ~_window_least(~np.concatenate([edge, names, edge]), width)  # of the passages with a gram
    least = np.flatnonzero(grams == highest)
    same = np.flatnonzero(grams[least[1:]] == grams[least[:-1]])
    return least[same], least[same + 1]


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text, start and number of passages of each piece, the name they share, and whether some may be equal."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool))
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(data, at, at + gram, EXACT_BYTES)
    names = _window_least(grams, length - gram + 1)
    one, other = _repeated_names(grams, names, length - gram + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(names)]
    whole = np.flatnonzero(np.arange(len(names)) + length <= offsets[text + 1])
    names, text = names[whole], text[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [len(whole)]]))
    # A name may go on and on in a text that repeats itself: cut such pieces at a fixed size.
    most = length - gram + 1
    parts = -(-count // most)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + part * most
    count = np.minimum(np.repeat(count, parts) - part * most, most)
    start = whole[first]
    next_other = np.append(other, len(data))[np.searchsorted(one, start)]
    return text[first], start - offsets[text[first]], count, names[first], next_other < start + count + length - gram


_PIECES = "a long, b long, copies long, name long, piece long, start long, passages int, loops boolean"


def _cut(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, place, data, offsets in _stretches(batch.column("text"), length - 1):
                text, start, count, names, loops = pieces_of(data, offsets, length, gram)
                at = start + offsets[text]
                content = span_hashes(data, at, at + count + length - 1, EXACT_BYTES)
                own = [batch.column(c).take(pa.array(text + row)) for c in ("a", "b", "copies")]
                numbers = [names.view(np.int64), mix(content, 7).view(np.int64), start + place, count.astype(np.int32), loops]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, numbers)], ["a", "b", "copies", "name", "piece", "start", "passages", "loops"])

    return run


_FOUND = pa.schema([("name", pa.int64()), ("piece", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _index(length: int):
    """The passages of a group's pieces that occur elsewhere, as stretches of passage starts."""

    def run(group: pa.Table) -> pa.Table:
        name, piece = group.column("name").to_numpy(), group.column("piece").to_numpy()
        _, rows = np.unique(np.stack([name, piece]), axis=1, return_index=True)
        texts = group.column("text").to_pylist()
        sizes = np.array([len(texts[r]) for r in rows]) + 1
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"\0".join([*(texts[r] for r in rows), b""]), dtype=np.uint8)
        text = dense_codes(data)
        text[starts + sizes - 1] = 0
        known = np.zeros(len(text), dtype=np.int64)
        known[starts] = np.where(group.column("copies").to_numpy()[rows] > 1, sizes - 1, 0)
        again = match_lengths(text, known, length) >= length
        owner = np.repeat(np.arange(len(rows)), sizes)
        again &= np.arange(len(text)) + length <= (starts + sizes - 1)[owner]
        edge = np.diff(np.concatenate([[False], again, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        at = owner[first]
        found = [name[rows[at]], piece[rows[at]], (first - starts[at]).astype(np.int32), (last - starts[at]).astype(np.int32)]
        return pa.Table.from_arrays([pa.array(x) for x in found], schema=_FOUND)

    return run


def repeated_spans(texts: DataFrame, length: int, grams: tuple[int, ...], group_bytes: int) -> DataFrame:
    """Stretches of ``texts`` (a, b, text as binary, copies) made of passages that occur elsewhere.

    a and b identify a text; ``copies`` says how many times it counts. Returns a, b and spans
    (start, end; end exclusive; they may overlap), for texts that have any.
    """
    pieces = written(texts.mapInArrow(_cut(length, grams[0]), _PIECES), "pieces")
    one = [F.first(c).alias(c) for c in ("a", "b", "start", "passages", "loops")]
    distinct = pieces.groupBy("name", "piece").agg(F.sum("copies").alias("copies"), *one)
    distinct = distinct.withColumn("size", F.col("passages") + F.lit(length - 1))
    repeats = (F.sum("copies") > 1) | F.max("loops")
    names = distinct.groupBy("name").agg(F.sum("size").alias("name_bytes"), repeats.alias("repeats")).filter("repeats")
    wanted = written(distinct.drop("loops", "passages").join(names.drop("repeats").hint("shuffle_hash"), "name"), "shared-pieces")
    part = F.expr("substring(text, CAST(start + 1 AS INT), CAST(size AS INT))")
    gathered = texts.drop("copies").join(wanted.hint("shuffle_hash"), ["a", "b"]).select("name", "piece", "copies", "name_bytes", part.alias("text"))

    small = F.col("name_bytes") <= group_bytes
    total, hot = wanted.agg(F.sum(F.when(small, F.col("size"))), F.count(F.when(~small, 1))).first()
    groups = F.pmod(F.xxhash64("name"), F.lit((total or 0) // group_bytes + 1))
    found = gathered.filter(small).groupBy(groups.alias("group")).applyInArrow(_index(length), "name long, piece long, first int, last int")
    if hot:
        again = gathered.filter(~small).select(F.col("name").alias("a"), F.col("piece").alias("b"), "text", "copies").distinct()
        inner = repeated_spans(written(again, "crowded-pieces"), length, grams[1:], group_bytes)
        inner = inner.select(F.col("a").alias("name"), F.col("b").alias("piece"), F.explode("spans").alias("s"))
        found = found.unionByName(inner.selectExpr("name", "piece", "CAST(s.start AS INT) AS first", f"CAST(s.end - {length} AS INT) AS last"))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    found = written(found, "repeated")
    return pieces.join(found, ["name", "piece"]).groupBy("a", "b").agg(F.collect_list(span).alias("spans"))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, rest, done, count = text.as_buffer(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if start > done or not count:
                    count += 1
                    rest.append(text[done:start])
                done = max(done, end)
            kept.append(b"".join([*rest, text[done:]]))
            removed.append(len(text) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_removed", "n_spans", "kept"],
        )


def drop_repeated_passages(
    docs: DataFrame, length: int = 200, grams: tuple[int, ...] = (50, 125, 175), group_bytes: int = 1_000_000
) -> DataFrame:
    """Remove from the documents (doc_id, text) all bytes of passages that occur more than once.

    A passage is any ``length`` bytes of a text's UTF-8 form. It goes wherever it stands, its first
    occurrence and overlapping ones included. Returns for each input row doc_id, n_bytes, n_removed,
    n_spans (stretches removed) and kept: the remaining bytes, which may begin or end within a
    character. A NULL text counts as empty; texts shorter than ``length`` stay whole. Rows may share
    a doc_id or lack one. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    docs = docs.withColumns({"a": F.coalesce("doc_id", F.lit(0)), "b": F.hash("text").cast("long")})
    spans = repeated_spans(docs.select("a", "b", "text", F.lit(1).cast("long").alias("copies")), length, (*grams, length), group_bytes)
    joined = docs.join(spans.hint("shuffle_hash"), ["a", "b"], "left").select("doc_id", "text", "spans")
    out = joined.mapInArrow(_strip, "doc_id long, n_removed long, n_spans long, kept binary")
    return out.select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept")
