"""Benchmark decontamination: which words of a document repeat a benchmark item's passage.

A prefix-filtered set join in Spark. Items are cut into windows of consecutive words, and a
window's shingles are ordered by how rarely the documents use them. Since a whole window must
reappear, its rarest shingle is all of the prefix that has to be joined: a document's window takes
part only if its own rarest shingle is that of some window of the benchmark. Length and position
then say which words are compared, and a digest of all of them decides.

Only tables of fixed size pass through the driver: the shingle counts and a bitmap of the rarest
shingles. Neither the benchmark nor the texts are collected, broadcast or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm.tables import written
from tickertide.llm.words import hashed_words, letter_digit_bytes, mix, text_slices

SHINGLE = 3
#: Shingles are counted in this many buckets. More shingles than that share buckets, which blurs the
#: order of the rare ones but not the result.
COUNTERS = 1 << 18
#: Bits that tell the rarest shingles of the benchmark from others. A fuller bitmap lets more
#: document windows through to the join, which then finds no partner for them.
BITS = 1 << 27

_CANDIDATE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("prefix", pa.int64()), ("digest", pa.int64())])


def _digests(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each start on."""
    out = np.full(len(starts), length, dtype=np.uint64)
    for k in range(length):
        out = mix(out ^ words[starts + k], k + 1)
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _prefixes(words: np.ndarray, texts: np.ndarray, length: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of ``length`` words within a text, and the window's rarest shingle.

    A shingle is known by a number that sorts by its count's magnitude first and its hash second.
    """
    size = min(SHINGLE, length)
    shingles = _digests(words, np.arange(max(len(words) - size + 1, 0)), size)
    magnitude = np.frexp(counts[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.float64))[1]
    order = magnitude.astype(np.uint64) << np.uint64(57) | shingles >> np.uint64(7)
    rarest = _least(order, length - size + 1)
    starts = np.arange(len(rarest))
    starts = starts[np.repeat(texts[1:], np.diff(texts))[: len(rarest)] >= starts + length]
    return starts, rarest[starts]


def _bits(prefixes: np.ndarray) -> np.ndarray:
    return (mix(prefixes, 9) & np.uint64(BITS - 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles per bucket, summed over all texts of a task."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            words, _ = hashed_words(data, offsets, letter_digit_bytes())
            found = _digests(words, np.arange(max(len(words) - SHINGLE + 1, 0)), SHINGLE)
            counts += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _item_windows(counts, width: int):
    """Every window of every item; an item of fewer words than ``width`` is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, texts = hashed_words(data, offsets, letter_digit_bytes())
                lengths = np.minimum(np.diff(texts), width)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    starts, prefixes = _prefixes(words, texts, length, counts.value)
                    item = np.searchsorted(texts, starts, side="right") - 1
                    own = lengths[item] == length
                    starts, prefixes, item = starts[own], prefixes[own], item[own]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row + item)), pa.array(np.full(len(item), length)), pa.array(prefixes.view(np.int64)),
                            pa.array(_digests(words, starts, length).view(np.int64)), pa.array(_bits(prefixes)),
                        ],
                        ["item_id", "length", "prefix", "digest", "bit"],
                    )

    return run


def _candidates(counts, bitmap, lengths: list[int]):
    """Each text's number of words, and its windows whose rarest shingle the benchmark may have, too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, texts = hashed_words(data, offsets, letter_digit_bytes())
                parts = [np.zeros((4, 0), dtype=np.int64)]
                for length in lengths:
                    starts, prefixes = _prefixes(words, texts, length, counts.value)
                    bits = _bits(prefixes)
                    known = (bitmap.value[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                    starts, prefixes = starts[known], prefixes[known]
                    digests = _digests(words, starts, length)
                    parts.append(np.stack([starts, np.full(len(starts), length), prefixes.view(np.int64), digests.view(np.int64)]))
                found = np.concatenate(parts, axis=1)
                found = found[:, np.argsort(found[0], kind="stable")]
                bounds = np.searchsorted(found[0], texts)
                found[0] -= np.repeat(texts[:-1], np.diff(bounds))
                rows = pa.StructArray.from_arrays([pa.array(x) for x in found], fields=list(_CANDIDATE))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts) - 1), pa.array(np.diff(texts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)],
                    ["doc_id", "n_words", "found"],
                )

    return run


def _filled(pairs: DataFrame, size: int, kind: type) -> np.ndarray:
    """An array of fixed size from rows of (place, value)."""
    rows, out = pairs.toArrow(), np.zeros(size, dtype=np.int64)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out.view(kind)


def _joined_spans(hits: DataFrame) -> DataFrame:
    """Per row, the spans that its hits (row, start, end, items) cover, and the items of all of them."""
    ordered = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= F.col("before"), 0).otherwise(1)
    span = F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    items = F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    spans = hits.withColumn("before", before).withColumn("apart", apart).withColumn("span", span)
    spans = spans.groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), items)
    return spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), items)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where the documents (doc_id, text) repeat passages of the benchmark (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A window is
    ``width`` consecutive words of an item; an item of fewer words, but not none, is one window.
    Returns, for each input row: doc_id, n_words, spans (start and end word of each passage that
    windows cover, in order, not touching) and items (ids of the items found, as strings in order).
    A NULL or empty text has no words. An item without an id marks words but isn't listed; items
    with the same id count as one. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    counted = docs.select("text").mapInArrow(_count_shingles, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = sc.broadcast(_filled(counted, COUNTERS, np.int64))

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = items.mapInArrow(_item_windows(counts, width), "item_id string, length long, prefix long, digest long, bit long")
    key = ["prefix", "length", "digest"]
    windows = written(items.groupBy(*key).agg(F.collect_set("item_id").alias("items"), F.first("bit").alias("bit")), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    bits = windows.groupBy(F.expr("bit DIV 64")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))"))
    bitmap = sc.broadcast(_filled(bits, BITS // 64, np.uint64))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, found array<struct<start: long, length: long, prefix: long, digest: long>>"
    read = docs.select("doc_id", "text").mapInArrow(_candidates(counts, bitmap, lengths), schema)
    read = written(read.withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")
    hits = read.select("row", F.inline("found")).join(windows.drop("bit"), key)
    hits = hits.select("row", "start", (F.col("start") + F.col("length")).alias("end"), "items")
    return read.join(_joined_spans(hits), "row", "left").select(
        "doc_id", "n_words",
        F.coalesce("spans", F.expr("CAST(array() AS array<struct<start: long, end: long>>)")).alias("spans"),
        F.coalesce(F.array_sort("items"), F.expr("CAST(array() AS array<string>)")).alias("items"),
    )
