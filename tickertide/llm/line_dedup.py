"""Line dedup that can be undone: exact reference counts behind sharded cuckoo filters.

``LineIndex`` counts, for every line key, the documents that hold it. Keys held by ``min_docs``
documents or more are common; cuckoo filters (Fan et al., 2014), one per shard of the key space, hold
the common keys in a few bytes each. Inserting or removing documents changes the counts and then
only the fingerprints of keys that cross the threshold, so a removed document's lines stop counting
and lines dropped because of it come back. A filter that fills up is built anew from the counts,
with room for twice as many keys.

Dropping lines reads each text once against the filters. A filter may also answer yes for a rare
key; those keys are known from the count table and travel with the filters, so the answer is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.tables import written
from tickertide.llm.words import mix

SLOTS = 4
KICKS = 500
#: Share of its slots up to which a filter takes keys easily.
FULL = 0.85
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """A text's lines, and the key of each: 16 bytes, or none for a line of white space.

    The key stands for the line without ASCII white space at its ends and with A-Z lower-cased.
    """
    lines = (text or "").encode().split(b"\n")
    return lines, [xxhash.xxh3_128_digest(k) if (k := x.strip(_SPACE).lower()) else b"" for x in lines]


def _numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both buckets of each key; the second follows from the first and the fingerprint."""
    prints = (keys[:, 1] >> np.uint64(48)).astype(np.uint16)
    prints[prints == 0] = 1
    first = (keys[:, 1] & np.uint64(buckets - 1)).astype(np.int64)
    return prints, first, first ^ _jump(prints, buckets)


def _jump(prints: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(prints.astype(np.uint64), 7) & np.uint64(buckets - 1)).astype(np.int64)


class CuckooFilter:
    """Cuckoo filter over 16-byte keys. The few keys that find no place are kept as they are."""

    def __init__(self, table: bytes = bytes(2 * SLOTS), others: list[bytes] | tuple = ()):
        self.table = np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS).copy()
        self.others = {bytes(k) for k in others}

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of these keys with room for as many again."""
        buckets = 1 << int(np.ceil(np.log2(max(1, 2 * len(keys) / (SLOTS * FULL)))))
        made = cls(bytes(2 * SLOTS * buckets))
        made.add(keys)
        return made

    def has(self, keys: np.ndarray) -> np.ndarray:
        prints, one, two = _places(keys, len(self.table))
        found = ((self.table[one] == prints[:, None]) | (self.table[two] == prints[:, None])).any(axis=1)
        if self.others:
            found |= np.array([k.tobytes() in self.others for k in keys], dtype=bool)
        return found

    def add(self, keys: np.ndarray) -> None:
        table, jump = self.table, _jump(np.arange(2**16, dtype=np.uint16), len(self.table))
        for k, (fingerprint, one, two) in enumerate(zip(*(x.tolist() for x in _places(keys, len(table))))):
            moves, bucket = [], one if (table[one] == 0).any() else two
            for turn in range(KICKS):
                free = np.flatnonzero(table[bucket] == 0)
                slot = int(free[0]) if len(free) else turn % SLOTS
                moves.append((bucket, slot, int(table[bucket, slot])))
                table[bucket, slot], fingerprint = fingerprint, moves[-1][2]
                if not fingerprint:
                    break
                bucket ^= int(jump[fingerprint])
            else:
                self.others.add(keys[k].tobytes())
                for bucket, slot, was in reversed(moves):
                    table[bucket, slot] = was

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before. Equal fingerprints in a pair of buckets stand for
        each other, so it doesn't matter which of them goes."""
        for key, fingerprint, one, two in zip(keys, *(x.tolist() for x in _places(keys, len(self.table)))):
            if key.tobytes() in self.others:
                self.others.remove(key.tobytes())
                continue
            bucket = one if (self.table[one] == fingerprint).any() else two
            self.table[bucket, np.flatnonzero(self.table[bucket] == fingerprint)[0]] = 0


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per key, summed over each batch before anything is shuffled."""
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column(0):
            counts.update(set(line_keys(text.as_py())[1]))
        counts.pop(b"", None)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["key", "n"])


def _refit(changes: pa.Table) -> pa.Table:
    """One shard's filter after its newly common and no longer common keys; without one, a new one."""
    old = changes.filter(pc.is_valid(changes.column("fingerprints"))).select(["fingerprints", "others", "held"]).to_pylist()
    new = changes.filter(pc.is_valid(changes.column("common")))
    keys, common = _numbers(new.column("key").to_pylist()), np.array(new.column("common").to_pylist(), dtype=bool)
    if old:
        kept = CuckooFilter(old[0]["fingerprints"], old[0]["others"])
        kept.remove(keys[~common])
        kept.add(keys[common])
    else:
        kept = CuckooFilter.of(keys[common])
    held = (old[0]["held"] if old else 0) + int(common.sum()) - int((~common).sum())
    row = {"shard": changes.column("shard")[0].as_py(), "fingerprints": kept.table.tobytes(), "others": sorted(kept.others), "held": held}
    return pa.Table.from_pylist([row], schema=_FILTER)


_FILTER = pa.schema([("shard", pa.int32()), ("fingerprints", pa.binary()), ("others", pa.list_(pa.binary())), ("held", pa.int64())])


@dataclass(frozen=True)
class LineIndex:
    """Counts (key, n, shard) and filters (shard, fingerprints, others, held) of the documents inserted so far."""

    counts: DataFrame | None = None
    filters: DataFrame | None = None
    min_docs: int = 10
    shards: int = 64

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the documents (text) added; every row counts as a document."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without the documents (text), which must have been inserted."""
        return self._changed(docs, -1)

    def save(self, folder: str) -> None:
        self.counts.write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")

    @classmethod
    def load(cls, spark, folder: str, min_docs: int = 10, shards: int = 64) -> LineIndex:
        return cls(spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/filters"), min_docs, shards)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        new = docs.select("text").mapInArrow(_count_lines, "key binary, n long").select("key", (F.col("n") * sign).alias("n"), F.lit(0).alias("was"))
        if self.counts is not None:
            new = new.unionByName(self.counts.select("key", "n", F.col("n").alias("was")))
        counts = written(
            new.groupBy("key").agg(F.sum("n").alias("n"), F.sum("was").alias("was"))
            .withColumn("shard", (F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % self.shards).cast("int")),
            "line-counts",
        )
        common, was = F.col("n") >= self.min_docs, F.col("was") >= self.min_docs
        changes = counts.filter(common != was).select("shard", "key", common.alias("common"))
        if self.filters is not None:
            more = changes.groupBy("shard").agg(F.sum(F.when(F.col("common"), 1).otherwise(-1)).alias("more"))
            room = F.length("fingerprints") / 2 * FULL
            full = [r.shard for r in self.filters.join(more, "shard").filter(F.col("held") + F.col("more") > room).select("shard").collect()]
            anew = counts.filter(common & F.col("shard").isin(full)).select("shard", "key", F.lit(True).alias("common"))
            changes = changes.filter(~F.col("shard").isin(full)).unionByName(anew)
            changes = changes.unionByName(self.filters.filter(~F.col("shard").isin(full)), allowMissingColumns=True)
        else:
            changes = changes.withColumns({"fingerprints": F.lit(None).cast("binary"), "others": F.lit(None).cast("array<binary>"), "held": F.lit(None).cast("long")})
        filters = changes.groupBy("shard").applyInArrow(_refit, "shard int, fingerprints binary, others array<binary>, held long")
        filters = written(filters, "line-filters")
        return LineIndex(counts.filter("n > 0").select("key", "n", "shard"), filters, self.min_docs, self.shards)


def drop_common_lines(docs: DataFrame, index: LineIndex, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """The documents (doc_id, text) without the lines that ``index`` holds as common.

    The documents must be in the index. Returns doc_id, n_lines (before dropping), n_dropped and
    kept_text, the other lines joined by a line feed. A NULL or empty text is one empty line, and
    lines of white space always stay. Rows are independent, so repeated or missing ids do no harm.

    The filters are broadcast while they and their false answers take at most ``broadcast_bytes``;
    beyond that the texts are joined with their common keys, with the same result.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, kept_text string"
    size = index.filters.agg(F.sum(F.length("fingerprints") + 64 * F.size("others"))).first()[0] or 0
    if size <= broadcast_bytes:
        sc = docs.sparkSession.sparkContext
        shards = {r.shard: CuckooFilter(r.fingerprints, r.others) for r in index.filters.toLocalIterator()}
        filters = sc.broadcast((index.shards, shards))
        rare = index.counts.filter(F.col("n") < index.min_docs).select("key")
        wrong = written(rare.mapInArrow(_false_answers(filters), "key binary"), "line-exceptions")
        if size + 64 * wrong.count() <= broadcast_bytes:
            exceptions = sc.broadcast({bytes(r.key) for r in wrong.toLocalIterator()})
            keyed = docs.withColumn("shards", F.lit(None).cast("array<binary>"))
            return keyed.mapInArrow(_drop(filters, exceptions), schema)
    found = docs.select(F.xxhash64("doc_id", "text").alias("ref"), "text").mapInArrow(_keys_of, "ref long, key binary")
    common = index.counts.filter(F.col("n") >= index.min_docs).select("key")
    keys = found.join(common, "key").groupBy("ref").agg(F.collect_set("key").alias("keys"))
    keyed = docs.withColumn("ref", F.xxhash64("doc_id", "text")).join(keys, "ref", "left")
    return keyed.select("doc_id", "text", "keys").mapInArrow(_drop(None, None), schema)


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [set(line_keys(text.as_py())[1]) - {b""} for text in batch.column(1)]
        refs = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
        yield pa.RecordBatch.from_arrays([pa.array(refs), pa.array([k for own in keys for k in own], pa.binary())], ["ref", "key"])


def _hits(keys: list[bytes], filters: tuple[int, dict[int, CuckooFilter]]) -> np.ndarray:
    """Which keys the filters of their shards hold, or take for one they hold."""
    shards, chains = filters
    numbers, found = _numbers(keys), np.zeros(len(keys), dtype=bool)
    shard = np.frombuffer(b"".join(keys), dtype=">u4")[::4] % shards
    order = np.argsort(shard, kind="stable")
    names, begin = np.unique(shard[order], return_index=True)
    for name, rows in zip(names.tolist(), np.split(order, begin[1:])):
        if name in chains:
            found[rows] = chains[name].has(numbers[rows])
    return found


def _false_answers(filters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = _hits(batch.column(0).to_pylist(), filters.value)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(hit))], ["key"])

    return run


def _drop(filters, exceptions):
    def common(found: list[list[bytes]], given: pa.Array) -> list[set[bytes]]:
        if filters is None:
            return [set(k or ()) for k in given.to_pylist()]
        known = [*{k for keys in found for k in keys if k}]
        hit = {k for k, yes in zip(known, _hits(known, filters.value)) if yes} - exceptions.value
        return [hit] * len(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                split = [line_keys(text.as_py()) for text in batch.column(1)]
                drop = common([keys for _, keys in split], batch.column(2))
                kept = [[x for x, k in zip(lines, keys) if k not in own] for (lines, keys), own in zip(split, drop)]
                before = [len(lines) for lines, _ in split]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(before, pa.int64()),
                        pa.array([n - len(k) for n, k in zip(before, kept)], pa.int64()),
                        pa.array([b"\n".join(k) for k in kept], pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_lines", "n_dropped", "kept_text"],
                )

    return run
