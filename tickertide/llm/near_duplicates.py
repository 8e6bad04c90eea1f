"""Near-duplicate documents: similarity sketches, banding, and exact checks on whole shingle sets.

Every document is sketched by fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017): in
each round every shingle is hashed into one bin, bins keep their least value, and after as many
rounds as there are bins each further round fills one given bin. All coordinates are so filled
whatever the size of the set, and a large set needs one round only.

Documents that agree on all coordinates of a band share a bucket. The smallest id of a bucket is
its pivot, and all that share a bucket with a pivot form the pivot's zone, so every candidate pair
lies in some zone while the zones' rows stay linear in the buckets'. Within a zone the components
are found by exact comparison of full shingle sets, for those that share one of their rarest shingles. A zone above ``block_shingles`` is dealt to
several tasks, and what then isn't linked with the pivot is compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.components import connected_components
from tickertide.llm.tables import written
from tickertide.llm.words import hashed_words, mix, non_space_bytes, shingles, text_slices

#: 60 bands of 6 coordinates miss a pair of similarity 0.75 once in about 100,000 times.
BANDS, BAND_WIDTH = 60, 6
ROUNDS_AT_ONCE = 32
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice: the distinct shingle hashes of each text in order, and the texts' offsets."""
    in_word = non_space_bytes()
    for _, data, offsets in text_slices(column):
        values, bounds = shingles(*hashed_words(data, offsets, in_word), width)
        sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def sketches(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each set; those of an empty set stay unfilled."""
    counts = np.diff(bounds)
    out = np.full((len(counts), bins), _EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    done = 0
    while done < 2 * bins and len(owner):
        step = 1 if done == 0 else ROUNDS_AT_ONCE
        for r in range(done, min(done + step, 2 * bins)):
            h = mix(values, 100 + r)
            if r < bins:
                at = ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
            else:
                at = r - bins
            np.minimum.at(out.reshape(-1), owner * bins + at, (h & np.uint64(2**32 - 1)) | np.uint64(r << 32))
        done += step
        open_sets = (out == _EMPTY).any(axis=1)[owner]
        values, owner = values[open_sets], owner[open_sets]
    return out


def _sketch_batches(width: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for values, bounds in shingle_sets(batch.column("text"), width):
                count = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values, k))])[bounds] for k in (11, 12)]
                sketch = sketches(values, bounds, BANDS * BAND_WIDTH).reshape(-1, BANDS, BAND_WIDTH)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketch.shape[:2])
                for k in range(BAND_WIDTH):
                    band = mix(band ^ sketch[:, :, k], 13)
                sizes.append(count)
                keys.append(np.stack([s[1:] - s[:-1] for s in sums]))
                bands.append(band[count > 0].reshape(-1).view(np.int64))
            if not sizes:
                continue
            sizes, keys = np.concatenate(sizes), np.concatenate(keys, axis=1).view(np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
                ],
                schema=schema,
            )

    return run


class _Postings:
    """Which documents have a shingle among some of their first ones, by shingle."""

    def __init__(self, shingle: np.ndarray, owner: np.ndarray, known: int):
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.owner, self.known = shingle[order], owner[order], known
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=known))])

    def having(self, shingles: np.ndarray) -> np.ndarray:
        first, count = self.ends[shingles], self.ends[shingles + 1] - self.ends[shingles]
        return self.owner[np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)]

    def among(self, open_rows: np.ndarray) -> _Postings:
        still = open_rows[self.owner]
        return _Postings(self.shingle[still], self.owner[still], self.known)


class _Sets:
    """The shingle sets of some documents, for finding those near to one of them.

    Each set is ordered from its rarest shingle to its most common one. Two near sets then share one
    of the first shingles of both: so few may be missing that a longer start can't lack them all. A
    family of pages with a template in common, which is all they share, is so told apart without
    comparing its pages with each other.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int, percent: int):
        found = [*shingle_sets(texts, width)]
        self.percent, self.sizes = percent, np.concatenate([np.diff(b) for _, b in found])
        known, codes, counts = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True, return_counts=True)
        place = np.empty(len(known), dtype=np.int64)
        place[np.argsort(counts, kind="stable")] = np.arange(len(known))
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.codes = np.sort((owner << 32) | place[codes]) & (2**32 - 1)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.marks = np.zeros(len(known), dtype=bool)
        # A near set that is no longer has this one's first shingles up to ``longer``; one that is no shorter, up to ``shorter``.
        self.longer = self.sizes - -(-percent * self.sizes // 100) + 1
        self.shorter = self.sizes - -(-2 * percent * self.sizes // (100 + percent)) + 1
        at = np.arange(len(owner)) - self.starts[owner]
        self.postings = [_Postings(self.codes[at < n[owner]], owner[at < n[owner]], len(known)) for n in (self.shorter, self.longer)]
        self.open = self.sizes > 0
        self.listed = int(self.open.sum())

    def close(self, rows: np.ndarray) -> None:
        """Leave these documents out of what ``near`` returns."""
        if not np.size(rows):
            return
        self.open[rows] = False
        left = int(self.open.sum())
        if 2 * left < self.listed:
            self.postings, self.listed = [p.among(self.open) for p in self.postings], left

    def near(self, row: int) -> np.ndarray:
        """The open documents that have at least ``percent`` of the union in common with this one."""
        own, size = self.codes[self.starts[row] : self.starts[row + 1]], self.sizes[row]
        found = np.concatenate([self.postings[0].having(own[: self.longer[row]]), self.postings[1].having(own[: self.shorter[row]])])
        found = np.unique(found[self.open[found]])
        sizes = self.sizes[found]
        like = 100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size)
        found, sizes = found[like], sizes[like]
        if not len(found):
            return found
        begin = np.cumsum(sizes) - sizes
        self.marks[own] = True
        common = np.add.reduceat(self.marks[self.codes[np.arange(sizes.sum()) + np.repeat(self.starts[found] - begin, sizes)]], begin, dtype=np.int64)
        self.marks[own] = False
        return found[100 * common >= self.percent * (sizes + size - common)]


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_within(width: int, percent: int):
    """Links each document of a block with the smallest id of its component in the block."""

    def run(block: pa.Table) -> pa.Table:
        order = block.column("member").to_numpy().argsort(kind="stable")
        ids = block.column("member").to_numpy()[order]
        sets, links = _Sets(block.column("text").take(pa.array(order)), width, percent), []
        for root in range(len(ids)):
            if not sets.open[root]:
                continue
            queue = [root]
            sets.close(root)
            while queue:
                near = sets.near(queue.pop())
                sets.close(near)
                queue += [*near]
                links += [(ids[x], ids[root]) for x in near]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.Table.from_arrays([pa.array(a), pa.array(b)], schema=_LINKS)

    return run


def _links_across(width: int, percent: int):
    """Links the outer documents of a pair of blocks with one document of each other component."""

    def run(block: pa.Table) -> pa.Table:
        ids, groups = block.column("member").to_numpy(), block.column("component").to_numpy()
        outer = block.column("outer").to_numpy()
        sets, links = _Sets(block.column("text"), width, percent), []
        rows = np.flatnonzero(outer & sets.open)
        sets.close(np.flatnonzero(outer))
        for row in rows:
            near = sets.near(row)
            near = near[groups[near] != groups[row]]
            _, first = np.unique(groups[near], return_index=True)
            links += [(ids[row], ids[x]) for x in near[first]]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.Table.from_arrays([pa.array(a), pa.array(b)], schema=_LINKS)

    return run


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_shingles: int = 1_000_000
) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by near-equal texts.

    Two documents are linked if their sets of ``width``-word shingles (words between ASCII white
    space, A-Z lower-cased; a shorter text is one shingle) share at least ``percent`` of their
    union. Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that is the document itself), one row for each input row.

    Texts that are NULL, empty or only white space have no shingles and no links. Rows with the
    same doc_id count as one document when links are followed. A row without doc_id is linked with
    nothing: its component_id is NULL and it is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("k1", pa.int64()), ("k2", pa.int64()), ("bands", pa.list_(pa.int64()))]
    )
    sketched = written(
        docs.mapInArrow(_sketch_batches(width, schema), "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>"),
        "sketches",
    )
    linkable = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = written(linkable.groupBy("k1", "k2").agg(F.min("doc_id").alias("first")), "classes")
    equal = linkable.join(classes, ["k1", "k2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = linkable.join(classes.withColumnRenamed("first", "doc_id"), ["k1", "k2", "doc_id"], "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).filter("last > pivot")
    others = banded.join(pivots, "band").filter("doc_id > pivot").select("pivot", F.col("doc_id").alias("member")).distinct()
    others = written(others, "zones")
    zones = others.unionByName(others.select("pivot", F.col("pivot").alias("member")).distinct())
    sizes = linkable.groupBy(F.col("doc_id").alias("member")).agg(F.max("n_shingles").alias("size"))
    blocks = zones.join(sizes, "member").groupBy("pivot").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    zones = written(
        zones.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int")), "zones"
    )
    # A zone's pivot goes to every block of the zone, so that one look links most of them.
    dealt = zones.withColumn(
        "block", F.explode(F.when(F.col("member") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    )
    texts = docs.withColumnRenamed("doc_id", "member")
    found = written(
        dealt.hint("shuffle_hash").join(texts, "member").select("pivot", "block", "member", "text")
        .groupBy("pivot", "block").applyInArrow(_links_within(width, percent), "a long, b long"),
        "links",
    )
    links = equal.unionByName(found)
    components = written(connected_components(links), "components")

    split = zones.filter("blocks > 1")
    if not split.isEmpty():
        more = written(_across_blocks(split, components, sizes, texts, width, percent, block_shingles), "links")
        components = connected_components(links.unionByName(more))

    return (
        sketched.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _across_blocks(
    zones: DataFrame, components: DataFrame, sizes: DataFrame, texts: DataFrame, width: int, percent: int, block_shingles: int
) -> DataFrame:
    """Links between a split zone's blocks, for the documents not yet linked with its pivot."""
    named = zones.join(components.withColumnRenamed("node", "member"), "member", "left").withColumn(
        "component", F.coalesce("component", "member")
    )
    pivot = named.filter("member = pivot").select("pivot", F.col("component").alias("main"))
    named = named.join(pivot, "pivot")
    outer = named.filter("component <> main")
    parts = outer.join(sizes, "member").groupBy("pivot").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("parts"))
    outer = outer.join(parts, "pivot").select(
        "pivot", "member", "component", F.pmod(F.xxhash64("member", F.lit(1)), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("outer"),
    )
    inner = named.join(parts, "pivot").select(
        "pivot", "member", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block",
        F.lit(False).alias("outer"),
    )
    return (
        outer.unionByName(inner).join(texts, "member")
        .groupBy("pivot", "part", "block").applyInArrow(_links_across(width, percent), "a long, b long")
    )
