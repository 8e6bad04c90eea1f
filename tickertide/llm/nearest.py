"""Approximate nearest neighbours by cosine, over several shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts the grid, and orders them by
their place along a Hilbert curve. Quantiles cut each curve into ranges; a query searches its own
range and those beside it on every curve, and the finds of all curves are merged and ranked by their
exact cosines. Ranges hold a fixed share of the vectors, so recall doesn't fall as tables grow, even
where vectors have no structure that a curve could follow; large ranges are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tickertide.llm.hilbert import hilbert_keys
from tickertide.llm.tables import written

DIRECTIONS, GRID_BITS = 8, 7
#: Scores this close are compared again, pair by pair.
_CLOSE = 1e-9


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _keys(curves: int):
    """Each vector's key on every curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            keys = np.zeros((len(batch), curves), dtype=np.int64)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                vectors = _matrix(batch.column("embedding").take(pa.array(rows)), dims)
                vectors /= np.linalg.norm(vectors, axis=1)[:, None]
                for curve in range(curves):
                    random = np.random.default_rng([curve, dims])
                    ways = random.normal(size=(dims, DIRECTIONS))
                    place = vectors @ (ways / np.linalg.norm(ways, axis=0)) * np.sqrt(dims)  # about standard normal
                    place = (place + 3 + random.random(DIRECTIONS)) / 7 * (1 << GRID_BITS)
                    keys[rows, curve] = hilbert_keys(np.clip(place, 0, (1 << GRID_BITS) - 1).astype(np.int64), GRID_BITS)
            ends = pa.array(np.arange(len(batch) + 1) * curves, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1)))], [*batch.schema.names, "keys"]
            )

    return run


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search(k: int):
    """The ``k`` nearest of a part's vectors for each query sent to it."""

    def run(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        asks = part.column("asks").to_numpy()
        ids = part.column("vec_id").to_numpy()
        vectors = _matrix(part.column("embedding").combine_chunks(), part.column("dims")[0].as_py())
        norms = np.linalg.norm(vectors, axis=1)
        unit = vectors / norms[:, None]
        there = np.flatnonzero(~asks)
        rows = []
        for query in np.flatnonzero(asks):
            scores = unit[there] @ unit[query]
            scores[ids[there] == ids[query]] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -1.0
            near = there[scores >= max(least, -1.0) - _CLOSE]
            exact = (vectors[near] * vectors[query]).sum(axis=1) / (norms[near] * norms[query])
            best = np.lexsort((ids[near], -exact))[:k]
            rows.append((np.full(len(best), ids[query]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 5, curves: int = 12, ranges: int = 24, least_rows: int = 1024, part_rows: int = 4096
) -> DataFrame:
    """The ``k`` nearest of all other vectors (vec_id, embedding) for those where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score (the cosine, in double precision), the
    greatest cosine first and the smaller vec_id first among equals; fewer rows if there are fewer
    vectors. Tables of up to two ranges of ``least_rows`` are searched whole.

    Vectors that are NULL, empty, all zero or hold a NULL or non-finite component take no part, nor
    do rows without vec_id. Rows that repeat a vec_id count once, with the least of their vectors.
    Vectors of different lengths aren't compared. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter("vec_id IS NOT NULL").filter(usable)
    points = points.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Of equal vectors only the first k + 1 ids can be among the nearest k.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    keyed = points.withColumns({"copy": copy, "query": is_query}).filter((F.col("copy") <= k + 1) | F.col("query"))
    keyed = keyed.withColumn("dims", F.size("embedding"))
    schema = StructType([*keyed.schema, StructField("keys", ArrayType(LongType()))])
    keyed = written(keyed.mapInArrow(_keys(curves), schema), "curve-keys")

    rows = keyed.count()
    ranges = min(ranges, max(1, rows // least_rows))
    placed = keyed.select("vec_id", "embedding", "dims", "copy", "query", F.posexplode("keys").alias("curve", "key"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(1.0))
    cuts = written(placed.groupBy("dims", "curve").agg(F.percentile_approx("key", shares, 10_000).alias("cuts")), "curve-cuts")
    within = F.size(F.filter("cuts", lambda c: c < F.col("key"))) if ranges > 1 else F.lit(0)
    placed = placed.join(cuts, ["dims", "curve"]).withColumn("range", within).drop("cuts", "key")

    there = placed.filter(F.col("copy") <= k + 1)
    parts = there.groupBy("dims", "curve", "range").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    parts = written(parts, "curve-parts")
    columns = ["dims", "curve", "range", "part", "vec_id", "embedding", "asks"]
    there = there.join(parts, ["dims", "curve", "range"]).withColumns(
        {"part": F.pmod(F.xxhash64("vec_id"), "parts").cast("int"), "asks": F.lit(False)}
    )
    asked = placed.filter("query").withColumn("range", F.explode(F.sequence(F.col("range") - 1, F.col("range") + 1)))
    asked = asked.join(parts, ["dims", "curve", "range"]).withColumns(
        {"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "asks": F.lit(True)}
    )
    found = there.select(columns).unionByName(asked.select(columns)).groupBy("dims", "curve", "range", "part").applyInArrow(
        _search(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
