"""Token-id files: documents as entropy-coded blocks of ids, in ascending order of doc_id.

A set of files is a folder with two Parquet tables. ``frequencies`` holds the shared symbol counts.
Each row of ``blocks`` holds whole documents of a stretch of the order: their ids and lengths, the
coded token ids, marks from which decoding can begin, and a checksum. Blocks are independent, so
any number of tasks can decode them at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickertide.llm import rans
from tickertide.llm.pieces import piece_encoder
from tickertide.session import new_run_dir

BLOCK_TOKENS = 1 << 20

_BLOCK = (
    "part int, first long, doc_ids array<long>, lengths array<int>, size long, words binary, states binary, places array<long>, crc32 long"
)


def _tokenize(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            done = 0
            for ids, offsets in piece_encoder(tokenizer_path).encode(batch.column("text"), end_id):
                n = len(offsets) - 1
                buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype(np.uint32))]
                own = batch.slice(done, n)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("part"), pa.array(np.arange(row, row + n)), pa.Array.from_buffers(pa.binary(), n, buffers)],
                    ["doc_id", "part", "row", "ids"],
                )
                done, row = done + n, row + n

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs, summed over a task's documents."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        counts = np.bincount(_flat(batch.column(0)), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _flat(column: pa.BinaryArray) -> np.ndarray:
    """All ids of a column of binary ids."""
    if not len(column):
        return np.zeros(0, dtype=np.uint32)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]].view(np.uint32)


def _model(counts: list) -> rans.Model:
    table = np.zeros(max((r.id for r in counts), default=-1) + 1, dtype=np.int64)
    for r in counts:
        table[r.id] = r.n
    return rans.Model.of(table)


def _encode(model):
    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([_flat(r.column("ids")) for r in rows])
        lengths = [len(x.as_buffer()) // 4 for r in rows for x in r.column("ids")]
        coded = rans.encode(ids, model.value)
        row = {
            "part": rows[0].column("part")[0].as_py(), "first": rows[0].column("row")[0].as_py(),
            "doc_ids": [x for r in rows for x in r.column("doc_id").to_pylist()], "lengths": lengths,
            "size": coded.size, "words": coded.words, "states": coded.states, "places": coded.places, "crc32": zlib.crc32(ids),
        }
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            parts, numbers = batch.column("part").to_numpy(), batch.column("row").to_numpy()
            sizes = pc.binary_length(batch.column("ids")).to_numpy() // 4
            start = 0
            for k in range(len(batch)):
                last = (parts[k - 1], numbers[k - 1]) if k else (rows[-1].column("part")[-1].as_py(), rows[-1].column("row")[-1].as_py()) if rows else None
                if last and (size >= BLOCK_TOKENS or (parts[k], numbers[k] - 1) != last):
                    if k > start:
                        rows.append(batch.slice(start, k - start))
                    yield block(rows)
                    rows, size, start = [], 0, k
                size += sizes[k]
            if len(batch) > start:
                rows.append(batch.slice(start))
        if rows:
            yield block(rows)

    return run


_BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("size", pa.int64()),
     ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())), ("crc32", pa.int64())]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode the documents (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    Each document's ids are followed by ``end_id``, so an empty or NULL text has that id alone. Rows
    without doc_id come first; rows with the same doc_id are all written, in an order that depends
    on their texts only. ``tokenizer_path`` must name a byte-level BPE tokenizer that every node
    can read. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = ["doc_id", F.xxhash64("text")]
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    path = new_run_dir(spark, "tokens")
    (
        dealt.withColumn("part", F.spark_partition_id())
        .mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, part int, row long, ids binary")
        .write.option("compression", "zstd").parquet(path)
    )
    tokens = spark.read.parquet(path)
    counts = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    model = spark.sparkContext.broadcast(_model(spark.read.parquet(f"{folder}/frequencies").collect()))
    tokens.mapInArrow(_encode(model), _BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


def _decode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = rans.decode(rans.Coded(row["size"], row["words"], row["states"], row["places"]), model.value)
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"damaged block: part {row['part']}, row {row['first']}")
                ends = np.concatenate([[0], np.cumsum(row["lengths"])])
                n = len(ends) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a set of token files: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers).

    Fails on a block whose ids don't match its checksum.
    """
    model = spark.sparkContext.broadcast(_model(spark.read.parquet(f"{folder}/frequencies").collect()))
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("size").alias("total"))  # one row for each range of doc_id
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("first")) - F.col("size")
    starts = blocks.select("part", "first", "size").join(before, "part").select("part", "first", (F.col("before") + inside).alias("start"))
    return blocks.join(starts, ["part", "first"]).mapInArrow(
        _decode(model), "doc_id long, start long, n_tokens long, ids binary"
    )
