"""Token files: whole texts as token ids, each id in the fewest bits that the vocabulary needs.

A file set is a Parquet folder. Its shards follow ascending document ids; a row is a block of
whole documents with their packed ids and the place of each document in it, so a reader
unpacks a block with a few array operations and finds one document without the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.sizing import encoding_partitions
from aerolith.llm.tokens import WordEncoder
from aerolith.llm.words import pieces

BLOCK = "shard int, block int, width int, first long, doc_ids array<long>, starts array<long>, ids binary"
DIGEST = "doc_id long, shard int, first long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below 2 ** width, ``width`` bits each; 64 ids fill ``width`` little-endian words."""
    rows = np.zeros(-(-len(ids) // 64) * 64, np.uint64)
    rows[: len(ids)] = ids
    rows = rows.reshape(-1, 64).T.copy()
    words = np.zeros((width, rows.shape[1]), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        words[word] |= rows[k] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= rows[k] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, reading only the groups of 64 that hold them."""
    low, high = start // 64, -(-stop // 64)
    words = np.frombuffer(packed, "<u8", (high - low) * width, low * width * 8).reshape(-1, width).T.copy()
    rows = np.empty((64, high - low), np.uint32)
    mask = np.uint64(2**width - 1)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[word + 1] << np.uint64(64 - shift)
        rows[k] = value & mask
    return rows.T.reshape(-1)[start - low * 64 : stop - low * 64]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encodes ``text`` of every row, appends ``end_id`` and writes the ids in doc_id order.

    A null or empty text is stored as the end id alone. Rows without a doc_id come first;
    rows that share one follow each other in the order of a hash of their text.
    """
    rows = documents.select("doc_id", "text")
    n = encoding_partitions(rows, "text")
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        width = (encoder.tokenizer.get_vocab_size() - 1).bit_length()
        shard, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(pieces(batches, "text", 2 << 20)):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "width": pa.array([width], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "starts": pa.array([starts], pa.list_(pa.int64())),
                "ids": pa.array([pack(ids, width)], pa.binary()),
            })
            first += len(ids)

    packed = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(blocks, BLOCK)
    packed.write.option("compression", "none").parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.array(row["starts"], np.int64)
                ids = memoryview(unpack(row["ids"], row["width"], 0, int(starts[-1])).astype("<u4"))
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "shard": pa.array(np.full(len(crc), row["shard"], np.int32)),
                    "first": pa.array(row["first"] + starts[:-1]),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids_crc32": pa.array(crc, pa.int64()),
                })

    files = spark.read.schema(BLOCK).parquet(path)
    each = files.mapInArrow(digests, DIGEST)
    # One row a shard: the ids that the shards before it hold.
    sizes = files.groupBy("shard").agg(F.max(F.col("first") + F.element_at("starts", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return each.join(offsets, "shard").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents, unpacking only their part of a block."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    wanted = F.array(*[F.lit(d).cast("long") for d in doc_ids])
    found = {}
    for row in blocks.where(F.arrays_overlap("doc_ids", wanted)).toLocalIterator():
        for k, doc in enumerate(row.doc_ids):
            if doc in doc_ids:
                found[doc] = unpack(bytes(row.ids), row.width, row.starts[k], row.starts[k + 1])
    return found
