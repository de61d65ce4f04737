"""Packs whole corpora into training sequences so that similar documents share sequences.

Each document's byte pairs are counted in a hashed vector, projected to four dimensions and
numbered along a Hilbert curve. Documents are range-sorted by that number and laid end to
end, so neighbours on the curve land in the same sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aerolith.llm.sizing import encoding_partitions
from aerolith.llm.tokens import WordEncoder
from aerolith.llm.words import SLICE_BYTES, pieces, text_bytes

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
DIMENSIONS, BITS, HASHED = 4, 12, 1024


def hilbert_number(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``points`` (non-negative, below 2 ** bits).

    Works from the top bit down: inverts or exchanges the lower bits of the axes as the curve
    turns, then removes the Gray code and interleaves the axes' bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            number = (number << 1) | ((x[i] >> bit) & 1)
    return number


def curve_places(texts: pa.Array) -> np.ndarray:
    """A Hilbert number for each text; null and empty texts share the curve's middle."""
    data, bounds = text_bytes(texts)
    turn = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))
    turn -= turn.mean(axis=0)
    vectors = np.zeros((len(texts), HASHED), np.float32)
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for k in range(a, b - 1, SLICE_BYTES):
            left = data[k : min(k + SLICE_BYTES, b - 1)].astype(np.uint16)
            pair = left * np.uint16(37) + data[k + 1 : k + 1 + len(left)] * np.uint16(101)
            vectors[row] += np.bincount(pair % HASHED, minlength=HASHED)
    vectors = np.sqrt(vectors)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    spread = np.clip(vectors @ turn / 3 + 0.5, 0, 1 - 1e-9)
    return hilbert_number((spread * (1 << BITS)).astype(np.int64), BITS)


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array) -> pa.Array:
    column = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array(np.concatenate([np.empty(0, np.int64), *[curve_places(p.column(0)) for p in pieces([column], "text")]]))


class Sequencer:
    """Cuts a stream of documents' ids into sequences; holds less than one sequence back."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids = np.empty(0, np.uint32)
        self.parts = np.empty((4, 0), np.int64)  # doc row, start in document, length, document's length
        self.docs: list = []

    def add(self, docs: list, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        lengths = np.diff(starts)
        parts = np.stack([np.arange(len(docs)) + len(self.docs), np.zeros_like(lengths), lengths, lengths])
        self.docs += docs
        self.parts = np.concatenate([self.parts, parts], axis=1)
        self.ids = np.concatenate([self.ids, ids])
        return self._emit(np.arange(0, len(self.ids) + 1, self.size))

    def finish(self) -> pa.RecordBatch:
        """The rest, as sequences whose lengths are powers of two and so need no padding."""
        rest = len(self.ids)
        sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        return self._emit(np.cumsum([0, *sizes]))

    def _emit(self, edges: np.ndarray) -> pa.RecordBatch:
        row, start, length, whole = self.parts
        begins = np.cumsum(length) - length
        end = edges[-1]
        cuts = np.unique(np.concatenate([begins[begins < end], edges]))
        lo, hi = cuts[:-1], cuts[1:]
        part = np.searchsorted(begins, lo, "right") - 1
        inside = np.searchsorted(edges, lo, "right") - 1
        view = memoryview(self.ids.astype("<u4"))
        out = pa.RecordBatch.from_pydict({
            "doc_id": pa.array(self.docs, pa.int64()).take(pa.array(row[part])),
            "start": pa.array(start[part] + lo - begins[part]),
            "length": pa.array(hi - lo),
            "ids_crc32": pa.array([zlib.crc32(view[a:b]) for a, b in zip(lo.tolist(), hi.tolist())], pa.int64()),
            "doc_tokens": pa.array(whole[part]),
            "sequence_id": pa.array(self.sequence + inside),
            "offset": pa.array(lo - edges[inside]),
        })
        self.sequence += len(edges) - 1
        left = begins + length > end
        gone = np.maximum(end - begins[left], 0)
        self.docs = [self.docs[k] for k in row[left].tolist()]
        self.parts = np.stack([np.arange(len(self.docs)), start[left] + gone, length[left] - gone, whole[left]])
        self.ids = self.ids[end:]
        return out


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Every id of every document in exactly one piece of one sequence of at most ``size`` ids.

    A null or empty text is its end id alone. Rows without a doc_id, or sharing one, are
    packed each on its own. ``sequence_id`` counts within a partition of the curve, from the
    partition's number times 2 ** 32. An empty table gives no pieces.
    """
    rows = documents.select("doc_id", "text")
    n = encoding_partitions(rows, "text")
    order = ["place", "doc_id"]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        stream = Sequencer(size, TaskContext.get().partitionId() << 32)
        for batch in pieces(batches, "text", 2 << 20):
            yield stream.add(batch.column("doc_id").to_pylist(), *encoder.encode(batch.column("text"), end_id))
        yield stream.finish()

    placed = rows.withColumn("place", curve_place("text"))
    return placed.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(sequences, PIECES)
