"""Removes passages that a document repeats from documents with smaller ids.

A passage is any window of a set number of words. Recompression names the stretches of every
text; a window can only repeat where its name does, so a first shuffle of names, far fewer
than windows, finds the documents and places worth comparing. A second shuffle of the windows
at those places settles, for each, the smallest document that has it.

Names and windows travel packed, a row for each bucket of hashes and batch of texts. Within a
batch only the smallest document of each is sent on, so one passage that very many documents
share costs a bucket one entry a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from aerolith.llm.recompression import window_anchors
from aerolith.llm.sizing import partitions_for, unused_name
from aerolith.llm.words import mix, ngram_hashes, pieces, word_hashes

SENT = "bucket int, known boolean, hashes binary, docs binary"
FOUND = "bucket int, hashes binary, docs binary"
_ROW = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME, _FACTOR = 2147483647, 48271


def _home_of(doc_id: Column, buckets: int) -> Column:
    """The partition where a document's text meets what was found about it."""
    spread = F.shiftright(F.pmod(doc_id, F.lit(_PRIME)) * _FACTOR, 8)
    return F.coalesce(F.pmod(spread, F.lit(buckets)), F.pmod(F.xxhash64("text"), F.lit(buckets))).cast("int")


def _homes(docs: np.ndarray, buckets: int) -> np.ndarray:
    return ((docs % _PRIME * _FACTOR) >> 8) % buckets


def _lowest_first(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, doc) in order, whether each is its hash's first, and each one's first doc."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes, docs, first, docs[first][np.cumsum(first) - 1]


def _shared(hashes: np.ndarray, docs: np.ndarray, first: np.ndarray, lowest: np.ndarray, with_lowest: bool) -> np.ndarray:
    """Which entries' hashes a smaller document has too, or any other with ``with_lowest``."""
    shared = docs != lowest
    if with_lowest:
        follows = np.append(~first[1:], False)
        shared |= first & follows
    return shared


def _bundle(bucket: np.ndarray, hashes: np.ndarray, docs: np.ndarray, buckets: int, **more) -> dict[str, list]:
    """A row for each bucket with its hashes and their documents, in runs of one document."""
    order = np.lexsort((docs, bucket))
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows: dict[str, list] = {name: [] for name in ("bucket", *more, "hashes", "docs")}
    for k in np.flatnonzero(np.diff(edges)).tolist():
        part = order[edges[k] : edges[k + 1]]
        for name, value in zip(rows, (k, *more.values(), hashes[part].tobytes(), docs[part].tobytes())):
            rows[name].append(value)
    return rows


def _send(hashes: np.ndarray, docs: np.ndarray, buckets: int, with_lowest: bool) -> Iterator[pa.RecordBatch]:
    hashes, docs, first, lowest = _lowest_first(hashes, docs)
    known = _shared(hashes, docs, first, lowest, with_lowest)
    to_settle = (mix(hashes[first]) % np.uint64(buckets)).astype(np.int64)
    yield _batch(_bundle(to_settle, hashes[first], docs[first], buckets, known=False))
    yield _batch(_bundle(_homes(docs[known], buckets), hashes[known], docs[known], buckets, known=True))


def _batch(rows: dict[str, list]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int32(), "known": pa.bool_(), "hashes": pa.binary(), "docs": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for k, v in rows.items()], list(rows))


def _unbundle(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    hashes = [np.empty(0, np.uint64), *[np.frombuffer(r["hashes"], np.uint64) for r in rows]]
    return np.concatenate(hashes), np.concatenate([np.empty(0, np.int64), *[np.frombuffer(r["docs"], np.int64) for r in rows]])


def _settle(sent: DataFrame, buckets: int, with_lowest: bool) -> DataFrame:
    """By home of the document, the hashes that it shares with a smaller one (or with any other)."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = []
        for batch in batches:
            rows = batch.to_pylist()
            open_ += [r for r in rows if not r["known"]]
            known = [r for r in rows if r["known"]]
            if known:
                yield _batch({c: [r[c] for r in known] for c in ("bucket", "hashes", "docs")})
        hashes, docs, first, lowest = _lowest_first(*_unbundle(open_))
        shared = _shared(hashes, docs, first, lowest, with_lowest)
        hashes, docs = hashes[shared], docs[shared]
        yield _batch(_bundle(_homes(docs, buckets), hashes, docs, buckets))

    return sent.repartitionById(buckets, "bucket").mapInArrow(settle, FOUND)


def _meet(documents: DataFrame, found: DataFrame, buckets: int, work: Callable, schema: StructType | str) -> DataFrame:
    """Runs ``work(rows, marked)`` over the documents' rows, brought together with what was found.

    ``marked(values, row)`` says which values were found for the document in that row. What was
    found sorts before the texts, which then pass in a stream.
    """
    text = documents.select(
        _home_of(F.col("doc_id"), buckets).alias("bucket"), F.lit(1).alias("kind"), F.struct(*documents.columns).alias("row"),
        *[F.lit(None).cast("binary").alias(c) for c in ("hashes", "docs")],
    )
    marks = found.select("bucket", F.lit(0).alias("kind"), F.lit(None).cast(text.schema["row"].dataType).alias("row"), "hashes", "docs")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, listed = [], None
        for batch in batches:
            is_text = pc.equal(batch.column("kind"), 1)
            marks_here = batch.filter(pc.invert(is_text))
            if marks_here.num_rows:
                hashes, docs = _unbundle(marks_here.select(["hashes", "docs"]).to_pylist())
                parts.append(hashes + docs.astype(np.uint64) * _ROW)
            rows = pa.RecordBatch.from_struct_array(batch.filter(is_text).column("row"))
            if not rows.num_rows:
                continue
            if listed is None:
                listed = np.append(np.sort(np.concatenate([np.empty(0, np.uint64), *parts])), np.uint64(0))
            for piece in pieces([rows], "text"):
                ids = pc.fill_null(piece.column("doc_id"), 0).to_numpy(zero_copy_only=False).astype(np.uint64)
                named = piece.column("doc_id").is_valid().to_numpy(zero_copy_only=False)

                def marked(values: np.ndarray, row: np.ndarray) -> np.ndarray:
                    values = values + ids[row] * _ROW
                    return (listed[np.searchsorted(listed[:-1], values)] == values) & named[row]

                yield from work(piece, marked)

    return text.unionByName(marks).repartitionById(buckets, "bucket").sortWithinPartitions("kind").mapInArrow(meet, schema)


def _windows(batch: pa.RecordBatch, text: str, window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, the texts' first words, and the rows and first words of all whole windows."""
    words, bounds = word_hashes(batch.column(text))
    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    start = np.arange(max(len(words) - window + 1, 0))
    start = start[row[start] == row[start + window - 1]]
    return words, bounds, row[start], start


def drop_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with the columns n_words, n_removed and kept_text added.

    A word goes if any window over it also starts in a document with a smaller ``doc_id``;
    what is left is joined by single blanks. Null and empty texts have no words. Rows without
    a doc_id neither lose words nor cost others any; rows that share a doc_id count as one
    document. Where an added column's name is taken, it gets an underscore at its end.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    buckets = partitions_for(documents, "text")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, bounds, row, start = _windows(batch, "text", window)
            anchors = window_anchors(words, bounds, window)[start]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield from _send(anchors[new], docs[row[new]], buckets, True)

    def candidates(batch: pa.RecordBatch, marked: Callable) -> Iterator[pa.RecordBatch]:
        words, bounds, row, start = _windows(batch, "text", window)
        hit = marked(window_anchors(words, bounds, window)[start], row)
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield from _send(ngram_hashes(words, window)[start[hit]], docs[row[hit]], buckets, False)

    shared_names = _settle(texts.mapInArrow(names, SENT), buckets, True)
    repeated = _settle(_meet(texts, shared_names, buckets, candidates, SENT), buckets, False)

    added = [unused_name(documents, c) for c in ("n_words", "n_removed", "kept_text")]
    columns = [*documents.columns, *added]
    schema = StructType([*documents.schema.fields])
    for name, kind in zip(added, (LongType(), LongType(), StringType())):
        schema = schema.add(name, kind)

    def remove(batch: pa.RecordBatch, marked: Callable) -> Iterator[pa.RecordBatch]:
        words, bounds, row, start = _windows(batch, "text", window)
        hit = start[marked(ngram_hashes(words, window)[start], row)]
        cover = np.zeros(len(words) + 1, np.int64)
        cover[hit] += 1
        np.subtract.at(cover, hit + window, 1)
        keep = np.cumsum(cover[:-1]) == 0
        kept = [
            b" ".join(compress((t or "").encode().split(), keep[a:b].tolist())).decode()
            for t, a, b in zip(batch.column("text").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())
        ]
        n_words = np.diff(bounds)
        left = np.diff(np.append(0, np.cumsum(keep))[bounds])
        new = [pa.array(n_words), pa.array(n_words - left), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], columns)

    return _meet(documents, repeated, buckets, remove, schema)
