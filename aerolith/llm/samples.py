"""Bounded training samples and the rows held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; rows in fold 0 are held out. Null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def held_out(doc_id: Column, folds: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int, text_bytes: int, folds: int = 5) -> list[tuple]:
    """Up to ``rows`` pairs of text and label, of texts of at most ``text_bytes``, none held out.

    ``labels`` has doc_id and label. Which rows are taken depends on a hash of their ids alone.
    """
    chosen = (
        labels.where(F.col("label").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= text_bytes)
    # The chosen ids are at most ``rows`` rows, whatever the size of the tables.
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow()
    return [(r["text"], r["label"]) for r in sorted(found.to_pylist(), key=lambda r: (r["doc_id"], r["text"]))]
