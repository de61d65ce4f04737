"""Finds benchmark items' passages in documents by a prefix-filtered containment join.

An item's windows are its stretches of a set number of words. A document contains a window
only if it contains every word of it, so the window's rarest word, by its count in all
documents, is the one token that has to be joined. Around each place where a document has
that word, the window must fit the document's length at that offset, and then equal it word
for word. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    """Lower-cased (A to Z) words of letters, digits and all characters beyond ASCII.

    The first and the last word may be empty, where the text begins or ends otherwise.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), SEPARATORS)


def word_count(found: Column) -> Column:
    blank_end = (F.size(found) > 1) & (F.element_at(found, -1) == "")
    return (F.size(found) - (found[0] == "").cast("int") - blank_end.cast("int")).cast("long")


def _measured(table: DataFrame, row_bytes: Column) -> DataFrame:
    """``table`` marked for broadcast if its measured size allows, else left to a shuffled join."""
    total = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def window_index(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window once, with its items, its rarest word and that word's offset in it.

    Windows with a word that no document has are left out, as they occur nowhere.
    """
    item = F.filter(words(F.col("text")), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("item") - window, F.lit(0)))
    windows = (
        benchmark.select("item_id", item.alias("item"))
        .where(F.size("item") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("item", i + 1, window))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )
    windows = materialize(windows, "benchmark-windows")
    places = windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
    vocabulary = _measured(places.select("word").distinct(), F.octet_length("word") + 32)
    counts = (
        documents.select(F.explode(words(F.col("text"))).alias("word"))
        .join(vocabulary, "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    index = places.join(counts, "word", "left").groupBy("window", "items").agg(rarest)
    return index.where("rarest.n > 0").select("window", "items", "rarest.word", "rarest.offset")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, text_hash.

    A word is hit if it lies in an occurrence of any window of any item; an item shorter than
    a window is one window. A document is contaminated if hits are at least a twentieth of its
    words. Null and empty texts have no words. Items without an item_id count as hits but not
    in n_items. Rows that share doc_id and text get equal results; rows without a doc_id are
    judged like others. Without benchmark rows nothing is hit.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    index = materialize(window_index(documents, benchmark, window), "benchmark-index")
    row_bytes = F.octet_length(F.concat_ws(" ", "window")) + 16 * F.size("window") + 8 * F.size("items") + 64
    texts = documents.select(*key, words(F.col("text")).alias("words"))
    placed = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("place", "word"))
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.when(fits, F.slice("words", start + 1, F.size("window")) == F.col("window"))
    hits = (
        placed.join(_measured(index, row_bytes), "word")
        .where(same)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct(start.alias("first"), (start + F.size("window") - 1).alias("last"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_hash").alias("hit_hash"),
            F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))))
            .cast("long").alias("hits"),
            F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
        )
    )
    counted = texts.select("doc_id", "text_hash", word_count(F.col("words")).alias("n_words"))
    found = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    n_hit, items = F.coalesce("hits", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        "text_hash",
    )
