"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

Each document's set is signed with MinHash values in bands. Texts with equal sets are one
text from here on. Texts that agree on a band are candidates; shuffling on band hashes links
them into groups, so that each text's full set is sent to its group once rather than once a
band. A group is compared in blocks of bounded size: inside a block, pairs that agree on any
band are verified on the full sets by matrix products, and only counts and a spanning forest
of the links leave the task. Connected components of those links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.components import components
from aerolith.llm.sizing import partitions_for
from aerolith.llm.words import mix, ngram_hashes, pieces, word_hashes
from aerolith.session import materialize

SIGNED = "doc_id long, grams long, whole long, bands array<long>"
LINKED = "node long, other long, links long"


def plan_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows a band: the most rows with which pairs at ``similarity`` meet with ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows))))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text in a row, and where each text's begin.

    Case of A to Z is ignored. A text of fewer than n words, but not none, has one n-gram.
    """
    words, bounds = word_hashes(texts, fold_case=True)
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    start = np.arange(max(len(words) - n + 1, 0))
    start = start[row[start] == row[start + n - 1]]
    grams, owner = ngram_hashes(words, n)[start], row[start]
    short = np.flatnonzero((size > 0) & (size < n))
    brief = np.array([ngram_hashes(words[bounds[k] : bounds[k + 1]], int(size[k]))[0] for k in short], np.uint64)
    grams, owner = np.append(grams, brief), np.append(owner, short)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(size) + 1))


def sign(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash for each text and band of its ``rows`` MinHash values; texts must have n-grams."""
    rng = np.random.default_rng(11)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        for _ in range(rows):
            turn, flip = rng.integers(0, 2**31, 2, dtype=np.uint32)
            smallest = np.minimum.reduceat((low ^ flip) * (turn * np.uint32(2) + np.uint32(1)), bounds[:-1])
            out[:, band] = mix(out[:, band] + smallest.astype(np.uint64) + np.uint64(1))
        out[:, band] = mix(out[:, band] + np.uint64(band))
    return out


def verified_links(grams: np.ndarray, bounds: np.ndarray, bands: np.ndarray, similarity: float) -> np.ndarray:
    """A square matrix: which texts agree on a band and are at least so similar."""
    count = len(bounds) - 1
    wanted = np.zeros((count, count), bool)
    for band in bands.T:
        wanted |= band[:, None] == band[None, :]
    owner = np.repeat(np.arange(count), np.diff(bounds))
    _, gram, seen = np.unique(grams, return_inverse=True, return_counts=True)
    column = np.cumsum(seen > 1) - 1
    owner, gram = owner[seen[gram] > 1], column[gram[seen[gram] > 1]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((count, count), np.float32)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, 2048):
        a, b = np.searchsorted(gram, [low, low + 2048])
        table = np.zeros((count, 2048), np.float32)
        table[owner[a:b], gram[a:b] - low] = 1
        common += table @ table.T
    size = np.diff(bounds)
    links = wanted & (common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3)
    np.fill_diagonal(links, False)
    return links


def spanning_forest(links: np.ndarray) -> list[tuple[int, int]]:
    """(text, first text of its class) for every text that is not the first."""
    left, edges = np.ones(len(links), bool), []
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        reached = np.array([root])
        while len(reached):
            reached = np.flatnonzero(links[reached].any(axis=0) & left)
            left[reached] = False
            edges += [(k, root) for k in reached.tolist()]
    return edges


def near_duplicates(
    documents: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    hashes: int = 128,
    block_texts: int = 2048,
    block_grams: int = 1 << 20,
) -> DataFrame:
    """Per document: doc_id, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least
    ``similarity``. Links between equal texts are always found, others with at least ``recall``
    each. ``class_id`` is the smallest doc_id that a chain of links reaches and ``n_links`` the
    number of documents linked to this one. A null, empty or blank text has no link. Rows that
    share a doc_id are one document, whose first text by hash counts; rows without a doc_id
    are left out.
    """
    bands, rows = plan_bands(similarity, recall, hashes)
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    width = partitions_for(texts, "text")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            grams, bounds = gram_sets(batch.column("text"), n)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            starts = np.append(bounds[:-1][full], len(grams))
            whole = np.zeros(len(size), np.uint64)
            values = np.empty(0, np.int64)
            if len(full):
                whole[full] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
                values = sign(grams, starts, bands, rows).reshape(-1).view(np.int64)
            ends = np.append(0, np.cumsum(np.where(size > 0, bands, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(values))],
                ["doc_id", "grams", "whole", "bands"],
            )

    one_text = F.min_by(F.struct("grams", "whole", "bands"), F.struct("whole", "grams")).alias("t")
    sets = materialize(texts.mapInArrow(signed, SIGNED).groupBy("doc_id").agg(one_text).select("doc_id", "t.*"), "gram-sets")
    # Documents with the same set are one text, known by its smallest doc_id.
    same = ["whole", "grams"]
    filled = sets.where("grams > 0")
    nodes = materialize(
        filled.groupBy(*same).agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    touching = banded.join(hubs, "band").where("node != hub").select("node", F.col("hub").alias("other")).distinct()
    groups = components(materialize(touching, "band-links"), "group")

    weights = nodes.join(groups, "node")
    members = weights.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), F.sum("grams").alias("weight"))
    blocks = F.greatest(F.ceil(F.col("texts") * 2 / block_texts), F.ceil(F.col("weight") * 2 / block_grams)).cast("int")
    placed = weights.join(members.select("group", blocks.alias("blocks")), "group")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block meets every other and itself, in one task for each pair of blocks.
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least("own", k).alias("a"), F.greatest("own", k).alias("b")),
    )
    wanted = placed.select("node", "group", "own", "copies", "bands", meets.alias("meets"))
    found = texts.join(wanted, texts["doc_id"] == wanted["node"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            grams, bounds = gram_sets(batch.column("text"), n)
            lists = pa.LargeListArray.from_arrays(bounds, pa.array(grams.view(np.int64)))
            kept = [c for c in batch.schema.names if c not in ("doc_id", "text")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists.cast(pa.list_(pa.int64()))], [*kept, "set"])

    held = "node long, group long, own int, copies long, bands array<long>, meets array<struct<a:int,b:int>>, set array<long>"
    compared = found.select("text", "doc_id", *wanted.columns).mapInArrow(gathered, held).select(
        "node", "group", "own", "copies", "bands", "set", F.explode("meets").alias("pair")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        node, own, copies = (table[c].to_numpy() for c in ("node", "own", "copies"))
        new = np.append(True, node[1:] != node[:-1])
        table = table.filter(pa.array(new))
        node, own, copies = node[new], own[new], copies[new]
        sets_, signs = table["set"].combine_chunks(), table["bands"].combine_chunks()
        bounds = np.append(0, np.cumsum(sets_.value_lengths().to_numpy()))
        links = verified_links(
            sets_.flatten().to_numpy().view(np.uint64), bounds, signs.flatten().to_numpy().reshape(len(node), -1), similarity
        )
        pair = table["pair"][0].as_py()
        if pair["a"] != pair["b"]:
            links &= own[:, None] != own[None, :]
        linked = links @ copies
        edges = spanning_forest(links)
        some = np.flatnonzero(linked)
        return pa.table({
            "node": pa.array(np.append(node[some], node[[a for a, _ in edges]] if edges else [])).cast(pa.int64()),
            "other": pa.array([None] * len(some) + [int(node[b]) for _, b in edges], pa.int64()),
            "links": pa.array(np.append(linked[some], np.zeros(len(edges), np.int64))).cast(pa.int64()),
        })

    dealt = compared.repartition(width, "group", "pair")
    results = materialize(dealt.groupBy("group", "pair").applyInArrow(compare, LINKED), "verified-links")
    classes = components(results.where("other is not null").select("node", "other").distinct(), "class_id")
    links = results.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(classes, "node", "left").join(links, "node", "left").select(
        *same, F.coalesce("class_id", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sets.join(known, same, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
