"""Nearly parallel vectors by random-hyperplane hashing, exact cosines and connected components.

The signs of a vector's products with random directions form its key in a table; vectors at a
small angle often share all signs. Several tables make up for those that do not. Vectors that
share a key are compared exactly, and links become classes as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from aerolith.llm.components import components
from aerolith.llm.joins import join_spread
from aerolith.llm.minhash_join import spanning_forest
from aerolith.llm.words import whole_groups
from aerolith.session import materialize

LINKED = "node long, other long, links long"


def plan_tables(cosine: float, recall: float, vectors: int, bucket: int) -> tuple[int, int]:
    """Signs a table, for about ``bucket`` unrelated vectors a key, and tables.

    Vectors at ``cosine`` share a key in at least one table with ``recall``.
    """
    alike = 1 - np.arccos(cosine) / np.pi
    signs = int(np.clip(np.ceil(np.log2(max(vectors, 2) / bucket)), 1, 62))
    return signs, max(int(np.ceil(np.log(1 - recall) / np.log1p(-(alike**signs)))), 1)


def unit_rows(numbers: pa.Array, count: int) -> np.ndarray:
    """``count`` vectors of one size, whose numbers follow each other, scaled to length one."""
    rows = numbers.to_numpy(zero_copy_only=False).astype(np.float64).reshape(count, -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_keys(embeddings: pa.Array, signs: int, tables: int) -> np.ndarray:
    """For each vector its signs in each table, as one number a table; sizes may differ."""
    sizes = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), tables), np.int64)
    for size in np.unique(sizes).tolist():
        chosen = np.flatnonzero(sizes == size)
        directions = np.random.default_rng(size).standard_normal((size, tables * signs))
        above = unit_rows(embeddings.take(pa.array(chosen)).flatten(), len(chosen)) @ directions > 0
        out[chosen] = above.reshape(-1, tables, signs) @ (np.int64(1) << np.arange(signs))
    return out


def compare(vectors: np.ndarray, cosine: float, known: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list]:
    """Which of one key's vectors have links, how many vectors each of those links to, and a spanning forest.

    ``known`` has the node, label, copies, own block and keys of each vector, and their common
    part and pair of blocks.
    """
    links = vectors @ vectors.T >= cosine
    np.fill_diagonal(links, False)
    some = np.flatnonzero(links.any(axis=0))
    if len(some) == 0:
        return some, some, []
    links = links[np.ix_(some, some)]
    label, own, keys = (known[c][some] for c in ("label", "own", "keys"))
    links &= label[:, None] == label[None, :]
    if known["low"][0] != known["high"][0]:
        links &= own[:, None] != own[None, :]
    # A pair counts in the first table that brings it together.
    for earlier in keys[:, : known["part"][0]].T:
        links &= earlier[:, None] != earlier[None, :]
    return some, links @ known["copies"][some], spanning_forest(links)


def near_vectors(
    vectors: DataFrame, cosine: float = 0.98, recall: float = 0.9999, bucket: int = 32, block_rows: int = 4096
) -> DataFrame:
    """Per vector: vec_id, n_links, component_id.

    Two vectors with the same label are linked if the cosine of their angle, in double precision,
    is at least ``cosine``. Links between equal vectors are always found, others with at least
    ``recall`` each. ``n_links`` counts the vectors linked to this one, ``component_id`` is the
    smallest vec_id that a chain of links reaches. Vectors that are null, empty, zero or hold a
    null or non-finite number, or have no label, link with nothing; nor do those of different
    sizes. Rows that share a vec_id are one vector, usable ones first; rows without one are left out.
    An empty table gives no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    # Equal vectors of one label are known by 128 bits of hash.
    whole = [F.xxhash64(F.lit(k), "label", "embedding") for k in range(2)]
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("label"), F.when(usable, F.col("embedding")).alias("embedding"),
    ).withColumns({"whole": F.when(F.col("embedding").isNotNull(), whole[0]), "again": whole[1]})
    first = F.min_by(F.struct("label", "embedding", "whole", "again"), F.struct(F.col("whole").isNull(), "whole", "again"))
    known = materialize(rows.groupBy("vec_id").agg(first.alias("v")).select("vec_id", "v.*"), "vectors")
    same = ["whole", "again"]
    one = F.min_by(F.struct("label", "embedding"), "vec_id").alias("v")
    distinct = known.where("whole is not null").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), one)
    distinct = materialize(distinct.select(*same, "node", "copies", "v.*"), "distinct-vectors")
    signs, tables = plan_tables(cosine, recall, distinct.count(), bucket)

    @F.arrow_udf(ArrayType(LongType()))
    def keys_of(embeddings: pa.Array) -> pa.Array:
        keys = sign_keys(embeddings, signs, tables)
        return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, pa.array(keys.reshape(-1)))

    coded = distinct.withColumn("keys", keys_of("embedding")).withColumn(
        "keys", F.transform("keys", lambda key, part: F.xxhash64("label", F.size("embedding"), part, key))
    )
    coded = materialize(coded, "vector-keys")
    # Only keys with very many vectors are listed; how large that list is decides how it is joined.
    sizes = coded.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") * 2 / block_rows).cast("int").alias("blocks")
    large = materialize(sizes.where(F.col("n") > block_rows).select("key", blocks), "large-keys")
    placed = coded.select("node", "copies", "label", "embedding", "keys", F.posexplode("keys").alias("part", "key"))
    placed = placed.join(large, "key", "left").fillna(1, ["blocks"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block of a large key meets every other and itself, in one group for each pair of blocks.
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")
    pairs = placed.select("*", meets).withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    pairs = pairs.select(
        F.xxhash64("key", "low", "high").alias("group"), "part", "low", "high", "own", "node", "copies", "label", "embedding", "keys"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            table = table.combine_chunks()
            sizes = pc.list_value_length(table["embedding"]).to_numpy()
            known = {c: table[c].to_numpy() for c in ("group", "part", "low", "high", "own", "node", "copies", "label")}
            known["keys"] = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
            numbers, first = table["embedding"].combine_chunks().flatten(), np.append(0, np.cumsum(sizes))
            edges = np.flatnonzero(np.diff(known["group"], prepend=known["group"][0] - 1, append=known["group"][-1] + 1))
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a < 2:
                    continue
                vectors = unit_rows(numbers[first[a] : first[b]], b - a)
                some, linked, forest = compare(vectors, cosine, {c: v[a:b] for c, v in known.items()})
                if linked.any():
                    node = known["node"][a:b][some]
                    ends = np.array(forest, np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.append(node, node[ends[:, 0]])),
                        pa.array(np.append(node, node[ends[:, 1]]), mask=np.append(np.ones(len(node), bool), np.zeros(len(ends), bool))),
                        pa.array(np.append(linked, np.zeros(len(ends), np.int64))),
                    ], ["node", "other", "links"])

    found = materialize(pairs.repartition("group").sortWithinPartitions("group").mapInArrow(link, LINKED), "vector-links")
    classes = components(found.where("other is not null").select("node", "other").distinct(), "component_id")
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    judged = distinct.join(classes, "node", "left").join(links, "node", "left").select(
        *same, F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = known.where("whole is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return join_spread(known.where("whole is not null").select("vec_id", *same), materialize(judged, "vector-classes"), same).select(
        "vec_id", "n_links", "component_id"
    ).unionByName(alone)
