"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation fitted on a bounded sample turns vectors into bits that keep near vectors near.
The code is cut into substrings, each with an index of its own. If two codes differ in fewer
than three bits a substring on average, some substring differs in at most two, so looking up
every value within two bits of the query's, in every index, retrieves all codes within the
radius. What is found is ranked by the distance of the vectors themselves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from aerolith.session import materialize

FOUND = "query_id long, vec_id long, score double"
PROBED_BITS = 2


def fit_rotation(sample: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs lose least: principal axes, turned towards the corners."""
    centre = sample.mean(axis=0)
    shifted = sample - centre
    _, axes = np.linalg.eigh(shifted.T @ shifted)
    axes = axes[:, ::-1][:, :bits]
    flat = shifted @ axes
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return centre, axes @ turn


def fit_radius(sample: np.ndarray, bits: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """The Hamming radius that holds ``recall`` of the k nearest within the sample."""
    chosen = sample[:queries]
    gaps = (chosen**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * chosen @ sample.T
    np.fill_diagonal(gaps, np.inf)
    near = np.argsort(gaps, axis=1)[:, : min(k, len(sample) - 1)]
    apart = (bits[: len(chosen), None] != bits[near]).sum(axis=2)
    return int(np.ceil(np.quantile(apart, recall))) if apart.size else 0


def substring_edges(bits: int, radius: int) -> list[int]:
    """Bounds of as many substrings as keep one of them within the probed bits, of 16 bits at most."""
    count = min(max(radius // (PROBED_BITS + 1) + 1, -(-bits // 16)), bits)
    return [round(k * bits / count) for k in range(count + 1)]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)


def rank_bucket(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """For each query its k nearest members of one bucket, by exact distance, then vec_id."""
    found: list[list] = [[], [], []]
    if queries.num_rows and members.num_rows:
        query_ids, ids = queries["query_id"].to_numpy(), members["vec_id"].to_numpy()
        near, base = (_vectors(t["embedding"]).reshape(t.num_rows, -1) for t in (queries, members))
        for low in range(0, len(near), 512):
            part, own = near[low : low + 512], query_ids[low : low + 512]
            gaps = (part**2).sum(1)[:, None] + (base**2).sum(1) - 2 * part @ base.T
            gaps[own[:, None] == ids[None, :]] = np.inf
            limit = np.partition(gaps, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            row, col = np.nonzero((gaps <= limit[:, None] + 1e-9 * (1 + np.abs(limit[:, None]))) & np.isfinite(gaps))
            score = np.sqrt(((part[row] - base[col]) ** 2).sum(axis=1))
            order = np.lexsort((ids[col], score, row))
            row, col, score = row[order], col[order], score[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            for out, value in zip(found, (own[row[keep]], ids[col[keep]], score[keep])):
                out.append(value)
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table([np.concatenate([e, *f]) for e, f in zip(empty, found)], names=["query_id", "vec_id", "score"])


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    bucket_rows: int = 20_000,
) -> DataFrame:
    """Per query its k nearest of ``vectors``: query_id, rank, vec_id, score (Euclidean).

    Both tables have vec_id and embedding; a query's own id is no candidate. The rotation and
    the radius are fitted on ``sample_rows`` vectors; every vector is indexed. Ties go to the
    smaller vec_id, and a query with fewer than k vectors found is compared with all. Rows
    whose vector is null, zero, of another length than most, or holds a null or non-finite
    number, or whose vec_id is null, take no part. A vec_id that occurs twice counts once.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where(
            F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
        )

    base, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    drawn = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()["embedding"].to_pylist()
    sizes = [len(v) for v in drawn]
    length = max(set(sizes), key=sizes.count) if sizes else 0
    sample = np.array([v for v in drawn if len(v) == length], np.float64).reshape(-1, max(length, 1))
    bits = min(max(length, 1), 64)
    if len(sample) == 0:
        return asked.limit(0).select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    centre, turn = fit_rotation(sample, bits)
    edges = substring_edges(bits, fit_radius(sample, (sample - centre) @ turn > 0, k, recall))
    places = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    weights = np.zeros((bits, len(edges) - 1), np.int64)
    weights[np.arange(bits), places] = 1 << (np.arange(bits) - np.array(edges)[places])

    @F.arrow_udf(ArrayType(LongType()))
    def substrings(embeddings: pa.Array) -> pa.Array:
        rows = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        values = ((rows - centre) @ turn > 0) @ weights
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1], pa.array(values.reshape(-1)))

    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    members = base.where(F.size("embedding") == length).dropDuplicates(["vec_id"])
    members = members.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    coded = materialize(members.withColumn("code", substrings("embedding")), "vector-codes")
    index = coded.select("vec_id", "embedding", F.posexplode("code").alias("part", "value"))
    # One row for each value of each substring, at most 2 ** 16 for each.
    busy = index.groupBy("part", "value").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("int").alias("shares"))
    busy = materialize(busy, "bucket-sizes")
    spread = index.join(F.broadcast(busy), ["part", "value"]).select(
        "part", "value", F.pmod(F.xxhash64("vec_id"), F.col("shares")).cast("int").alias("share"), "vec_id", "embedding"
    )
    asked = asked.where(F.size("embedding") == length).select(F.col("vec_id").alias("query_id"), "embedding")

    def search(probes: DataFrame) -> DataFrame:
        dealt = probes.join(F.broadcast(busy), ["part", "value"]).select(
            "part", "value", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "query_id", "embedding"
        )
        keys = ["part", "value", "share"]
        pairs = dealt.groupBy(*keys).cogroup(spread.groupBy(*keys))
        best = pairs.applyInArrow(lambda q, m: rank_bucket(q, m, k), FOUND).distinct()
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    flips = F.array(*[
        F.array(*[F.lit(sum(1 << b for b in c)).cast("long") for n in range(PROBED_BITS + 1) for c in combinations(range(hi - lo), n)])
        for lo, hi in zip(edges, edges[1:])
    ])
    probing = asked.withColumn("code", substrings("embedding")).select("query_id", "embedding", F.posexplode("code").alias("part", "own"))
    probing = probing.select("query_id", "embedding", "part", "own", F.explode(F.element_at(flips, F.col("part") + 1)).alias("flip"))
    found = materialize(search(probing.select("query_id", "embedding", "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))), "neighbours")
    full = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = asked.join(full, "query_id", "left_anti")
    first_index = busy.where("part = 0").select("part", "value")
    everything = first_index.agg(F.collect_list("value").alias("values")).first()["values"]
    whole = short.select("query_id", "embedding", F.lit(0).alias("part"), F.explode(F.array(*[F.lit(v) for v in everything])).alias("value"))
    answered = found.join(full, "query_id", "left_semi").unionByName(search(whole))
    return answered.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
