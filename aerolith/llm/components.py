"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.joins import join_spread
from aerolith.session import materialize


def components(edges: DataFrame, name: str) -> DataFrame:
    """``node`` and the smallest node of its component, as ``name``, from edges (node, other).

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest neighbour, then its smaller ones. Links grow fewer and shorter, so that the
    number of rounds follows the logarithm of the longest chain. Every step is written to the
    shared scratch folder, as it reads its links several times and the next one would repeat
    its plan as often; only a fingerprint of the links reaches the driver. A node with very
    many neighbours does not end in one task: its smallest one is found by a partial aggregate
    and handed back by a join that broadcasts what the busiest nodes need.
    """
    links = materialize(_downward(edges), f"{name}-links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = materialize(_relink(both, both.where("other > node")), f"{name}-halfway")
        links = materialize(_relink(links, links), f"{name}-links")
        before, now = now, _fingerprint(links)
    roots = links.select(F.col("other").alias("node")).distinct().withColumn(name, F.col("node"))
    return links.select("node", F.col("other").alias(name)).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each link between two nodes once, from the larger to the smaller."""
    return edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def _relink(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Links every neighbour in ``moved``, and the node itself, to the node's smallest neighbour."""
    least = known.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    ends = join_spread(moved, least, ["node"]).select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select("node", F.col("least").alias("other"))
    return _downward(ends.union(own))
