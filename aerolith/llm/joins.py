"""Joins in which a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSIEST = 4096


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with a table of one row a key, however unevenly rows have the keys.

    The ``BUSIEST`` keys that most rows have get their part of the table by broadcast, which so
    never sends more rows than that. No other key has more than one in ``BUSIEST`` of all rows,
    and those are shuffled. Null keys match nothing.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows"))
    busy = counted.orderBy(F.desc("key_rows"), *keys).limit(BUSIEST).select(*keys)
    often = F.broadcast(busy.join(table, keys))
    seldom = rows.join(F.broadcast(busy), keys, "left_anti").join(table, keys)
    return rows.join(often, keys).unionByName(seldom)
