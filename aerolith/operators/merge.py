"""Merges on DataFrames: insert-only, type-1 upsert and partial-column upsert.

Each merge returns the merged table as a DataFrame; writers persist it (see
``aerolith.sources.tables``). Sources must be unique on the merge key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (first write wins)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus the source rows with new keys; stored rows are never changed."""
    return target.unionByName(new_rows(source, target, keys).select(*target.columns))


def type1_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace every attribute of matching target rows; nothing is deleted."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def partial_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert where matched rows take the source's ``update`` columns (NULLs included).

    Columns outside ``update`` keep the stored value on a match. ``on_update`` overrides
    columns of matched rows; ``on_insert`` gives columns that new rows lack. Expressions in
    both may use ``s.<col>`` and ``t.<col>``. Not a ``coalesce``: a NULL in the source
    overwrites the stored value.
    """
    on_update = dict(on_update or {})
    on_insert = dict(on_insert or {})
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c in on_update or c in update:
            matched = on_update.get(c, F.col(f"s.{c}") if c in update else F.col(f"t.{c}"))
            inserted = on_insert.get(c, F.col(f"s.{c}") if c in source.columns else F.lit(None))
            value = F.when(in_t & in_s, matched).when(in_s, inserted).otherwise(F.col(f"t.{c}"))
        else:
            inserted = on_insert.get(c, F.col(f"s.{c}") if c in source.columns else F.lit(None))
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(inserted)
        cols.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*cols)
