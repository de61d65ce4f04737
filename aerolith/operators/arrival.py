"""Lateness against a running event-time maximum taken in arrival order.

A row is late when its event time is more than ``lateness`` before the largest event
time among rows that arrived strictly earlier. A single ordered window over the whole
stream would run in one task, so the running maximum is computed in two levels:

1. Bounds from a sample cut the full arrival order into units of about ``rows_per_unit``
   rows. They follow the data, so neither a burst, nor one odd timestamp, nor many rows of
   one instant makes a large unit. The exclusive running maximum over units is a window
   over a small table of one row per unit.
2. Inside a unit, an ordered window gives the running maximum up to the row. Only this
   step moves whole rows.

Rows sharing the full arrival key are copies of one message and lie in one unit; including
them in the window frame does not change the late flag, because a row is never more than
``lateness`` before itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_UNIT = 500_000
SAMPLED_PER_UNIT = 100


def place_among(key: Column, bounds: Sequence[Column], first: int = 0) -> Column:
    """``first`` and the number of ordered ``bounds`` up to ``key``, found by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    below, above = place_among(key, bounds[:half], first), place_among(key, bounds[half + 1 :], first + half + 1)
    return F.when(key < bounds[half], below).otherwise(above)


def with_arrival_units(df: DataFrame, arrival_order: Sequence[str], rows_per_unit: int = DEFAULT_ROWS_PER_UNIT) -> DataFrame:
    """``df`` with ``_unit``: its place among even, consecutive stretches of the arrival order.

    Up to twice ``rows_per_unit`` rows are one unit. More are cut at bounds from a sample, of
    which the driver gets ``SAMPLED_PER_UNIT`` keys a unit. No row moves for that.
    """
    rows = df.count()
    if rows <= 2 * rows_per_unit:
        return df.withColumn("_unit", F.lit(0))
    units = -(-rows // rows_per_unit)
    # As whole numbers, instants reach the driver and return unchanged in any time zone.
    instants = {f.name for f in df.schema if f.dataType == T.TimestampType()}
    key = F.struct(*[(F.unix_micros(c) if c in instants else F.col(c)).alias(c) for c in arrival_order])
    types = df.select(key.alias("key")).schema["key"].dataType
    sample = df.select(key.alias("key")).sample(min(1.0, SAMPLED_PER_UNIT * units / rows), seed=1)
    keys = [r.key for r in sample.orderBy("key").collect()]
    cuts = [keys[len(keys) * k // units] for k in range(1, units)] if keys else []
    bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(cut, types)]) for cut in cuts]
    return df.withColumn("_unit", place_among(key, bounds))


def flag_late(
    df: DataFrame,
    event_time: str,
    arrival_order: Sequence[str],
    lateness: str = "24 hours",
    carried_max: Column | None = None,
    rows_per_unit: int = DEFAULT_ROWS_PER_UNIT,
) -> DataFrame:
    """Add ``max_before`` (running maximum event time), ``late`` and ``watermark``.

    ``carried_max`` is the maximum from earlier input (streaming micro-batches), if any.
    """
    rows = with_arrival_units(df, arrival_order, rows_per_unit)
    per_unit = rows.groupBy("_unit").agg(F.max(event_time).alias("_unit_max"))
    earlier = Window.orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_unit.select("_unit", F.max("_unit_max").over(earlier).alias("_prior_max"))
    in_unit = Window.partitionBy("_unit").orderBy(*[F.col(c) for c in arrival_order])
    # ``prior`` has one row for every ``rows_per_unit`` rows.
    out = rows.join(F.broadcast(prior), "_unit", "left").withColumn("_upto", F.max(event_time).over(in_unit))
    candidates = [F.col("_prior_max"), F.col("_upto")]
    if carried_max is not None:
        candidates.append(carried_max)
    running = F.greatest(*candidates)
    bound = running - F.expr(f"INTERVAL {lateness}")
    return (
        out.withColumn("max_before", running)
        .withColumn("late", F.coalesce(F.col(event_time) < bound, F.lit(False)))
        .withColumn("watermark", bound)
        .drop("_unit", "_prior_max", "_upto")
    )


def split_late(
    df: DataFrame, event_time: str, arrival_order: Sequence[str], lateness: str = "24 hours", carried_max: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rows that are not late, and all that might have been, flagged as by ``flag_late``.

    Judges like ``flag_late`` but moves few whole rows. The largest event time up to the end of
    each hour of arrival, a small table, already clears nearly all rows. The others are judged in
    order, among just the arrival keys and event times that raised the maximum of earlier hours.
    The first column of ``arrival_order`` is an instant. The flagged rows are persisted, for the
    caller to release.
    """
    hour = F.date_trunc("hour", arrival_order[0])
    hours = df.groupBy(hour.alias("_hour")).agg(F.max(event_time).alias("_hour_max"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_hour_max").over(earlier)
    carried = carried_max if carried_max is not None else F.lit(None).cast("timestamp")
    seen = hours.select("_hour", F.greatest(before, carried).alias("_before"), F.greatest(before, carried, "_hour_max").alias("_upto"))
    # One row for each hour in which anything arrived.
    known = df.join(F.broadcast(seen), hour.eqNullSafe(F.col("_hour")), "left")
    open_ = F.coalesce(F.col(event_time) < F.col("_upto") - F.expr(f"INTERVAL {lateness}"), F.lit(False))
    raising = F.coalesce(F.col(event_time) > F.col("_before"), F.lit(True))
    needed = list(dict.fromkeys([event_time, *arrival_order]))
    judged = known.withColumn("_open", open_)
    # One null stands for all other columns of a row that only raises the maximum: sorted and
    # buffered in memory, a null takes as much space as a number.
    others = F.when(F.col("_open"), F.struct(*[c for c in df.columns if c not in needed]))
    narrow = judged.where(F.col("_open") | raising).select(*needed, "_open", others.alias("_others"))
    flags = flag_late(narrow, event_time, arrival_order, lateness, carried_max).where("_open")
    whole = [c if c in needed else F.col("_others")[c].alias(c) for c in df.columns]
    flagged = flags.select(*whole, "max_before", "late", "watermark").persist()
    on_time = judged.where("not _open").select(*df.columns).unionByName(flagged.where("not late").select(*df.columns))
    return on_time, flagged
