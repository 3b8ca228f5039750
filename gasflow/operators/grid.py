"""Time axes and gap-explicit series.

Axes are generated per site and day, then per bucket within the day, so no
generated array exceeds one day's buckets and the day rows are spread across
tasks before they are expanded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasflow.config import MINUTES_PER_DAY, PRODUCT_COLUMNS
from gasflow.functions import floor_minutes, month_start
from gasflow.session import shuffle_partitions


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0))


def time_axes(bounds: DataFrame, steps: Sequence[int]) -> DataFrame:
    """(site, step, ts): for each length in ``steps``, every bucket of so many
    minutes that holds a time from ``start`` to ``end``, per row of ``bounds``
    (site, start, end).

    Buckets are aligned to midnight, so each length must divide a day.
    """
    if odd := [step for step in steps if MINUTES_PER_DAY % step]:
        raise ValueError(f"bucket lengths {odd} do not divide a day")
    days = bounds.select(
        "site", "start", "end", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day")
    ).withColumn("step", F.explode(F.array(*map(F.lit, steps))))
    spread = days.repartition(shuffle_partitions(bounds.sparkSession), "site", "step", "day")
    slots = F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY) - F.col("step"), F.col("step"))
    axis = spread.withColumn("slot", F.explode(slots))
    ts = plus_minutes(F.col("day").cast("timestamp_ntz"), F.col("slot"))
    return axis.withColumn("ts", ts).where(
        (plus_minutes(F.col("ts"), F.col("step")) > F.col("start")) & (F.col("ts") <= F.col("end"))
    ).select("site", "step", "ts")


def time_axis(bounds: DataFrame, step: int = 1) -> DataFrame:
    """(site, ts): the buckets of one length."""
    return time_axes(bounds, [step]).drop("step")


def reading_bounds(kept: DataFrame) -> DataFrame:
    """Per site: its oldest and newest local reading."""
    return kept.groupBy("site").agg(F.min("ts").alias("oldest"), F.max("ts").alias("newest"))


def minute_grid(bounds: DataFrame) -> DataFrame:
    """Per site with readings (site, oldest, newest): every minute from 00:00 on
    the first of the oldest reading's month to the minute holding the newest."""
    bounds = bounds.select(
        "site", month_start(F.col("oldest")).alias("start"), floor_minutes(F.col("newest"), 1).alias("end")
    )
    return time_axis(bounds, 1)


def fill_grid(grid: DataFrame, gated: DataFrame) -> DataFrame:
    """One row per grid minute, the gated statistics where the minute has
    readings and all nulls (Height included) where it has none."""
    return grid.join(gated, ["site", "ts"], "left").select("site", "ts", *PRODUCT_COLUMNS)


def asof_fill(minutes: DataFrame, method: str = "nearest", tolerance: int = 2,
              interior: bool = True) -> DataFrame:
    """Fill empty minutes (all eight columns null) of a one-row-per-minute
    series from the closest non-empty minute within ``tolerance`` minutes.

    ``method`` is forward (earlier sources), backward (later) or nearest (on
    equal distance the later wins). With ``interior`` false only minutes
    before the site's first non-empty minute are filled. Non-empty minutes
    never change. Adds ``source_ts``: the copied minute, or the row's own.

    The search runs in windows partitioned by site and a span of days, each
    span also holding ``tolerance`` minutes of its neighbours, so no window
    ever covers a whole site.
    """
    if method not in ("forward", "backward", "nearest"):
        raise ValueError(f"unknown fill method {method!r}")
    span = max(1, math.ceil(tolerance / MINUTES_PER_DAY))
    values = list(PRODUCT_COLUMNS)
    filled = F.lit(False)
    for c in values:
        filled = filled | F.col(c).isNotNull()
    base = minutes.withColumn("_full", filled)
    epoch = F.lit("1970-01-01").cast("date")
    part = F.floor(F.datediff(F.to_date("ts"), epoch) / span)
    base = base.withColumn("_part", part)
    part_start = F.date_add(epoch, (F.col("_part") * span).cast("int")).cast("timestamp_ntz")
    part_end = plus_minutes(part_start, F.lit(span * MINUTES_PER_DAY))
    near_start = F.col("ts") < plus_minutes(part_start, F.lit(tolerance))
    near_end = F.col("ts") >= plus_minutes(part_end, F.lit(-tolerance))
    homes = F.array_compact(F.array(
        F.col("_part"),
        F.when(near_start, F.col("_part") - 1),
        F.when(near_end, F.col("_part") + 1),
    ))
    spread = base.withColumn("_home", F.explode(homes))
    source = F.when(F.col("_full"), F.struct(F.col("ts").alias("src"), *[F.col(c) for c in values]))
    up = Window.partitionBy("site", "_home").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("site", "_home").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    searched = (
        spread.withColumn("_prev", F.last(source, ignorenulls=True).over(up))
        .withColumn("_next", F.last(source, ignorenulls=True).over(down))
        .where(F.col("_home") == F.col("_part"))
    )
    gap_prev = F.timestamp_diff("MINUTE", F.col("_prev.src"), F.col("ts"))
    gap_next = F.timestamp_diff("MINUTE", F.col("ts"), F.col("_next.src"))
    prev_ok = F.col("_prev").isNotNull() & (gap_prev <= tolerance)
    next_ok = F.col("_next").isNotNull() & (gap_next <= tolerance)
    if method == "forward":
        pick = F.when(prev_ok, F.col("_prev"))
    elif method == "backward":
        pick = F.when(next_ok, F.col("_next"))
    else:
        pick = (
            F.when(prev_ok & next_ok & (gap_prev < gap_next), F.col("_prev"))
            .when(next_ok, F.col("_next"))
            .when(prev_ok, F.col("_prev"))
        )
    eligible = ~F.col("_full")
    if not interior:
        # One row per site: small, and AQE broadcasts it at run time.
        firsts = minutes.where(filled).groupBy("site").agg(F.min("ts").alias("_first_full"))
        searched = searched.join(firsts, "site", "left")
        eligible = eligible & (F.col("_first_full").isNull() | (F.col("ts") < F.col("_first_full")))
    chosen = F.when(eligible, pick)
    out = searched.withColumn("_pick", chosen)
    cols = [F.when(F.col("_full"), F.col(c)).otherwise(F.col(f"_pick.{c}")).alias(c) for c in values]
    source_ts = F.when(F.col("_full"), F.col("ts")).otherwise(F.col("_pick.src")).alias("source_ts")
    return out.select("site", "ts", *cols, source_ts)
