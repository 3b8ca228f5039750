"""Readings in site time: species masking, the UTC shift and deduplication.

Deduplication and the one-minute statistics share one exchange: readings are
hash-partitioned by ``(site, minute)``; the dedup window (keyed by site,
minute and instant) and the minute aggregate (keyed by site and minute) both
accept that partitioning, so the readings are shuffled once. Equal instants
always fall in the same minute, so the result is unchanged. A hot site spreads
over its many minutes; a minute holds at most a few hundred readings plus
their landed copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.config import GASES, LINE_KEY
from gasflow.functions import day_of, floor_minutes, month_key, shift_hours
from gasflow.operators.sites import attach_site

# Readings at one site and instant: the first in file order is kept.
FILE_ORDER = ("file_path", "line_no", "received_at")


def mask_by_species(readings: DataFrame) -> DataFrame:
    """Null each gas unless the sample's species code validates it; a null or
    unknown code nulls all three. Rows are never dropped."""
    species = F.col("species")
    masked = {gas.raw: F.when(species.isin(*gas.species), F.col(gas.raw)) for gas in GASES}
    return readings.withColumns(masked)


def to_site_time(readings: DataFrame) -> DataFrame:
    """Adds ``ts_local``: UTC time plus the site's fixed offset in hours."""
    return readings.withColumn("ts_local", shift_hours(F.col("ts"), F.col("utc_offset")))


def local_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings of usable sites, masked and in site time.

    Columns: site, file_path, received_at, line_no, ts (UTC), ts_local,
    species, the three gases, MPVPosition, height, utc_offset.
    """
    attached = attach_site(readings, sites)
    local = to_site_time(mask_by_species(attached))
    return local.select(
        "site", *LINE_KEY, "ts", "ts_local", "species", *[g.raw for g in GASES],
        "MPVPosition", "height", "utc_offset",
    )


def by_site_minute(local: DataFrame) -> DataFrame:
    """Local readings hash-partitioned by (site, local minute)."""
    return local.withColumn("minute", floor_minutes(F.col("ts_local"), 1)).repartition("site", "minute")


def first_per_instant(local: DataFrame, by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Local readings with ``_rank`` 1 for the reading kept at each site and
    local instant (by default least file_path, then line_no, then received_at)."""
    order = Window.partitionBy("site", "minute", "ts_local").orderBy(*by)
    return by_site_minute(local).withColumn("_rank", F.row_number().over(order))


def dedup_readings(local: DataFrame) -> DataFrame:
    """One reading per site and local instant.

    Columns: site, ts (local), file_path, line_no, received_at, the masked
    gases, MPVPosition, height, minute.
    """
    kept = first_per_instant(local).where(F.col("_rank") == 1)
    return kept.select(
        "site", F.col("ts_local").alias("ts"), "file_path", "line_no", "received_at",
        *[g.raw for g in GASES], "MPVPosition", "height", "minute",
    )


def duplicate_readings_report(local: DataFrame) -> DataFrame:
    """Per site and local day: readings, kept, dropped, and how many dropped
    ones repeat the kept reading exactly (null equals null)."""
    compared = ("species", *[g.raw for g in GASES], "MPVPosition")
    ranked = first_per_instant(local)
    order = Window.partitionBy("site", "minute", "ts_local").orderBy(*FILE_ORDER)
    for name in compared:
        ranked = ranked.withColumn(f"_kept_{name}", F.first(name).over(order))
    same = F.lit(True)
    for name in compared:
        same = same & F.col(name).eqNullSafe(F.col(f"_kept_{name}"))
    dropped = F.col("_rank") > 1
    report = ranked.groupBy("site", day_of(F.col("ts_local")).alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.count(F.when(~dropped, 1)).alias("n_kept"),
        F.count(F.when(dropped, 1)).alias("n_dropped"),
        F.count(F.when(dropped & same, 1)).alias("n_identical"),
        F.count(F.when(dropped & ~same, 1)).alias("n_conflicting"),
    )
    return report


def time_bounds(kept: DataFrame) -> DataFrame:
    """Per site and local month: its oldest and newest reading, and the
    site's overall oldest and newest repeated on each row."""
    monthly = kept.groupBy("site", month_key(F.col("ts")).alias("month")).agg(
        F.min("ts").alias("oldest"), F.max("ts").alias("newest")
    )
    site = Window.partitionBy("site")
    return monthly.select(
        "site", "month", "oldest", "newest",
        F.min("oldest").over(site).alias("site_oldest"),
        F.max("newest").over(site).alias("site_newest"),
    )
