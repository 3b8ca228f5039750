"""Unbroken stretches without valid data in the stored minute product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.config import GASES
from gasflow.functions import day_of, floor_minutes
from gasflow.operators.product import without_sentinels


def outage_periods(product: DataFrame) -> DataFrame:
    """Per site and gas: every longest run of minutes without a valid mean
    between the site's first and last stored minute, with its first and last
    minute, length, and whether it reaches the site's last stored minute.

    Outages are the gaps between valid minutes. They are found within each day
    first, then between the days' first and last valid minutes, so no task sorts
    more than a day of minutes or one row per day of a site.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    minutes = without_sentinels(product).groupBy("site", floor_minutes(F.col("ts"), 1).alias("ts")).agg(
        *[F.max(F.col(g.avg).isNotNull()).alias(g.name) for g in GASES]
    )
    valid = minutes.unpivot(["site", "ts"], [g.name for g in GASES], "gas", "valid").where("valid")
    valid = valid.select("site", "gas", "ts", day_of(F.col("ts")).alias("day"))
    within = Window.partitionBy("site", "gas", "day").orderBy("ts")
    inner = valid.select("site", "gas", F.lag("ts").over(within).alias("before"), F.col("ts").alias("after"))

    # A minute on either side of the site's range bounds its first and last outage.
    ranges = minutes.groupBy("site").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    gases = F.explode(F.array(*[F.lit(g.name) for g in GASES])).alias("gas")
    edges = ranges.select("site", gases, F.explode(F.array(F.col("first") - minute, F.col("last") + minute)).alias("first"))
    days = valid.groupBy("site", "gas", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("day")
    days = days.unionByName(edges.withColumn("last", F.col("first")))
    across = Window.partitionBy("site", "gas").orderBy("first")
    outer = days.select("site", "gas", F.lag("last").over(across).alias("before"), F.col("first").alias("after"))

    gaps = inner.unionByName(outer).where(F.col("before") + minute < F.col("after"))
    found = gaps.select("site", "gas", (F.col("before") + minute).alias("start_ts"), (F.col("after") - minute).alias("end_ts"))
    return found.join(ranges.select("site", F.col("last").alias("_last")), "site").select(
        "site", "gas", "start_ts", "end_ts",
        (F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")) + 1).alias("n_minutes"),
        (F.col("end_ts") == F.col("_last")).alias("ongoing"),
    )
