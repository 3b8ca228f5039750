"""High-water marks: reading the progress history and deciding what a run
must (re)publish.

``progress`` is an append-only history; the current mark of a site and level
is its greatest non-null entry, so appending a lower mark never moves it back.
Marks are one row per site and level, small enough to broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.functions import month_key
from gasflow.operators.product import earliest_month
from gasflow.session import broadcast_if_small


def read_mark(progress: DataFrame) -> DataFrame:
    """Per site and level with a non-null entry: the greatest mark and the
    number of history rows (nulls and repeats included)."""
    return (
        progress.groupBy("site", "level")
        .agg(F.max("mark").alias("mark"), F.count("*").alias("n_entries"))
        .where(F.col("mark").isNotNull())
    )


def current_marks(progress: DataFrame, level: str) -> DataFrame:
    """(site, mark) of one level."""
    marks = read_mark(progress.where(F.col("level") == level))
    return marks.select("site", "mark")


def month_marks(product: DataFrame, level: str = "L0") -> DataFrame:
    """Progress entries for the months a product writes: per site and month,
    the greatest ts of its rows."""
    return product.groupBy("site", month_key(F.col("ts")).alias("month")).agg(
        F.lit(level).alias("level"), F.max("ts").alias("mark")
    )


def pending_months(progress: DataFrame, product: DataFrame) -> DataFrame:
    """Per site with an L0 mark: every month from the L1 mark's month (or the
    oldest stored month) through the L0 mark's month."""
    l0 = current_marks(progress, "L0").select("site", month_key(F.col("mark")).alias("end"))
    l1 = current_marks(progress, "L1").select("site", month_key(F.col("mark")).alias("l1_start"))
    first = earliest_month(product).withColumnRenamed("month", "first_month")
    spans = (
        l0.join(l1, "site", "left").join(first, "site", "left")
        .select("site", F.coalesce("l1_start", "first_month").alias("start"), "end")
        .where(F.col("start").isNotNull() & (F.col("start") <= F.col("end")))
    )
    start = F.to_date(F.concat(F.col("start"), F.lit("-01")))
    end = F.to_date(F.concat(F.col("end"), F.lit("-01")))
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    return spans.select("site", F.explode(months).alias("_m")).select(
        "site", F.date_format("_m", "yyyy-MM").alias("month")
    )


def since_mark(product: DataFrame, progress: DataFrame, level: str = "L1") -> DataFrame:
    """Rows at or after the site's mark, to the microsecond; a site without a
    mark keeps every row."""
    marks = broadcast_if_small(current_marks(progress, level))
    joined = product.join(marks, "site", "left")
    return joined.where(F.col("mark").isNull() | (F.col("ts") >= F.col("mark"))).drop("mark")


def stored_month_flags(new_product: DataFrame, store: DataFrame, progress: DataFrame) -> DataFrame:
    """For each site-month of a new product: whether the store already holds
    it, the site's current L0 mark, and how many new rows with readings lie
    before the mark."""
    marks = broadcast_if_small(current_marks(progress, "L0"))
    stored = store.select("site", month_key(F.col("ts")).alias("month")).distinct().withColumn("stored", F.lit(True))
    new = new_product.withColumn("month", month_key(F.col("ts"))).join(marks, "site", "left")
    before = F.col("Height").isNotNull() & F.col("mark").isNotNull() & (F.col("ts") < F.col("mark"))
    flags = new.groupBy("site", "month").agg(
        F.max("mark").alias("mark"), F.count(F.when(before, 1)).alias("n_before_mark")
    )
    return flags.join(stored, ["site", "month"], "left").select(
        "site", "month", F.coalesce("stored", F.lit(False)).alias("stored"), "mark", "n_before_mark"
    )


def late_readings(kept: DataFrame, store: DataFrame, progress: DataFrame) -> DataFrame:
    """Readings older than the site's L0 mark in a month the store already
    holds, per site and month."""
    marks = broadcast_if_small(current_marks(progress, "L0"))
    stored = store.select("site", month_key(F.col("ts")).alias("month")).distinct()
    late = (
        kept.join(marks, "site", "inner")
        .where(F.col("ts") < F.col("mark"))
        .withColumn("month", month_key(F.col("ts")))
        .join(stored, ["site", "month"], "left_semi")
    )
    return late.groupBy("site", "month").agg(
        F.count("*").alias("n_late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received"),
    )
