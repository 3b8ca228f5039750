"""Analytics over the stored one-minute product (``l0_minutes``).

The store may hold a minute twice and old ``-9999`` sentinels; ``merge_overlap``
turns it into one row per site and minute, which most consumers start from.
Every aggregate here is keyed by site plus a time bucket, so a site holding a
large share of the data still spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.config import MINUTES_PER_DAY, PRODUCT_COLUMNS, REPORT_COLUMNS, TOPIC
from gasflow.functions import day_of, decimal_digits, month_key, sentinel_to_null


def without_sentinels(product: DataFrame) -> DataFrame:
    """Stored rows with ``-9999`` values read as null."""
    return product.select("site", "ts", *[sentinel_to_null(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])


def merge_overlap(product: DataFrame) -> DataFrame:
    """One row per site and minute: each column the mean of that minute's
    non-null values (a null never pulls a mean down), null if none."""
    clean = without_sentinels(product)
    return clean.groupBy("site", "ts").agg(*[F.avg(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])


def missing_report(product: DataFrame, expected: int = MINUTES_PER_DAY,
                   columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """Per site and day: ``expected`` minus the distinct minutes with a value
    in each column. A repeated minute counts once, valid if any copy is.

    Minutes without any value, most of a gap-explicit product, count as their
    day's first one. They add nothing, and combine before the shuffle."""
    clean = without_sentinels(product)
    minute = F.when(F.coalesce(*columns).isNotNull(), F.col("ts")).otherwise(day_of(F.col("ts")).cast("timestamp_ntz"))
    per_minute = clean.withColumn("ts", minute).groupBy("site", "ts").agg(
        *[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in columns]
    )
    per_day = per_minute.groupBy("site", day_of(F.col("ts")).alias("day")).agg(
        *[F.sum(c).alias(c) for c in columns]
    )
    return per_day.select(
        "site", "day", *[F.greatest(F.lit(0), F.lit(expected) - F.col(c)).cast("long").alias(c) for c in columns]
    )


def order_by_time(product: DataFrame) -> DataFrame:
    """Each stored row's position in its monthly file: 1 plus the rows of the
    same site and month with a smaller ts (repeats share a position). The
    window is per site-month, at most a month of minutes."""
    rows = product.select("site", month_key(F.col("ts")).alias("month"), "ts")
    order = Window.partitionBy("site", "month").orderBy("ts")
    return rows.withColumn("seq", F.rank().over(order).cast("long"))


def long_values(product: DataFrame, columns: tuple[str, ...] = PRODUCT_COLUMNS,
                keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """(*keys, variable, value) for every non-null, non-sentinel value."""
    stacked = product.unpivot(list(keys), list(columns), "variable", "value")
    return stacked.where(F.col("value").isNotNull() & ~F.col("value").isin(-9999.0))


def decimal_counts(product: DataFrame, keys: tuple[str, ...] = ("site",)) -> DataFrame:
    """(*keys, variable, digits, n): how many values have how many decimals.
    Counts of several parts of a product can be added up."""
    values = long_values(product, keys=keys).withColumn("digits", decimal_digits(F.col("value")))
    return values.groupBy(*keys, "variable", "digits").agg(F.count("*").alias("n"))


def usual_digits(counts: DataFrame) -> DataFrame:
    """Per site and column: the most common number of decimals (the smallest on
    a tie), from the counts of one or several parts of a product."""
    summed = counts.groupBy("site", "variable", "digits").agg(F.sum("n").alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("digits")).alias("neg")))
    return summed.groupBy("site", "variable").agg(best.alias("_best")).select(
        "site", "variable", (-F.col("_best.neg")).cast("int").alias("digits")
    )


def precision_profile(product: DataFrame) -> DataFrame:
    """Per site and column: the usual number of decimals of its values. Partial
    aggregation keeps only a few counts per site and column before the shuffle."""
    return usual_digits(decimal_counts(product))


def profile_by_site(profile: DataFrame) -> DataFrame:
    """The profile pivoted to one row per site, one digits column per product
    column (null when the column had no values)."""
    return profile.groupBy("site").pivot("variable", list(PRODUCT_COLUMNS)).agg(F.first("digits"))


def monthly_means(minutes: DataFrame) -> DataFrame:
    """Per site and month: minutes, gas means with their counts and capture."""
    gases = (("co2", "CO2_Avg"), ("ch4", "CH4_Avg"), ("co", "CO_Avg"))
    grouped = minutes.groupBy("site", month_key(F.col("ts")).alias("month")).agg(
        F.count("*").alias("n_minutes"),
        *[F.avg(c).alias(c) for _, c in gases],
        *[F.count(c).alias(f"n_{g}") for g, c in gases],
    )
    return grouped.select(
        "site", "month", "n_minutes", *[c for _, c in gases], *[f"n_{g}" for g, _ in gases],
        *[(F.col(f"n_{g}") / F.col("n_minutes")).alias(f"capture_{g}") for g, _ in gases],
    )


def daily_means(minutes: DataFrame, hourly_min: dict[str, int]) -> DataFrame:
    """Per site and local day: gas means, gated by the hourly minimum scaled
    to a day (no hourly minimum: no gate)."""
    gases = (("co2", "CO2_Avg"), ("ch4", "CH4_Avg"), ("co", "CO_Avg"))
    grouped = minutes.groupBy("site", day_of(F.col("ts")).alias("day")).agg(
        *[F.avg(c).alias(c) for _, c in gases], *[F.count(c).alias(f"n_{g}") for g, c in gases]
    )
    cols = []
    for g, c in gases:
        gate = hourly_min.get(c)
        if gate is None:
            cols.append(F.col(c))
        else:
            need = -(-gate * MINUTES_PER_DAY // 60)
            cols.append(F.when(F.col(f"n_{g}") >= need, F.col(c)).alias(c))
    return grouped.select("site", "day", *cols, *[f"n_{g}" for g, _ in gases])


def network_daily_coverage(minutes: DataFrame) -> DataFrame:
    """Per local day: sites reporting anything and sites with valid values of
    each gas, plus valid CO2 minutes network-wide. Aggregated per site-day
    first, so the day-level aggregate only sees one row per site."""
    per_site_day = minutes.groupBy("site", day_of(F.col("ts")).alias("day")).agg(
        F.count("CO2_Avg").alias("co2"), F.count("CH4_Avg").alias("ch4"), F.count("CO_Avg").alias("co")
    )
    return per_site_day.groupBy("day").agg(
        F.count("*").alias("n_sites"),
        F.count(F.when(F.col("co2") > 0, 1)).alias("n_sites_co2"),
        F.count(F.when(F.col("ch4") > 0, 1)).alias("n_sites_ch4"),
        F.count(F.when(F.col("co") > 0, 1)).alias("n_sites_co"),
        F.sum("co2").alias("valid_co2_minutes"),
    )


def approx_minute_percentiles(minutes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site and local day: approximate 5th, 50th and 95th percentiles of
    one-minute CO2 (Greenwald-Khanna sketch, relative rank error about
    1/accuracy) and the exact count behind them."""
    valid = minutes.where(F.col("CO2_Avg").isNotNull())
    grouped = valid.groupBy("site", day_of(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("CO2_Avg", [0.05, 0.5, 0.95], accuracy).alias("_p"),
    )
    return grouped.select(
        "site", "day", "n",
        F.col("_p")[0].alias("co2_p05"), F.col("_p")[1].alias("co2_p50"), F.col("_p")[2].alias("co2_p95"),
    )


def earliest_month(product: DataFrame) -> DataFrame:
    """Per site with stored rows: its oldest month, yyyy-MM."""
    return product.groupBy("site").agg(F.min("ts").alias("_first")).select(
        "site", month_key(F.col("_first")).alias("month")
    )


def product_months(product: DataFrame) -> DataFrame:
    """Distinct (site, month) of a product."""
    return product.select("site", month_key(F.col("ts")).alias("month")).distinct()


def product_name(months: DataFrame, level: str = "L0") -> DataFrame:
    """File names of each site-month: the product and its missing report."""
    stem = F.concat(F.col("month"), F.lit("-"), F.upper("site"), F.lit(f"_{level}_{TOPIC}"))
    return months.select(
        "site", "month",
        F.concat(stem, F.lit(".dat")).alias("file_name"),
        F.concat(stem, F.lit("_STAT.csv")).alias("report_name"),
    )
