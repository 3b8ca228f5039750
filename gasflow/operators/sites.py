"""Site configuration: validation, lookup and enabled variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.config import PRODUCT_COLUMNS
from gasflow.session import broadcast_if_small

SITE_FIELDS = ("height", "utc_offset", "name", "state", "latitude", "longitude", "masl")


def site_rows(sites: DataFrame) -> DataFrame:
    """Per site: its row count, distinct row count, and the values of its row
    when it has exactly one distinct row."""
    distinct_rows = sites.distinct()
    counts = sites.groupBy("site").agg(F.count("*").alias("n_rows"))
    per_site = distinct_rows.groupBy("site").agg(
        F.count("*").alias("n_distinct"), *[F.max(c).alias(c) for c in SITE_FIELDS]
    )
    single = F.col("n_distinct") == 1
    return counts.join(per_site, "site").select(
        "site", "n_rows", "n_distinct",
        *[F.when(single, F.col(c)).alias(c) for c in SITE_FIELDS],
    )


def usable_sites(sites: DataFrame) -> DataFrame:
    """Sites with exactly one distinct configuration row and a known UTC
    offset, one row each. Site codes match case-sensitively."""
    rows = site_rows(sites)
    return rows.where((F.col("n_distinct") == 1) & F.col("utc_offset").isNotNull()).select("site", *SITE_FIELDS)


def site_status(sites: DataFrame) -> DataFrame:
    """Every configured site with why it cannot be used (null if usable)."""
    rows = site_rows(sites)
    reason = (
        F.when(F.col("n_distinct") >= 2, F.lit("conflicting"))
        .when(F.col("utc_offset").isNull(), F.lit("null_offset"))
    )
    return rows.select("site", reason.alias("reason"))


def attach_site(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings of usable sites with the site's inlet height and UTC offset.
    The configuration is validated (one row per site) before the join, and
    the small validated table is broadcast after a size check."""
    usable = broadcast_if_small(usable_sites(sites).select("site", "height", "utc_offset"))
    return readings.join(usable, "site", "inner")


def unknown_site_lines(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites with accepted readings that cannot be processed, why, and how
    many readings they hold."""
    per_site = readings.groupBy("site").agg(F.count("*").alias("n_readings"))
    status = site_status(sites).withColumn("_configured", F.lit(True))
    reason = F.when(F.col("_configured").isNull(), F.lit("missing")).otherwise(F.col("reason"))
    return (
        per_site.join(status, "site", "left")
        .select("site", reason.alias("reason"), "n_readings")
        .where(F.col("reason").isNotNull())
    )


def quarantined_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings of sites that are not usable, with the reason, to be kept
    aside instead of entering the product."""
    status = broadcast_if_small(site_status(sites).withColumn("_configured", F.lit(True)))
    joined = readings.join(status, "site", "left")
    reason = F.when(F.col("_configured").isNull(), F.lit("missing")).otherwise(F.col("reason"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_configured")


def site_config_validation(sites: DataFrame, site_variables: DataFrame) -> DataFrame:
    """Per site code in either table: row counts, usability and how many
    variables each stage enables."""
    rows = site_rows(sites)
    usable = (F.col("n_distinct") == 1) & F.col("utc_offset").isNotNull()
    variables = site_variables.groupBy("site").agg(
        F.count(F.when(F.col("stage") == "l0", 1)).alias("n_l0_variables"),
        F.count(F.when(F.col("stage") == "raw", 1)).alias("n_raw_variables"),
    )
    return rows.select("site", "n_rows", "n_distinct", F.coalesce(usable, F.lit(False)).alias("usable")).join(
        variables, "site", "full"
    ).select(
        "site",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("usable", F.lit(False)).alias("usable"),
        F.coalesce("n_l0_variables", F.lit(0)).alias("n_l0_variables"),
        F.coalesce("n_raw_variables", F.lit(0)).alias("n_raw_variables"),
    )


def select_site_variables(site_variables: DataFrame, headers: DataFrame) -> DataFrame:
    """Configured variables that are present, ranked by position within site
    and stage. ``headers`` holds (site, header_names) of the site's raw
    files; a raw variable is present when any of them names it."""
    raw_names = headers.select("site", F.explode("header_names").alias("variable")).distinct()
    raw = site_variables.where(F.col("stage") == "raw").join(raw_names, ["site", "variable"], "left_semi")
    products = site_variables.where(
        F.col("stage").isin("l0", "l1") & F.col("variable").isin(*PRODUCT_COLUMNS)
    )
    present = raw.unionByName(products)
    order = Window.partitionBy("site", "stage").orderBy("position", "variable")
    return present.select(
        "site", "stage", "variable", F.row_number().over(order).cast("int").alias("rank"), "unit"
    )


def enabled_product_columns(site_variables: DataFrame, stage: str) -> DataFrame:
    """One row per site with a boolean per product column: enabled for the
    stage or not."""
    enabled = site_variables.where(F.col("stage") == stage).select("site", "variable").distinct()
    return enabled.groupBy("site").agg(
        *[F.max(F.col("variable") == c).alias(f"_on_{c}") for c in PRODUCT_COLUMNS]
    )
