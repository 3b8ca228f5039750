"""Parquet stores: the monthly product, reports, readings, quarantine and the
progress history. Partitioned stores are written with dynamic partition
overwrite, so a write replaces only the partitions present in its input."""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gasflow.config import PRODUCT_COLUMNS, REPORT_COLUMNS
from gasflow.functions import month_key
from gasflow.session import shuffle_partitions

PRODUCT_SCHEMA = StructType(
    [StructField("ts", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in PRODUCT_COLUMNS]
    + [StructField("site", StringType()), StructField("month", StringType())]
)

REPORT_SCHEMA = StructType(
    [StructField("day", DateType())]
    + [StructField(c, LongType()) for c in REPORT_COLUMNS]
    + [StructField("site", StringType()), StructField("month", StringType())]
)

PROGRESS_SCHEMA = StructType(
    [StructField("site", StringType()), StructField("level", StringType()), StructField("mark", TimestampNTZType()),
     StructField("batch", StringType())]
)


def escaped(value: str) -> str:
    """A value as Spark writes it into a partition's folder name ('/' as %2F)."""
    return "".join(f"%{ord(c):02X}" if c in '"#%\'*/:=?\\\x7f{[]^' or ord(c) < 0x20 else c for c in value)


# Tasks move their files to the write's staging folder themselves, not one process for all of them. The store
# changes only after that, when the whole write is done.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each partition folder in one task. The number of
    tasks is fixed: Spark would merge them by their bytes, and a single one
    would write the thousands of small files of a large network."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def write_partitions(df: DataFrame, path: str, keys: tuple[str, ...] = ("site", "month")) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it
    holds. Rows are clustered by the keys first so each partition is one file
    written by one task (a site-month is at most a month of rows)."""
    (
        clustered(df, *keys)
        .sortWithinPartitions(*keys, *(["ts"] if "ts" in df.columns else []))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**MOVED_BY_TASKS)
        .partitionBy(*keys)
        .parquet(path)
    )


def write_product(product: DataFrame, path: str) -> None:
    """Store a minute product by site and local month."""
    write_partitions(product.withColumn("month", month_key(F.col("ts"))), path)


def read_product_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored product with site and month from the partition folders."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path).select("site", "ts", *PRODUCT_COLUMNS, "month")


def write_report(report: DataFrame, path: str) -> None:
    """Store daily missing reports by site and month."""
    write_partitions(report.withColumn("month", F.date_format("day", "yyyy-MM")), path)


def read_report_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select("site", "day", *REPORT_COLUMNS, "month")


def write_batch(rows: DataFrame, path: str, batch: str, keys: tuple[str, ...] = ()) -> None:
    """Add the rows of a batch to a table. Each batch has partitions of its own,
    so writing it again replaces its rows instead of repeating them."""
    (
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**MOVED_BY_TASKS).partitionBy(*keys, "batch").parquet(path)
    )


def store_readings(readings: DataFrame, path: str, batch: str) -> None:
    """Keep a batch's readings by site and UTC month, whose last day names the
    folder, in order of time. Each task writes a stretch of time of one or more
    sites, so most months are one file and those with many readings several."""
    months = readings.withColumn("day", F.last_day("ts")).repartitionByRange("site", "ts")
    write_batch(months.sortWithinPartitions("site", "day", "ts"), path, batch, ("site", "day"))


def stored_readings(schema: StructType, path: str, months: DataFrame) -> DataFrame:
    """The kept readings that may fall into the given local months (site, and
    month as its first day). Only the folders of their sites are listed, only
    those near the months are read, and of these only the parts near them."""
    wanted = defaultdict(list)
    for row in months.select("site", "month").distinct().collect():
        wanted[row["month"]].append(row["site"])
    # A local month may begin a day earlier or end a day later in UTC.
    near = [
        F.col("site").isin(sites)
        & F.col("day").between(F.date_sub(F.lit(month), 1), F.last_day(F.add_months(F.lit(month), 1)))
        & (F.col("ts") >= F.date_sub(F.lit(month), 1).cast("timestamp_ntz"))
        & (F.col("ts") < F.date_add(F.add_months(F.lit(month), 1), 1).cast("timestamp_ntz"))
        for month, sites in sorted(wanted.items())
    ]
    folders = [f"{path}/site={escaped(site)}" for site in sorted({site for sites in wanted.values() for site in sites})]
    with_keys = StructType([*schema, StructField("day", DateType()), StructField("batch", StringType())])
    read = months.sparkSession.read.schema(with_keys).option("basePath", path)
    return read.parquet(*folders).where(reduce(or_, near)).select(schema.names)


def append_progress(entries: DataFrame, path: str, batch: str | None = None) -> None:
    """Append progress entries (site, level, mark) to the history. Those of a
    named batch are there once, however often it is published."""
    write_batch(entries.select("site", "level", "mark").coalesce(1), path, batch or uuid.uuid4().hex)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).select("site", "level", "mark")


def seed_progress(progress: DataFrame, path: str) -> None:
    """Start a progress history from an existing one."""
    write_batch(progress.select("site", "level", "mark"), path, "earlier")
