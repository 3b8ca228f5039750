"""Raw analyzer files in a folder, read as the lines table that the jobs take.

Files may be of any size: several tasks share a long one, each reading a range
of its bytes. A task can't know how many lines stand before its range, so the
lines are stored first, numbered within their range. The few line counts of the
ranges then give every line its number in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gasflow.session import broadcast_if_small
from gasflow.sources.raw import path_filter

RANGE_KEY = ("file_path", "received_at", "range_start")


def site_of(file_path: Column) -> Column:
    """A raw file's site: the folder above ``raw`` in its path."""
    return F.regexp_extract(file_path, r"([^/]+)/raw/", 1)


def _path_inside(spark: SparkSession, folder: str) -> Column:
    """The path of the scanned file below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(whole, F.lit(len(root.rstrip("/")) + 2))


def store_lines(spark: SparkSession, folder: str, table: str, include: str | Sequence[str] | None = None,
                exclude: str | None = None) -> None:
    """Store the lines of all raw files below ``folder`` at ``table``, in one
    pass. Keywords choose files by their path inside the folder, as in
    ``select_raw_files``; the others are not opened."""
    path = _path_inside(spark, folder)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines.where(path_filter(path, include, exclude)).select(
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").cast("binary").alias("line"),
    ).write.parquet(table)


def stored_lines(spark: SparkSession, table: str) -> DataFrame:
    """Stored lines with their numbers: site, file_path, received_at (when the
    file was last written), line_no and line."""
    lines = spark.read.parquet(table)
    before = Window.partitionBy("file_path", "received_at").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy(*RANGE_KEY).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        *RANGE_KEY, (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")
    )
    return lines.join(broadcast_if_small(ranges), list(RANGE_KEY)).select(
        site_of(F.col("file_path")).alias("site"), "file_path", "received_at",
        (F.col("at") + F.col("shift")).alias("line_no"), "line",
    )
