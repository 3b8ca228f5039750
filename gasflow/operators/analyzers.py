"""Analyzers as instruments: their health, and the inlets they sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasflow.config import GASES
from gasflow.functions import day_of

HEALTH_FIELDS = ("ALARM_STATUS", "CavityPressure")


def serial_number(file_path: Column) -> Column:
    """The digits directly before the first dash of the file name, else empty text."""
    return F.regexp_extract(F.substring_index(file_path, "/", -1), r"^[^-]*?([0-9]*)-", 1)


def analyzer_health(readings: DataFrame) -> DataFrame:
    """Per site, analyzer serial number and UTC day: readings, those with an
    alarm, and mean and SD of the cavity pressure. Of an analyzer's readings
    of one instant, the first in file order counts."""
    order = ("file_path", "line_no", "received_at")
    instants = readings.groupBy("site", serial_number(F.col("file_path")).alias("serial"), "ts").agg(
        F.min(F.struct(*order, *HEALTH_FIELDS)).alias("kept")
    )
    alarm, pressure = F.col("kept.ALARM_STATUS"), F.col("kept.CavityPressure")
    return instants.groupBy("site", "serial", day_of(F.col("ts")).alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.count(F.when(alarm != 0, 1)).alias("n_alarm"),
        F.avg(pressure).alias("pressure_mean"),
        F.stddev_samp(pressure).alias("pressure_sd"),
    )


def valve_position_minutes(kept: DataFrame) -> DataFrame:
    """Per site and valve position: minutes with a reading, minutes where each
    gas has enough samples, and the mean of those minutes' means. ``kept`` is
    ``dedup_readings`` output; a minute in which the valve moves counts at each
    position with that position's samples."""
    sampled = kept.where(F.col("MPVPosition").isNotNull())
    means = [F.when(F.count(g.raw) >= g.min_count, F.avg(g.raw)).alias(g.avg) for g in GASES]
    minutes = sampled.groupBy("site", "minute", F.col("MPVPosition").alias("valve_position")).agg(*means)
    return minutes.groupBy("site", "valve_position").agg(
        F.count("*").alias("n_minutes"),
        *[F.count(g.avg).alias(f"n_{g.name.lower()}") for g in GASES],
        *[F.avg(g.avg).alias(g.avg) for g in GASES],
    )
