"""One-minute statistics of the deduplicated readings, and their gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasflow.config import GASES, PRODUCT_COLUMNS
from gasflow.functions import round_fixed


def minute_stats(kept: DataFrame, *more: Column) -> DataFrame:
    """Per site and local minute with readings: mean, sample SD and valid
    count of each gas, the site's height and the mean valve position.

    ``kept`` is ``dedup_readings`` output, already partitioned by (site,
    minute), so this aggregate adds no exchange. All aggregates are fused
    into one pass, ``more`` ones included.
    """
    aggs = []
    for gas in GASES:
        aggs += [
            F.avg(F.col(gas.raw)).alias(f"{gas.name}_mean"),
            F.stddev_samp(gas.raw).alias(f"{gas.name}_sd"),
            F.count(gas.raw).alias(f"{gas.name}_n"),
        ]
    aggs += [F.max("height").alias("Height"), F.avg(F.col("MPVPosition")).alias("MPVPosition")]
    stats = kept.groupBy("site", "minute").agg(*aggs, *more)
    order = ["site", "ts"] + [f"{g.name}_{s}" for g in GASES for s in ("mean", "sd", "n")] + ["Height", "MPVPosition"]
    named = stats.withColumnRenamed("minute", "ts")
    return named.select(*order, *[c for c in named.columns if c not in order])


def minute_gate(stats: DataFrame, min_counts: dict[str, int] | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Null both mean and SD of a gas whose minute has fewer valid samples
    than its gate (exactly the gate passes); gases are independent. Returns
    the published column names and order, then the columns in ``more``."""
    gates = {gas.name: gas.min_count for gas in GASES}
    gates.update(min_counts or {})
    cols = []
    for gas in GASES:
        ok = F.col(f"{gas.name}_n") >= gates[gas.name]
        cols += [
            F.when(ok, F.col(f"{gas.name}_mean")).alias(gas.avg),
            F.when(ok, F.col(f"{gas.name}_sd")).alias(gas.sd),
        ]
    return stats.select("site", "ts", *cols, "Height", "MPVPosition", *more)


def publish_columns(gated: DataFrame) -> DataFrame:
    """Exactly the published L0 columns, in product order."""
    return gated.select("site", "ts", *PRODUCT_COLUMNS)


def round_stats(stats: DataFrame) -> DataFrame:
    """Minute statistics rounded to four places, counts dropped."""
    values = [f"{g.name}_{s}" for g in GASES for s in ("mean", "sd")] + ["Height", "MPVPosition"]
    return stats.select("site", "ts", *[round_fixed(F.col(c)).alias(c) for c in values])


def round_product(product: DataFrame) -> DataFrame:
    """Product columns rounded to four places."""
    return product.select("site", "ts", *[round_fixed(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])
