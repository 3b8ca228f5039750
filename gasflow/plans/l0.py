"""The L0 job: raw analyzer logs to the gated, gap-explicit, rounded
one-minute product per site and local month, with reports and marks.

The plan, for all sites at once: parse and quarantine (one pass over the
lines, materialised once into the readings and quarantine tables) -> attach
the site (broadcast dimension) -> mask -> shift to site time -> one exchange
by (site, minute) shared by dedup and minute statistics -> gate -> left join
onto the generated minute grid -> null disabled columns -> round -> dynamic
overwrite of the touched (site, month) partitions -> missing reports -> marks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasflow.config import GASES, PRODUCT_COLUMNS
from gasflow.functions import month_key, round_fixed
from gasflow.operators.grid import fill_grid, minute_grid, reading_bounds, time_axis
from gasflow.operators.marks import current_marks, late_readings, month_marks
from gasflow.operators.minutes import minute_gate, minute_stats
from gasflow.operators.product import merge_overlap, missing_report
from gasflow.operators.readings import dedup_readings, local_readings
from gasflow.operators.sites import enabled_product_columns, quarantined_readings
from gasflow.session import Scratch, broadcast_if_small, cut_lineage, path_exists
from gasflow.sources import files, store
from gasflow.sources.raw import load_raw_readings, parsed_lines, readings_from, rejects_from


def disable_columns(product: DataFrame, site_variables: DataFrame, stage: str) -> DataFrame:
    """Null the product columns a site's configuration does not enable for
    the stage (all of them for a site without rows for that stage)."""
    enabled = broadcast_if_small(enabled_product_columns(site_variables, stage))
    joined = product.join(enabled, "site", "left")
    cols = {c: F.when(F.coalesce(F.col(f"_on_{c}"), F.lit(False)), F.col(c)) for c in PRODUCT_COLUMNS}
    return joined.withColumns(cols).select("site", "ts", *PRODUCT_COLUMNS)


@dataclass
class L0Frames:
    """The lazily built stages of the L0 chain over a readings table. With
    ``spans`` (site, start, end) only these minutes are published, otherwise all
    of the months from a site's first reading to its last."""

    readings: DataFrame
    sites: DataFrame
    site_variables: DataFrame | None = None
    spans: DataFrame | None = None

    @cached_property
    def local(self) -> DataFrame:
        return local_readings(self.readings, self.sites)

    @cached_property
    def kept(self) -> DataFrame:
        return dedup_readings(self.local)

    @cached_property
    def stats(self) -> DataFrame:
        return minute_stats(self.kept)

    @cached_property
    def gated(self) -> DataFrame:
        return minute_gate(self.stats)

    @cached_property
    def grid(self) -> DataFrame:
        return minute_grid(reading_bounds(self.kept))

    @cached_property
    def minutes(self) -> DataFrame:
        """Minute statistics with each minute's first and last reading, written
        once: the grid's bounds and its values both come from these few rows."""
        return cut_lineage(minute_stats(self.kept, F.min("ts").alias("oldest"), F.max("ts").alias("newest")))

    @cached_property
    def bounds(self) -> DataFrame:
        """Each site's oldest and newest reading."""
        return self.minutes.groupBy("site").agg(F.min("oldest").alias("oldest"), F.max("newest").alias("newest"))

    @cached_property
    def filled(self) -> DataFrame:
        grid = minute_grid(self.bounds) if self.spans is None else time_axis(self.spans)
        return fill_grid(grid, minute_gate(self.minutes))

    @cached_property
    def product(self) -> DataFrame:
        """The published product: gap-explicit, disabled columns null,
        rounded to four places."""
        product = self.filled
        if self.site_variables is not None:
            product = disable_columns(product, self.site_variables, "l0")
        return product.select("site", "ts", *[round_fixed(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])


@dataclass(frozen=True)
class L0Paths:
    """Where an L0 run keeps its tables, below one root folder."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_sites(self) -> str:
        return f"{self.root}/quarantine_sites"

    @property
    def product(self) -> str:
        return f"{self.root}/product"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def merged(self, batch: str) -> str:
        """The months that a batch touches, as they are to be published."""
        return f"{self.root}/merged/{batch}"


def ingest(spark: SparkSession, log_lines: DataFrame, paths: L0Paths, batch: str = "all",
           skip: Iterable[int] = (), include: str | Sequence[str] | None = None,
           exclude: str | None = None) -> DataFrame:
    """Parse the lines once (written to a compressed scratch table), store
    accepted readings by site and UTC month and rejected lines in quarantine,
    and return the accepted readings. Line numbers in ``skip`` are ignored in
    every file; ``include`` and ``exclude`` choose files by keywords in their
    paths. A batch that comes again replaces its own rows.

    Landed copies of a line are dropped first, so even a file landed many
    times (a copy group holding a large share of all rows) never reaches one
    task, and the (site, time) and (site, minute) exchanges after it only see
    distinct lines.
    """
    parsed = with_reject_text(parsed_lines(log_lines, include, exclude, skip))
    return store_parsed(Scratch(spark, "ingest").write(parsed, "parsed"), paths, batch)


def with_reject_text(parsed: DataFrame) -> DataFrame:
    """Parsed lines that keep their text only where they were rejected."""
    return parsed.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))


def store_parsed(parsed: DataFrame, paths: L0Paths, batch: str) -> DataFrame:
    """Store the readings and rejects of parsed lines, which must be a stored
    table, as they are read several times. Returns the readings."""
    readings = readings_from(parsed)
    store.store_readings(readings, paths.readings, batch)
    store.write_batch(rejects_from(parsed), paths.quarantine, batch)
    return readings


def publish(product: DataFrame, paths: L0Paths, batch: str | None = None) -> None:
    """Write product partitions, then their missing reports, then append one
    mark per written site-month. ``product`` must be a stored table, as it is
    read several times."""
    store.write_product(product, paths.product)
    store.write_report(missing_report(product), paths.reports)
    store.append_progress(month_marks(product, "L0"), paths.progress, batch)


def build_l0(spark: SparkSession, log_lines: DataFrame, sites: DataFrame, site_variables: DataFrame,
             root: str, skip: Iterable[int] = (), include: str | Sequence[str] | None = None,
             exclude: str | None = None) -> DataFrame:
    """Fresh L0 build over all landed lines, writing below ``root``. Line
    numbers in ``skip``, such as a preamble, are ignored in every file;
    ``include`` and ``exclude`` choose files by keywords in their paths."""
    paths = L0Paths(root)
    readings = ingest(spark, log_lines, paths, skip=skip, include=include, exclude=exclude)
    store.write_batch(quarantined_readings(readings, sites), paths.quarantine_sites, "all")
    product = Scratch(spark, "product").write(L0Frames(readings, sites, site_variables).product, "product")
    publish(product, paths)
    return product


def build_l0_from_folder(spark: SparkSession, folder: str, sites: DataFrame, site_variables: DataFrame, root: str,
                         skip: Iterable[int] = (), include: str | Sequence[str] | None = None,
                         exclude: str | None = None) -> DataFrame:
    """Fresh L0 build over the raw files in a folder, writing below ``root``.
    Keywords choose files by their path inside the folder."""
    files.store_lines(spark, folder, f"{root}/lines", include, exclude)
    return build_l0(spark, files.stored_lines(spark, f"{root}/lines"), sites, site_variables, root, skip)


def merge_batch(new_product: DataFrame, stored: DataFrame, marks: DataFrame, oldest: DataFrame) -> DataFrame:
    """Rows of every site-month a new batch touches.

    A month the store lacks is the batch's rows. A stored month is its stored
    rows plus the batch's rows at or after the site's current L0 mark (the
    site's oldest batch reading when it has none), collapsed per minute by
    null-skipping means and rounded to four places; earlier batch rows are
    dropped. ``marks`` is (site, mark), ``oldest`` is (site, oldest).
    """
    new = new_product.withColumn("month", F.date_format(F.to_date("ts"), "yyyy-MM"))
    stored_months = stored.select("site", "month").distinct().withColumn("_stored", F.lit(True))
    touched = new.select("site", "month").distinct()
    limits = marks.join(oldest, "site", "full").select(
        "site", F.coalesce(F.col("mark"), F.col("oldest")).alias("_from")
    )
    # One row per site; AQE broadcasts it at run time after measuring it,
    # without a separate job that would recompute the batch's readings.
    new = new.join(stored_months, ["site", "month"], "left").join(limits, "site", "left")
    fresh = new.where(F.col("_stored").isNull()).select("site", "ts", *PRODUCT_COLUMNS)
    late_ok = F.col("_from").isNull() | (F.col("ts") >= F.col("_from"))
    appended = new.where(F.col("_stored") & late_ok).select("site", "ts", *PRODUCT_COLUMNS)
    old = stored.join(touched, ["site", "month"], "left_semi").select("site", "ts", *PRODUCT_COLUMNS)
    merged = merge_overlap(old.unionByName(appended))
    rounded = merged.select("site", "ts", *[round_fixed(F.col(c)).alias(c) for c in PRODUCT_COLUMNS])
    return fresh.unionByName(rounded)


def incremental_publish(spark: SparkSession, log_lines: DataFrame, sites: DataFrame, site_variables: DataFrame,
                        paths: L0Paths, batch: str | None = None) -> DataFrame:
    """Publish a batch of landed lines into the store at ``paths``: parse and
    quarantine the batch, build its product, merge it into the months it
    touches, overwrite only those partitions, refresh their reports, then
    append their marks. Returns the touched months' rows.

    A run that was stopped can be repeated under the same ``batch`` name and
    ends like an unbroken one: the merged months are written aside before the
    store changes, and a repeated run publishes them instead of merging again.
    """
    batch = batch or uuid.uuid4().hex
    if not is_merged(spark, paths, batch):
        merge_readings(spark, ingest(spark, log_lines, paths, batch), sites, site_variables, paths, batch)
    return publish_merged(spark, paths, batch)


def is_merged(spark: SparkSession, paths: L0Paths, batch: str) -> bool:
    return path_exists(spark, f"{paths.merged(batch)}/_SUCCESS")


def merge_readings(spark: SparkSession, readings: DataFrame, sites: DataFrame, site_variables: DataFrame,
                   paths: L0Paths, batch: str) -> None:
    """Write aside the months that a batch's readings touch, as they are to be
    published. The product in the store stays as it is."""
    store.write_batch(quarantined_readings(readings, sites), paths.quarantine_sites, batch)
    frames = L0Frames(readings, sites, site_variables)
    marks = current_marks(store.read_progress(spark, paths.progress), "L0")
    stored = store.read_product_store(spark, paths.product)
    new = Scratch(spark, "product").write(frames.product, "product")
    rows = merge_batch(new, stored, marks, frames.bounds.select("site", "oldest"))
    rows.write.mode("overwrite").parquet(paths.merged(batch))


def publish_merged(spark: SparkSession, paths: L0Paths, batch: str) -> DataFrame:
    """Publish the months written aside for a batch; returns their rows."""
    product = spark.read.schema(store.PRODUCT_SCHEMA).parquet(paths.merged(batch)).select("site", "ts", *PRODUCT_COLUMNS)
    publish(product, paths, batch)
    return product


def fill_gaps(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows with their gaps filled from new rows of the same site and
    minute, and the new rows of minutes that the store lacks. A gas takes mean
    and SD together, and only where the stored mean is null."""
    old, late = stored.alias("old"), new.alias("late")
    joined = old.join(late, ["site", "ts"], "full")
    values = {}
    for gas in GASES:
        gap = F.col(f"old.{gas.avg}").isNull() & F.col(f"late.{gas.avg}").isNotNull()
        for name in (gas.avg, gas.sd):
            values[name] = F.when(gap, F.col(f"late.{name}")).otherwise(F.col(f"old.{name}"))
    for name in ("Height", "MPVPosition"):
        values[name] = F.coalesce(f"old.{name}", f"late.{name}")
    return joined.select("site", "ts", *[round_fixed(values[name]).alias(name) for name in PRODUCT_COLUMNS])


def backfill_late(spark: SparkSession, log_lines: DataFrame, sites: DataFrame, site_variables: DataFrame,
                  paths: L0Paths) -> DataFrame:
    """Fill gaps of published months from readings that arrived after the
    site's mark had passed them. Published values and marks stay; only months
    with such readings, and their reports, are rewritten. Returns their rows."""
    frames = L0Frames(cut_lineage(load_raw_readings(log_lines)), sites, site_variables)
    progress = store.read_progress(spark, paths.progress)
    stored = store.read_product_store(spark, paths.product)
    months = cut_lineage(late_readings(frames.kept, stored, progress).select("site", "month"))

    def treated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", month_key(F.col("ts"))).join(months, ["site", "month"], "left_semi")

    new = treated(frames.product).join(current_marks(progress, "L0"), "site").where(F.col("ts") < F.col("mark"))
    product = cut_lineage(fill_gaps(merge_overlap(treated(stored)), new.select("site", "ts", *PRODUCT_COLUMNS)))
    store.write_product(product, paths.product)
    store.write_report(missing_report(product), paths.reports)
    return product


def seed_store(spark: SparkSession, l0_minutes: DataFrame, progress: DataFrame, paths: L0Paths) -> None:
    """Start a store and progress history from existing tables."""
    store.write_product(l0_minutes.select("site", "ts", *PRODUCT_COLUMNS), paths.product)
    store.seed_progress(progress, paths.progress)


def replay_incremental(spark: SparkSession, log_lines: DataFrame, sites: DataFrame, site_variables: DataFrame,
                       paths: L0Paths, max_batches: int | None = None) -> DataFrame:
    """Publish the landed lines batch by batch, one batch per UTC date of
    arrival in ascending order, each run seeing the store and marks the
    previous one left. After each batch one write records it as finished
    together with the months it touched, so a rerun after a stop, wherever in a
    batch it came, resumes at the first unfinished batch. Returns the final store rows of every month
    touched by a batch.

    The lines of all unfinished batches are parsed together and stored in order
    of arrival, so each batch reads only its own part."""
    done_path = f"{paths.root}/batches_done"
    arrivals = log_lines.select(F.to_date("received_at").alias("batch")).distinct()
    batches = sorted(r["batch"] for r in arrivals.collect())
    done = set()
    if path_exists(spark, done_path):
        done = {r["batch"] for r in spark.read.parquet(done_path).select("batch").distinct().collect()}
    waiting = [batch for batch in batches if batch not in done][:max_batches]
    if waiting:
        lines = log_lines.where(F.to_date("received_at").isin(waiting))
        parsed = with_reject_text(parsed_lines(lines)).withColumn("arrived", F.to_date("received_at"))
        parsed = Scratch(spark, "replay").write(parsed.repartitionByRange("arrived", "file_path", "line_no"), "parsed")
    for batch in waiting:
        name = f"arrived-{batch}"
        if not is_merged(spark, paths, name):
            readings = store_parsed(parsed.where(F.col("arrived") == F.lit(batch)), paths, name)
            merge_readings(spark, readings, sites, site_variables, paths, name)
        touched = publish_merged(spark, paths, name)
        months = touched.select("site", F.date_format(F.to_date("ts"), "yyyy-MM").alias("month")).distinct()
        # One row without a month marks a batch that touched nothing.
        marker = spark.createDataFrame([(None, None)], "site string, month string")
        (
            months.unionByName(marker).withColumn("batch", F.lit(batch).cast("date"))
            .write.mode("append").parquet(done_path)
        )
    if not path_exists(spark, done_path):
        return spark.createDataFrame([], store.PRODUCT_SCHEMA).select("site", "ts", *PRODUCT_COLUMNS)
    months = spark.read.parquet(done_path).where(F.col("site").isNotNull()).select("site", "month").distinct()
    final = store.read_product_store(spark, paths.product)
    return final.join(months, ["site", "month"], "left_semi").select("site", "ts", *PRODUCT_COLUMNS)

