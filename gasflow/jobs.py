"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that publish write below a fresh folder inside the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasflow.config import GASES, L1_FOLDERS, PRODUCT_COLUMNS, resolution_label
from gasflow.functions import day_of, month_key
from gasflow.operators import analyzers, grid, marks, minutes, outages, product, readings, resample, sites
from gasflow.plans import l0 as l0_plan
from gasflow.plans import l1 as l1_plan
from gasflow.session import cut_lineage, new_run_dir
from gasflow.sources import export, raw, store
from gasflow.tables import Tables

# Keywords of the raw-file selection job: August and September 2019, no
# re-synced copies.
SELECT_INCLUDE = ("201908", "201909")
SELECT_EXCLUDE = "sync"

# Line numbers of the first thirty samples of a file.
SETTLING_LINES = range(2, 32)


def _frames(spark: SparkSession, folder: str, with_variables: bool = False) -> l0_plan.L0Frames:
    """The L0 chain over a folder's raw lines (landed copies dropped first)."""
    t = Tables(spark, folder)
    return l0_plan.L0Frames(
        raw.load_raw_readings(t.log_lines), t.sites, t.site_variables if with_variables else None
    )


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return product.merge_overlap(Tables(spark, folder).l0_minutes)


# Raw logs -------------------------------------------------------------------


def select_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return raw.select_raw_files(Tables(spark, folder).log_lines, SELECT_INCLUDE, SELECT_EXCLUDE)


def read_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    return raw.read_raw_logs(Tables(spark, folder).log_lines)


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return raw.reject_malformed(Tables(spark, folder).log_lines)


def union_files(spark: SparkSession, folder: str) -> DataFrame:
    return raw.union_files(Tables(spark, folder).log_lines)


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return raw.null_sentinels(Tables(spark, folder).log_lines)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return raw.parse_timestamps(Tables(spark, folder).log_lines)


def load_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stores readings and quarantine below a fresh folder; returns the
    stored readings."""
    paths = l0_plan.L0Paths(new_run_dir(spark, "load_raw_readings"))
    lines = Tables(spark, folder).log_lines
    l0_plan.ingest(spark, lines, paths)
    stored = spark.read.schema(raw.load_raw_readings(lines).schema).parquet(paths.readings)
    return stored.select("site", "file_path", "received_at", "line_no", "ts", "species",
                         "CO2_dry", "CH4_dry", "CO", "H2O", "MPVPosition")


def rejects_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine table; returns it."""
    path = f"{new_run_dir(spark, 'rejects_quarantine')}/quarantine"
    raw.rejects_quarantine(Tables(spark, folder).log_lines).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, arrival day and reason: quarantined raw lines and the files
    they came from, to spot analyzer or transfer faults early."""
    rejects = raw.rejects_quarantine(Tables(spark, folder).log_lines)
    return rejects.groupBy("site", F.to_date("received_at").alias("arrival_day"), "reason").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_path", "received_at").alias("n_files"),
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return raw.file_inventory(Tables(spark, folder).log_lines)


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    return raw.header_variants(Tables(spark, folder).log_lines)


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: how long files take to land after their last sample."""
    rd = raw.load_raw_readings(Tables(spark, folder).log_lines)
    per_file = rd.groupBy("site", "file_path", "received_at").agg(F.max("ts").alias("last_ts"))
    lag = F.timestamp_diff("MICROSECOND", F.col("last_ts"), F.col("received_at")) / F.lit(60_000_000.0)
    return per_file.withColumn("lag", lag).groupBy("site").agg(
        F.count("*").alias("n_files"),
        F.avg("lag").alias("mean_lag_minutes"),
        F.max("lag").alias("max_lag_minutes"),
        F.count(F.when(F.col("lag") > 1440, 1)).alias("n_over_day"),
    )


def approx_distinct_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day: HyperLogLog++ estimate of distinct sample
    instants (2% relative standard deviation) and the exact reading count."""
    rd = raw.load_raw_readings(Tables(spark, folder).log_lines)
    return rd.groupBy("site", day_of(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("ts", 0.01).alias("n_distinct"), F.count("*").alias("n_readings")
    )


# Sites and readings -----------------------------------------------------------


def attach_site(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    attached = sites.attach_site(raw.load_raw_readings(t.log_lines), t.sites)
    return attached.select("site", "file_path", "received_at", "line_no", "ts", "height", "utc_offset")


def unknown_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counts the readings of sites without a usable configuration, and
    writes them to quarantine below a fresh folder."""
    t = Tables(spark, folder)
    readings = cut_lineage(raw.load_raw_readings(t.log_lines))
    quarantine = l0_plan.L0Paths(new_run_dir(spark, "unknown_site_lines")).quarantine_sites
    sites.quarantined_readings(readings, t.sites).write.parquet(quarantine)
    return sites.unknown_site_lines(readings, t.sites)


def site_config_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sites.site_config_validation(t.sites, t.site_variables)


def select_site_variables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    headers = raw.decoded_lines(t.log_lines.where(F.col("line_no") == 1)).select(
        "site", F.col("fields").alias("header_names")
    )
    return sites.select_site_variables(t.site_variables, headers)


def mask_by_species(spark: SparkSession, folder: str) -> DataFrame:
    rd = raw.load_raw_readings(Tables(spark, folder).log_lines)
    return readings.mask_by_species(rd).select(
        "site", "file_path", "received_at", "line_no", "ts", "CO2_dry", "CH4_dry", "CO"
    )


def to_site_time(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    attached = sites.attach_site(raw.load_raw_readings(t.log_lines), t.sites)
    return readings.to_site_time(attached).select("site", "file_path", "received_at", "line_no", "ts_local")


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    kept = _frames(spark, folder).kept
    return kept.select("site", "ts", "file_path", "line_no", "received_at", "CO2_dry", "CH4_dry", "CO",
                       "MPVPosition")


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    return readings.duplicate_readings_report(_frames(spark, folder).local)


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return readings.time_bounds(_frames(spark, folder).kept)


# Minutes ----------------------------------------------------------------------


def minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _frames(spark, folder).stats


def minute_gate(spark: SparkSession, folder: str) -> DataFrame:
    return _frames(spark, folder).gated


def publish_columns(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.publish_columns(_frames(spark, folder).gated)


def round_fixed(spark: SparkSession, folder: str) -> DataFrame:
    return minutes.round_stats(_frames(spark, folder).stats)


def site_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's valid one-minute gas means and SDs in local time, rounded."""
    gated = minutes.round_product(_frames(spark, folder).gated)
    return gated.select("site", "ts", *[c for g in GASES for c in (g.avg, g.sd)])


def minute_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _frames(spark, folder).grid


def fill_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _frames(spark, folder).filled


def build_l0(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh L0 build below a new work folder; returns the written product."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "build_l0")
    return l0_plan.build_l0(spark, t.log_lines, t.sites, t.site_variables, root)


def build_l0_skipping_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The L0 build without the samples of a settling analyzer: the first
    thirty of every file."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "build_l0_skipping_lines")
    return l0_plan.build_l0(spark, t.log_lines, t.sites, t.site_variables, root, skip=SETTLING_LINES)


def l0_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: raw lines, rejects, readings, kept readings, minutes and
    gated minutes, so every loss of the L0 build is accounted for."""
    t = Tables(spark, folder)
    parsed = cut_lineage(raw.parsed_lines(t.log_lines).drop("text"))
    lines = parsed.groupBy("site").agg(
        F.count("*").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_readings"),
    )
    frames = l0_plan.L0Frames(raw.readings_from(parsed), t.sites)
    # A minute's kept readings are counted with its statistics, so that both come from one deduplication.
    stats = minutes.minute_stats(frames.kept, F.count("*").alias("n_kept"))
    gated = minutes.minute_gate(stats, more=("n_kept",)).groupBy("site").agg(
        F.sum("n_kept").alias("n_kept"), F.count("*").alias("n_minutes"),
        *[F.count(g.avg).alias(f"n_{g.name.lower()}") for g in GASES],
    )
    usable = sites.usable_sites(t.sites).select("site", F.lit(True).alias("usable"))
    joined = lines.join(usable, "site", "left").join(gated, "site", "left")
    ok = F.coalesce(F.col("usable"), F.lit(False))
    counts = ["n_kept", "n_minutes", "n_co2", "n_ch4", "n_co"]
    return joined.select(
        "site", "n_lines", "n_rejected", "n_readings", ok.alias("usable"),
        *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in counts],
    )


# Stored product ---------------------------------------------------------------


def merge_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return product.missing_report(Tables(spark, folder).l0_minutes)


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return product.order_by_time(Tables(spark, folder).l0_minutes)


def precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    return product.precision_profile(Tables(spark, folder).l0_minutes)


def resample_mean(spark: SparkSession, folder: str) -> DataFrame:
    return resample.resample_mean(_merged(spark, folder), 60)


def coverage_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    buckets = resample.bucket_means(product.merge_overlap(t.l0_minutes), 5)
    gated = resample.coverage_gate(buckets, resample.threshold_map(t.thresholds), 5)
    return gated.select("site", "ts", *PRODUCT_COLUMNS)


def round_to_precision(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    hourly = resample.resample_mean(product.merge_overlap(t.l0_minutes), 60)
    return resample.round_to_precision(hourly, product.precision_profile(t.l0_minutes))


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    profile = product.precision_profile(t.l0_minutes)
    return resample.l1_product(product.merge_overlap(t.l0_minutes), resample.threshold_map(t.thresholds),
                               profile, 60)


def daily_means(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    limits = resample.threshold_map(t.thresholds)
    hourly = {v: n for (v, r), n in limits.items() if r == "60min"}
    return product.daily_means(product.merge_overlap(t.l0_minutes), hourly)


def monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    return product.monthly_means(_merged(spark, folder))


def network_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return product.network_daily_coverage(_merged(spark, folder))


def approx_minute_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return product.approx_minute_percentiles(_merged(spark, folder))


def asof_fill(spark: SparkSession, folder: str) -> DataFrame:
    return grid.asof_fill(_merged(spark, folder), "nearest", 2, True)


def earliest_month(spark: SparkSession, folder: str) -> DataFrame:
    return product.earliest_month(Tables(spark, folder).l0_minutes)


def product_name(spark: SparkSession, folder: str) -> DataFrame:
    return product.product_name(product.product_months(Tables(spark, folder).l0_minutes))


# Marks --------------------------------------------------------------------------


def read_mark(spark: SparkSession, folder: str) -> DataFrame:
    return marks.read_mark(Tables(spark, folder).progress)


def pending_months(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marks.pending_months(t.progress, t.l0_minutes)


def since_mark(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marks.since_mark(t.l0_minutes, t.progress, "L1")


def stored_month_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    new = _frames(spark, folder, with_variables=True).product
    return marks.stored_month_flags(new, t.l0_minutes, t.progress)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marks.late_readings(_frames(spark, folder).kept, t.l0_minutes, t.progress)



# Text exports and the product store -------------------------------------------


def _usable_product(t: Tables) -> DataFrame:
    usable = sites.usable_sites(t.sites).select("site")
    return t.l0_minutes.join(usable, "site", "left_semi")


def _l0_variables(t: Tables) -> DataFrame:
    ranked = select_site_variables(t.spark, t.folder)
    return export.variable_lists(ranked, "l0")


def site_banner(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return export.site_banner(product.product_months(t.l0_minutes), t.sites)


def export_product(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one Latin-1 product file per site-month below a fresh folder;
    returns their lines."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "export_product")
    lines = export.product_lines(_usable_product(t), t.sites, _l0_variables(t))
    staged = export.write_text_files(lines, f"{run}/files", f"{run}/staging")
    return staged.select("file_name", F.col("line_no").cast("long"), "text")


def export_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each site-month's product file and its report beside it;
    returns the reports' lines."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "export_missing_report")
    usable = _usable_product(t)
    export.write_text_files(export.product_lines(usable, t.sites, _l0_variables(t)), f"{run}/files", f"{run}/product")
    lines = export.report_lines(product.missing_report(usable), t.sites)
    staged = export.write_text_files(lines, f"{run}/files", f"{run}/staging")
    return staged.select("file_name", F.col("line_no").cast("long"), "text")


def _export_all(spark: SparkSession, t: Tables, name: str) -> str:
    run = new_run_dir(spark, name)
    usable = _usable_product(t)
    product_files = export.product_lines(usable, t.sites, _l0_variables(t))
    export.write_text_files(product_files, f"{run}/files", f"{run}/staging_product")
    reports = export.report_lines(product.missing_report(usable), t.sites)
    export.write_text_files(reports, f"{run}/files", f"{run}/staging_report")
    return f"{run}/files"


def read_product(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the stored product, then reads the files back."""
    t = Tables(spark, folder)
    root = _export_all(spark, t, "read_product")
    return export.read_product_files(spark, f"{root}/*/*_L0_*.dat")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Exports products and reports into site folders, then lists the
    published months from the file names."""
    t = Tables(spark, folder)
    root = _export_all(spark, t, "product_catalog")
    return export.product_catalog(spark, root)


def write_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the product by site and month (twice, to show the rewrite is
    idempotent); returns one row per written partition."""
    t = Tables(spark, folder)
    path = f"{new_run_dir(spark, 'write_monthly')}/product"
    store.write_product(t.l0_minutes, path)
    store.write_product(t.l0_minutes, path)
    stored = store.read_product_store(spark, path)
    return stored.groupBy("site", "month").agg(
        F.count("*").alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


# Incremental L0 -----------------------------------------------------------------


def advance_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a fresh L0 build; returns the progress entries it appended."""
    written = build_l0(spark, folder)
    return marks.month_marks(written, "L0").select("site", "month", "level", "mark")


def append_product(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of months the new batch also covers, stacked with the
    batch's rows from the site's L0 mark on."""
    t = Tables(spark, folder)
    new = _frames(spark, folder, with_variables=True).product.withColumn("month", month_key(F.col("ts")))
    stored = t.l0_minutes.withColumn("month", month_key(F.col("ts")))
    both = new.select("site", "month").distinct().join(stored.select("site", "month").distinct(), ["site", "month"])
    current = marks.current_marks(t.progress, "L0")
    new_rows = (
        new.join(both, ["site", "month"], "left_semi").join(current, "site", "left")
        .where(F.col("mark").isNull() | (F.col("ts") >= F.col("mark")))
        .select("site", "ts", *PRODUCT_COLUMNS, F.lit("new").alias("origin"))
    )
    old_rows = stored.join(both, ["site", "month"], "left_semi").select(
        "site", "ts", *PRODUCT_COLUMNS, F.lit("stored").alias("origin")
    )
    return old_rows.unionByName(new_rows)


def incremental_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds a store from the stored product and its progress history, then
    publishes all landed lines into it as one batch."""
    t = Tables(spark, folder)
    paths = l0_plan.L0Paths(new_run_dir(spark, "incremental_publish"))
    l0_plan.seed_store(spark, t.l0_minutes, t.progress, paths)
    return l0_plan.incremental_publish(spark, t.log_lines, t.sites, t.site_variables, paths)


def backfill_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds a store, then fills gaps of its published months from late files."""
    t = Tables(spark, folder)
    paths = l0_plan.L0Paths(new_run_dir(spark, "backfill_late_readings"))
    l0_plan.seed_store(spark, t.l0_minutes, t.progress, paths)
    return l0_plan.backfill_late(spark, t.log_lines, t.sites, t.site_variables, paths)


def replay_incremental_l0(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds a store, then publishes the landed lines one arrival day at a
    time."""
    t = Tables(spark, folder)
    paths = l0_plan.L0Paths(new_run_dir(spark, "replay_incremental_l0"))
    l0_plan.seed_store(spark, t.l0_minutes, t.progress, paths)
    return l0_plan.replay_incremental(spark, t.log_lines, t.sites, t.site_variables, paths)


# L1 -------------------------------------------------------------------------------


def build_l1(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "build_l1")
    store.seed_progress(t.progress, l1_plan.L1Paths(root).progress)
    return l1_plan.build_l1(spark, t.l0_minutes, t.thresholds, t.progress, root)


def l1_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = l1_plan.l1_rows(l1_plan.pending_input(t.l0_minutes, t.progress), resample.threshold_map(t.thresholds))
    return l1_plan.l1_missing_report(rows)


def l1_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds a progress history, then brings L1 up to date month by month."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "l1_catch_up")
    progress_path = l1_plan.L1Paths(root).progress
    store.seed_progress(t.progress, progress_path)
    return l1_plan.l1_catch_up(spark, t.l0_minutes, t.thresholds, progress_path, root)


def _l1_exports(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Builds L1 and writes its product files below ``run``: the L1 rows and
    the files' lines."""
    t = Tables(spark, folder)
    pending = cut_lineage(l1_plan.pending_input(t.l0_minutes, t.progress))
    rows = cut_lineage(l1_plan.l1_rows(pending, resample.threshold_map(t.thresholds)))
    variables = export.variable_lists(select_site_variables(spark, folder), "l1")
    parts = []
    for m, name in L1_FOLDERS.items():
        part = rows.where(F.col("resolution") == resolution_label(m)).drop("resolution")
        parts.append(export.product_lines(part, t.sites, variables, level="L1").withColumn("folder", F.lit(name)))
    lines = reduce(DataFrame.unionByName, parts)
    return rows, export.write_text_files(lines, f"{run}/files", f"{run}/staging", folder_col="folder")


def export_l1_product(spark: SparkSession, folder: str) -> DataFrame:
    """Builds L1 and writes one banner-headed file per site, resolution and
    month into one folder per resolution; returns the files' lines."""
    _, staged = _l1_exports(spark, folder, new_run_dir(spark, "export_l1_product"))
    return staged.select("folder", "file_name", F.col("line_no").cast("long"), "text")


def l1_export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the L1 product files and, beside each, its daily missing-data
    report; returns the reports' lines."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "l1_export_reports")
    rows, _ = _l1_exports(spark, folder, run)
    report = l1_plan.l1_missing_report(rows).join(sites.usable_sites(t.sites).select("site"), "site", "left_semi")
    parts = []
    for m, name in L1_FOLDERS.items():
        part = report.where(F.col("resolution") == resolution_label(m)).drop("resolution")
        parts.append(export.report_lines(part, t.sites, level="L1").withColumn("folder", F.lit(name)))
    lines = reduce(DataFrame.unionByName, parts)
    staged = export.write_text_files(lines, f"{run}/files", f"{run}/staging_report", folder_col="folder")
    return staged.select("folder", "file_name", F.col("line_no").cast("long"), "text")


def raw_to_l1(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds everything from the raw lines: the minute product, then its
    averages at every resolution; returns the averages."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "raw_to_l1")
    minutes = l0_plan.build_l0(spark, t.log_lines, t.sites, t.site_variables, root)
    return l1_plan.publish_l1(minutes, t.thresholds, root)


# Analyzers and outages --------------------------------------------------------------


def outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    return outages.outage_periods(Tables(spark, folder).l0_minutes)


def analyzer_health(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).log_lines
    return analyzers.analyzer_health(raw.load_raw_readings(lines, fields=analyzers.HEALTH_FIELDS))


def valve_position_minutes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analyzers.valve_position_minutes(l0_plan.L0Frames(raw.load_raw_readings(t.inlet_lines), t.sites).kept)
