"""Every job that has reference SQL agrees with it, run in DuckDB over the
same tables: the smallest data set and the copy with odd rows (nulls,
repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from gasflow import jobs
from gasflow.operators import l0_sql, product_sql, resample_sql
from gasflow.sources import raw_sql
from tests.compare import mismatches

REFERENCE = {
    raw_sql: ["load_raw_readings", "reject_malformed", "parse_timestamp", "select_raw_files", "arrival_lag_profile",
              "quarantine_summary", "header_variants", "file_inventory", "null_sentinels"],
    l0_sql: ["attach_site", "mask_by_species", "to_site_time", "dedup_readings", "minute_stats", "minute_gate",
             "publish_columns", "round_fixed", "site_minute_stats", "time_bounds", "minute_grid", "fill_grid",
             "unknown_site_lines", "duplicate_readings_report", "l0_audit", "build_l0", "advance_mark",
             "write_monthly", "stored_month_flags", "late_readings", "append_product", "incremental_publish"],
    product_sql: ["merge_overlap", "missing_report", "order_by_time", "monthly_means", "network_daily_coverage",
                  "daily_means", "earliest_month", "product_name", "read_mark", "since_mark", "pending_months",
                  "site_config_validation", "site_banner", "select_site_variables", "read_product",
                  "product_catalog", "asof_fill"],
    resample_sql: ["precision_profile", "resample_mean", "coverage_gate", "round_to_precision", "hourly_means",
                   "build_l1", "l1_missing_report", "l1_catch_up"],
}
CASES = [(module, name) for module, names in REFERENCE.items() for name in names]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, data_root, folder_name, module, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    problems = mismatches(getattr(jobs, name)(spark, folder), folder, getattr(module, name.upper()))
    assert not problems, problems


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_quarantine_keys_and_reasons(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    problems = mismatches(jobs.rejects_quarantine(spark, folder), folder, raw_sql.REJECTS_QUARANTINE_KEYS)
    assert not problems, problems


@pytest.mark.parametrize("change,accepted", [(0.0001, True), (-0.0001, False), (0.0002, False)])
def test_only_ties_may_round_either_way(spark, smallest, change, accepted):
    tie = "SELECT 'a' AS site, round_even(395.15345 * 10000, 0) / 10000 AS mean UNION ALL SELECT 'b', round_even(1.23 * 10000, 0) / 10000"
    rows = spark.createDataFrame([("a", 395.1534 + change), ("b", 1.23)], "site string, mean double")
    assert (mismatches(rows, smallest, tie) == []) == accepted
    off = spark.createDataFrame([("a", 395.1534), ("b", 1.23 + change)], "site string, mean double")
    assert mismatches(off, smallest, tie)
