"""Physical plan checks of the flagship job: built-in expressions only,
broadcast configuration, and dedup and minute statistics sharing one
exchange."""

from __future__ import annotations

import re

from gasflow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    plan = _plan(jobs.site_minute_stats(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_minute = [e for e in exchanges if e.startswith("site") and "minute" in e]
    assert len(by_minute) == 1, exchanges
    assert not any("ts_local" in e for e in exchanges), exchanges


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    plan = _plan(jobs.missing_report(spark, small))
    # The report counts four columns; the SDs and Height are never read.
    assert ("ReadSchema: struct<site:string,ts:timestamp_ntz,CO2_Avg:double,CH4_Avg:double,CO_Avg:double,"
            "MPVPosition:double>") in plan
    header_plan = _plan(jobs.header_variants(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(line_no,1\)", header_plan), header_plan


def test_lines_stay_in_place_when_bound_to_headers(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files' layouts were over the limit
    try:
        plan = _plan(jobs.read_raw_logs(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_audit_parses_the_lines_once(spark, small):
    plan = _plan(jobs.l0_audit(spark, small))
    assert "line:binary" not in plan  # the parsed lines are stored
    assert len(re.findall(r"Window \[row_number", plan)) == 1
