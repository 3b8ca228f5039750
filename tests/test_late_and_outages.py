"""Outages, analyzer health, inlets and backfills on small made-up inputs, with
expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from gasflow.operators.analyzers import HEALTH_FIELDS, analyzer_health, valve_position_minutes
from gasflow.operators.outages import outage_periods
from gasflow.plans.l0 import L0Frames, fill_gaps
from gasflow.sources.raw import load_raw_readings
from tests.builders import HEADER, log_file, log_lines, product, samples, site, sites


def at(hour: int, minute: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2019, 9, day, hour, minute)


def test_outages_cross_days_and_reach_the_ends(spark):
    rows = [
        ("aaaa", at(23, 56), None), ("aaaa", at(23, 57), 400.0), ("aaaa", at(23, 57), None),
        ("aaaa", at(23, 58), -9999.0), ("aaaa", at(0, 2, 2), 401.0), ("aaaa", at(0, 3, 2), None),
    ]
    found = outage_periods(product(spark, rows)).where("gas = 'CO2'").orderBy("start_ts").collect()
    assert [tuple(r)[2:] for r in found] == [
        (at(23, 56), at(23, 56), 1, False), (at(23, 58), at(0, 1, 2), 4, False), (at(0, 3, 2), at(0, 3, 2), 1, True),
    ]
    never = outage_periods(product(spark, rows)).where("gas = 'CO'").collect()
    assert [tuple(r)[2:] for r in never] == [(at(23, 56), at(0, 3, 2), 8, True)]


def test_health_counts_an_instant_once_per_analyzer(spark):
    lines = ["DATE TIME species CO2_dry ALARM_STATUS CavityPressure",
             "2019-09-01 10:00:00.0 3 400 0 140.0", "2019-09-01 10:00:01.0 3 400 2 142.0", "2019-09-01 10:00:02.0 3 400 NAN -9999"]
    files = [log_file("aaaa", name, lines) for name in ("AAAA12-1.dat", "AAAA12-2.dat", "notes.dat")]
    got = analyzer_health(load_raw_readings(log_lines(spark, *files), fields=HEALTH_FIELDS)).orderBy("serial").collect()
    assert [(r["serial"], r["n_readings"], r["n_alarm"], r["pressure_mean"]) for r in got] == [("", 3, 1, 141.0), ("12", 3, 1, 141.0)]
    assert abs(got[0]["pressure_sd"] - 2**0.5) < 1e-9


def test_a_minute_counts_at_each_valve_position(spark):
    first = samples("2019-09-01", at(12, 0), 3, [400.0] * 40, "CO2")
    second = [s[:-3] + "2.0" for s in samples("2019-09-01", dt.datetime(2019, 9, 1, 12, 0, 30), 3, [410.0] * 20, "CO2")]
    lines = log_lines(spark, log_file("aaaa", "AAAA12-1.dat", [HEADER, *first, *second]))
    kept = L0Frames(load_raw_readings(lines), sites(spark, [site("aaaa")])).kept
    got = {r["valve_position"]: r for r in valve_position_minutes(kept).collect()}
    assert (got[1.0]["n_minutes"], got[1.0]["n_co2"], got[1.0]["n_ch4"], got[1.0]["CO2_Avg"]) == (1, 1, 1, 400.0)
    assert (got[2.0]["n_minutes"], got[2.0]["n_co2"], got[2.0]["n_ch4"], got[2.0]["CO2_Avg"]) == (1, 0, 1, None)


def test_skipped_lines_may_hold_a_preamble(spark):
    first = samples("2019-09-01", at(12, 0), 3, [1.0, 2.0, 3.0], "CO2")
    lines = log_lines(spark, log_file("aaaa", "AAAA12-1.dat", ["made-up preamble", HEADER, *first]))
    got = load_raw_readings(lines, skip=[1, 3, 99]).orderBy("line_no").collect()
    assert [(r["line_no"], r["CO2_dry"]) for r in got] == [(4, 2.0), (5, 3.0)]


def test_filling_gaps_keeps_published_values(spark):
    stored = product(spark, [("aaaa", at(1, 0), 400.0, None, None, None, None, None, 10.0), ("aaaa", at(1, 1))])
    new = product(spark, [
        ("aaaa", at(1, 0), 500.0, 5.0, 1.9, 0.1, None, None, 20.0, 1.0),
        ("aaaa", at(1, 1), 501.0, 5.0), ("aaaa", at(1, 2), 502.0, 5.0),
    ])
    got = [tuple(r)[2:] for r in fill_gaps(stored, new).orderBy("ts").collect()]
    rest = (None,) * 6
    assert got == [(400.0, None, 1.9, 0.1, None, None, 10.0, 1.0), (501.0, 5.0, *rest), (502.0, 5.0, *rest)]
