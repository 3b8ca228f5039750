"""The L0 chain on hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gasflow.operators import grid, minutes, product, readings, sites
from gasflow.plans.l0 import L0Frames
from gasflow.sources import raw
from tests.builders import HEADER, log_file, log_lines, samples
from tests.builders import sites as sites_df
from tests.builders import site

START = dt.datetime(2019, 9, 1, 9, 0, 0)


def _frames(spark, files, site_rows=None):
    lines = log_lines(spark, *files)
    return L0Frames(raw.load_raw_readings(lines), sites_df(spark, site_rows or [site("east", 10.0, 0.0)]))


def _minute_file(gas_values: dict, start=START):
    body = []
    species = {"CO2": 2, "CH4": 3, "CO": 1}
    offset = 0
    for gas, values in gas_values.items():
        body += samples("2019-09-01", start + dt.timedelta(milliseconds=offset), species[gas], values, gas)
        offset += 250
    return log_file("east", "EAST1-20190901-090000Z-DataLog_User.dat", [HEADER] + body)


def test_minute_means_sds_and_gates(spark):
    co2 = [400 + 0.1 * i for i in range(30)]
    ch4 = [1.9 + 0.001 * i for i in range(15)]
    co = [0.1 + 0.002 * i for i in range(30)]
    frames = _frames(spark, [_minute_file({"CO2": co2, "CO": co})])
    gated = minutes.round_product(frames.gated).collect()
    assert len(gated) == 1
    row = gated[0]
    assert (row["CO2_Avg"], row["CO2_SD"]) == (401.45, 0.8803)
    assert (row["CO_Avg"], row["CO_SD"]) == (0.129, 0.0176)
    frames = _frames(spark, [_minute_file({"CH4": ch4})])
    row = minutes.round_product(frames.gated).collect()[0]
    # Species 3 validates CO2 too, so CO2 has 15 samples here and is gated.
    assert (row["CH4_Avg"], row["CH4_SD"]) == (1.907, 0.0045)
    assert row["CO2_Avg"] is None and row["CO2_SD"] is None


def test_one_sample_short_nulls_only_that_gas(spark):
    co2 = [400 + 0.1 * i for i in range(29)]
    co = [0.1 + 0.002 * i for i in range(30)]
    row = minutes.round_product(_frames(spark, [_minute_file({"CO2": co2, "CO": co})]).gated).collect()[0]
    assert row["CO2_Avg"] is None and row["CO2_SD"] is None
    assert row["CO_Avg"] == 0.129


def test_gate_uses_each_minutes_own_count(spark):
    co_minute1 = samples("2019-09-01", START + dt.timedelta(minutes=1), 1, [0.1] * 30, "CO")
    co_minute2 = samples("2019-09-01", START + dt.timedelta(minutes=2), 1, [0.1] * 5, "CO")
    co2_minute0 = samples("2019-09-01", START, 2, [400.0] * 30, "CO2")
    f = log_file("east", "EAST1-x.dat", [HEADER] + co2_minute0 + co_minute1 + co_minute2)
    rows = {r["ts"].minute: r["CO_Avg"] for r in _frames(spark, [f]).gated.collect()}
    assert rows == {0: None, 1: pytest.approx(0.1), 2: None}


def test_species_mask(spark):
    lines = [HEADER] + [f"2019-09-01  09:00:0{i}.000  {s}  400.0  1.9  0.1  1" for i, s in enumerate([1, 2, 3, 4, 0])]
    lines.append("2019-09-01  09:00:06.000  NAN  400.0  1.9  0.1  1")
    rd = raw.load_raw_readings(log_lines(spark, log_file("east", "EAST1-m.dat", lines)))
    got = [(r["CO2_dry"], r["CH4_dry"], r["CO"]) for r in readings.mask_by_species(rd).orderBy("line_no").collect()]
    assert got == [(None, None, 0.1), (400.0, None, None), (400.0, 1.9, None), (None, None, 0.1),
                   (None, None, None), (None, None, None)]


def test_dedup_keeps_first_in_file_order(spark):
    lines = [HEADER] + ["2019-09-01  09:00:00.000  2  401.0  1.9  0.1  1"] * 3
    lines[2] = "2019-09-01  09:00:00.000  2  999.0  1.9  0.1  1"
    a = log_file("east", "EAST1-a.dat", lines)
    b = log_file("west", "WEST1-a.dat", [HEADER, "2019-09-01  09:00:00.000  2  402.0  1.9  0.1  1"])
    frames = _frames(spark, [a, b], [site("east", 10.0, 0.0), site("west", 25.0, 0.0)])
    kept = {r["site"]: (r["line_no"], r["CO2_dry"]) for r in frames.kept.collect()}
    assert kept == {"east": (2, 401.0), "west": (2, 402.0)}
    report = readings.duplicate_readings_report(frames.local).where(F.col("site") == "east").collect()[0]
    assert (report["n_readings"], report["n_kept"], report["n_dropped"]) == (3, 1, 2)
    assert (report["n_identical"], report["n_conflicting"]) == (1, 1)


def test_site_time_and_grid_lead_in(spark):
    f = log_file("west", "WEST1-g.dat", [HEADER, "2019-09-01  03:00:10.000  2  401.0  1.9  0.1  1"])
    frames = _frames(spark, [f], [site("west", 25.0, -6.0)])
    assert frames.kept.collect()[0]["ts"] == dt.datetime(2019, 8, 31, 21, 0, 10)
    g = frames.grid
    assert g.count() == 44461
    assert g.agg(F.min("ts"), F.max("ts")).collect()[0][:] == (dt.datetime(2019, 8, 1), dt.datetime(2019, 8, 31, 21, 0))
    filled = frames.filled
    assert filled.where(F.col("Height").isNotNull()).count() == 1


def test_usable_sites(spark):
    rows = [site("a"), site("b"), site("b"), site("c", 10.0), site("c", 12.0), site("d", 10.0, None)]
    usable = sorted(r["site"] for r in sites.usable_sites(sites_df(spark, rows)).collect())
    assert usable == ["a", "b"]
    status = {r["site"]: r["reason"] for r in sites.site_status(sites_df(spark, rows)).collect()}
    assert status == {"a": None, "b": None, "c": "conflicting", "d": "null_offset"}


def test_missing_report_counts_lead_in_days(spark):
    from tests.builders import product as product_df

    rows = [("s", dt.datetime(2019, 8, 1, 0, m), 400.0) for m in range(0, 50)]
    rows += [("s", dt.datetime(2019, 8, 1, 1, m), 400.0) for m in range(0, 50)]
    rows += [("s", dt.datetime(2019, 8, 1, 2, 0), None)]
    rows += [("s", dt.datetime(2019, 8, 2, 0, 0), None)]
    rows += [("s", dt.datetime(2019, 8, 1, 0, 0), -9999.0)]
    report = {r["day"].day: r["CO2_Avg"] for r in product.missing_report(product_df(spark, rows)).collect()}
    assert report == {1: 1340, 2: 1440}


@pytest.mark.parametrize("method,interior,expected", [
    ("forward", False, [None, None, None, 1, None, None, 4]),
    ("backward", False, [None, 1, 1, 1, None, None, 4]),
    ("nearest", False, [None, 1, 1, 1, None, None, 4]),
    ("forward", True, [None, None, None, 1, 1, 1, 4]),
    ("backward", True, [None, 1, 1, 1, 4, 4, 4]),
    ("nearest", True, [None, 1, 1, 1, 1, 4, 4]),
])
def test_asof_fill(spark, method, interior, expected):
    from tests.builders import product as product_df

    values = {3: 1.0, 6: 4.0}
    rows = [("s", dt.datetime(2019, 8, 1, 0, m), values.get(m)) for m in range(0, 7)]
    filled = grid.asof_fill(product_df(spark, rows), method, 2, interior).orderBy("ts").collect()
    assert [None if r["CO2_Avg"] is None else int(r["CO2_Avg"]) for r in filled] == expected
