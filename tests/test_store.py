"""How the stores lay out their files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from gasflow.operators.product import missing_report
from gasflow.sources import raw, store
from tests.builders import log_file, log_lines, product


def _files(folder: str) -> list[Path]:
    return [path for path in Path(folder).rglob("*.parquet")]


def test_readings_take_a_file_per_month_not_per_day(spark):
    folder = tempfile.mkdtemp(prefix="gasflow-store-")
    days = [dt.datetime(2019, 8, 20, 5) + dt.timedelta(days=k) for k in range(20)]
    lines = log_lines(spark, log_file("east", "EAST1.dat", ["DATE TIME CO", *[f"{d:%Y-%m-%d %H:%M:%S} 0.1" for d in days]]))
    readings = raw.load_raw_readings(lines)
    store.store_readings(readings, folder, "first")
    assert len(_files(folder)) == 2
    august = spark.createDataFrame([("east", dt.date(2019, 8, 1))], "site string, month date")
    # A local month may reach a day into the next one in UTC.
    near = sorted(row["ts"] for row in store.stored_readings(readings.schema, folder, august).collect())
    assert near == [d for d in days if d < dt.datetime(2019, 9, 2)]


def test_many_small_months_are_written_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="gasflow-store-")
    store.write_product(product(spark, [(f"s{k:02d}", dt.datetime(2019, 8, 1), 400.0) for k in range(40)]), folder)
    assert len(_files(folder)) == 40
    assert len({path.name.split("-")[1] for path in _files(folder)}) > 1


def test_report_counts_repeated_and_empty_minutes(spark):
    start = dt.datetime(2019, 8, 1)
    rows = [("east", start + dt.timedelta(minutes=k), 400.0 if k in (0, 700) else None) for k in range(2880)]
    report = missing_report(product(spark, rows + rows[700:701]).coalesce(1))
    found = {row["day"]: (row["CO2_Avg"], row["CO_Avg"]) for row in report.collect()}
    assert found == {dt.date(2019, 8, 1): (1438, 1440), dt.date(2019, 8, 2): (1440, 1440)}
