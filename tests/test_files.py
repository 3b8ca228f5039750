"""Raw files in a folder give the same lines and products as the lines table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gasflow.plans import l0
from gasflow.session import new_run_dir
from gasflow.sources import files, raw
from tests import builders as b


@pytest.fixture
def short_ranges(spark):
    """Files are split every 300 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, size in zip(names, ("300", "1"), strict=True):
        spark.conf.set(name, size)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(root, *log_files):
    for rows in log_files:
        path = root / rows[0][1]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(line + b"\n" for *_, line in rows))


def made_up_files():
    start = dt.datetime(2019, 8, 31, 23, 58, 30)
    lines = b.samples("2019-08-31", start, 3, [400.0 + k for k in range(60)], "CO2")
    odd = ["", "  \t", "a line with far too many fields " * 20, lines[0] + "\r", "\xe9\xff junk", lines[1][:20]]
    swapped = "TIME  DATE  species  CO2_dry  CH4_dry  CO  MPVPosition"
    turned = [" ".join([*reversed(line.split()[:2]), *line.split()[2:]]) for line in lines]
    return [
        b.log_file("aaaa", "AAAA-20190831 x+y%20.dat", [b.HEADER, *lines[:30], *odd, *lines[30:]]),
        b.log_file("bbbb", "BBBB-20190831.dat", [swapped, *turned]),
        b.log_file("bbbb", "BBBB-only-header.dat", [b.HEADER]),
        b.log_file("aaaa", "Sync/AAAA-20190831.dat", [b.HEADER, *lines[:5]]),
    ]


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path, short_ranges):
    made = made_up_files()
    write(tmp_path, *made)
    table = f"{new_run_dir(spark, 'lines')}/lines"
    files.store_lines(spark, str(tmp_path), table)
    assert spark.read.parquet(table).select("file_path", "range_start").distinct().count() > 20
    found = files.stored_lines(spark, table)
    rows = {(r["site"], r["file_path"], r["line_no"], bytes(r["line"])) for r in found.collect()}
    assert rows == {(site, path, n, line) for rows in made for site, path, n, _, line in rows}

    values = ["site", "file_path", "line_no", "ts", "CO2_dry", "MPVPosition"]
    expected = raw.load_raw_readings(b.log_lines(spark, *made)).select(values)
    readings = raw.load_raw_readings(found).select(values)
    assert readings.count() > 120
    assert readings.exceptAll(expected).count() == expected.exceptAll(readings).count() == 0


def test_build_from_chosen_files(spark, tmp_path, short_ranges):
    made = made_up_files()
    write(tmp_path, *made)
    sites = b.sites(spark, [b.site("aaaa"), b.site("bbbb")])
    variables = spark.createDataFrame(
        [(s, "l0", k, v, "ppm") for s in ("aaaa", "bbbb") for k, v in enumerate(("CO2_Avg", "CO2_SD", "Height"), 1)],
        "site string, stage string, position int, variable string, unit string",
    )
    product = l0.build_l0_from_folder(
        spark, str(tmp_path), sites, variables, new_run_dir(spark, "folder"), include=["AAAA-2019", "only"], exclude="sync"
    )
    same = l0.build_l0(spark, b.log_lines(spark, made[0], made[2]), sites, variables, new_run_dir(spark, "lines"))
    assert product.where(F.col("CO2_Avg").isNotNull()).count() == 1
    assert {r["site"] for r in product.select("site").distinct().collect()} == {"aaaa"}
    assert product.exceptAll(same).count() == same.exceptAll(product).count() == 0
