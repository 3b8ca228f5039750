"""Small made-up inputs for the tests. All sites, files and values are
invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOG_LINES_SCHEMA = StructType([
    StructField("site", StringType()),
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampNTZType()),
    StructField("line", BinaryType()),
])

SITES_SCHEMA = "site string, height double, utc_offset double, name string, state string, " \
               "latitude string, longitude string, masl string"

PRODUCT_SCHEMA = StructType(
    [StructField("site", StringType()), StructField("ts", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in
       ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition")]
)

ARRIVED = dt.datetime(2019, 9, 2, 12, 0, 0)


def log_file(site: str, name: str, lines: list[str], received_at: dt.datetime = ARRIVED) -> list[tuple]:
    """Rows of ``log_lines`` for one made-up file (line 1 is the header)."""
    path = f"gei/{site}/raw/2019/09/{name}"
    return [(site, path, i + 1, received_at, text.encode("latin-1")) for i, text in enumerate(lines)]


def log_lines(spark, *files: list[tuple]):
    rows = [row for f in files for row in f]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def sites(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SITES_SCHEMA)


def site(code: str, height: float = 10.0, offset: float | None = -6.0) -> tuple:
    return (code, height, offset, f"Site {code}", "State", "19.12", "98.65", "3900")


def product(spark, rows: list[tuple]):
    """Stored product rows (site, ts, then up to eight values, rest null)."""
    full = [tuple(r) + (None,) * (10 - len(r)) for r in rows]
    return spark.createDataFrame(full, PRODUCT_SCHEMA)


def samples(date: str, start: dt.datetime, species: int, values: list[float], gas: str) -> list[str]:
    """Made-up analyzer lines, one sample every half second, one gas set."""
    out = []
    for i, v in enumerate(values):
        t = start + dt.timedelta(milliseconds=500 * i)
        co2 = v if gas == "CO2" else 400.0
        ch4 = v if gas == "CH4" else 1.9
        co = v if gas == "CO" else 0.1
        out.append(f"{date}  {t:%H:%M:%S}.{t.microsecond // 1000:03d}  {species}  {co2}  {ch4}  {co}  1.0")
    return out


HEADER = "DATE  TIME  species  CO2_dry  CH4_dry  CO  MPVPosition"
