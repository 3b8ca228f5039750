"""Stored-product operators, marks, exports and incremental publishing on
hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from gasflow.operators import marks, product
from gasflow.plans import l0 as l0_plan
from gasflow.session import new_run_dir
from gasflow.sources import store
from tests.builders import product as product_df
from tests.builders import sites


def _progress(spark, rows):
    return spark.createDataFrame(rows, "site string, level string, mark timestamp_ntz")


def test_merge_overlap_skips_nulls(spark):
    rows = [("s", dt.datetime(2019, 8, 1), None), ("s", dt.datetime(2019, 8, 1), 404.0),
            ("s", dt.datetime(2019, 8, 1, 0, 1), 402.0), ("s", dt.datetime(2019, 8, 1, 0, 1), 404.0),
            ("s", dt.datetime(2019, 8, 1, 0, 2), -9999.0)]
    merged = {r["ts"].minute: r["CO2_Avg"] for r in product.merge_overlap(product_df(spark, rows)).collect()}
    assert merged == {0: 404.0, 1: 403.0, 2: None}


def test_precision_profile_tie_goes_to_fewer_digits(spark):
    rows = [("s", dt.datetime(2019, 8, 1, 0, i), v) for i, v in enumerate([1.25, 2.5, 3.75, 4.0, None])]
    prof = product.precision_profile(product_df(spark, rows)).collect()
    assert [(r["variable"], r["digits"]) for r in prof] == [("CO2_Avg", 1)]


def test_incremental_merge_from_the_mark(spark):
    stored = product_df(spark, [("s", dt.datetime(2019, 8, 1, 10, 0), 400.0),
                                ("s", dt.datetime(2019, 8, 1, 10, 1), 402.0)]).withColumn("month", F.lit("2019-08"))
    new = product_df(spark, [("s", dt.datetime(2019, 8, 1, 10, 0), 999.0), ("s", dt.datetime(2019, 8, 1, 10, 1), 404.0),
                             ("s", dt.datetime(2019, 8, 1, 10, 2), 406.0),
                             ("s", dt.datetime(2019, 9, 1, 0, 0), 410.0)])
    mark = spark.createDataFrame([("s", dt.datetime(2019, 8, 1, 10, 1))], "site string, mark timestamp_ntz")
    oldest = spark.createDataFrame([("s", dt.datetime(2019, 8, 1, 10, 0))], "site string, oldest timestamp_ntz")
    out = {r["ts"]: r["CO2_Avg"] for r in l0_plan.merge_batch(new, stored, mark, oldest).collect()}
    assert out == {dt.datetime(2019, 8, 1, 10, 0): 400.0, dt.datetime(2019, 8, 1, 10, 1): 403.0,
                   dt.datetime(2019, 8, 1, 10, 2): 406.0, dt.datetime(2019, 9, 1): 410.0}


def test_read_mark_and_pending_months(spark):
    progress = _progress(spark, [("s", "L0", dt.datetime(2019, 12, 3)), ("s", "L0", dt.datetime(2019, 10, 1)),
                                 ("s", "L1", dt.datetime(2019, 9, 15)), ("s", "L1", None), ("t", "L1", None)])
    current = {(r["site"], r["level"]): (r["mark"], r["n_entries"]) for r in marks.read_mark(progress).collect()}
    assert current == {("s", "L0"): (dt.datetime(2019, 12, 3), 2), ("s", "L1"): (dt.datetime(2019, 9, 15), 2)}
    stored = product_df(spark, [("s", dt.datetime(2019, 8, 1), 1.0)])
    months = sorted(r["month"] for r in marks.pending_months(progress, stored).collect())
    assert months == ["2019-09", "2019-10", "2019-11", "2019-12"]


def test_since_mark_is_exact_to_the_microsecond(spark):
    progress = _progress(spark, [("s", "L1", dt.datetime(2019, 8, 1, 10, 1, 37))])
    rows = product_df(spark, [("s", dt.datetime(2019, 8, 1, 10, 1)), ("s", dt.datetime(2019, 8, 1, 10, 2)),
                              ("t", dt.datetime(2019, 8, 1, 10, 1))])
    kept = sorted((r["site"], r["ts"].minute) for r in marks.since_mark(rows, progress).collect())
    assert kept == [("s", 2), ("t", 1)]


def test_write_monthly_replaces_only_written_partitions(spark):
    run = new_run_dir(spark, "test_store")
    path = f"{run}/product"
    aug = product_df(spark, [("s", dt.datetime(2019, 8, 1), 1.0), ("s", dt.datetime(2019, 8, 2), 2.0)])
    sep = product_df(spark, [("s", dt.datetime(2019, 9, 1), 3.0)])
    store.write_product(aug.unionByName(sep), path)
    store.write_product(product_df(spark, [("s", dt.datetime(2019, 8, 5), 5.0)]), path)
    stored = sorted((r["month"], r["CO2_Avg"]) for r in store.read_product_store(spark, path).collect())
    assert stored == [("2019-08", 5.0), ("2019-09", 3.0)]


def test_means_keep_every_decimal(spark):
    ts = dt.datetime(2019, 8, 1)
    assert product.merge_overlap(product_df(spark, [("s", ts, 0.12345678912345)])).first()["CO2_Avg"] == 0.12345678912345
