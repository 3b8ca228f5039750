"""Publishing that is stopped after any of its writes and run again ends like an
unbroken run. All readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from gasflow.plans import l0
from gasflow.session import new_run_dir
from gasflow.sources import store
from tests import builders as b

SEPTEMBER = dt.datetime(2019, 9, 1)


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def inputs(spark):
    minute = lambda at, value: b.samples(f"{at:%Y-%m-%d}", at, 2, [value] * 35, "CO2")
    day = lambda n, hour, minutes=0: SEPTEMBER + dt.timedelta(days=n, hours=hour, minutes=minutes)
    made = [
        b.log_file("east", "A.dat", [b.HEADER, *minute(day(0, 1), 402.0), *minute(day(0, 2), 404.0)], day(1, 0)),
        b.log_file("east", "B.dat", [b.HEADER, *minute(day(0, 2), 408.0), "2019-13-01 00:00:00 2 1 1 1 1"], day(2, 0)),
        b.log_file("lost", "C.dat", [b.HEADER, *minute(day(0, 2), 408.0)], day(2, 0)),
    ]
    variables = spark.createDataFrame(
        [("east", "l0", 1, "CO2_Avg", "ppm")], "site string, stage string, position int, variable string, unit string"
    )
    stored = b.product(spark, [("east", day(0, 0, 59), 400.0), ("east", day(0, 1), 404.0)])
    progress = spark.createDataFrame([("east", "L0", day(0, 1))], "site string, level string, mark timestamp_ntz")
    return b.log_lines(spark, *made), b.sites(spark, [b.site("east", 10.0, 0.0)]), variables, stored, progress


def replay(spark, inputs, root):
    lines, sites, variables, _, _ = inputs
    return l0.replay_incremental(spark, lines, sites, variables, l0.L0Paths(root))


def seeded(spark, inputs):
    root = new_run_dir(spark, "retry")
    l0.seed_store(spark, inputs[3], inputs[4], l0.L0Paths(root))
    return root


def tables(spark, root):
    paths = l0.L0Paths(root)
    read = {
        "product": store.read_product_store(spark, paths.product), "reports": store.read_report_store(spark, paths.reports),
        "progress": store.read_progress(spark, paths.progress), "readings": spark.read.parquet(paths.readings),
        "quarantine": spark.read.parquet(paths.quarantine), "sites": spark.read.parquet(paths.quarantine_sites),
    }
    return {name: sorted(map(str, rows.collect())) for name, rows in read.items()}


@pytest.fixture(scope="module")
def unbroken(spark, inputs):
    root = seeded(spark, inputs)
    values = {r["ts"].hour: r["CO2_Avg"] for r in replay(spark, inputs, root).where("CO2_Avg IS NOT NULL AND minute(ts) = 0").collect()}
    assert values == {1: 403.0, 2: 406.0}
    return tables(spark, root)


@pytest.mark.parametrize("write,call", [("write_batch", 1), ("write_batch", 3), ("write_product", 1), ("write_report", 1),
                                        ("append_progress", 1), ("write_product", 2), ("append_progress", 2)])
def test_stopped_after_a_write(spark, monkeypatch, inputs, unbroken, write, call):
    root, original, calls = seeded(spark, inputs), getattr(store, write), []

    def stopping(*args, **kwargs):
        original(*args, **kwargs)
        calls.append(write)
        if len(calls) == call:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, write, stopping)
        replay(spark, inputs, root)
    replay(spark, inputs, root)
    assert tables(spark, root) == unbroken


def test_replay_parses_all_batches_together(spark, monkeypatch, inputs, unbroken):
    root, parse, calls = seeded(spark, inputs), l0.parsed_lines, []
    monkeypatch.setattr(l0, "parsed_lines", lambda *args: calls.append(args) or parse(*args))
    replay(spark, inputs, root)
    assert len(calls) == 1 and tables(spark, root) == unbroken
