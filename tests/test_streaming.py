"""Structured Streaming jobs over a made-up landing folder."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from gasflow.operators import minutes
from gasflow.plans.l0 import L0Frames, L0Paths
from gasflow.sources import raw, store
from gasflow.streaming import streams
from tests.builders import HEADER, log_file, log_lines, samples, site, sites

FIRST = dt.datetime(2019, 9, 1, 9, 0, 0)
LATER = dt.datetime(2019, 9, 1, 13, 0, 0)


def _files():
    # Made-up analyzer files: one minute of CO2 and CO, a repeated instant
    # with other values in a later file, a rejected line, and a second file
    # three hours later that closes the first minutes.
    first = [HEADER] + samples("2019-09-01", FIRST, 2, [400 + 0.1 * i for i in range(30)], "CO2")
    first += samples("2019-09-01", FIRST + dt.timedelta(milliseconds=250), 1, [0.1] * 30, "CO")
    first.append("2019-13-01  09:00:59.000  2  401.0  1.9  0.1  1")
    second = [HEADER, "2019-09-01  09:00:00.000  2  999.0  1.9  0.1  1"]
    second += samples("2019-09-01", LATER, 2, [410.0] * 30, "CO2")
    arrived_first = dt.datetime(2019, 9, 1, 12, 0, 0)
    arrived_second = dt.datetime(2019, 9, 1, 14, 0, 0)
    return [
        (arrived_first, log_file("east", "EAST1-20190901-090000Z-DataLog_User.dat", first, arrived_first)),
        (arrived_second, log_file("east", "EAST1-20190901-130000Z-DataLog_User.dat", second, arrived_second)),
    ]


def _land(root: str, batch, stamp: int) -> None:
    """Write one landed file; modification times follow arrival order."""
    arrived, rows = batch
    folder = os.path.join(root, arrived.strftime("%Y%m%d-%H%M%S-%f"), os.path.dirname(rows[0][1]))
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, os.path.basename(rows[0][1]))
    with open(path, "wb") as handle:
        handle.write(b"".join(r[4] + b"\n" for r in rows))
    os.utime(path, (stamp, stamp))


def _run(spark, start, files=None, waves=2):
    """Land the files in waves and run the stream after each."""
    root = tempfile.mkdtemp(prefix="gasflow-landing-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    files = files or _files()
    for i, batch in enumerate(files):
        _land(landing, batch, 1_700_000_000 + i)
        if (i + 1) % -(-len(files) // waves) == 0 or i + 1 == len(files):
            streams.run_available(start(landing, root))
    return root


def test_stream_minute_stats_emit_closed_minutes_once(spark):
    config = sites(spark, [site("east", 10.0, 0.0)])

    def start(landing, root):
        return streams.minute_stats_query(spark, landing, config, f"{root}/out", f"{root}/checkpoint")

    root = _run(spark, start)
    got = spark.read.parquet(f"{root}/out").collect()
    assert [(r["ts"], r["CO2_Avg"], r["CO2_SD"], r["CO_Avg"]) for r in got] == [
        (dt.datetime(2019, 9, 1, 9, 0), 401.45, 0.8803, 0.1)]
    lines = log_lines(spark, *[rows for _, rows in _files()])
    batch = minutes.round_product(L0Frames(raw.load_raw_readings(lines), config).gated)
    first_minute = batch.where(F.col("ts") == dt.datetime(2019, 9, 1, 9, 0)).collect()[0]
    assert first_minute["CO2_Avg"] == 401.45


def test_stream_dedup_keeps_earliest_arrival(spark):
    config = sites(spark, [site("east", 10.0, 0.0)])

    def start(landing, root):
        return streams.dedup_query(spark, landing, config, f"{root}/out", f"{root}/checkpoint")

    root = _run(spark, start)
    kept = spark.read.parquet(f"{root}/out")
    first = kept.where(F.col("ts") == FIRST).collect()
    assert len(first) == 1 and first[0]["CO2_dry"] == 400.0
    assert kept.count() == 90


def test_stream_rejects_and_publish(spark):
    config = sites(spark, [site("east", 10.0, 0.0)])
    variables = spark.createDataFrame(
        [("east", "l0", 1, "CO2_Avg", "ppm"), ("east", "l0", 2, "CO_Avg", "ppm")],
        "site string, stage string, position int, variable string, unit string",
    )

    def rejects(landing, root):
        return streams.rejects_stream(spark, landing, f"{root}/quarantine", f"{root}/checkpoint")

    root = _run(spark, rejects)
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(62, "bad_timestamp")]

    holder = {}

    def publish(landing, root):
        paths = holder.setdefault("paths", L0Paths(f"{root}/store"))
        return streams.publish_query(spark, landing, config, variables, paths, f"{root}/checkpoint")

    _run(spark, publish)
    product = spark.read.parquet(holder["paths"].product)
    # The grid runs from 00:00 on the 1st to the newest minute, 13:00.
    assert product.count() == 13 * 60 + 1
    row = product.where(F.col("ts") == dt.datetime(2019, 9, 1, 9, 0)).collect()[0]
    assert (row["CO2_Avg"], row["CO_Avg"], row["CH4_Avg"]) == (401.45, 0.1, None)


def _late_files():
    """Made-up arrivals of two sites; the third and fifth bring late readings."""
    day = dt.datetime(2019, 9, 1)
    clock = lambda text: dt.datetime.combine(day, dt.time.fromisoformat(text))
    line = lambda at, value: f"2019-09-01  {at}  2  {value}  1.9  0.1  1"
    minute = lambda at, value: samples("2019-09-01", clock(at), 2, [value] * 35, "CO2")
    contents = [
        ("east", minute("10:59:00", 400.0) + minute("11:00:00", 401.0)[:20]),
        ("gone", [line("13:00:30.000", 500.0)]),
        ("east", [line("11:00:05.000", 900.0), line("11:00:29.999", 901.0), line("11:00:30.000", 402.0), line("11:00:31.000", 403.0)]),
        ("east", minute("13:05:00", 405.0)),
        ("east", [line("11:05:16.999", 902.0), line("11:05:17.000", 404.0), line("13:05:00.000", 903.0)]),
        ("east", minute("15:10:00", 406.0)),
    ]
    arrivals = [day + dt.timedelta(hours=16, minutes=k) for k in range(len(contents))]
    return [(at, log_file(code, f"F{k}.dat", [HEADER, *lines], at)) for k, (at, (code, lines)) in enumerate(zip(arrivals, contents))]


@pytest.mark.parametrize("files_per_batch,waves", [(1, 1), (256, 1), (2, 3)])
def test_lateness_is_judged_by_arrival(spark, files_per_batch, waves):
    config = sites(spark, [site("east", 10.0, -5.5)])  # "gone" has no configuration

    def dedup(landing, root):
        return streams.dedup_query(spark, landing, config, f"{root}/out", f"{root}/checkpoint", files_per_batch=files_per_batch)

    kept = spark.read.parquet(f"{_run(spark, dedup, _late_files(), waves)}/out").collect()
    assert len(kept) == len({r["ts"] for r in kept}) == 35 + 20 + 2 + 35 + 1 + 35
    assert sorted({r["CO2_dry"] for r in kept}) == [400.0, 401.0, 402.0, 403.0, 404.0, 405.0, 406.0]

    def stats(landing, root):
        return streams.minute_stats_query(spark, landing, config, f"{root}/out", f"{root}/checkpoint", files_per_batch=files_per_batch)

    found = spark.read.parquet(f"{_run(spark, stats, _late_files(), waves)}/out").select("ts", "CO2_Avg").collect()
    local = lambda hour, minute: dt.datetime(2019, 9, 1, hour, minute) - dt.timedelta(hours=5.5)
    assert sorted(map(tuple, found), key=str) == [
        (local(10, 59), 400.0), (local(11, 0), None), (local(11, 5), None), (local(13, 5), 405.0)
    ]


def test_late_file_rebuilds_its_own_month_only(spark):
    """Made-up files of three months; the last one is late and fills July."""
    config = sites(spark, [site("east", 10.0, -6.0), site("west", 10.0, 0.0)])
    variables = spark.createDataFrame(
        [(s, "l0", 1, "CO2_Avg", "ppm") for s in ("east", "west")],
        "site string, stage string, position int, variable string, unit string",
    )
    minute = lambda at, value: samples(f"{at:%Y-%m-%d}", at, 2, [value] * 35, "CO2")
    times = [("east", dt.datetime(2019, 7, 30, 9)), ("east", dt.datetime(2019, 9, 1, 3)), ("west", dt.datetime(2019, 8, 2)),
             ("east", dt.datetime(2019, 7, 30, 9)), ("west", dt.datetime(2019, 7, 1))]
    files = []
    for k, (code, at) in enumerate(times):
        arrived = dt.datetime(2019, 10, 1) + dt.timedelta(hours=k)
        files.append((arrived, log_file(code, f"M{k}.dat", [HEADER, *minute(at + dt.timedelta(minutes=k), 400.0 + k)], arrived)))
    before, folder = {}, tempfile.mkdtemp(prefix="gasflow-store-")
    paths = L0Paths(f"{folder}/store")

    def written():
        return {os.path.relpath(os.path.join(d, f), paths.product) for d, _, names in os.walk(paths.product) for f in names if f.endswith(".parquet")}

    def publish(landing, root):
        before["files"] = written()
        return streams.publish_query(spark, landing, config, variables, paths, f"{root}/checkpoint", files_per_batch=1)

    _run(spark, publish, files[:4], waves=4)
    same = written() & before["files"]
    assert {os.path.dirname(name) for name in before["files"] - same} == {"site=east/month=2019-07"}
    # 3:00 UTC on the first of September is still August at this site.
    assert {os.path.dirname(name) for name in same} == {"site=east/month=2019-08", "site=west/month=2019-08"}

    _run(spark, publish, files, waves=1)
    columns = ["site", "ts", "CO2_Avg"]
    stored = spark.read.parquet(paths.product).select(columns)
    lines = log_lines(spark, *[rows for _, rows in files])
    whole = L0Frames(raw.load_raw_readings(lines), config, variables).product.select(columns)
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0

    months = spark.createDataFrame([("east", dt.date(2019, 7, 1))], "site string, month date")
    schema = raw.load_raw_readings(lines).schema
    plan = store.stored_readings(schema, paths.readings, months)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2019-06-30", plan), plan
    assert "site=east" in plan and "site=west" not in plan


def test_lines_of_whole_files_are_split_once(spark):
    """Neither the file's lines nor a filter on the verdict may repeat the split of a line."""
    files = spark.createDataFrame([("east", "a.dat", LATER, b"x")], "site string, file_path string, received_at timestamp_ntz, content binary")
    for kept in (raw.readings_from(raw.parsed_files(files)), raw.rejects_from(raw.parsed_files(files))):
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 2, plan  # the header's and the line's


def test_backlog_of_small_files_is_one_batch(spark):
    """Made-up files: 300 that landed together, each with one reading."""
    config = sites(spark, [site("east", 10.0, 0.0)])
    line = lambda k: f"2019-09-01  09:{k // 60:02d}:{k % 60:02d}.000  2  400.0  1.9  0.1  1"
    files = [(LATER, log_file("east", f"S{k}.dat", [HEADER, line(k)], LATER)) for k in range(300)]

    def start(landing, root):
        return streams.dedup_query(spark, landing, config, f"{root}/out", f"{root}/checkpoint")

    kept = spark.read.parquet(f"{_run(spark, start, files, waves=1)}/out")
    assert kept.count() == 300
    assert kept.select("epoch").distinct().count() == 1


def test_many_arrival_folders_are_listed_by_few_tasks(spark):
    """Made-up files: one arrival folder each, many more than there are cores."""
    most = 4 * spark.sparkContext.defaultParallelism
    arrivals = [LATER + dt.timedelta(seconds=k) for k in range(most + 40)]
    files = [(at, log_file("east", f"S{k}.dat", [HEADER, "junk"], at)) for k, at in enumerate(arrivals)]
    runs = []

    def start(landing, root):
        runs.append(streams.rejects_stream(spark, landing, f"{root}/out", f"{root}/checkpoint"))
        return runs[-1]

    assert spark.read.parquet(f"{_run(spark, start, files, waves=1)}/out").count() == len(files)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(runs[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= most
