"""Raw log parsing on made-up files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gasflow.sources import raw
from tests.builders import log_file, log_lines


def _file_a():
    # Made-up analyzer file: spaces, a tab-padded line, an extra field, a
    # short line, a blank line, a bad date, a NAN and a repeated line.
    return log_file("east", "EAST1-20190901-000000Z-DataLog_User.dat", [
        "DATE TIME species CO2_dry CH4_dry CO",
        "2019-09-01 03:00:10.250 3 410.25 1.925 0.210",
        "2019-09-01\t03:00:11.000\t1\t410.25\t1.925\t0.212\r",
        "2019-09-01 03:00:11.750 2 -9999 NAN 0.212 9",
        "2019-09-01 03:00:12.500 2 411.0",
        "   ",
        "2019-13-01 03:00:13.000 2 411.0 1.9 0.2",
        "2019-09-01 03:00:10.250 3 410.25 1.925 0.210",
    ])


def _file_b():
    # Made-up file with reordered columns, no CO, and exponent-form numbers.
    return log_file("east", "EAST1-20190902-000000Z-DataLog_User.dat", [
        "TIME DATE CH4_dry species CO2_dry MPVPosition",
        "04:00:00.000 9/2/2019 1.9250000000E+00 3.0000000000E+00 4.1025000000E+02 1",
        "04:00:01.000 9/2/2019 \xe9\xe8 3 410.5 2",
    ])


def test_readings_and_rejects(spark):
    lines = log_lines(spark, _file_a(), _file_a(), _file_b())
    parsed = raw.parsed_lines(lines)
    readings = {r["line_no"]: r for r in raw.readings_from(parsed).where(F.col("file_path").contains("0901")).collect()}
    assert sorted(readings) == [2, 3, 5, 8]
    assert readings[3]["ts"] == dt.datetime(2019, 9, 1, 3, 0, 11)
    assert readings[3]["CO"] == 0.212
    assert readings[5]["CO2_dry"] == 411.0 and readings[5]["CH4_dry"] is None and readings[5]["CO"] is None
    rejects = {r["line_no"]: r["reason"] for r in raw.rejects_from(parsed).collect()}
    assert rejects == {4: "too_many_fields", 7: "bad_timestamp"}
    other = {r["line_no"]: r for r in raw.readings_from(parsed).where(F.col("file_path").contains("0902")).collect()}
    assert other[2]["ts"] == dt.datetime(2019, 9, 2, 4, 0) and other[2]["species"] == 3.0
    assert other[2]["CO2_dry"] == 410.25 and other[2]["CO"] is None and other[2]["MPVPosition"] == 1.0
    assert other[3]["CH4_dry"] is None


def test_reject_text_keeps_latin1_and_cuts_trailing_space(spark):
    lines = log_lines(spark, log_file("east", "EAST1-x.dat", ["DATE TIME CO", "bad \xe9 line\r "]))
    rows = raw.rejects_quarantine(lines).collect()
    assert [(r["reason"], r["text"]) for r in rows] == [("bad_timestamp", "bad \xe9 line")]


def test_union_and_tokens_align_by_name(spark):
    lines = log_lines(spark, _file_a(), _file_b())
    union = raw.union_files(lines).collect()
    rows = [r for r in union if "0902" in r["file_path"] and r["line_no"] == 2]
    assert rows[0]["DATE"] == "9/2/2019" and rows[0]["CO"] is None and rows[0]["species"] == "3.0000000000E+00"
    tokens = raw.read_raw_logs(lines).where(F.col("line_no") == 5).collect()
    by_field = {r["field"]: r["token"] for r in tokens}
    assert by_field == {"DATE": "2019-09-01", "TIME": "03:00:12.500", "species": "2", "CO2_dry": "411.0",
                        "CH4_dry": None, "CO": None}
    malformed = raw.reject_malformed(lines).collect()
    assert [(r["line_no"], r["n_fields"], r["n_header"]) for r in malformed] == [(4, 7, 6)]


def test_file_inventory_counts_each_landing(spark):
    later = dt.datetime(2019, 9, 5)
    lines = log_lines(spark, _file_a(), _file_a(), log_file("east", "EAST1-20190901-000000Z-DataLog_User.dat",
                                                            ["DATE TIME CO", "2019-09-01 03:00:00 0.1"], later))
    inv = {r["received_at"]: r for r in raw.file_inventory(lines).collect()}
    first = inv[dt.datetime(2019, 9, 2, 12)]
    assert (first["n_lines"], first["n_blank"], first["n_readings"], first["n_rejected"]) == (8, 1, 4, 2)
    assert first["header"] == "DATE TIME species CO2_dry CH4_dry CO"
    assert first["first_ts"] == dt.datetime(2019, 9, 1, 3, 0, 10, 250000)
    assert inv[later]["n_readings"] == 1


def test_select_raw_files(spark):
    rows = log_file("east", "a-201908.dat", ["DATE"]) + log_file("east", "b-201909.dat", ["DATE"])
    lines = log_lines(spark, rows, log_file("east", "x", ["DATE"]))
    sync = lines.withColumn("file_path", F.regexp_replace("file_path", "2019/09", "Sync"))
    both = lines.unionByName(sync)
    kept = sorted(r[0] for r in raw.select_raw_files(both, ["201908"], "sync").collect())
    assert kept == ["gei/east/raw/2019/09/a-201908.dat"]


def test_only_lines_of_files_with_copies_are_shuffled(spark):
    whole = raw.without_copies(log_lines(spark, _file_a(), _file_b()))
    assert whole.count() == 11
    assert "Exchange" not in whole._jdf.queryExecution().executedPlan().toString()
    # Line 64 of a long made-up file starts a new block of line numbers; one line in each of two blocks comes twice.
    long_file = log_file("west", "WEST1-20190901-000000Z-DataLog_User.dat", [f"line {n}" for n in range(1, 201)])
    lines = log_lines(spark, _file_a(), long_file, [long_file[62], long_file[63], long_file[199]], _file_b(), _file_b())
    assert {tuple(r) for r in raw.copied_files(lines).select("file_path").collect()} == {(long_file[0][1],), (_file_b()[0][1],)}
    kept = [tuple(r) for r in raw.without_copies(lines).collect()]
    assert len(kept) == len(set(kept)) == 8 + 200 + 3


def test_a_few_idle_cores_are_no_reason_to_shuffle_all_lines(spark):
    cores = spark.sparkContext.defaultParallelism
    lines = log_lines(spark, _file_a(), _file_b())
    for partitions, moved in ((cores - 1, False), (1, True)):
        plan = raw.decoded_lines(lines.coalesce(partitions))._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange" in plan) == moved
