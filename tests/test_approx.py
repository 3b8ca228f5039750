"""Approximate queries against exact answers computed independently."""

from __future__ import annotations

import math
import os

import duckdb

from gasflow import jobs
from gasflow.sources import raw_sql
from gasflow.operators import product_sql
from tests.compare import duckdb_rows


def test_distinct_timestamps_within_bounds(spark, small):
    got = {(r["site"], r["day"]): (r["n_distinct"], r["n_readings"])
           for r in jobs.approx_distinct_timestamps(spark, small).collect()}
    cols, rows = duckdb_rows(small, raw_sql.APPROX_DISTINCT_TIMESTAMPS_EXACT)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert set(got) == set(exact)
    within = sum(abs(got[k][0] - exact[k][0]) <= 0.05 * exact[k][0] + 1 for k in exact)
    assert within >= 0.99 * len(exact)
    assert all(got[k][1] == exact[k][1] for k in exact)


def test_minute_percentiles_within_rank_bounds(spark, small):
    got = {(r["site"], r["day"]): r for r in jobs.approx_minute_percentiles(spark, small).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW l0_minutes AS SELECT * FROM read_parquet('{os.path.join(small, 'l0_minutes.parquet')}')")
    merged = con.sql("WITH" + product_sql._MERGED + " SELECT site, CAST(ts AS DATE) AS day, CO2_Avg FROM merged "
                     "WHERE CO2_Avg IS NOT NULL").fetchall()
    values: dict = {}
    for site, day, v in merged:
        values.setdefault((site, day), []).append(v)
    assert set(values) == set(got)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        slack = math.ceil(0.01 * n)
        for p, col in ((0.05, "co2_p05"), (0.5, "co2_p50"), (0.95, "co2_p95")):
            k = max(1, math.ceil(p * n))
            lo, hi = max(1, k - slack), min(n, k + slack)
            assert vals[lo - 1] <= got[key][col] <= vals[hi - 1]
