"""Comparing a Spark job's rows with reference SQL run in DuckDB over the
same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("log_lines", "sites", "site_variables", "thresholds", "l0_minutes", "progress")


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    table = _connect(folder).sql(sql).to_arrow_table()
    return table.column_names, _arrow_rows(table)


def _same_multiset(con, got, ref) -> bool:
    """Fast check: equal as multisets once doubles are rounded to 6 places."""
    con.register("got_rows", got)
    con.register("ref_rows", ref)
    cols = []
    for field in ref.schema:
        name = f'"{field.name}"'
        cols.append(f"round({name}, 6)" if str(field.type) in ("double", "float") else name)
    select = ", ".join(cols)
    for a, b in (("got_rows", "ref_rows"), ("ref_rows", "got_rows")):
        n = con.sql(f"SELECT count(*) FROM (SELECT {select} FROM {a} EXCEPT ALL SELECT {select} FROM {b})").fetchall()
        if n[0][0]:
            return False
    return True


def _arrow_rows(table) -> list[tuple]:
    columns = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return list(zip(*columns)) if columns else []


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    """Keys before measures, so that a measure's last digit can't part a pair."""
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in sorted(row, key=lambda v: isinstance(v, float)))


def _on_tie(a, b, exact: list) -> bool:
    """``a`` and ``b`` are the two sides of a rounding tie: one of the values
    before rounding lies halfway between them."""
    return isinstance(a, float) and isinstance(b, float) and any(
        isinstance(v, float) and abs(v - (a + b) / 2) <= 1e-9 for v in exact
    )


def _without_rounding(con, sql: str) -> list[list[tuple]]:
    """The rows of the reference before they were rounded: before any rounding,
    and before that of merged means alone."""
    con.execute("CREATE OR REPLACE MACRO unrounded(x, places) AS x")
    variants = {sql.replace(name, name.replace("round_even", "unrounded")) for name in ("round_even(", "round_even(avg(")}
    return [_ordered(_arrow_rows(con.sql(v).to_arrow_table())) for v in variants - {sql}]


def _ordered(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: _key(tuple(_norm(v) for v in r)))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return _norm(a) == _norm(b)


def mismatches(spark_df, folder: str, sql: str, tol: float = 1e-9, limit: int = 10) -> list[str]:
    """Differences between the Spark rows and the SQL rows, compared as
    multisets after ordering both on every column (empty when equal).

    A value on a rounding tie may go either way, as the order in which doubles
    are summed decides its last bit."""
    con = _connect(folder)
    ref_table = con.sql(sql).to_arrow_table()
    cols = ref_table.column_names
    got_table = spark_df.select(*cols).toArrow()
    if got_table.num_rows == ref_table.num_rows and _same_multiset(con, got_table, ref_table):
        return []
    ref = _arrow_rows(ref_table)
    got = _arrow_rows(got_table)
    problems = []
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} != {len(ref)}")
    exact = None
    for k, (g, r) in enumerate(zip(_ordered(got), _ordered(ref))):
        apart = [c for c, (a, b) in enumerate(zip(g, r)) if not _close(a, b, tol)]
        if apart and exact is None:
            exact = _without_rounding(con, sql)
        if not all(_on_tie(g[c], r[c], [rows[k][c] for rows in exact if len(rows) == len(ref)]) for c in apart):
            problems.append(f"spark {g} != sql {r}")
            if len(problems) >= limit:
                break
    return problems
