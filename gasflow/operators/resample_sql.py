"""Reference SQL (DuckDB dialect) for the averaged products: precision
profile, bucket means with empty buckets, coverage gate, precision rounding
and the L1 build over pending months. Used by the tests to check the Spark
jobs against an independent engine."""

from gasflow.operators.product_sql import _MERGED, PENDING_MONTHS

_COLUMNS = ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition")
_COUNTED = ("CO2_Avg", "CH4_Avg", "CO_Avg", "MPVPosition")

# Decimals of the shortest text of a double, exponent form converted.
_DIGITS = (
    "greatest(1, length(regexp_extract(CAST(value AS VARCHAR), '^-?[0-9]+\\.?([0-9]*?)0*(e[+-]?[0-9]+)?$', 1))"
    " - coalesce(try_cast(regexp_extract(CAST(value AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0))"
)


def _profile(source: str) -> str:
    """CTE ``profile`` (site, variable, digits) over relation ``source``."""
    cols = ", ".join(_COLUMNS)
    return f"""
long_values AS (
  SELECT site, variable, value FROM (UNPIVOT (SELECT site, {cols} FROM {source}) ON {cols}
    INTO NAME variable VALUE value)
  WHERE value IS NOT NULL AND value <> -9999
),
digit_counts AS (
  SELECT site, variable, {_DIGITS} AS digits, count(*) AS n FROM long_values GROUP BY ALL
),
profile AS (
  SELECT site, variable, digits::INT AS digits FROM (
    SELECT *, row_number() OVER (PARTITION BY site, variable ORDER BY n DESC, digits) AS rn FROM digit_counts
  ) WHERE rn = 1
)"""


PRECISION_PROFILE = "WITH" + _profile("l0_minutes") + "\nSELECT * FROM profile"


def _min_count(variable: str, step: int) -> str:
    """Scalar SQL: the variable's minimum valid minutes per bucket (NULL when
    none is configured)."""
    own = f"(SELECT any_value(min_count) FROM thresholds WHERE variable = '{variable}' AND resolution = '{step}min')"
    hourly = (
        f"(SELECT ceil(any_value(min_count) * {step} / 60) FROM thresholds "
        f"WHERE variable = '{variable}' AND resolution = '60min')"
    )
    return f"coalesce({own}, {hourly})"


def _buckets(source: str, step: int) -> str:
    """CTEs ``agg`` and ``buckets``: means and counts per site and bucket of
    relation ``source``, empty buckets inside each site's range included."""
    means = ", ".join(f"avg({c}) AS {c}, count({c}) AS n_{c}" for c in _COLUMNS)
    return f"""
bucketed AS (SELECT *, time_bucket(INTERVAL {step} MINUTE, ts) AS bucket FROM {source}),
agg AS (SELECT site, bucket AS ts, {means} FROM bucketed GROUP BY site, bucket),
span AS (SELECT site, min(bucket) AS lo, max(bucket) AS hi FROM bucketed GROUP BY site),
axis AS (SELECT site, unnest(generate_series(lo, hi, INTERVAL {step} MINUTE)) AS ts FROM span),
buckets AS (
  SELECT a.site, a.ts, {", ".join(c for c in _COLUMNS)}, {", ".join(f"coalesce(n_{c}, 0) AS n_{c}" for c in _COLUMNS)}
  FROM axis a LEFT JOIN agg USING (site, ts)
)"""


def _rounded(relation: str) -> str:
    """Select list rounding each column of ``relation`` to its site profile."""
    parts = []
    for c in _COLUMNS:
        d = f"(SELECT digits FROM profile p WHERE p.site = {relation}.site AND p.variable = '{c}')"
        parts.append(f"CASE WHEN {d} IS NULL THEN {c} ELSE round_even({c} * pow(10, {d}), 0) / pow(10, {d}) END AS {c}")
    return ", ".join(parts)


def _gated(step: int) -> str:
    parts = []
    for c in _COLUMNS:
        need = _min_count(c, step)
        parts.append(f"CASE WHEN {need} IS NULL OR n_{c} >= {need} THEN {c} END AS {c}")
    return ", ".join(parts)


RESAMPLE_MEAN = "WITH" + _MERGED + "," + _buckets("merged", 60) + "\nSELECT site, ts, " + ", ".join(_COLUMNS) + " FROM buckets"

COVERAGE_GATE = "WITH" + _MERGED + "," + _buckets("merged", 5) + "\nSELECT site, ts, " + _gated(5) + " FROM buckets"

ROUND_TO_PRECISION = (
    "WITH" + _MERGED + "," + _buckets("merged", 60) + "," + _profile("l0_minutes")
    + "\nSELECT site, ts, " + _rounded("buckets") + " FROM buckets"
)

HOURLY_MEANS = (
    "WITH" + _MERGED + "," + _buckets("merged", 60) + "," + _profile("l0_minutes")
    + ",\nrounded AS (SELECT site, ts, " + _rounded("buckets") + ", "
    + ", ".join(f"n_{c}" for c in _COLUMNS) + " FROM buckets)"
    + "\nSELECT site, ts, " + _gated(60) + " FROM rounded"
)


def _l1(step: int) -> str:
    return (
        f"SELECT site, ts, {_gated(step)}, '{step}min' AS resolution FROM ("
        f"SELECT site, ts, {_rounded('b' + str(step))}, {', '.join(f'n_{c}' for c in _COLUMNS)} FROM b{step})"
    )


def _pending_input() -> str:
    pending = PENDING_MONTHS.strip()
    return (
        _MERGED + f""",
pending AS ({pending}),
input AS (
  SELECT m.* FROM merged m JOIN pending p ON m.site = p.site AND strftime(m.ts, '%Y-%m') = p.month
)"""
    )


def _l1_rows() -> str:
    ctes = [_pending_input(), _profile("input")]
    for step in (1, 5, 10, 30, 60):
        ctes.append(_buckets("input", step).replace("bucketed AS", f"bucketed{step} AS")
                    .replace("FROM bucketed", f"FROM bucketed{step}").replace("agg AS", f"agg{step} AS")
                    .replace("LEFT JOIN agg ", f"LEFT JOIN agg{step} ").replace("span AS", f"span{step} AS")
                    .replace("FROM span", f"FROM span{step}").replace("axis AS", f"axis{step} AS")
                    .replace("FROM axis a", f"FROM axis{step} a").replace("buckets AS", f"b{step} AS"))
    body = "\nUNION ALL\n".join(_l1(step) for step in (1, 5, 10, 30, 60))
    return "WITH" + ",".join(ctes) + ",\nl1 AS (" + body + ")"


BUILD_L1 = _l1_rows() + "\nSELECT * FROM l1"

L1_MISSING_REPORT = _l1_rows() + """
SELECT site, resolution, CAST(ts AS DATE) AS day, """ + ", ".join(
    f"(1440 / CAST(regexp_extract(resolution, '^([0-9]+)min$', 1) AS INTEGER) - count({c}))::BIGINT AS {c}"
    for c in _COUNTED
) + " FROM l1 GROUP BY site, resolution, CAST(ts AS DATE)"

L1_CATCH_UP = "WITH" + _pending_input() + """
SELECT site, strftime(ts, '%Y-%m') AS month, 'L1' AS level, max(ts) AS mark
FROM input GROUP BY site, strftime(ts, '%Y-%m')"""
