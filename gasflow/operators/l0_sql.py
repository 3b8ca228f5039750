"""Reference SQL (DuckDB dialect) for the L0 chain: site lookup, masking,
site time, dedup, minute statistics, gate and grid. Used by the tests to
check the Spark jobs against an independent engine."""

from gasflow.sources.raw_sql import PARSED_CTE

_LOCAL = PARSED_CTE + """,
usable AS (
  SELECT site, any_value(height) AS height, any_value(utc_offset) AS utc_offset
  FROM (SELECT DISTINCT * FROM sites) GROUP BY site
  HAVING count(*) = 1 AND any_value(utc_offset) IS NOT NULL
),
attached AS (SELECT r.*, u.height, u.utc_offset FROM readings r JOIN usable u USING (site)),
loc AS (
  SELECT site, file_path, received_at, line_no, ts, species, height, utc_offset, MPVPosition,
    ts + to_microseconds(CAST(round(utc_offset * 3600000000) AS BIGINT)) AS ts_local,
    CASE WHEN species IN (2, 3) THEN CO2_dry END AS CO2_dry,
    CASE WHEN species = 3 THEN CH4_dry END AS CH4_dry,
    CASE WHEN species IN (1, 4) THEN CO END AS CO
  FROM attached
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site, ts_local ORDER BY file_path, line_no, received_at) AS rn
  FROM loc
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
stats AS (
  SELECT site, date_trunc('minute', ts_local) AS ts,
    avg(CO2_dry) AS CO2_mean, stddev_samp(CO2_dry) AS CO2_sd, count(CO2_dry) AS CO2_n,
    avg(CH4_dry) AS CH4_mean, stddev_samp(CH4_dry) AS CH4_sd, count(CH4_dry) AS CH4_n,
    avg(CO) AS CO_mean, stddev_samp(CO) AS CO_sd, count(CO) AS CO_n,
    max(height) AS Height, avg(MPVPosition) AS MPVPosition
  FROM kept GROUP BY site, date_trunc('minute', ts_local)
),
gated AS (
  SELECT site, ts,
    CASE WHEN CO2_n >= 30 THEN CO2_mean END AS CO2_Avg, CASE WHEN CO2_n >= 30 THEN CO2_sd END AS CO2_SD,
    CASE WHEN CH4_n >= 15 THEN CH4_mean END AS CH4_Avg, CASE WHEN CH4_n >= 15 THEN CH4_sd END AS CH4_SD,
    CASE WHEN CO_n >= 30 THEN CO_mean END AS CO_Avg, CASE WHEN CO_n >= 30 THEN CO_sd END AS CO_SD,
    Height, MPVPosition
  FROM stats
)"""


def _r4(column: str) -> str:
    return f"round_even({column} * 10000, 0) / 10000 AS {column}"


ATTACH_SITE = "WITH" + _LOCAL + """
SELECT site, file_path, received_at, line_no, ts, height, utc_offset FROM attached"""

MASK_BY_SPECIES = "WITH" + PARSED_CTE + """
SELECT site, file_path, received_at, line_no, ts,
  CASE WHEN species IN (2, 3) THEN CO2_dry END AS CO2_dry,
  CASE WHEN species = 3 THEN CH4_dry END AS CH4_dry,
  CASE WHEN species IN (1, 4) THEN CO END AS CO
FROM readings"""

TO_SITE_TIME = "WITH" + _LOCAL + """
SELECT site, file_path, received_at, line_no, ts_local FROM loc"""

DEDUP_READINGS = "WITH" + _LOCAL + """
SELECT site, ts_local AS ts, file_path, line_no, received_at, CO2_dry, CH4_dry, CO, MPVPosition FROM kept"""

MINUTE_STATS = "WITH" + _LOCAL + "\nSELECT * FROM stats"

MINUTE_GATE = "WITH" + _LOCAL + "\nSELECT * FROM gated"

PUBLISH_COLUMNS = MINUTE_GATE

ROUND_FIXED = "WITH" + _LOCAL + "\nSELECT site, ts, " + ", ".join(
    _r4(c) for c in ("CO2_mean", "CO2_sd", "CH4_mean", "CH4_sd", "CO_mean", "CO_sd", "Height", "MPVPosition")
) + " FROM stats"

SITE_MINUTE_STATS = "WITH" + _LOCAL + "\nSELECT site, ts, " + ", ".join(
    _r4(c) for c in ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD")
) + " FROM gated"

TIME_BOUNDS = "WITH" + _LOCAL + """,
monthly AS (
  SELECT site, strftime(ts_local, '%Y-%m') AS month, min(ts_local) AS oldest, max(ts_local) AS newest
  FROM kept GROUP BY site, strftime(ts_local, '%Y-%m')
)
SELECT site, month, oldest, newest, min(oldest) OVER (PARTITION BY site) AS site_oldest,
  max(newest) OVER (PARTITION BY site) AS site_newest
FROM monthly"""

_GRID = _LOCAL + """,
bounds AS (
  SELECT site, date_trunc('month', min(ts_local)) AS start, date_trunc('minute', max(ts_local)) AS stop
  FROM kept GROUP BY site
),
grid AS (
  SELECT site, unnest(generate_series(start, stop, INTERVAL 1 MINUTE)) AS ts FROM bounds
)"""

MINUTE_GRID = "WITH" + _GRID + "\nSELECT site, ts FROM grid"

FILL_GRID = "WITH" + _GRID + """
SELECT g.site, g.ts, CO2_Avg, CO2_SD, CH4_Avg, CH4_SD, CO_Avg, CO_SD, Height, MPVPosition
FROM grid g LEFT JOIN gated USING (site, ts)"""

UNKNOWN_SITE_LINES = "WITH" + PARSED_CTE + """,
status AS (
  SELECT site, CASE WHEN count(*) >= 2 THEN 'conflicting' WHEN any_value(utc_offset) IS NULL THEN 'null_offset' END AS reason
  FROM (SELECT DISTINCT * FROM sites) GROUP BY site
),
per_site AS (SELECT site, count(*) AS n_readings FROM readings GROUP BY site)
SELECT p.site, CASE WHEN s.site IS NULL THEN 'missing' ELSE s.reason END AS reason, p.n_readings
FROM per_site p LEFT JOIN status s USING (site)
WHERE s.site IS NULL OR s.reason IS NOT NULL"""

DUPLICATE_READINGS_REPORT = "WITH" + _LOCAL + """,
compared AS (
  SELECT r.site, CAST(r.ts_local AS DATE) AS day, r.rn,
    (r.species IS NOT DISTINCT FROM k.species AND r.CO2_dry IS NOT DISTINCT FROM k.CO2_dry
     AND r.CH4_dry IS NOT DISTINCT FROM k.CH4_dry AND r.CO IS NOT DISTINCT FROM k.CO
     AND r.MPVPosition IS NOT DISTINCT FROM k.MPVPosition) AS same
  FROM ranked r JOIN kept k ON r.site = k.site AND r.ts_local = k.ts_local
)
SELECT site, day, count(*) AS n_readings, count(*) FILTER (WHERE rn = 1) AS n_kept,
  count(*) FILTER (WHERE rn > 1) AS n_dropped, count(*) FILTER (WHERE rn > 1 AND same) AS n_identical,
  count(*) FILTER (WHERE rn > 1 AND NOT same) AS n_conflicting
FROM compared GROUP BY site, day"""

L0_AUDIT = "WITH" + _LOCAL + """,
line_counts AS (
  SELECT site, count(*) AS n_lines,
    count(*) FILTER (WHERE NOT (n_fields <= n_header AND ts IS NOT NULL)) AS n_rejected,
    count(*) FILTER (WHERE n_fields <= n_header AND ts IS NOT NULL) AS n_readings
  FROM parsed GROUP BY site
),
kept_counts AS (SELECT site, count(*) AS n_kept FROM kept GROUP BY site),
minute_counts AS (
  SELECT site, count(*) AS n_minutes, count(CO2_Avg) AS n_co2, count(CH4_Avg) AS n_ch4, count(CO_Avg) AS n_co
  FROM gated GROUP BY site
)
SELECT l.site, l.n_lines, l.n_rejected, l.n_readings, u.site IS NOT NULL AS usable,
  CASE WHEN u.site IS NOT NULL THEN coalesce(n_kept, 0) END AS n_kept,
  CASE WHEN u.site IS NOT NULL THEN coalesce(n_minutes, 0) END AS n_minutes,
  CASE WHEN u.site IS NOT NULL THEN coalesce(n_co2, 0) END AS n_co2,
  CASE WHEN u.site IS NOT NULL THEN coalesce(n_ch4, 0) END AS n_ch4,
  CASE WHEN u.site IS NOT NULL THEN coalesce(n_co, 0) END AS n_co
FROM line_counts l LEFT JOIN usable u USING (site) LEFT JOIN kept_counts USING (site)
  LEFT JOIN minute_counts USING (site)"""

_PRODUCT_COLUMNS = ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition")

# The published L0 product: grid rows, disabled columns null, four places.
_BUILT = _GRID + """,
enabled AS (
  SELECT site, """ + ", ".join(f"bool_or(variable = '{c}') AS on_{c}" for c in _PRODUCT_COLUMNS) + """
  FROM (SELECT DISTINCT site, variable FROM site_variables WHERE stage = 'l0') GROUP BY site
),
built AS (
  SELECT g.site, g.ts, """ + ", ".join(
    f"CASE WHEN coalesce(e.on_{c}, false) THEN round_even(gated.{c} * 10000, 0) / 10000 END AS {c}"
    for c in _PRODUCT_COLUMNS
) + """
  FROM grid g LEFT JOIN gated ON g.site = gated.site AND g.ts = gated.ts LEFT JOIN enabled e ON g.site = e.site
)"""

BUILD_L0 = "WITH" + _BUILT + "\nSELECT * FROM built"

ADVANCE_MARK = "WITH" + _BUILT + """
SELECT site, strftime(ts, '%Y-%m') AS month, 'L0' AS level, max(ts) AS mark
FROM built GROUP BY site, strftime(ts, '%Y-%m')"""

WRITE_MONTHLY = """
SELECT site, strftime(ts, '%Y-%m') AS month, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM l0_minutes GROUP BY site, strftime(ts, '%Y-%m')"""

_MARKS = """
l0_mark AS (SELECT site, max(mark) AS mark FROM progress WHERE level = 'L0' GROUP BY site HAVING max(mark) IS NOT NULL),
stored_months AS (SELECT DISTINCT site, strftime(ts, '%Y-%m') AS month FROM l0_minutes)"""

STORED_MONTH_FLAGS = "WITH" + _BUILT + "," + _MARKS + """
SELECT b.site, strftime(b.ts, '%Y-%m') AS month, bool_or(s.site IS NOT NULL) AS stored, max(m.mark) AS mark,
  count(*) FILTER (WHERE b.Height IS NOT NULL AND m.mark IS NOT NULL AND b.ts < m.mark) AS n_before_mark
FROM built b LEFT JOIN l0_mark m ON b.site = m.site
  LEFT JOIN stored_months s ON b.site = s.site AND strftime(b.ts, '%Y-%m') = s.month
GROUP BY b.site, strftime(b.ts, '%Y-%m')"""

LATE_READINGS = "WITH" + _LOCAL + "," + _MARKS + """
SELECT k.site, strftime(k.ts_local, '%Y-%m') AS month, count(*) AS n_late, min(k.ts_local) AS first_ts,
  max(k.ts_local) AS last_ts, max(k.received_at) AS last_received
FROM kept k JOIN l0_mark m ON k.site = m.site
  JOIN stored_months s ON k.site = s.site AND strftime(k.ts_local, '%Y-%m') = s.month
WHERE k.ts_local < m.mark
GROUP BY k.site, strftime(k.ts_local, '%Y-%m')"""

APPEND_PRODUCT = "WITH" + _BUILT + "," + _MARKS + """,
both_months AS (
  SELECT DISTINCT b.site, strftime(b.ts, '%Y-%m') AS month FROM built b
  JOIN stored_months s ON b.site = s.site AND strftime(b.ts, '%Y-%m') = s.month
)
SELECT p.site, p.ts, """ + ", ".join(f"p.{c}" for c in _PRODUCT_COLUMNS) + """, 'stored' AS origin
FROM l0_minutes p JOIN both_months o ON p.site = o.site AND strftime(p.ts, '%Y-%m') = o.month
UNION ALL
SELECT b.site, b.ts, """ + ", ".join(f"b.{c}" for c in _PRODUCT_COLUMNS) + """, 'new' AS origin
FROM built b JOIN both_months o ON b.site = o.site AND strftime(b.ts, '%Y-%m') = o.month
  LEFT JOIN l0_mark m ON b.site = m.site
WHERE m.mark IS NULL OR b.ts >= m.mark"""

INCREMENTAL_PUBLISH = "WITH" + _BUILT + "," + _MARKS + """,
oldest AS (SELECT site, min(ts_local) AS oldest FROM kept GROUP BY site),
limits AS (
  SELECT coalesce(m.site, o.site) AS site, coalesce(m.mark, o.oldest) AS from_ts
  FROM l0_mark m FULL JOIN oldest o ON m.site = o.site
),
touched AS (SELECT DISTINCT site, strftime(ts, '%Y-%m') AS month FROM built),
fresh AS (
  SELECT b.* FROM built b LEFT JOIN stored_months s ON b.site = s.site AND strftime(b.ts, '%Y-%m') = s.month
  WHERE s.site IS NULL
),
appended AS (
  SELECT b.* FROM built b JOIN stored_months s ON b.site = s.site AND strftime(b.ts, '%Y-%m') = s.month
  LEFT JOIN limits l ON b.site = l.site
  WHERE l.from_ts IS NULL OR b.ts >= l.from_ts
),
old AS (
  SELECT p.site, p.ts, """ + ", ".join(
    f"CASE WHEN p.{c} = -9999 THEN NULL ELSE p.{c} END AS {c}" for c in _PRODUCT_COLUMNS
) + """
  FROM l0_minutes p JOIN touched t ON p.site = t.site AND strftime(p.ts, '%Y-%m') = t.month
),
merged AS (
  SELECT site, ts, """ + ", ".join(
    f"round_even(avg({c}) * 10000, 0) / 10000 AS {c}" for c in _PRODUCT_COLUMNS
) + """
  FROM (SELECT * FROM old UNION ALL SELECT * FROM appended) GROUP BY site, ts
)
SELECT * FROM fresh UNION ALL SELECT * FROM merged"""
