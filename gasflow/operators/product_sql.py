"""Reference SQL (DuckDB dialect) for the stored-product analytics, over the
input tables registered as views under their own names. Used by the tests
to check the Spark jobs against an independent engine."""


# The stored product with the old -9999 sentinel read as null.
_CLEAN = """
clean AS (
  SELECT site, ts,
    CASE WHEN CO2_Avg = -9999 THEN NULL ELSE CO2_Avg END AS CO2_Avg,
    CASE WHEN CO2_SD = -9999 THEN NULL ELSE CO2_SD END AS CO2_SD,
    CASE WHEN CH4_Avg = -9999 THEN NULL ELSE CH4_Avg END AS CH4_Avg,
    CASE WHEN CH4_SD = -9999 THEN NULL ELSE CH4_SD END AS CH4_SD,
    CASE WHEN CO_Avg = -9999 THEN NULL ELSE CO_Avg END AS CO_Avg,
    CASE WHEN CO_SD = -9999 THEN NULL ELSE CO_SD END AS CO_SD,
    CASE WHEN Height = -9999 THEN NULL ELSE Height END AS Height,
    CASE WHEN MPVPosition = -9999 THEN NULL ELSE MPVPosition END AS MPVPosition
  FROM l0_minutes
)"""

# One row per site and minute: null-skipping means of the stored copies.
_MERGED = _CLEAN + """,
merged AS (
  SELECT site, ts, """ + ", ".join(
    f"avg({c}) AS {c}"
    for c in ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition")
) + """
  FROM clean GROUP BY site, ts
)"""

MERGE_OVERLAP = "WITH" + _MERGED + "\nSELECT * FROM merged"

MISSING_REPORT = "WITH" + _CLEAN + """,
per_minute AS (
  SELECT site, ts, max(CO2_Avg IS NOT NULL)::INT AS co2, max(CH4_Avg IS NOT NULL)::INT AS ch4,
    max(CO_Avg IS NOT NULL)::INT AS co, max(MPVPosition IS NOT NULL)::INT AS mpv
  FROM clean GROUP BY site, ts
)
SELECT site, CAST(ts AS DATE) AS day,
  greatest(0, 1440 - sum(co2))::BIGINT AS CO2_Avg, greatest(0, 1440 - sum(ch4))::BIGINT AS CH4_Avg,
  greatest(0, 1440 - sum(co))::BIGINT AS CO_Avg, greatest(0, 1440 - sum(mpv))::BIGINT AS MPVPosition
FROM per_minute GROUP BY site, CAST(ts AS DATE)"""

ORDER_BY_TIME = """
SELECT site, strftime(ts, '%Y-%m') AS month, ts,
  rank() OVER (PARTITION BY site, strftime(ts, '%Y-%m') ORDER BY ts)::BIGINT AS seq
FROM l0_minutes"""

MONTHLY_MEANS = "WITH" + _MERGED + """
SELECT site, strftime(ts, '%Y-%m') AS month, count(*) AS n_minutes,
  avg(CO2_Avg) AS CO2_Avg, avg(CH4_Avg) AS CH4_Avg, avg(CO_Avg) AS CO_Avg,
  count(CO2_Avg) AS n_co2, count(CH4_Avg) AS n_ch4, count(CO_Avg) AS n_co,
  count(CO2_Avg) / count(*) AS capture_co2, count(CH4_Avg) / count(*) AS capture_ch4,
  count(CO_Avg) / count(*) AS capture_co
FROM merged GROUP BY site, strftime(ts, '%Y-%m')"""

NETWORK_DAILY_COVERAGE = "WITH" + _MERGED + """,
per_site AS (
  SELECT site, CAST(ts AS DATE) AS day, count(CO2_Avg) AS co2, count(CH4_Avg) AS ch4, count(CO_Avg) AS co
  FROM merged GROUP BY site, CAST(ts AS DATE)
)
SELECT day, count(*) AS n_sites, count(*) FILTER (WHERE co2 > 0) AS n_sites_co2,
  count(*) FILTER (WHERE ch4 > 0) AS n_sites_ch4, count(*) FILTER (WHERE co > 0) AS n_sites_co,
  sum(co2)::BIGINT AS valid_co2_minutes
FROM per_site GROUP BY day"""

DAILY_MEANS = "WITH" + _MERGED + """,
hourly AS (
  SELECT variable, any_value(min_count) AS min_count FROM thresholds
  WHERE resolution = '60min' GROUP BY variable
),
per_day AS (
  SELECT site, CAST(ts AS DATE) AS day, avg(CO2_Avg) AS CO2_Avg, avg(CH4_Avg) AS CH4_Avg,
    avg(CO_Avg) AS CO_Avg, count(CO2_Avg) AS n_co2, count(CH4_Avg) AS n_ch4, count(CO_Avg) AS n_co
  FROM merged GROUP BY site, CAST(ts AS DATE)
)
SELECT site, day,
  CASE WHEN n_co2 >= coalesce((SELECT ceil(min_count * 1440 / 60) FROM hourly WHERE variable = 'CO2_Avg'), 0)
       THEN CO2_Avg END AS CO2_Avg,
  CASE WHEN n_ch4 >= coalesce((SELECT ceil(min_count * 1440 / 60) FROM hourly WHERE variable = 'CH4_Avg'), 0)
       THEN CH4_Avg END AS CH4_Avg,
  CASE WHEN n_co >= coalesce((SELECT ceil(min_count * 1440 / 60) FROM hourly WHERE variable = 'CO_Avg'), 0)
       THEN CO_Avg END AS CO_Avg,
  n_co2, n_ch4, n_co
FROM per_day"""

EARLIEST_MONTH = """
SELECT site, strftime(min(ts), '%Y-%m') AS month FROM l0_minutes GROUP BY site"""

PRODUCT_NAME = """
SELECT DISTINCT site, strftime(ts, '%Y-%m') AS month,
  strftime(ts, '%Y-%m') || '-' || upper(site) || '_L0_gei.dat' AS file_name,
  strftime(ts, '%Y-%m') || '-' || upper(site) || '_L0_gei_STAT.csv' AS report_name
FROM l0_minutes"""

READ_MARK = """
SELECT site, level, max(mark) AS mark, count(*) AS n_entries
FROM progress GROUP BY site, level HAVING max(mark) IS NOT NULL"""

SINCE_MARK = """
WITH marks AS (
  SELECT site, max(mark) AS mark FROM progress WHERE level = 'L1' GROUP BY site
)
SELECT p.site, p.ts, p.CO2_Avg, p.CO2_SD, p.CH4_Avg, p.CH4_SD, p.CO_Avg, p.CO_SD, p.Height, p.MPVPosition
FROM l0_minutes p LEFT JOIN marks m ON p.site = m.site
WHERE m.mark IS NULL OR p.ts >= m.mark"""

PENDING_MONTHS = """
WITH l0 AS (SELECT site, max(mark) AS mark FROM progress WHERE level = 'L0' GROUP BY site HAVING max(mark) IS NOT NULL),
l1 AS (SELECT site, max(mark) AS mark FROM progress WHERE level = 'L1' GROUP BY site HAVING max(mark) IS NOT NULL),
first AS (SELECT site, min(ts) AS ts FROM l0_minutes GROUP BY site),
spans AS (
  SELECT l0.site, date_trunc('month', coalesce(l1.mark, first.ts)) AS start, date_trunc('month', l0.mark) AS stop
  FROM l0 LEFT JOIN l1 ON l0.site = l1.site LEFT JOIN first ON l0.site = first.site
)
SELECT site, strftime(m, '%Y-%m') AS month
FROM spans, LATERAL (SELECT unnest(generate_series(start, stop, INTERVAL 1 MONTH)) AS m)
WHERE start IS NOT NULL AND start <= stop"""

SITE_CONFIG_VALIDATION = """
WITH codes AS (SELECT site FROM sites UNION SELECT site FROM site_variables),
counts AS (SELECT site, count(*) AS n_rows FROM sites GROUP BY site),
distinct_rows AS (
  SELECT site, count(*) AS n_distinct, bool_and(utc_offset IS NOT NULL) AS has_offset
  FROM (SELECT DISTINCT * FROM sites) GROUP BY site
),
vars AS (
  SELECT site, count(*) FILTER (WHERE stage = 'l0') AS n_l0, count(*) FILTER (WHERE stage = 'raw') AS n_raw
  FROM site_variables GROUP BY site
)
SELECT c.site, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_distinct, 0)::BIGINT AS n_distinct,
  coalesce(n_distinct = 1 AND has_offset, false) AS usable,
  coalesce(n_l0, 0)::BIGINT AS n_l0_variables, coalesce(n_raw, 0)::BIGINT AS n_raw_variables
FROM codes c LEFT JOIN counts USING (site) LEFT JOIN distinct_rows USING (site) LEFT JOIN vars USING (site)"""

_USABLE = """
usable AS (
  SELECT site, any_value(utc_offset) AS utc_offset, any_value(name) AS name, any_value(state) AS state,
    any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(masl) AS masl
  FROM (SELECT DISTINCT * FROM sites) GROUP BY site
  HAVING count(*) = 1 AND any_value(utc_offset) IS NOT NULL
)"""

SITE_BANNER = "WITH" + _USABLE + """,
months AS (SELECT DISTINCT site, strftime(ts, '%Y-%m') AS month FROM l0_minutes),
lines AS (
  SELECT m.site, m.month, [
    'Example Observatory Network',
    u.name || ' (' || m.site || '), ' || u.state,
    'Lat ' || u.latitude || ' N, Lon ' || u.longitude || ' W, Alt ' || u.masl || ' masl',
    'Time UTC' || CASE WHEN u.utc_offset >= 0 THEN '+' ELSE '' END
      || regexp_replace(CAST(u.utc_offset AS VARCHAR), '\\.0$', '') || 'h',
    'Greenhouse Gas data',
    ' '
  ] AS texts
  FROM months m JOIN usable u ON m.site = u.site
)
SELECT site, month, CAST(i AS INTEGER) AS line_no, texts[i] AS text
FROM lines, LATERAL (SELECT unnest(range(1, 7)) AS i)"""

SELECT_SITE_VARIABLES = """
WITH headers AS (
  SELECT DISTINCT site, unnest(regexp_extract_all(replace(replace(CAST(line AS VARCHAR), '\\x09', ' '), '\\x0D', ' '),
    '[^ ]+')) AS variable
  FROM log_lines WHERE line_no = 1
),
present AS (
  SELECT v.* FROM site_variables v WHERE v.stage = 'raw' AND EXISTS (
    SELECT 1 FROM headers h WHERE h.site = v.site AND h.variable = v.variable)
  UNION ALL
  SELECT v.* FROM site_variables v WHERE v.stage IN ('l0', 'l1') AND v.variable IN (
    'CO2_Avg', 'CO2_SD', 'CH4_Avg', 'CH4_SD', 'CO_Avg', 'CO_SD', 'Height', 'MPVPosition')
)
SELECT site, stage, variable, CAST(row_number() OVER (PARTITION BY site, stage ORDER BY position, variable) AS INTEGER)
  AS rank, unit
FROM present"""

_COLUMNS = ("CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition")

READ_PRODUCT = "WITH" + _USABLE + """,
enabled AS (
  SELECT site, """ + ", ".join(f"bool_or(variable = '{c}') AS on_{c}" for c in _COLUMNS) + """
  FROM site_variables WHERE stage = 'l0' GROUP BY site
)
SELECT p.site, p.ts, """ + ", ".join(
    f"CASE WHEN coalesce(e.on_{c}, false) AND p.{c} <> -9999 THEN round_even(p.{c} * 10000, 0) / 10000 END AS {c}"
    for c in _COLUMNS
) + """
FROM l0_minutes p JOIN usable u ON p.site = u.site LEFT JOIN enabled e ON p.site = e.site"""

PRODUCT_CATALOG = "WITH" + _USABLE + """
SELECT DISTINCT p.site, strftime(p.ts, '%Y-%m') AS month,
  strftime(p.ts, '%Y-%m') || '-' || upper(p.site) || '_L0_gei.dat' AS file_name
FROM l0_minutes p JOIN usable u ON p.site = u.site"""

ASOF_FILL = "WITH" + _MERGED + """,
marked AS (
  SELECT *, (""" + " OR ".join(f"{c} IS NOT NULL" for c in _COLUMNS) + """) AS full_row FROM merged
),
candidates AS (
  SELECT e.site, e.ts, s.ts AS src, abs(epoch(s.ts) - epoch(e.ts)) AS dist
  FROM marked e JOIN marked s ON e.site = s.site AND s.full_row
    AND s.ts BETWEEN e.ts - INTERVAL 2 MINUTE AND e.ts + INTERVAL 2 MINUTE
  WHERE NOT e.full_row
),
best AS (
  SELECT site, ts, src FROM (
    SELECT *, row_number() OVER (PARTITION BY site, ts ORDER BY dist, src DESC) AS rn FROM candidates
  ) WHERE rn = 1
)
SELECT m.site, m.ts, """ + ", ".join(f"CASE WHEN m.full_row THEN m.{c} ELSE s.{c} END AS {c}" for c in _COLUMNS) + """,
  CASE WHEN m.full_row THEN m.ts ELSE b.src END AS source_ts
FROM marked m LEFT JOIN best b ON m.site = b.site AND m.ts = b.ts
  LEFT JOIN marked s ON b.site = s.site AND b.src = s.ts"""
