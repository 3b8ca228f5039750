"""Reference SQL (DuckDB dialect) for the raw-log parse, over the input
tables registered as views under their own names. Used by the tests to check
the Spark parse against an independent engine.

DuckDB renders non-printable and high bytes of a BLOB as ``\\xHH`` escapes
when casting to text; tab and carriage return become spaces first, so
fields split exactly as they do in the Latin-1 text.
"""


def _number(token: str) -> str:
    """SQL expression: a raw token as a double, markers and sentinels null."""
    value = (
        f"(CASE WHEN regexp_full_match({token}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({token} AS DOUBLE) END)"
    )
    return f"(CASE WHEN isnan({value}) OR isinf({value}) OR {value} IN (-9999, -99999) THEN NULL ELSE {value} END)"


def _timestamp(date: str, time: str) -> str:
    """SQL expression: UTC timestamp from DATE and TIME tokens."""
    iso = (
        f"(CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {date} "
        f"WHEN regexp_full_match({date}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
        f"regexp_extract({date}, '/([0-9]{{4}})$', 1) || '-' || lpad(regexp_extract({date}, '^([0-9]{{1,2}})/', 1), 2, '0')"
        f" || '-' || lpad(regexp_extract({date}, '/([0-9]{{1,2}})/', 1), 2, '0') END)"
    )
    clock_ok = f"regexp_full_match({time}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')"
    hour_ok = f"try_cast(split_part({time}, ':', 1) AS INTEGER) < 24"
    return (
        f"(CASE WHEN {clock_ok} AND {hour_ok} THEN try_cast({iso} || ' ' || "
        f"lpad(split_part({time}, ':', 1), 2, '0') || ':' || split_part({time}, ':', 2) || ':' || "
        f"split_part({time}, ':', 3) AS TIMESTAMP) END)"
    )


_FIELDS = ("DATE", "TIME", "species", "CO2_dry", "CH4_dry", "CO", "H2O", "MPVPosition")

# Distinct lines, fields, each data line bound to its file's header, parsed.
PARSED_CTE = """
lines AS (
  SELECT DISTINCT site, file_path, received_at, line_no,
    replace(replace(CAST(line AS VARCHAR), '\\x09', ' '), '\\x0D', ' ') AS txt
  FROM log_lines
),
tok AS (
  SELECT site, file_path, received_at, line_no, regexp_extract_all(txt, '[^ ]+') AS f FROM lines
),
hdr AS (SELECT file_path, received_at, f AS h FROM tok WHERE line_no = 1),
dat AS (
  SELECT t.site, t.file_path, t.received_at, t.line_no, t.f, coalesce(hdr.h, []) AS h
  FROM tok t LEFT JOIN hdr USING (file_path, received_at)
  WHERE t.line_no > 1 AND len(t.f) > 0
),
fld AS (
  SELECT site, file_path, received_at, line_no, len(f) AS n_fields, len(h) AS n_header,
""" + ",\n".join(f"    f[list_position(h, '{name}')] AS tok_{name}" for name in _FIELDS) + """
  FROM dat
),
parsed AS (
  SELECT site, file_path, received_at, line_no, n_fields, n_header,
    """ + _timestamp("tok_DATE", "tok_TIME") + """ AS ts,
""" + ",\n".join(f"    {_number('tok_' + name)} AS {name}" for name in _FIELDS[2:]) + """
  FROM fld
),
readings AS (
  SELECT site, file_path, received_at, line_no, ts, species, CO2_dry, CH4_dry, CO, H2O, MPVPosition
  FROM parsed WHERE n_fields <= n_header AND ts IS NOT NULL
)"""

LOAD_RAW_READINGS = "WITH" + PARSED_CTE + "\nSELECT * FROM readings"

REJECT_MALFORMED = "WITH" + PARSED_CTE + """
SELECT file_path, received_at, line_no, n_fields::INT AS n_fields, n_header::INT AS n_header
FROM parsed WHERE n_fields > n_header"""

PARSE_TIMESTAMP = "WITH" + PARSED_CTE + """
SELECT file_path, received_at, line_no, ts FROM parsed WHERE n_fields <= n_header"""

SELECT_RAW_FILES = """
SELECT DISTINCT file_path FROM log_lines
WHERE (file_path LIKE '%201908%' OR file_path LIKE '%201909%') AND lower(file_path) NOT LIKE '%sync%'"""

APPROX_DISTINCT_TIMESTAMPS_EXACT = "WITH" + PARSED_CTE + """
SELECT site, CAST(ts AS DATE) AS day, count(DISTINCT ts) AS n_distinct, count(*) AS n_readings
FROM readings GROUP BY site, CAST(ts AS DATE)"""

ARRIVAL_LAG_PROFILE = "WITH" + PARSED_CTE + """,
per_file AS (
  SELECT site, file_path, received_at, max(ts) AS last_ts FROM readings GROUP BY site, file_path, received_at
),
lags AS (SELECT site, (epoch_us(received_at) - epoch_us(last_ts)) / 60000000.0 AS lag FROM per_file)
SELECT site, count(*) AS n_files, avg(lag) AS mean_lag_minutes, max(lag) AS max_lag_minutes,
  count(*) FILTER (WHERE lag > 1440) AS n_over_day
FROM lags GROUP BY site"""

REJECTS_QUARANTINE_KEYS = "WITH" + PARSED_CTE + """
SELECT site, file_path, received_at, line_no,
  CASE WHEN n_fields > n_header THEN 'too_many_fields' ELSE 'bad_timestamp' END AS reason
FROM parsed WHERE NOT (n_fields <= n_header AND ts IS NOT NULL)"""

QUARANTINE_SUMMARY = "WITH" + PARSED_CTE + """,
rejected AS (
  SELECT site, file_path, received_at,
    CASE WHEN n_fields > n_header THEN 'too_many_fields' ELSE 'bad_timestamp' END AS reason
  FROM parsed WHERE NOT (n_fields <= n_header AND ts IS NOT NULL)
)
SELECT site, CAST(received_at AS DATE) AS arrival_day, reason, count(*) AS n_lines,
  count(DISTINCT (file_path, received_at)) AS n_files
FROM rejected GROUP BY site, CAST(received_at AS DATE), reason"""

HEADER_VARIANTS = """
WITH h AS (
  SELECT DISTINCT site, file_path, received_at,
    array_to_string(regexp_extract_all(replace(replace(CAST(line AS VARCHAR), '\\x09', ' '), '\\x0D', ' '), '[^ ]+'), ' ')
      AS header
  FROM log_lines WHERE line_no = 1
)
SELECT site, header, count(*) AS n_files, min(received_at) AS first_received, max(received_at) AS last_received
FROM h GROUP BY site, header"""

FILE_INVENTORY = "WITH" + PARSED_CTE + """,
per_file AS (
  SELECT file_path, received_at, any_value(site) AS site, count(*) AS n_lines,
    count(*) FILTER (WHERE len(f) = 0) AS n_blank
  FROM tok GROUP BY file_path, received_at
),
outcome AS (
  SELECT file_path, received_at,
    count(*) FILTER (WHERE n_fields <= n_header AND ts IS NOT NULL) AS n_readings,
    count(*) FILTER (WHERE NOT (n_fields <= n_header AND ts IS NOT NULL)) AS n_rejected,
    min(ts) FILTER (WHERE n_fields <= n_header AND ts IS NOT NULL) AS first_ts,
    max(ts) FILTER (WHERE n_fields <= n_header AND ts IS NOT NULL) AS last_ts
  FROM parsed GROUP BY file_path, received_at
)
SELECT p.site, p.file_path, p.received_at, p.n_lines, p.n_blank, coalesce(o.n_readings, 0) AS n_readings,
  coalesce(o.n_rejected, 0) AS n_rejected, o.first_ts, o.last_ts, array_to_string(h.h, ' ') AS header
FROM per_file p LEFT JOIN outcome o USING (file_path, received_at) LEFT JOIN hdr h USING (file_path, received_at)"""

# Header-named tokens of every kept data line (junk text would show as
# escapes here, so only the numeric reading of tokens is compared).
_TOKENS = PARSED_CTE.split(",\nfld AS")[0] + """,
named AS (
  SELECT file_path, received_at, line_no, f, h, unnest(range(1, len(h) + 1)) AS pos FROM dat WHERE len(f) <= len(h)
),
tokens AS (
  SELECT file_path, received_at, line_no, h[pos] AS field, f[pos] AS token
  FROM named WHERE list_position(h, h[pos]) = pos
)"""

NULL_SENTINELS = "WITH" + _TOKENS + """
SELECT file_path, received_at, line_no, field, """ + _number("token") + """ AS value
FROM tokens WHERE field NOT IN ('DATE', 'TIME')"""
