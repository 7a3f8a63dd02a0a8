"""Reference SQL (DuckDB dialect) for the delivered-file jobs in ``ingest``.

The statements are generated from the layout: one typed expression per
column and one validity test per int column.
"""

from __future__ import annotations

from delaycast.layout import HEADER_LINE, LAYOUT, LAYOUT_NAMES
from delaycast.plans.history_sql import CLEANED_FLIGHTS_CTE

_FIELD = "fields[{i}]"


def _int_ok(i: int) -> str:
    f = _FIELD.format(i=i)
    return (
        f"({f} IS NULL OR {f} IN ('NA', '') OR "
        f"(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL))"
    )


def _typed(i: int, kind: str, name: str) -> str:
    f = _FIELD.format(i=i)
    if kind == "int":
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END AS \"{name}\""
    return f"CASE WHEN {f} NOT IN ('NA', '') THEN {f} END AS \"{name}\""


_INTS_OK = " AND ".join(_int_ok(i + 1) for i, (_, kind) in enumerate(LAYOUT) if kind == "int")
_TYPED = ",\n  ".join(_typed(i + 1, kind, name) for i, (name, kind) in enumerate(LAYOUT))
_LAYOUT_LIST = ", ".join(f'"{n}"' for n in LAYOUT_NAMES)

# CSV sources with base name, precedence, choice and header check.
SOURCES_CTE = f"""src_plain AS (
  SELECT delivery_id, NULL::VARCHAR AS member,
         regexp_replace(regexp_extract(path, '[^/]*$'), '\\.bz2$', '') AS base_name, form, delivered_at
  FROM delivered_files WHERE form IN ('csv', 'csv.bz2')
),
src_zip AS (
  SELECT DISTINCT l.delivery_id, l.member,
         regexp_replace(regexp_extract(l.member, '[^/]*$'), '\\.bz2$', '') AS base_name, f.form, f.delivered_at
  FROM delivered_lines l JOIN delivered_files f USING (delivery_id)
  WHERE f.form = 'zip' AND l.member IS NOT NULL AND (suffix(l.member, '.csv') OR suffix(l.member, '.csv.bz2'))
),
src AS (
  SELECT *, CASE form WHEN 'zip' THEN 3 WHEN 'csv.bz2' THEN 2 ELSE 1 END AS form_rank
  FROM (SELECT * FROM src_plain UNION ALL SELECT * FROM src_zip)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY base_name ORDER BY delivered_at DESC, form_rank DESC,
                       delivery_id DESC, coalesce(member, chr(0)) DESC) = 1 AS chosen,
    count(*) OVER (PARTITION BY base_name) AS sources
  FROM src
),
sources AS (
  SELECT r.*, coalesce(regexp_replace(h.line, '\\r$', '') = '{HEADER_LINE}', false) AS header_ok
  FROM ranked r LEFT JOIN delivered_lines h
    ON h.delivery_id = r.delivery_id AND h.member IS NOT DISTINCT FROM r.member AND h.line_no = 1
),
classified AS (
  SELECT *, line_no >= 2 AND text <> '' AS is_data,
         len(fields) = 29 AND {_INTS_OK} AS valid
  FROM (
    SELECT s.delivery_id, s.member, s.base_name, s.form, s.chosen, s.header_ok, l.line_no, l.line,
           regexp_replace(l.line, '\\r$', '') AS text,
           string_split(regexp_replace(l.line, '\\r$', ''), ',') AS fields
    FROM sources s JOIN delivered_lines l
      ON l.delivery_id = s.delivery_id AND l.member IS NOT DISTINCT FROM s.member
  )
)"""

_ROWS = f"""SELECT {_TYPED},
  base_name AS source_file, line_no, delivery_id{{extra}}
FROM classified WHERE header_ok AND is_data AND valid AND {{cond}}"""

INGEST_FLIGHT_DIRECTORY_SQL = f"WITH {SOURCES_CTE}\n" + _ROWS.format(extra="", cond="chosen")

SCAN_FLIGHT_CSV_SQL = f"WITH {SOURCES_CTE}\n" + _ROWS.format(extra="", cond="form = 'csv'")

READ_BZ2_FLIGHT_FILES_SQL = f"WITH {SOURCES_CTE}\n" + _ROWS.format(extra="", cond="form = 'csv.bz2'")

READ_ZIPPED_FLIGHT_FILES_SQL = f"WITH {SOURCES_CTE}\n" + _ROWS.format(extra=", member", cond="form = 'zip'")

PICK_ONE_FILE_FORM_SQL = f"""WITH {SOURCES_CTE}
SELECT base_name, delivery_id, member, form, delivered_at, sources FROM sources WHERE chosen"""

VALIDATE_FLIGHT_FILES_SQL = f"""WITH {SOURCES_CTE},
counts AS (
  SELECT delivery_id, member, count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_data AND valid) AS valid_data
  FROM classified GROUP BY delivery_id, member
)
SELECT s.delivery_id, s.member, s.base_name, s.form, s.chosen, s.header_ok,
  coalesce(c.data_lines, 0) AS data_lines,
  CASE WHEN s.header_ok THEN coalesce(c.valid_data, 0) ELSE 0 END AS valid_lines,
  CASE WHEN s.header_ok THEN coalesce(c.data_lines, 0) - coalesce(c.valid_data, 0) ELSE 0 END
    AS malformed_lines
FROM sources s LEFT JOIN counts c
  ON c.delivery_id = s.delivery_id AND c.member IS NOT DISTINCT FROM s.member"""

QUARANTINE_BAD_FLIGHT_LINES_SQL = f"""WITH {SOURCES_CTE}
SELECT delivery_id, member, base_name AS source_file, line_no, line,
  CASE WHEN line_no = 1 AND NOT header_ok THEN 'header'
       WHEN len(fields) <> 29 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM classified
WHERE chosen AND ((line_no = 1 AND NOT header_ok) OR (header_ok AND is_data AND NOT valid))"""

MERGE_DELIVERIES_INTO_HISTORY_SQL = f"""WITH {SOURCES_CTE},
parsed AS ({_ROWS.format(extra="", cond="chosen")})
SELECT {_LAYOUT_LIST}, source_file, line_no, NULL::BIGINT AS delivery_id FROM ontime_rows
WHERE source_file NOT IN (SELECT source_file FROM parsed)
UNION ALL SELECT * FROM parsed"""

CLOCK_VALUE_RANGE_CHECK_SQL = f"""WITH {SOURCES_CTE},
parsed AS ({_ROWS.format(extra="", cond="chosen")})
SELECT source_file, line_no, 'CRSDepTime' AS column_name, CRSDepTime AS value FROM parsed
  WHERE CRSDepTime < 0 OR CRSDepTime > 2400
UNION ALL SELECT source_file, line_no, 'DayofMonth', DayofMonth FROM parsed
  WHERE DayofMonth < 1 OR DayofMonth > 31
UNION ALL SELECT source_file, line_no, 'DayOfWeek', DayOfWeek FROM parsed
  WHERE DayOfWeek < 1 OR DayOfWeek > 7"""

INDEX_WITH_UNSEEN_CATEGORIES_SQL = f"""WITH {SOURCES_CTE},
parsed AS ({_ROWS.format(extra="", cond="chosen")}),
{CLEANED_FLIGHTS_CTE},
entries AS (
  SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS value FROM cleaned
  UNION ALL SELECT 'Origin', Origin FROM cleaned
  UNION ALL SELECT 'Dest', Dest FROM cleaned
  UNION ALL SELECT 'Route', Route FROM cleaned
),
counts AS (SELECT column_name, value, count(*) AS flights FROM entries GROUP BY ALL),
idx AS (
  SELECT column_name, value,
    (row_number() OVER (PARTITION BY column_name ORDER BY flights DESC, value) - 1)::DOUBLE AS index,
    count(*) OVER (PARTITION BY column_name)::DOUBLE AS spare
  FROM counts
),
spares AS (SELECT DISTINCT column_name, spare FROM idx)
SELECT p.source_file, p.line_no, p.delivery_id,
  CASE WHEN p.UniqueCarrier IS NULL THEN NULL ELSE coalesce(
    (SELECT index FROM idx WHERE column_name = 'UniqueCarrier' AND value = p.UniqueCarrier),
    (SELECT spare FROM spares WHERE column_name = 'UniqueCarrier')) END AS UniqueCarrier_index,
  CASE WHEN p.Origin IS NULL THEN NULL ELSE coalesce(
    (SELECT index FROM idx WHERE column_name = 'Origin' AND value = p.Origin),
    (SELECT spare FROM spares WHERE column_name = 'Origin')) END AS Origin_index,
  CASE WHEN p.Dest IS NULL THEN NULL ELSE coalesce(
    (SELECT index FROM idx WHERE column_name = 'Dest' AND value = p.Dest),
    (SELECT spare FROM spares WHERE column_name = 'Dest')) END AS Dest_index,
  CASE WHEN p.Origin IS NULL OR p.Dest IS NULL THEN NULL ELSE coalesce(
    (SELECT index FROM idx WHERE column_name = 'Route' AND value = p.Origin || p.Dest),
    (SELECT spare FROM spares WHERE column_name = 'Route')) END AS Route_index
FROM parsed p"""

STREAMING_CLEANING_COUNTS_SQL = f"""WITH {SOURCES_CTE},
parsed AS ({_ROWS.format(extra="", cond="chosen")}),
operated AS (SELECT * FROM parsed WHERE Cancelled = 0),
complete AS (
  SELECT * FROM operated
  WHERE Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL
    AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND UniqueCarrier IS NOT NULL AND CRSElapsedTime IS NOT NULL AND DepDelay IS NOT NULL
    AND Origin IS NOT NULL AND Dest IS NOT NULL AND Distance IS NOT NULL
)
SELECT 'parsed' AS stage, count(*) AS flights FROM parsed
UNION ALL SELECT 'operated', count(*) FROM operated
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'labelled', count(*) FROM complete WHERE ArrDelay IS NOT NULL"""
