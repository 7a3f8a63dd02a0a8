"""Reference SQL (DuckDB dialect) for the exact history and example-table jobs.

Each constant computes, over tables registered as views under their own
names, what the job of the same name in ``history_queries`` returns; the
tests compare both.  Approximate jobs (quantile cuts) have no entry.
"""

from __future__ import annotations

from delaycast.layout import HISTORY_SCHEMA

_HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
_HISTORY_TEXT = [f.name for f in HISTORY_SCHEMA.fields if f.dataType.simpleString() == "string"]

# The cleaned flights: operated, taxi-out filled, route and total delay added,
# complete in every remaining column.
CLEANED_FLIGHTS_CTE = """cleaned AS (
  SELECT Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier,
         CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance,
         coalesce(TaxiOut, 0) AS TaxiOut, Origin || Dest AS Route,
         DepDelay + coalesce(TaxiOut, 0) AS TotalDepDelay, source_file, line_no
  FROM ontime_rows
  WHERE Cancelled = 0 AND Month IS NOT NULL AND DayofMonth IS NOT NULL
    AND DayOfWeek IS NOT NULL AND DepTime IS NOT NULL AND CRSDepTime IS NOT NULL
    AND CRSArrTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND CRSElapsedTime IS NOT NULL
    AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Origin IS NOT NULL
    AND Dest IS NOT NULL AND Distance IS NOT NULL
)"""

_PERIOD = """CASE WHEN CRSDepTime < 0 OR CRSDepTime > 2400 THEN error('CRSDepTime out of range')::DOUBLE
            WHEN CRSDepTime < 400 THEN 0.0 WHEN CRSDepTime < 800 THEN 1.0
            WHEN CRSDepTime < 1200 THEN 2.0 WHEN CRSDepTime < 1600 THEN 3.0
            WHEN CRSDepTime < 2000 THEN 4.0 ELSE 5.0 END"""

_WEEKEND = """CASE WHEN DayOfWeek < 1 OR DayOfWeek > 7 THEN error('DayOfWeek out of range')::DOUBLE
            WHEN DayOfWeek < 4 THEN 0.0 ELSE 1.0 END"""

_MONTH_WEEK = """CASE WHEN DayofMonth < 1 OR DayofMonth > 31 THEN error('DayofMonth out of range')::DOUBLE
            WHEN DayofMonth < 7 THEN 0.0 WHEN DayofMonth < 14 THEN 1.0
            WHEN DayofMonth < 21 THEN 2.0 ELSE 3.0 END"""

DROP_FORBIDDEN_COLUMNS_SQL = """SELECT Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime,
  UniqueCarrier, FlightNum, TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance,
  TaxiOut, Cancelled, CancellationCode, source_file, line_no FROM ontime_rows"""

DROP_IDENTIFIER_COLUMNS_SQL = "SELECT * EXCLUDE (TailNum, FlightNum) FROM ontime_rows"

KEEP_OPERATED_FLIGHTS_SQL = (
    "SELECT * EXCLUDE (Cancelled, CancellationCode) FROM ontime_rows WHERE Cancelled = 0"
)

IMPUTE_MISSING_TAXI_OUT_SQL = "SELECT * REPLACE (coalesce(TaxiOut, 0) AS TaxiOut) FROM ontime_rows"

COMPLETE_CASE_FILTER_SQL = f"WITH {CLEANED_FLIGHTS_CTE} SELECT * FROM cleaned"

KEEP_NUMERIC_COLUMNS_SQL = f"""WITH {CLEANED_FLIGHTS_CTE}
SELECT Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime, ArrDelay,
       DepDelay, Distance, TaxiOut, TotalDepDelay, line_no, source_file FROM cleaned"""

ROUTE_KEY_SQL = "SELECT source_file, line_no, Origin, Dest, Origin || Dest AS Route FROM ontime_rows"

TOTAL_DEPARTURE_DELAY_SQL = """SELECT source_file, line_no, DepDelay, TaxiOut,
  DepDelay + coalesce(TaxiOut, 0) AS TotalDepDelay FROM ontime_rows"""

WEEKDAY_FLAG_SQL = f"""SELECT source_file, line_no, DayOfWeek, {_WEEKEND} AS Weekend,
  CASE WHEN DayOfWeek < 4 THEN 1 ELSE 0 END AS Week FROM ontime_rows"""

PREVIEW_ROWS_SQL = f"WITH {CLEANED_FLIGHTS_CTE} SELECT * FROM cleaned ORDER BY source_file, line_no LIMIT 10"

DEPARTURE_PERIOD_SQL = f"""WITH {CLEANED_FLIGHTS_CTE}
SELECT source_file, line_no, CRSDepTime, {_PERIOD} AS DepTimePeriod FROM cleaned"""

WEEK_OF_MONTH_SQL = f"""WITH {CLEANED_FLIGHTS_CTE}
SELECT source_file, line_no, DayofMonth, {_MONTH_WEEK} AS MonthWeek FROM cleaned"""

PART_OF_WEEK_SQL = f"""WITH {CLEANED_FLIGHTS_CTE}
SELECT source_file, line_no, DayOfWeek, {_WEEKEND} AS Weekend FROM cleaned"""

CATEGORY_FREQUENCY_INDEX_SQL = f"""WITH {CLEANED_FLIGHTS_CTE},
entries AS (
  SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS value FROM cleaned
  UNION ALL SELECT 'Origin', Origin FROM cleaned
  UNION ALL SELECT 'Dest', Dest FROM cleaned
  UNION ALL SELECT 'Route', Route FROM cleaned
),
counts AS (SELECT column_name, value, count(*) AS flights FROM entries GROUP BY ALL)
SELECT column_name, value,
  (row_number() OVER (PARTITION BY column_name ORDER BY flights DESC, value) - 1)::DOUBLE AS index,
  flights
FROM counts"""

_FEATURES_CTE = f"""{CLEANED_FLIGHTS_CTE},
featured AS (
  SELECT *, {_PERIOD} AS DepTimePeriod FROM cleaned
)"""

ASSEMBLE_FEATURE_VECTOR_SQL = f"""WITH {_FEATURES_CTE}
SELECT source_file, line_no,
  [DepTime::DOUBLE, CRSDepTime::DOUBLE, CRSArrTime::DOUBLE, TotalDepDelay::DOUBLE, DepTimePeriod]
    AS features
FROM featured"""

FEATURE_SCALE_FACTORS_SQL = f"""WITH {_FEATURES_CTE}
SELECT 0 AS position, 'DepTime' AS feature, avg(DepTime) AS mean, stddev_samp(DepTime) AS std FROM featured
UNION ALL SELECT 1, 'CRSDepTime', avg(CRSDepTime), stddev_samp(CRSDepTime) FROM featured
UNION ALL SELECT 2, 'CRSArrTime', avg(CRSArrTime), stddev_samp(CRSArrTime) FROM featured
UNION ALL SELECT 3, 'TotalDepDelay', avg(TotalDepDelay), stddev_samp(TotalDepDelay) FROM featured
UNION ALL SELECT 4, 'DepTimePeriod', avg(DepTimePeriod), stddev_samp(DepTimePeriod) FROM featured"""


def _scaled(column: str, over: str) -> str:
    sd = f"stddev_samp({column}) OVER ({over})"
    return f"CASE WHEN coalesce({sd}, 0) = 0 THEN 0.0 ELSE {column} / {sd} END"


SCALE_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT source_file, line_no,
  [{_scaled('DepTime', '')}, {_scaled('CRSDepTime', '')}, {_scaled('CRSArrTime', '')},
   {_scaled('TotalDepDelay', '')}, {_scaled('DepTimePeriod', '')}] AS features_scaled
FROM featured"""

CLEANING_ROW_COUNTS_SQL = f"""WITH {CLEANED_FLIGHTS_CTE}
SELECT 'input' AS stage, count(*) AS flights FROM ontime_rows
UNION ALL SELECT 'operated', count(*) FROM ontime_rows WHERE Cancelled = 0
UNION ALL SELECT 'complete', count(*) FROM cleaned"""

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    + (
        f"count(*) FILTER (WHERE \"{c}\" = 'NA') AS na_text_rows"
        if c in _HISTORY_TEXT
        else "0::BIGINT AS na_text_rows"
    )
    + " FROM ontime_rows"
    for i, c in enumerate(_HISTORY_COLUMNS)
)

REPEATED_FLIGHT_ROWS_SQL = (
    "SELECT source_file, line_no, count(*) AS copies FROM ontime_rows GROUP BY "
    + ", ".join(f'"{c}"' for c in _HISTORY_COLUMNS)
    + " HAVING count(*) >= 2"
)

_QUALITY = """count(*) AS flights,
  CASE WHEN var_pop(ArrDelay) * count(*) > 0
       THEN 1 - sum((ArrDelay - DepDelay) * (ArrDelay - DepDelay)) / (var_pop(ArrDelay) * count(*)) END AS r2,
  sqrt(sum((ArrDelay - DepDelay) * (ArrDelay - DepDelay)) / count(*)) AS rmse"""

BASELINE_DELAY_METRICS_SQL = f"WITH {CLEANED_FLIGHTS_CTE} SELECT {_QUALITY} FROM cleaned"

BASELINE_ERROR_BY_CARRIER_SQL = (
    f"WITH {CLEANED_FLIGHTS_CTE} SELECT UniqueCarrier, {_QUALITY} FROM cleaned GROUP BY UniqueCarrier"
)

DEPARTURE_DELAY_SLOPE_SQL = f"""WITH {CLEANED_FLIGHTS_CTE},
m AS (
  SELECT count(*) AS n, avg(TotalDepDelay) AS mx, avg(ArrDelay) AS my,
         var_pop(TotalDepDelay) AS vx, var_pop(ArrDelay) AS vy,
         covar_pop(TotalDepDelay, ArrDelay) AS cxy
  FROM cleaned
)
SELECT n AS flights,
  CASE WHEN vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
  CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2,
  CASE WHEN vx > 0 THEN sqrt(greatest(0, vy - cxy * cxy / vx)) END AS rmse
FROM m"""

LINEITEM_CATEGORY_INDEX_SQL = """WITH entries AS (
  SELECT 'l_returnflag' AS column_name, l_returnflag AS value FROM lineitem
  UNION ALL SELECT 'l_linestatus', l_linestatus FROM lineitem
),
counts AS (
  SELECT column_name, value, count(*) AS rows_with_value FROM entries
  WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value,
  (row_number() OVER (PARTITION BY column_name ORDER BY rows_with_value DESC, value) - 1)::DOUBLE
    AS index,
  rows_with_value
FROM counts"""

_LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

_COMPLETE_LINEITEMS_CTE = "complete AS (SELECT * FROM lineitem WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in _LINEITEM_MEASURES
) + ")"


def _corr_entry(a: str, b: str) -> str:
    if a == b:
        value = f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END"
    else:
        value = (
            f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"
        )
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM complete"


LINEITEM_CORRELATION_MATRIX_SQL = f"WITH {_COMPLETE_LINEITEMS_CTE}\n" + "\nUNION ALL ".join(
    _corr_entry(a, b) for a in _LINEITEM_MEASURES for b in _LINEITEM_MEASURES
)

LINEITEM_SCALED_PRICES_SQL = f"""WITH {_COMPLETE_LINEITEMS_CTE}
SELECT l_orderkey, l_linenumber,
  [{', '.join(_scaled(c, '') for c in _LINEITEM_MEASURES)}] AS scaled
FROM complete"""
