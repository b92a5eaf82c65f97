"""Independent DuckDB SQL for the profiling reports over the raw flight extract."""

from __future__ import annotations

from apron.operators.intervals_sql import GROUND_TIME_SQL
from apron.operators.mastering_sql import SILVER_CTE
from apron.schema import FLIGHT_COLUMNS, FLIGHT_KEY

_KEY = ", ".join(FLIGHT_KEY)
_ALL = ", ".join(name for name, _ in FLIGHT_COLUMNS)
_FILLED = ", ".join(
    "coalesce(TAIL_NUMBER, 'UNKNOWN') AS TAIL_NUMBER" if name == "TAIL_NUMBER" else name
    for name, _ in FLIGHT_COLUMNS
)
_BLANK_TAIL = "(TAIL_NUMBER IS NULL OR trim(CAST(TAIL_NUMBER AS VARCHAR)) = '')"

# Raw rows per flight date.
ROWS_PER_DAY_SQL = """
SELECT make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE, CAST(count(*) AS BIGINT) AS ROW_COUNT
FROM flight_history GROUP BY 1
"""

# Span and spread of the daily volume.
DAILY_VOLUME_SUMMARY_SQL = f"""
SELECT min(FLIGHT_DATE) AS FIRST_DAY, max(FLIGHT_DATE) AS LAST_DAY,
       CAST(min(ROW_COUNT) AS BIGINT) AS MIN_ROWS, CAST(avg(ROW_COUNT) AS DOUBLE) AS AVG_ROWS,
       CAST(max(ROW_COUNT) AS BIGINT) AS MAX_ROWS
FROM ({ROWS_PER_DAY_SQL})
"""

# Rows per status pair, for all rows and for blank-tail rows.
STATUS_BREAKDOWN_SQL = f"""
SELECT 'ALL' AS SCOPE, CANCELLED, DIVERTED, CAST(count(*) AS BIGINT) AS ROW_COUNT
FROM flight_history GROUP BY ALL
UNION ALL
SELECT 'BLANK_TAIL' AS SCOPE, CANCELLED, DIVERTED, CAST(count(*) AS BIGINT) AS ROW_COUNT
FROM flight_history WHERE {_BLANK_TAIL} GROUP BY ALL
"""

# Missing recorded times per status pair.
MISSING_TIMES_BY_STATUS_SQL = """
SELECT CANCELLED, DIVERTED, CAST(count(*) AS BIGINT) AS ROW_COUNT,
       CAST(count(*) FILTER (WHERE DEPARTURE_TIME IS NULL) AS BIGINT) AS NULL_DEPARTURE,
       CAST(count(*) FILTER (WHERE ARRIVAL_TIME IS NULL) AS BIGINT) AS NULL_ARRIVAL,
       CAST(count(*) FILTER (WHERE ELAPSED_TIME IS NULL) AS BIGINT) AS NULL_ELAPSED
FROM flight_history GROUP BY ALL
"""

# Blank values per business-key column.
BLANK_COUNTS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS COLUMN_NAME, CAST(count(*) FILTER (WHERE {c} IS NULL OR trim(CAST({c} AS VARCHAR)) = '') AS BIGINT) AS BLANK_COUNT FROM flight_history"
    for c in FLIGHT_KEY
)

# Keys held by two or more raw rows.
DUPLICATE_BUSINESS_KEYS_SQL = f"""
SELECT {_KEY}, CAST(count(*) AS BIGINT) AS ROW_COUNT
FROM (SELECT {_FILLED} FROM flight_history)
GROUP BY ALL HAVING count(*) > 1
"""

# Raw rows behind repeated keys, tail filled.
DUPLICATE_KEY_ROWS_SQL = f"""
WITH filled AS (SELECT {_FILLED} FROM flight_history),
keys AS (SELECT {_KEY} FROM filled GROUP BY ALL HAVING count(*) > 1)
SELECT filled.* FROM filled SEMI JOIN keys USING ({_KEY})
"""

# The first 50 duplicate rows in full column order.
DUPLICATE_ROWS_SAMPLE_SQL = f"""
SELECT * FROM ({DUPLICATE_KEY_ROWS_SQL})
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in list(FLIGHT_KEY) + [n for n, _ in FLIGHT_COLUMNS if n not in FLIGHT_KEY])}
LIMIT 50
"""

# Exact copies against conflicting records among repeated keys.
DUPLICATE_KIND_COUNTS_SQL = f"""
WITH dup AS ({DUPLICATE_KEY_ROWS_SQL}),
per_key AS (
    SELECT {_KEY}, count(*) AS n, count(DISTINCT ({_ALL})) AS d
    FROM dup GROUP BY ALL
)
SELECT CAST(count(*) AS BIGINT) AS DUPLICATE_KEYS,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS DUPLICATE_ROWS,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS DISTINCT_ROWS,
       CAST(count(*) FILTER (WHERE d = 1) AS BIGINT) AS EXACT_KEYS,
       CAST(count(*) FILTER (WHERE d > 1) AS BIGINT) AS CONFLICTING_KEYS
FROM per_key
"""

# One-row profile of the raw extract.
SOURCE_PROFILE_SUMMARY_SQL = f"""
WITH days AS ({ROWS_PER_DAY_SQL}),
keyed AS (
    SELECT {_KEY}, count(*) AS n, count(DISTINCT ({_ALL.replace("TAIL_NUMBER", "RAW_TAIL")})) AS d
    FROM (SELECT *, TAIL_NUMBER AS RAW_TAIL, coalesce(TAIL_NUMBER, 'UNKNOWN') AS TAIL_NUMBER
          FROM (SELECT * EXCLUDE (TAIL_NUMBER), TAIL_NUMBER FROM flight_history))
    GROUP BY ALL
)
SELECT (SELECT CAST(sum(ROW_COUNT) AS BIGINT) FROM days) AS ROWS,
       (SELECT CAST(count(*) AS BIGINT) FROM days) AS DISTINCT_DAYS,
       (SELECT min(FLIGHT_DATE) FROM days) AS FIRST_DAY,
       (SELECT max(FLIGHT_DATE) FROM days) AS LAST_DAY,
       (SELECT CAST(min(ROW_COUNT) AS BIGINT) FROM days) AS MIN_ROWS,
       (SELECT CAST(avg(ROW_COUNT) AS DOUBLE) FROM days) AS AVG_ROWS,
       (SELECT CAST(max(ROW_COUNT) AS BIGINT) FROM days) AS MAX_ROWS,
       (SELECT CAST(count(*) AS BIGINT) FROM flight_history WHERE {_BLANK_TAIL}) AS BLANK_TAIL_ROWS,
       (SELECT CAST(count(*) AS BIGINT) FROM keyed WHERE n > 1) AS DUPLICATE_KEYS,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM keyed WHERE n > 1) AS DUPLICATE_KEY_ROWS,
       (SELECT CAST(coalesce(sum(d), 0) AS BIGINT) FROM keyed WHERE n > 1) AS DISTINCT_DUPLICATE_ROWS
"""

# Row counts of every layer of a full refresh.
LAYER_ROW_COUNTS_SQL = f"""
WITH {SILVER_CTE}
SELECT 'BRONZE' AS LAYER, CAST(count(*) AS BIGINT) AS ROWS FROM flight_history
UNION ALL SELECT 'SILVER', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'REJECTED', CAST(count(*) AS BIGINT) FROM ranked WHERE ROW_RANK > 1
UNION ALL SELECT 'USED', CAST(count(*) AS BIGINT) FROM silver
    WHERE DEPARTURE_DELAY IS NOT NULL AND ELAPSED_TIME IS NOT NULL
UNION ALL SELECT 'GOLD', CAST(count(*) AS BIGINT) FROM ({GROUND_TIME_SQL})
"""

# Codes used by flights that the carrier and airport lists lack.
UNKNOWN_CODE_COUNTS_SQL = """
WITH used AS (
    SELECT 'AIRLINE' AS CODE_KIND, CAST(AIRLINE AS VARCHAR) AS CODE, make_date(YEAR, MONTH, DAY) AS d FROM flight_history
    UNION ALL
    SELECT 'ORIGIN_AIRPORT', CAST(ORIGIN_AIRPORT AS VARCHAR), make_date(YEAR, MONTH, DAY) FROM flight_history
    UNION ALL
    SELECT 'DESTINATION_AIRPORT', CAST(DESTINATION_AIRPORT AS VARCHAR), make_date(YEAR, MONTH, DAY) FROM flight_history
)
SELECT CODE_KIND, CODE, CAST(count(*) AS BIGINT) AS ROWS, min(d) AS FIRST_DATE, max(d) AS LAST_DATE
FROM used
WHERE CODE IS NOT NULL
  AND NOT (CODE_KIND = 'AIRLINE' AND CODE IN (SELECT IATA_CODE FROM carriers))
  AND NOT (CODE_KIND <> 'AIRLINE' AND CODE IN (SELECT IATA_CODE FROM airports))
GROUP BY CODE_KIND, CODE
"""
