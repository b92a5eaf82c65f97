"""Independent DuckDB SQL for preparation and mastering of the flight extract.

Independent formulations of what the Spark operators compute, used by the
tests as an oracle over the same Parquet tables, registered as views under
their table names. ``SILVER_CTE`` is shared by the interval and profiling
oracles: it prepares ``flight_history`` and ranks it within the business key.
"""

from __future__ import annotations

from apron.defaults import HISTORY_LOAD_TIME, delivered_name
from apron.schema import FLIGHT_COLUMNS, FLIGHT_KEY, REQUIRED_FLIGHT_COLUMNS

_KEY = ", ".join(FLIGHT_KEY)
_TIE_BREAK = ", ".join(
    f"{name} ASC NULLS FIRST"
    for name, _ in FLIGHT_COLUMNS
    if name not in FLIGHT_KEY and name not in ("CANCELLED", "ORIGIN_AIRPORT")
)


def _clock(column: str) -> str:
    return f"CAST((({column} - {column} % 100) // 100 * 60 + {column} % 100) % 1440 AS INTEGER)"


_LOAD_TIME = HISTORY_LOAD_TIME.strftime("%Y-%m-%d %H:%M:%S")

# History rows as landed in Bronze with the default lineage.
BRONZE_FLIGHTS_SQL = f"""
SELECT *, CAST('{_LOAD_TIME}' AS TIMESTAMP) AS INGESTED_AT,
       '{delivered_name("flight_history")}' AS SOURCE
FROM flight_history
"""

# The lookup lists as landed in Bronze.
BRONZE_CARRIERS_SQL = f"""
SELECT *, CAST('{_LOAD_TIME}' AS TIMESTAMP) AS INGESTED_AT, '{delivered_name("carriers")}' AS SOURCE
FROM carriers
"""
BRONZE_AIRPORTS_SQL = f"""
SELECT *, CAST('{_LOAD_TIME}' AS TIMESTAMP) AS INGESTED_AT, '{delivered_name("airports")}' AS SOURCE
FROM airports
"""

# Prepared and ranked Bronze rows; rank 1 is the Silver row of each key.
SILVER_CTE = f"""
bronze AS ({BRONZE_FLIGHTS_SQL}),
prepared AS (
    SELECT * REPLACE (coalesce(TAIL_NUMBER, 'UNKNOWN') AS TAIL_NUMBER),
           make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE,
           {_clock('SCHEDULED_DEPARTURE')} AS SCHEDULED_DEPARTURE_MINUTE,
           {_clock('DEPARTURE_TIME')} AS DEPARTURE_MINUTE,
           {_clock('ARRIVAL_TIME')} AS ARRIVAL_MINUTE
    FROM bronze
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY {_KEY}
        ORDER BY CANCELLED ASC NULLS FIRST, ORIGIN_AIRPORT ASC NULLS FIRST, {_TIE_BREAK}
    ) AS INTEGER) AS ROW_RANK
    FROM prepared
),
silver AS (
    SELECT * EXCLUDE (ROW_RANK) FROM ranked WHERE ROW_RANK = 1
)
"""

# The three clocks of every raw row in minutes after midnight.
CLOCK_MINUTES_SQL = f"""
SELECT {_KEY},
       {_clock('SCHEDULED_DEPARTURE')} AS SCHEDULED_DEPARTURE_MINUTE,
       {_clock('DEPARTURE_TIME')} AS DEPARTURE_MINUTE,
       {_clock('ARRIVAL_TIME')} AS ARRIVAL_MINUTE
FROM flight_history
"""

# Raw rows prepared for mastering.
PREPARED_FLIGHTS_SQL = f"WITH {SILVER_CTE} SELECT * EXCLUDE (INGESTED_AT, SOURCE) FROM prepared"

# Bronze rows ranked within their key.
DEDUP_RANKED_FLIGHTS_SQL = f"WITH {SILVER_CTE} SELECT * FROM ranked"

# Silver rows of the historical extract.
SILVER_ROWS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

# Rows losing deduplication, with their rank.
REJECTED_ROWS_SQL = f"""
WITH {SILVER_CTE}
SELECT *, 'DUPLICATE_BUSINESS_KEY' AS REJECT_REASON FROM ranked WHERE ROW_RANK > 1
"""

# Blank key values and repeated keys among the Silver rows.
KEY_GATE_SQL = f"""
WITH {SILVER_CTE},
per_key AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE {' OR '.join(f"{c} IS NULL OR trim(CAST({c} AS VARCHAR)) = ''" for c in FLIGHT_KEY)}) AS blank
    FROM silver GROUP BY {_KEY}
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS ROWS,
       CAST(coalesce(sum(blank), 0) AS BIGINT) AS BLANK_KEY_ROWS,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS REPEATED_KEYS,
       coalesce(sum(blank), 0) = 0 AND count(*) FILTER (WHERE n > 1) = 0 AS PASSED
FROM per_key
"""

# Least and greatest flight date of Silver.
SILVER_DATE_BOUNDS_SQL = f"""
WITH {SILVER_CTE}
SELECT min(FLIGHT_DATE) AS FIRST_DATE, max(FLIGHT_DATE) AS LAST_DATE FROM silver
"""

# Per date: landed rows against mastered plus rejected rows.
SILVER_BRONZE_RECONCILIATION_SQL = f"""
WITH {SILVER_CTE}
SELECT FLIGHT_DATE,
       CAST(count(*) AS BIGINT) AS BRONZE_ROWS,
       CAST(count(*) FILTER (WHERE ROW_RANK = 1) AS BIGINT) AS SILVER_ROWS,
       CAST(count(*) FILTER (WHERE ROW_RANK > 1) AS BIGINT) AS REJECTED_ROWS,
       true AS BALANCED
FROM ranked GROUP BY FLIGHT_DATE
"""

# Required columns the historical extract lacks, with their place in the list.
REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT name AS COLUMN_NAME, CAST(pos AS INTEGER) AS POSITION FROM (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(REQUIRED_FLIGHT_COLUMNS, start=1))
    + ") AS required(name, pos) "
    + "WHERE name NOT IN (SELECT column_name FROM (DESCRIBE flight_history))"
)
