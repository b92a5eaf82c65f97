"""Independent DuckDB SQL for the daily-feed checks.

A run is every ``flight_feeds`` row received on one UTC date; its rows are
prepared and ranked like Silver within the run. The single-run reports use the
earliest run against the Silver of the historical extract.
"""

from __future__ import annotations

from apron.operators.mastering_sql import SILVER_CTE, _clock
from apron.schema import FLIGHT_COLUMNS, FLIGHT_KEY

_KEY = ", ".join(FLIGHT_KEY)
_TIE_BREAK = ", ".join(
    f"{name} ASC NULLS FIRST"
    for name, _ in FLIGHT_COLUMNS
    if name not in FLIGHT_KEY and name not in ("CANCELLED", "ORIGIN_AIRPORT")
)
_ANY_BLANK = " OR ".join(f"{c} IS NULL OR trim(CAST({c} AS VARCHAR)) = ''" for c in FLIGHT_KEY)

RUNS_CTE = f"""
feed_prepared AS (
    SELECT * EXCLUDE (FEED_FILE, RECEIVED_AT, TAIL_NUMBER),
           coalesce(TAIL_NUMBER, 'UNKNOWN') AS TAIL_NUMBER,
           RECEIVED_AT AS INGESTED_AT, FEED_FILE AS SOURCE,
           CAST(timezone('UTC', RECEIVED_AT) AS DATE) AS RUN_DATE,
           make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE,
           {_clock('SCHEDULED_DEPARTURE')} AS SCHEDULED_DEPARTURE_MINUTE,
           {_clock('DEPARTURE_TIME')} AS DEPARTURE_MINUTE,
           {_clock('ARRIVAL_TIME')} AS ARRIVAL_MINUTE
    FROM flight_feeds
),
feed_ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY RUN_DATE, {_KEY}
        ORDER BY INGESTED_AT DESC NULLS FIRST, CANCELLED ASC NULLS FIRST,
                 ORIGIN_AIRPORT ASC NULLS FIRST, {_TIE_BREAK}, SOURCE ASC NULLS FIRST
    ) AS INTEGER) AS ROW_RANK
    FROM feed_prepared
),
feed_kept AS (SELECT * EXCLUDE (ROW_RANK) FROM feed_ranked WHERE ROW_RANK = 1)
"""

# Per run: distinct flight dates against the ten-day window.
FEED_CALENDAR_CHECK_SQL = f"""
WITH {RUNS_CTE},
dates AS (SELECT DISTINCT RUN_DATE, FLIGHT_DATE FROM feed_kept),
per_run AS (
    SELECT RUN_DATE, CAST(count(FLIGHT_DATE) AS BIGINT) AS FEED_DAYS,
           min(FLIGHT_DATE) AS FIRST_DAY, max(FLIGHT_DATE) AS LAST_DAY,
           count(*) FILTER (WHERE FLIGHT_DATE BETWEEN RUN_DATE - 10 AND RUN_DATE - 1) AS inside,
           CAST(count(*) FILTER (WHERE NOT FLIGHT_DATE BETWEEN RUN_DATE - 10 AND RUN_DATE - 1) AS BIGINT) AS EXTRA_DAYS
    FROM dates GROUP BY RUN_DATE
)
SELECT RUN_DATE, FEED_DAYS, FIRST_DAY, LAST_DAY, CAST(10 - inside AS BIGINT) AS MISSING_DAYS,
       EXTRA_DAYS, inside = 10 AND EXTRA_DAYS = 0 AS PASSED
FROM per_run
"""

# Per run: rows, repeated keys, kept keys and blank-key rows.
FEED_KEY_CHECK_SQL = f"""
WITH {RUNS_CTE},
per_key AS (
    SELECT RUN_DATE, count(*) AS n, max(CASE WHEN {_ANY_BLANK} THEN 1 ELSE 0 END) AS blank
    FROM feed_prepared GROUP BY RUN_DATE, {_KEY}
)
SELECT RUN_DATE, CAST(sum(n) AS BIGINT) AS ROWS,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS DUPLICATE_KEYS,
       CAST(count(*) AS BIGINT) AS KEPT_ROWS,
       CAST(sum(blank) AS BIGINT) AS BLANK_KEY_ROWS,
       sum(blank) = 0 AS PASSED
FROM per_key GROUP BY RUN_DATE
"""

# Deduplicated feed rows outside their run's window.
FEED_OUT_OF_WINDOW_ROWS_SQL = f"""
WITH {RUNS_CTE}
SELECT RUN_DATE, {_KEY}, FLIGHT_DATE, SOURCE
FROM feed_kept
WHERE NOT FLIGHT_DATE BETWEEN RUN_DATE - 10 AND RUN_DATE - 1
"""

# Dates between the first and last run with no feed.
MISSED_RUN_DAYS_SQL = """
WITH runs AS (SELECT DISTINCT CAST(timezone('UTC', RECEIVED_AT) AS DATE) AS d FROM flight_feeds),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM runs)
SELECT CAST(g.generate_series AS DATE) AS MISSED_DATE
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g
WHERE CAST(g.generate_series AS DATE) NOT IN (SELECT d FROM runs)
"""

# Per run and date: deduplicated rows against 0.5 and 1.25 times Silver's mean rows per date.
FEED_VOLUME_CHECK_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE},
band AS (SELECT count(*) / count(DISTINCT FLIGHT_DATE) AS mean FROM silver)
SELECT RUN_DATE, FLIGHT_DATE, CAST(count(*) AS BIGINT) AS ROWS,
       count(*) BETWEEN 0.5 * any_value(band.mean) AND 1.25 * any_value(band.mean) AS IN_BAND
FROM feed_kept, band GROUP BY RUN_DATE, FLIGHT_DATE
"""

_FIRST_RUN = f"""
first_run AS (SELECT min(RUN_DATE) AS d FROM feed_prepared),
run_feed AS (SELECT k.* FROM feed_kept k, first_run WHERE k.RUN_DATE = first_run.d)
"""

# Target rows on the first run's dates whose key its feed lacks.
FEED_MISSING_KEYS_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE}, {_FIRST_RUN}
SELECT {_KEY}, FLIGHT_DATE, CANCELLED FROM silver s
WHERE FLIGHT_DATE IN (SELECT FLIGHT_DATE FROM run_feed)
  AND NOT EXISTS (
      SELECT 1 FROM run_feed f WHERE {" AND ".join(f"f.{c} = s.{c}" for c in FLIGHT_KEY)})
"""

_COMPARED = [n for n, _ in FLIGHT_COLUMNS if n not in FLIGHT_KEY] + [
    "FLIGHT_DATE",
    "SCHEDULED_DEPARTURE_MINUTE",
    "DEPARTURE_MINUTE",
    "ARRIVAL_MINUTE",
]
_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM f.{c}" for c in _COMPARED)

# Correction window of the first run: rows, replaced rows, changed rows.
CORRECTION_CHANGE_CHECK_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE}, {_FIRST_RUN},
window_rows AS (
    SELECT s.*, f.FLIGHT_NUMBER IS NOT NULL AS replaced,
           f.FLIGHT_NUMBER IS NOT NULL AND ({_DIFFERS}) AS changed
    FROM silver s
    JOIN first_run ON true
    LEFT JOIN run_feed f ON {" AND ".join(f"f.{c} = s.{c}" for c in FLIGHT_KEY)}
    WHERE s.FLIGHT_DATE BETWEEN first_run.d - 7 AND first_run.d - 1
)
SELECT (SELECT d FROM first_run) AS RUN_DATE,
       CAST(count(*) AS BIGINT) AS WINDOW_ROWS,
       CAST(count(*) FILTER (WHERE replaced) AS BIGINT) AS REPLACED_ROWS,
       CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS CHANGED_ROWS,
       count(*) FILTER (WHERE changed) > 0 AND count(*) FILTER (WHERE changed) < count(*) AS PASSED
FROM window_rows
"""

# Rows per feed date before and after merging the first run (1% tolerated growth).
MERGE_GROWTH_CHECK_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE}, {_FIRST_RUN},
merged AS (
    SELECT FLIGHT_DATE FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM run_feed f WHERE {" AND ".join(f"f.{c} = s.{c}" for c in FLIGHT_KEY)})
    UNION ALL SELECT FLIGHT_DATE FROM run_feed
),
before AS (SELECT FLIGHT_DATE, count(*) AS b FROM silver GROUP BY ALL),
after AS (SELECT FLIGHT_DATE, count(*) AS a FROM merged GROUP BY ALL)
SELECT FLIGHT_DATE, CAST(b AS BIGINT) AS ROWS_BEFORE, CAST(a AS BIGINT) AS ROWS_AFTER,
       CAST(a - b AS BIGINT) AS GROWTH, (a - b) > 0.01 * b AS FLAGGED
FROM before JOIN after USING (FLIGHT_DATE)
WHERE FLIGHT_DATE IN (SELECT FLIGHT_DATE FROM run_feed)
"""

_FLIGHT_SELECT = ", ".join(name for name, _ in FLIGHT_COLUMNS)

# Every feed row as landed in Bronze: flight columns plus lineage.
FEED_LANDED_ROWS_SQL = f"""
SELECT {_FLIGHT_SELECT}, RECEIVED_AT AS INGESTED_AT, FEED_FILE AS SOURCE FROM flight_feeds
"""

# The earliest run's rows as landed in Bronze.
FIRST_RUN_LANDED_ROWS_SQL = f"""
SELECT {_FLIGHT_SELECT}, RECEIVED_AT AS INGESTED_AT, FEED_FILE AS SOURCE FROM flight_feeds
WHERE CAST(timezone('UTC', RECEIVED_AT) AS DATE) =
      (SELECT min(CAST(timezone('UTC', RECEIVED_AT) AS DATE)) FROM flight_feeds)
"""

# Feed rows losing deduplication inside their own run.
FEED_DUPLICATE_QUARANTINE_SQL = f"""
WITH {RUNS_CTE}
SELECT {_FLIGHT_SELECT}, INGESTED_AT, SOURCE, FLIGHT_DATE, SCHEDULED_DEPARTURE_MINUTE,
       DEPARTURE_MINUTE, ARRIVAL_MINUTE, ROW_RANK, 'DUPLICATE_BUSINESS_KEY' AS REJECT_REASON, RUN_DATE
FROM feed_ranked WHERE ROW_RANK > 1
"""

_CHANGED = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _COMPARED)

# Target rows the first run corrects, with the names of the changed columns.
FEED_CORRECTION_ROWS_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE}, {_FIRST_RUN}
SELECT * FROM (
    SELECT {", ".join(f"s.{c}" for c in FLIGHT_KEY)}, s.FLIGHT_DATE,
           list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS CHANGED_COLUMNS
    FROM silver s JOIN run_feed f ON {" AND ".join(f"f.{c} = s.{c}" for c in FLIGHT_KEY)})
WHERE len(CHANGED_COLUMNS) > 0
"""
