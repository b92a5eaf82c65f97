"""Independent DuckDB SQL for the daily update, stated without replaying.

Merges never delete and the feed always wins, and a run's checks depend only
on its own feed and the band from the initial Silver. So after any sequence of
runs, Silver holds, for every key, the version from the latest passing run
that has the key, or else the historical row. These queries state that
directly - no run-by-run loop - as an oracle for the incremental jobs.
"""

from __future__ import annotations

from apron.operators.feeds_sql import RUNS_CTE
from apron.operators.intervals_sql import ground_time_sql
from apron.operators.mastering_sql import SILVER_CTE
from apron.schema import FLIGHT_COLUMNS, FLIGHT_KEY

_KEY = ", ".join(FLIGHT_KEY)
_SILVER_COLUMNS = ", ".join(
    [name for name, _ in FLIGHT_COLUMNS]
    + ["INGESTED_AT", "SOURCE", "FLIGHT_DATE", "SCHEDULED_DEPARTURE_MINUTE", "DEPARTURE_MINUTE", "ARRIVAL_MINUTE"]
)
_ANY_BLANK = " OR ".join(f"{c} IS NULL OR trim(CAST({c} AS VARCHAR)) = ''" for c in FLIGHT_KEY)


def _checks_ctes(max_runs: int | None) -> str:
    limit = "" if max_runs is None else f"WHERE run_no <= {max_runs}"
    return f"""
{SILVER_CTE}, {RUNS_CTE},
band AS (SELECT count(*) / count(DISTINCT FLIGHT_DATE) AS mean FROM silver),
run_list AS (
    SELECT RUN_DATE FROM (
        SELECT RUN_DATE, row_number() OVER (ORDER BY RUN_DATE) AS run_no
        FROM (SELECT DISTINCT RUN_DATE FROM feed_prepared))
    {limit}
),
per_date AS (
    SELECT RUN_DATE, FLIGHT_DATE, count(*) AS n,
           count(*) FILTER (WHERE {_ANY_BLANK}) AS blank
    FROM feed_kept GROUP BY ALL
),
checks AS (
    SELECT p.RUN_DATE,
           sum(p.blank) > 0 AS key_failed,
           NOT (count(*) FILTER (WHERE p.FLIGHT_DATE BETWEEN p.RUN_DATE - 10 AND p.RUN_DATE - 1) = 10
                AND count(*) FILTER (WHERE p.FLIGHT_DATE IS NOT NULL
                                       AND NOT p.FLIGHT_DATE BETWEEN p.RUN_DATE - 10 AND p.RUN_DATE - 1) = 0)
               AS calendar_failed,
           bool_or(p.n < 0.5 * b.mean OR p.n > 1.25 * b.mean) AS volume_failed
    FROM per_date p, band b
    WHERE p.RUN_DATE IN (SELECT RUN_DATE FROM run_list)
    GROUP BY p.RUN_DATE, b.mean
),
passing AS (
    SELECT RUN_DATE FROM checks WHERE NOT (key_failed OR calendar_failed OR volume_failed)
)"""


def replayed_silver_ctes(max_runs: int | None = None, checked: bool = True) -> str:
    """CTEs ending in ``silver_final``: Silver after the first ``max_runs`` runs (all when None).

    With ``checked`` False every run is merged, as a plain merge without the
    calendar and volume checks would.
    """
    merged_runs = "passing" if checked else "run_list"
    return f"""
{_checks_ctes(max_runs)},
versions AS (
    SELECT *, DATE '1900-01-01' AS version FROM silver
    UNION ALL BY NAME
    SELECT * EXCLUDE (RUN_DATE), RUN_DATE AS version FROM feed_kept
    WHERE RUN_DATE IN (SELECT RUN_DATE FROM {merged_runs})
),
silver_final AS (
    SELECT {_SILVER_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rn FROM versions)
    WHERE rn = 1
)"""


# Silver after every landed run.
REPLAYED_SILVER_SQL = f"WITH {replayed_silver_ctes()} SELECT * FROM silver_final"

# Silver after the first run only, with its checks.
FIRST_RUN_SILVER_SQL = f"WITH {replayed_silver_ctes(1)} SELECT * FROM silver_final"

# Silver after merging the first run's feed without the calendar and volume checks.
FIRST_RUN_MERGED_SILVER_SQL = f"WITH {replayed_silver_ctes(1, checked=False)} SELECT * FROM silver_final"

# Gold over the Silver left by every landed run.
REPLAYED_GOLD_SQL = ground_time_sql(replayed_silver_ctes(), "silver_final")

# Gold over the Silver left by merging the first run.
FIRST_RUN_GOLD_SQL = ground_time_sql(replayed_silver_ctes(1, checked=False), "silver_final")

# The run log: one row per run date with its outcome.
RUN_LOG_ENTRIES_SQL = f"""
WITH {_checks_ctes(None)},
landed AS (
    SELECT RUN_DATE, list_sort(list(DISTINCT SOURCE)) AS FEED_FILES, CAST(count(*) AS BIGINT) AS FEED_ROWS
    FROM feed_prepared GROUP BY RUN_DATE
),
kept AS (
    SELECT RUN_DATE, min(FLIGHT_DATE) AS FIRST_DAY, max(FLIGHT_DATE) AS LAST_DAY, count(*) AS n
    FROM feed_kept GROUP BY RUN_DATE
)
SELECT c.RUN_DATE, l.FEED_FILES, k.FIRST_DAY, k.LAST_DAY, l.FEED_ROWS,
       CAST(CASE WHEN c.key_failed OR c.calendar_failed OR c.volume_failed THEN 0 ELSE k.n END AS BIGINT)
           AS MERGED_ROWS,
       CASE WHEN c.key_failed OR c.calendar_failed OR c.volume_failed THEN 'FAILED' ELSE 'SUCCEEDED' END
           AS STATUS,
       list_filter([CASE WHEN c.key_failed THEN 'KEY' END,
                    CASE WHEN c.calendar_failed THEN 'CALENDAR' END,
                    CASE WHEN c.volume_failed THEN 'VOLUME' END], lambda x: x IS NOT NULL) AS FAILED_CHECKS
FROM checks c JOIN landed l USING (RUN_DATE) JOIN kept k USING (RUN_DATE)
"""

# Key gate over the replayed Silver.
MERGED_KEY_CHECK_SQL = f"""
WITH {replayed_silver_ctes()},
per_key AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE {_ANY_BLANK}) AS blank FROM silver_final GROUP BY {_KEY}
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS ROWS,
       CAST(coalesce(sum(blank), 0) AS BIGINT) AS BLANK_KEY_ROWS,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS REPEATED_KEYS,
       coalesce(sum(blank), 0) = 0 AND count(*) FILTER (WHERE n > 1) = 0 AS PASSED
FROM per_key
"""

# Flights standing in the replayed Silver under more than one tail.
STALE_KEY_VARIANTS_SQL = f"""
WITH {replayed_silver_ctes()}
SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE,
       list_sort(list(DISTINCT TAIL_NUMBER)) AS TAILS, CAST(count(*) AS BIGINT) AS ROWS
FROM silver_final GROUP BY ALL HAVING count(*) > 1
"""

# Every landed feed row, deduplicated across runs, upserted into the historical Silver.
KEYED_UPSERT_SQL = f"""
WITH {SILVER_CTE}, {RUNS_CTE},
all_feed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY}
            ORDER BY INGESTED_AT DESC, ROW_RANK ASC) AS rn
        FROM feed_ranked)
    WHERE rn = 1
),
versions AS (
    SELECT *, 0 AS version FROM silver
    UNION ALL BY NAME
    SELECT * EXCLUDE (RUN_DATE, ROW_RANK), 1 AS version FROM all_feed
)
SELECT {_SILVER_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY version DESC) AS rn FROM versions)
WHERE rn = 1
"""
