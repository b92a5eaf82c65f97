"""Independent DuckDB SQL for the interval analytics over the flight extract.

Written the long way - a union per charged day, separate night pieces, a
left join for nights and a ranking window for the owner - so the oracle does
not share the single-pass plan of ``apron.operators.intervals``.
"""

from __future__ import annotations

from apron.operators.mastering_sql import SILVER_CTE



def pieces_ctes(silver_ctes: str, silver: str = "silver") -> str:
    """Interval, piece, aircraft-day and Gold CTEs over the CTE ``silver`` that ``silver_ctes`` defines."""
    return f"""
{silver_ctes},
intervals AS (
    SELECT FLIGHT_DATE, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, SCHEDULED_DEPARTURE,
           CAST(SCHEDULED_DEPARTURE_MINUTE + DEPARTURE_DELAY AS INTEGER) AS "START",
           CAST(SCHEDULED_DEPARTURE_MINUTE + DEPARTURE_DELAY + ELAPSED_TIME AS INTEGER) AS "END"
    FROM {silver}
    WHERE DEPARTURE_DELAY IS NOT NULL AND ELAPSED_TIME IS NOT NULL
),
bounds AS (SELECT min(FLIGHT_DATE) AS lo, max(FLIGHT_DATE) AS hi FROM {silver}),
day_pieces AS (
    SELECT *, FLIGHT_DATE - 1 AS CHARGED_DATE,
           greatest(least("END", 0) - greatest("START", -1440), 0) AS MINUTES FROM intervals
    UNION ALL
    SELECT *, FLIGHT_DATE AS CHARGED_DATE,
           greatest(least("END", 1440) - greatest("START", 0), 0) AS MINUTES FROM intervals
    UNION ALL
    SELECT *, FLIGHT_DATE + 1 AS CHARGED_DATE,
           greatest(least("END", 2880) - greatest("START", 1440), 0) AS MINUTES FROM intervals
),
night_pieces AS (
    SELECT *, FLIGHT_DATE AS CHARGED_DATE,
           greatest(least("END", 1860) - greatest("START", 1380), 0) AS MINUTES FROM intervals
    UNION ALL
    SELECT *, FLIGHT_DATE - 1 AS CHARGED_DATE,
           greatest(least("END", 420) - greatest("START", -60), 0) AS MINUTES FROM intervals
),
daily AS (
    SELECT CHARGED_DATE AS FLIGHT_DATE, TAIL_NUMBER, AIRLINE,
           CAST(sum(MINUTES) AS BIGINT) AS FLIGHT_MINUTES
    FROM day_pieces, bounds
    WHERE MINUTES > 0 AND CHARGED_DATE BETWEEN bounds.lo AND bounds.hi
    GROUP BY ALL
),
nightly AS (
    SELECT CHARGED_DATE AS FLIGHT_DATE, TAIL_NUMBER,
           CAST(sum(MINUTES) AS BIGINT) AS NIGHT_FLIGHT_MINUTES
    FROM night_pieces WHERE MINUTES > 0 GROUP BY ALL
),
owners AS (
    SELECT FLIGHT_DATE, TAIL_NUMBER, AIRLINE, FLIGHT_MINUTES AS OWNER_MINUTES FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FLIGHT_DATE, TAIL_NUMBER ORDER BY FLIGHT_MINUTES DESC, AIRLINE ASC) AS rn
        FROM daily)
    WHERE rn = 1
),
aircraft AS (
    SELECT d.FLIGHT_DATE, d.TAIL_NUMBER,
           CAST(sum(d.FLIGHT_MINUTES) AS BIGINT) AS FLIGHT_MINUTES,
           count(*) AS AIRLINE_COUNT,
           list_sort(list(d.AIRLINE)) AS AIRLINES
    FROM daily d GROUP BY ALL
),
ground AS (
    SELECT a.FLIGHT_DATE, a.TAIL_NUMBER, o.AIRLINE, a.FLIGHT_MINUTES,
           CAST(coalesce(n.NIGHT_FLIGHT_MINUTES, 0) AS BIGINT) AS NIGHT_FLIGHT_MINUTES,
           CAST(1440 - least(a.FLIGHT_MINUTES, 1440) AS BIGINT) AS AVAILABILITY,
           CAST(480 - least(coalesce(n.NIGHT_FLIGHT_MINUTES, 0), 480) AS BIGINT) AS NIGHT_AVAILABILITY
    FROM aircraft a
    JOIN owners o ON a.FLIGHT_DATE = o.FLIGHT_DATE AND a.TAIL_NUMBER = o.TAIL_NUMBER
    LEFT JOIN nightly n ON a.FLIGHT_DATE = n.FLIGHT_DATE AND a.TAIL_NUMBER = n.TAIL_NUMBER
)
"""


def ground_time_sql(silver_ctes: str, silver: str = "silver") -> str:
    """Gold over the CTE ``silver`` that ``silver_ctes`` defines."""
    return f"""
WITH {pieces_ctes(silver_ctes, silver)}
SELECT FLIGHT_DATE, AIRLINE,
       CAST(sum(AVAILABILITY) AS BIGINT) AS AVAILABILITY,
       CAST(sum(NIGHT_AVAILABILITY) AS BIGINT) AS NIGHT_AVAILABILITY
FROM ground GROUP BY ALL
"""


_PIECES = pieces_ctes(SILVER_CTE)

# Gold: ground minutes per date and airline.
GROUND_TIME_SQL = ground_time_sql(SILVER_CTE)

# Operated flights as intervals on their own day's clock.
FLIGHT_INTERVALS_SQL = f"WITH {_PIECES} SELECT * FROM intervals"

# Positive day pieces of every flight.
INTERVAL_DAY_PIECES_SQL = f"""
WITH {_PIECES}
SELECT FLIGHT_DATE, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, SCHEDULED_DEPARTURE, CHARGED_DATE,
       CAST(MINUTES AS INTEGER) AS MINUTES
FROM day_pieces WHERE MINUTES > 0
"""

# Day minutes per aircraft, airline and date within the bounds.
AIRLINE_DAY_MINUTES_SQL = f"WITH {_PIECES} SELECT * FROM daily"

# Night minutes per aircraft and the date the night starts.
AIRCRAFT_NIGHT_MINUTES_SQL = f"WITH {_PIECES} SELECT * FROM nightly"

# Ground time per aircraft-day with its credited airline.
AIRCRAFT_DAY_GROUND_TIME_SQL = f"WITH {_PIECES} SELECT * FROM ground"

# Counts of shared, tied, overfull and orphan aircraft-days.
GROUND_TIME_ANOMALY_COUNTS_SQL = f"""
WITH {_PIECES},
ties AS (
    SELECT d.FLIGHT_DATE, d.TAIL_NUMBER, count(*) AS n
    FROM daily d JOIN owners o
      ON d.FLIGHT_DATE = o.FLIGHT_DATE AND d.TAIL_NUMBER = o.TAIL_NUMBER
     AND d.FLIGHT_MINUTES = o.OWNER_MINUTES
    GROUP BY ALL
)
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM ground) AS AIRCRAFT_DAYS,
    (SELECT CAST(count(*) AS BIGINT) FROM aircraft WHERE AIRLINE_COUNT > 1) AS MULTI_AIRLINE_DAYS,
    (SELECT CAST(count(*) AS BIGINT) FROM ties WHERE n > 1) AS TIED_DAYS,
    (SELECT CAST(count(*) AS BIGINT) FROM ground WHERE FLIGHT_MINUTES > 1440) AS OVER_24H_DAYS,
    (SELECT CAST(count(*) AS BIGINT) FROM ground WHERE NIGHT_FLIGHT_MINUTES > 480) AS OVER_NIGHT_DAYS,
    (SELECT CAST(count(*) AS BIGINT) FROM nightly n WHERE NOT EXISTS (
        SELECT 1 FROM aircraft a WHERE a.FLIGHT_DATE = n.FLIGHT_DATE AND a.TAIL_NUMBER = n.TAIL_NUMBER
    )) AS ORPHAN_NIGHTS
"""

# Aircraft-days over 24 hours with the number of flights charged to them.
OVERLAPPING_AIRCRAFT_DAYS_SQL = f"""
WITH {_PIECES},
flights AS (
    SELECT CHARGED_DATE AS FLIGHT_DATE, TAIL_NUMBER, CAST(count(*) AS BIGINT) AS FLIGHTS
    FROM day_pieces WHERE MINUTES > 0 GROUP BY ALL
)
SELECT g.FLIGHT_DATE, g.TAIL_NUMBER, g.FLIGHT_MINUTES, f.FLIGHTS
FROM ground g JOIN flights f ON g.FLIGHT_DATE = f.FLIGHT_DATE AND g.TAIL_NUMBER = f.TAIL_NUMBER
WHERE g.FLIGHT_MINUTES > 1440
"""

# Aircraft-days shared by two or more airlines.
MULTI_AIRLINE_AIRCRAFT_DAYS_SQL = f"""
WITH {_PIECES}
SELECT a.FLIGHT_DATE, a.TAIL_NUMBER, a.AIRLINES, o.AIRLINE AS OWNER,
       CAST(o.OWNER_MINUTES AS BIGINT) AS OWNER_MINUTES, a.FLIGHT_MINUTES AS TOTAL_MINUTES
FROM aircraft a JOIN owners o ON a.FLIGHT_DATE = o.FLIGHT_DATE AND a.TAIL_NUMBER = o.TAIL_NUMBER
WHERE a.AIRLINE_COUNT > 1
"""

# Night minutes whose date and aircraft have no aircraft-day.
ORPHAN_NIGHT_MINUTES_SQL = f"""
WITH {_PIECES}
SELECT n.* FROM nightly n
WHERE NOT EXISTS (
    SELECT 1 FROM aircraft a WHERE a.FLIGHT_DATE = n.FLIGHT_DATE AND a.TAIL_NUMBER = n.TAIL_NUMBER)
"""

# Flights reaching outside the three charged days.
CLIPPED_FLIGHT_MINUTES_SQL = f"""
WITH {_PIECES}
SELECT *, CAST(greatest(least("END", -1440) - "START", 0) + greatest("END" - greatest("START", 2880), 0)
               AS INTEGER) AS LOST_MINUTES
FROM intervals WHERE "START" < -1440 OR "END" > 2880
"""

# Operated flights filed under the filled tail 'UNKNOWN'.
UNKNOWN_TAIL_OPERATED_FLIGHTS_SQL = f"""
WITH {_PIECES}
SELECT * FROM intervals WHERE TAIL_NUMBER = 'UNKNOWN'
"""
