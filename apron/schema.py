"""Names and fixed values shared by every job.

The business key of a flight, the columns later jobs require, the lineage
columns stamped at landing, and the lengths of the day, the night window and
the feed windows.
"""

from __future__ import annotations

# Business key of a flight: one Silver row per combination.
FLIGHT_KEY: tuple[str, ...] = (
    "YEAR",
    "MONTH",
    "DAY",
    "AIRLINE",
    "FLIGHT_NUMBER",
    "TAIL_NUMBER",
    "SCHEDULED_DEPARTURE",
)

# Columns the flight jobs read after landing; Bronze refuses a file without them.
REQUIRED_FLIGHT_COLUMNS: tuple[str, ...] = FLIGHT_KEY + (
    "ORIGIN_AIRPORT",
    "CANCELLED",
    "DEPARTURE_TIME",
    "DEPARTURE_DELAY",
    "ELAPSED_TIME",
    "ARRIVAL_TIME",
)

# Lineage stamped on every landed row.
INGESTED_AT = "INGESTED_AT"
SOURCE = "SOURCE"
LINEAGE: tuple[str, ...] = (INGESTED_AT, SOURCE)

# Columns added by preparation, in order.
FLIGHT_DATE = "FLIGHT_DATE"
CLOCK_COLUMNS: dict[str, str] = {
    "SCHEDULED_DEPARTURE_MINUTE": "SCHEDULED_DEPARTURE",
    "DEPARTURE_MINUTE": "DEPARTURE_TIME",
    "ARRIVAL_MINUTE": "ARRIVAL_TIME",
}

# A NULL tail number is filled with this value so the key can be matched.
UNKNOWN_TAIL = "UNKNOWN"

# Rank column and reason written on rows that lose deduplication.
ROW_RANK = "ROW_RANK"
REJECT_REASON = "REJECT_REASON"
DUPLICATE_REASON = "DUPLICATE_BUSINESS_KEY"

# Clock arithmetic, in minutes.
MINUTES_PER_DAY = 1440
NIGHT_START = 23 * 60  # the night of a date starts at 23:00 ...
NIGHT_MINUTES = 8 * 60  # ... and lasts until 07:00 the next morning

# Daily feeds: each run restates this many flight dates, ending the day before
# the run, and the newest CORRECTION_DAYS of them may carry corrections.
FEED_WINDOW_DAYS = 10
CORRECTION_WINDOW_DAYS = 7

# Default band of deduplicated feed rows per flight date, as fractions of the
# target's mean rows per date.
VOLUME_LOW_FACTOR = 0.5
VOLUME_HIGH_FACTOR = 1.25

# Columns of the delivered flight files, in delivery order.
FLIGHT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY", "int"),
    ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"),
    ("DEPARTURE_TIME", "int"),
    ("DEPARTURE_DELAY", "int"),
    ("TAXI_OUT", "int"),
    ("WHEELS_OFF", "int"),
    ("SCHEDULED_TIME", "int"),
    ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "int"),
    ("DISTANCE", "int"),
    ("WHEELS_ON", "int"),
    ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"),
    ("ARRIVAL_TIME", "int"),
    ("ARRIVAL_DELAY", "int"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "int"),
    ("SECURITY_DELAY", "int"),
    ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"),
    ("WEATHER_DELAY", "int"),
)

# Columns of the delivered lookup files.
CARRIER_COLUMNS: tuple[tuple[str, str], ...] = (("IATA_CODE", "string"), ("AIRLINE", "string"))
AIRPORT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("IATA_CODE", "string"),
    ("AIRPORT", "string"),
    ("CITY", "string"),
    ("STATE", "string"),
    ("COUNTRY", "string"),
    ("LATITUDE", "double"),
    ("LONGITUDE", "double"),
)

# Types of all delivered columns by name.
DELIVERED_TYPES: dict[str, str] = dict(FLIGHT_COLUMNS + CARRIER_COLUMNS + AIRPORT_COLUMNS)

# Extra columns of the landed daily feed files.
FEED_FILE = "FEED_FILE"
RECEIVED_AT = "RECEIVED_AT"
RUN_DATE = "RUN_DATE"


def flight_ddl() -> str:
    """DDL string of the delivered flight columns, for declared-schema reads."""
    return ", ".join(f"{name} {kind}" for name, kind in FLIGHT_COLUMNS)


def feed_ddl() -> str:
    """DDL string of a landed daily feed file."""
    return f"{FEED_FILE} string, {RECEIVED_AT} timestamp, " + flight_ddl()
