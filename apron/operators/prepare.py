"""Preparation of raw flight rows for mastering.

One projection adds the flight date, fills the nullable key column and decodes
the three packed clocks; every other column passes through untouched, so the
same step serves the historical extract and the daily feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions import flight_date, hhmm_to_minutes
from apron.schema import CLOCK_COLUMNS, FLIGHT_DATE, FLIGHT_KEY, UNKNOWN_TAIL


def fill_tail(column: str = "TAIL_NUMBER"):
    """A NULL tail number becomes ``'UNKNOWN'``; any other value is kept as is."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN_TAIL))


def clock_minutes(df: DataFrame) -> DataFrame:
    """Business key as delivered plus the three clocks in minutes after midnight."""
    return df.select(
        *FLIGHT_KEY,
        *(hhmm_to_minutes(src).alias(dst) for dst, src in CLOCK_COLUMNS.items()),
    )


def prepare_flights(df: DataFrame) -> DataFrame:
    """Add ``FLIGHT_DATE`` and the clock minutes, and fill NULL tails.

    Blank, padded or lower-case tails are not touched: only NULL is filled,
    so a blank tail still fails the key gate. An impossible date fails the
    query.
    """
    columns = [
        fill_tail().alias(name) if name == "TAIL_NUMBER" else F.col(name)
        for name in df.columns
    ]
    return df.select(
        *columns,
        flight_date().alias(FLIGHT_DATE),
        *(hhmm_to_minutes(src).alias(dst) for dst, src in CLOCK_COLUMNS.items()),
    )
