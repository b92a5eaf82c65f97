"""Daily feed files as landed: one run per UTC date of arrival.

A feed file carries the flight columns plus ``FEED_FILE`` (where it landed)
and ``RECEIVED_AT`` (when). Every file received on one UTC date forms that
date's run. Landing keeps the flight columns as received and turns the two
arrival columns into the lineage stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apron.functions import utc_date
from apron.schema import FEED_FILE, INGESTED_AT, RECEIVED_AT, RUN_DATE, SOURCE


def with_run_date(feeds: DataFrame) -> DataFrame:
    """Add ``RUN_DATE``, the UTC date on which each row's file landed."""
    return feeds.withColumn(RUN_DATE, utc_date(RECEIVED_AT))


def land_feed_rows(feeds: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Feed rows in Bronze shape: flight columns, ``INGESTED_AT``, ``SOURCE``.

    ``INGESTED_AT`` is the arrival time and ``SOURCE`` the landed file path; a
    file landed twice contributes both copies. ``RUN_DATE`` is kept as the last
    column so runs can be processed together; with ``run_date`` only that
    run's rows are returned (no rows when nothing landed that day).
    """
    flight_columns = [c for c in feeds.columns if c not in (FEED_FILE, RECEIVED_AT)]
    landed = with_run_date(feeds)
    if run_date is not None:
        # The instant range lets the scan skip files and row groups by RECEIVED_AT.
        start = dt.datetime.combine(run_date, dt.time(), tzinfo=dt.timezone.utc)
        received = F.col(RECEIVED_AT).cast("timestamp")
        landed = landed.where(
            (received >= F.lit(start))
            & (received < F.lit(start + dt.timedelta(days=1)))
            & (F.col(RUN_DATE) == F.lit(run_date))
        )
    return landed.select(
        *flight_columns,
        F.col(RECEIVED_AT).cast("timestamp").alias(INGESTED_AT),
        F.col(FEED_FILE).cast("string").alias(SOURCE),
        RUN_DATE,
    )


def run_dates(feeds: DataFrame) -> DataFrame:
    """Distinct run dates that have a feed, one row each."""
    return with_run_date(feeds.select(RECEIVED_AT)).select(RUN_DATE).distinct()
