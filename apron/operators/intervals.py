"""Interval analytics: how long each aircraft is on the ground, per day.

A flight with a departure delay and an elapsed time becomes the interval
``[START, END)`` in minutes from midnight of its own flight date ``D``, with
``START`` = scheduled departure + delay (so an early departure may start the
day before) and ``END`` = ``START`` + elapsed time. The interval is charged to
three calendar days and two nights:

==========  ===================  =====================
charged to  day minutes          night minutes (23-07)
==========  ===================  =====================
D - 1       overlap(-1440, 0)    overlap(-60, 420)
D           overlap(0, 1440)     overlap(1380, 1860)
D + 1       overlap(1440, 2880)  none
==========  ===================  =====================

An aircraft-day (charged date, tail) exists when its day minutes, summed over
every airline and flight (overlaps add), are positive and the date lies within
the first and last flight date of Silver. Availability is
``1440 - min(day minutes, 1440)``, night availability
``480 - min(night minutes, 480)``, and the whole aircraft-day is credited to
the airline with the most day minutes (ties to the lower code).

Every report below derives from one plan: explode each interval into its
charged pieces, aggregate per (date, tail, airline) - partial aggregation runs
before the shuffle - and then per (date, tail). No join is needed except the
scalar date bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions import overlap
from apron.schema import FLIGHT_DATE, MINUTES_PER_DAY, NIGHT_MINUTES, NIGHT_START, UNKNOWN_TAIL

_FLIGHT = ("FLIGHT_DATE", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "SCHEDULED_DEPARTURE")

# Day offsets a flight is charged to, and the offsets whose night it may fly in.
DAY_OFFSETS = (-1, 0, 1)
NIGHT_OFFSETS = (-1, 0)


def flight_intervals(silver: DataFrame, *keep: str) -> DataFrame:
    """One row per operated flight: its identity, ``START`` and ``END``, and the columns to ``keep``.

    Operated means both ``DEPARTURE_DELAY`` and ``ELAPSED_TIME`` are recorded;
    the cancelled and diverted flags are not consulted.
    """
    start = (F.col("SCHEDULED_DEPARTURE_MINUTE") + F.col("DEPARTURE_DELAY")).cast("int")
    return (
        silver.where(F.col("DEPARTURE_DELAY").isNotNull() & F.col("ELAPSED_TIME").isNotNull())
        .select(*_FLIGHT, start.alias("START"), (start + F.col("ELAPSED_TIME")).cast("int").alias("END"), *keep)
        .where(F.col("START").isNotNull() & F.col("END").isNotNull())
    )


def charged_pieces(intervals: DataFrame) -> DataFrame:
    """Explode each interval over its charged days, keeping non-empty pieces.

    Adds ``CHARGED_DATE``, ``DAY_MINUTES`` and ``NIGHT_MINUTES``. The empty
    pieces are dropped right after the explode, before anything shuffles.
    """
    offset = F.col("_offset")
    day_low = offset * MINUTES_PER_DAY
    day = overlap("START", "END", day_low, day_low + MINUTES_PER_DAY)
    night = F.when(
        offset.isin(*NIGHT_OFFSETS),
        overlap("START", "END", day_low + NIGHT_START, day_low + NIGHT_START + NIGHT_MINUTES),
    ).otherwise(F.lit(0))
    exploded = intervals.select(
        *intervals.columns, F.explode(F.array(*(F.lit(o) for o in DAY_OFFSETS))).alias("_offset")
    )
    return (
        exploded.select(
            *intervals.columns,
            F.date_add(F.col(FLIGHT_DATE), offset).alias("CHARGED_DATE"),
            day.cast("int").alias("DAY_MINUTES"),
            night.cast("int").alias("NIGHT_MINUTES"),
        )
        .where((F.col("DAY_MINUTES") > 0) | (F.col("NIGHT_MINUTES") > 0))
    )


def interval_day_pieces(intervals: DataFrame) -> DataFrame:
    """Positive day pieces of each flight, with the date they are charged to."""
    return (
        charged_pieces(intervals)
        .where(F.col("DAY_MINUTES") > 0)
        .select(*_FLIGHT, "CHARGED_DATE", F.col("DAY_MINUTES").alias("MINUTES"))
    )


def date_bounds(silver: DataFrame) -> tuple[Column, Column]:
    """First and last ``FLIGHT_DATE`` of all Silver rows, as scalar subqueries."""
    return (
        silver.agg(F.min(FLIGHT_DATE)).scalar(),
        silver.agg(F.max(FLIGHT_DATE)).scalar(),
    )


def silver_date_bounds(silver: DataFrame) -> DataFrame:
    """``FIRST_DATE``, ``LAST_DATE`` over all Silver rows, cancelled included."""
    return silver.agg(F.min(FLIGHT_DATE).alias("FIRST_DATE"), F.max(FLIGHT_DATE).alias("LAST_DATE"))


def as_bounds(silver: DataFrame, bounds) -> tuple[Column, Column]:
    """``bounds`` as columns; without any, those of ``silver``."""
    if bounds is None:
        return date_bounds(silver)
    lo, hi = bounds
    return _as_column(lo), _as_column(hi)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def airline_minutes(silver: DataFrame, bounds=None) -> DataFrame:
    """Per (charged date, tail, airline): day and night minutes and flights.

    ``IN_BOUNDS`` marks dates inside the Silver date bounds. This is the
    first aggregation of the shared plan.
    """
    lo, hi = as_bounds(silver, bounds)
    pieces = charged_pieces(flight_intervals(silver))
    return (
        pieces.groupBy(F.col("CHARGED_DATE").alias(FLIGHT_DATE), "TAIL_NUMBER", "AIRLINE")
        .agg(
            F.sum("DAY_MINUTES").cast("bigint").alias("DAY_MINUTES"),
            F.sum("NIGHT_MINUTES").cast("bigint").alias("NIGHT_MINUTES"),
            F.count_if(F.col("DAY_MINUTES") > 0).cast("bigint").alias("FLIGHTS"),
        )
        .withColumn("IN_BOUNDS", F.col(FLIGHT_DATE).between(lo, hi))
    )


def airline_day_minutes(silver: DataFrame, bounds=None) -> DataFrame:
    """Minutes each aircraft flew for each airline on each day within the bounds."""
    return (
        airline_minutes(silver, bounds)
        .where(F.col("IN_BOUNDS") & (F.col("DAY_MINUTES") > 0))
        .select(FLIGHT_DATE, "TAIL_NUMBER", "AIRLINE", F.col("DAY_MINUTES").alias("FLIGHT_MINUTES"))
    )


def aircraft_night_minutes(silver: DataFrame) -> DataFrame:
    """Minutes each aircraft flew in the night starting on each date (no bounds)."""
    pieces = charged_pieces(flight_intervals(silver)).where(F.col("NIGHT_MINUTES") > 0)
    return pieces.groupBy(F.col("CHARGED_DATE").alias(FLIGHT_DATE), "TAIL_NUMBER").agg(
        F.sum("NIGHT_MINUTES").cast("bigint").alias("NIGHT_FLIGHT_MINUTES")
    )


def aircraft_days(silver: DataFrame, bounds=None) -> DataFrame:
    """Per (date, tail) with any day or night minutes: the full aircraft-day picture.

    Columns: ``FLIGHT_MINUTES`` (day minutes, 0 outside the bounds),
    ``NIGHT_FLIGHT_MINUTES``, ``AIRLINE`` (the credited airline), its
    ``OWNER_MINUTES``, ``AIRLINES`` (sorted codes with day minutes), ``TOP_AIRLINES``
    (how many share the top minutes), ``FLIGHTS`` and ``IS_DAY`` (the
    aircraft-day exists). Each group collects one ``(-minutes, airline)`` pair
    per airline that flew it - bounded by the carrier list, not by the data.
    The owner is the least pair. It has its own aggregate, so reports that need
    only the owner collect no pairs.
    """
    per_airline = airline_minutes(silver, bounds)
    day = F.when(F.col("IN_BOUNDS"), F.col("DAY_MINUTES")).otherwise(F.lit(0))
    flying = day > 0
    flown = F.when(flying, F.struct((-day).alias("neg"), F.col("AIRLINE").alias("airline")))
    grouped = per_airline.groupBy(FLIGHT_DATE, "TAIL_NUMBER").agg(
        F.sum(day).cast("bigint").alias("FLIGHT_MINUTES"),
        F.sum("NIGHT_MINUTES").cast("bigint").alias("NIGHT_FLIGHT_MINUTES"),
        F.min(flown).alias("_owner"),
        F.collect_list(flown).alias("_flown"),
        F.sum(F.when(flying, F.col("FLIGHTS")).otherwise(F.lit(0))).cast("bigint").alias("FLIGHTS"),
    )
    owner = F.col("_owner")
    minutes = F.transform("_flown", lambda x: -x["neg"])
    return grouped.select(
        FLIGHT_DATE,
        "TAIL_NUMBER",
        owner["airline"].alias("AIRLINE"),
        (-owner["neg"]).cast("bigint").alias("OWNER_MINUTES"),
        "FLIGHT_MINUTES",
        "NIGHT_FLIGHT_MINUTES",
        F.sort_array(F.transform("_flown", lambda x: x["airline"])).alias("AIRLINES"),
        F.size(F.filter(minutes, lambda m: m == -owner["neg"])).cast("bigint").alias("TOP_AIRLINES"),
        "FLIGHTS",
        (F.col("FLIGHT_MINUTES") > 0).alias("IS_DAY"),
    )


def _availability(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "AVAILABILITY": (
                F.lit(MINUTES_PER_DAY) - F.least(F.col("FLIGHT_MINUTES"), F.lit(MINUTES_PER_DAY))
            ).cast("bigint"),
            "NIGHT_AVAILABILITY": (
                F.lit(NIGHT_MINUTES) - F.least(F.col("NIGHT_FLIGHT_MINUTES"), F.lit(NIGHT_MINUTES))
            ).cast("bigint"),
        }
    )


def aircraft_day_ground_time(silver: DataFrame, bounds=None) -> DataFrame:
    """Ground time of every aircraft-day, with the airline it is credited to."""
    days = aircraft_days(silver, bounds).where("IS_DAY")
    return _availability(days).select(
        FLIGHT_DATE,
        "TAIL_NUMBER",
        "AIRLINE",
        "FLIGHT_MINUTES",
        "NIGHT_FLIGHT_MINUTES",
        "AVAILABILITY",
        "NIGHT_AVAILABILITY",
    )


def ground_time(silver: DataFrame, bounds=None) -> DataFrame:
    """Gold: ground minutes per date and airline, overall and at night."""
    return (
        aircraft_day_ground_time(silver, bounds)
        .groupBy(FLIGHT_DATE, "AIRLINE")
        .agg(
            F.sum("AVAILABILITY").cast("bigint").alias("AVAILABILITY"),
            F.sum("NIGHT_AVAILABILITY").cast("bigint").alias("NIGHT_AVAILABILITY"),
        )
    )


def ground_time_anomaly_counts(silver: DataFrame, bounds=None) -> DataFrame:
    """One row of counts of the aircraft-days that need care when read."""
    days = aircraft_days(silver, bounds)
    is_day = F.col("IS_DAY")
    return days.agg(
        F.count_if(is_day).cast("bigint").alias("AIRCRAFT_DAYS"),
        F.count_if(is_day & (F.size("AIRLINES") > 1)).cast("bigint").alias("MULTI_AIRLINE_DAYS"),
        F.count_if(is_day & (F.col("TOP_AIRLINES") > 1)).cast("bigint").alias("TIED_DAYS"),
        F.count_if(is_day & (F.col("FLIGHT_MINUTES") > MINUTES_PER_DAY)).cast("bigint").alias("OVER_24H_DAYS"),
        F.count_if(is_day & (F.col("NIGHT_FLIGHT_MINUTES") > NIGHT_MINUTES)).cast("bigint").alias("OVER_NIGHT_DAYS"),
        F.count_if(~is_day & (F.col("NIGHT_FLIGHT_MINUTES") > 0)).cast("bigint").alias("ORPHAN_NIGHTS"),
    )


def overlapping_aircraft_days(silver: DataFrame, bounds=None) -> DataFrame:
    """Aircraft-days whose flights add up to more than 24 hours."""
    return (
        aircraft_days(silver, bounds)
        .where(F.col("IS_DAY") & (F.col("FLIGHT_MINUTES") > MINUTES_PER_DAY))
        .select(FLIGHT_DATE, "TAIL_NUMBER", "FLIGHT_MINUTES", "FLIGHTS")
    )


def multi_airline_aircraft_days(silver: DataFrame, bounds=None) -> DataFrame:
    """Aircraft-days flown for two or more airlines, with the credited owner."""
    return (
        aircraft_days(silver, bounds)
        .where(F.col("IS_DAY") & (F.size("AIRLINES") > 1))
        .select(
            FLIGHT_DATE,
            "TAIL_NUMBER",
            "AIRLINES",
            F.col("AIRLINE").alias("OWNER"),
            "OWNER_MINUTES",
            F.col("FLIGHT_MINUTES").alias("TOTAL_MINUTES"),
        )
    )


def orphan_night_minutes(silver: DataFrame, bounds=None) -> DataFrame:
    """Night minutes of (date, tail) pairs that have no aircraft-day."""
    return (
        aircraft_days(silver, bounds)
        .where(~F.col("IS_DAY") & (F.col("NIGHT_FLIGHT_MINUTES") > 0))
        .select(FLIGHT_DATE, "TAIL_NUMBER", "NIGHT_FLIGHT_MINUTES")
    )


def clipped_flight_minutes(intervals: DataFrame) -> DataFrame:
    """Flights reaching outside ``[-1440, 2880)``, with the minutes never charged."""
    first = DAY_OFFSETS[0] * MINUTES_PER_DAY
    last = (DAY_OFFSETS[-1] + 1) * MINUTES_PER_DAY
    lost = F.greatest(F.least(F.col("END"), F.lit(first)) - F.col("START"), F.lit(0)) + F.greatest(
        F.col("END") - F.greatest(F.col("START"), F.lit(last)), F.lit(0)
    )
    return intervals.where((F.col("START") < first) | (F.col("END") > last)).withColumn(
        "LOST_MINUTES", lost.cast("int")
    )


def unknown_tail_flights(intervals: DataFrame) -> DataFrame:
    """Operated flights whose tail was filled as ``'UNKNOWN'``."""
    return intervals.where(F.col("TAIL_NUMBER") == F.lit(UNKNOWN_TAIL))


def with_carrier_names(gold: DataFrame, carriers: DataFrame) -> DataFrame:
    """Gold with ``CARRIER_NAME`` and ``KNOWN_CARRIER``, one row per Gold row.

    Codes match exactly and names stay as delivered. A code listed under several
    names gets the lowest, so a repeated carrier repeats no Gold row.
    """
    names = carriers.groupBy(F.col("IATA_CODE").alias("_code")).agg(F.min("AIRLINE").alias("CARRIER_NAME"))
    return gold.join(names, gold["AIRLINE"] == names["_code"], "left").select(
        FLIGHT_DATE,
        gold["AIRLINE"],
        "CARRIER_NAME",
        F.col("_code").isNotNull().alias("KNOWN_CARRIER"),
        "AVAILABILITY",
        "NIGHT_AVAILABILITY",
    )
