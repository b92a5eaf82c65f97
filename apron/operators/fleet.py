"""Reports on the fleet: real ground time, stays, idle days, overnight stations, late chains and the month per airline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apron.operators.intervals import DAY_OFFSETS, aircraft_day_ground_time, as_bounds, flight_intervals
from apron.schema import FLIGHT_DATE, MINUTES_PER_DAY, UNKNOWN_TAIL

#: A flight is late from this many minutes on.
LATE_MINUTES = 15
_HOURS = range(24)


def aircraft_of(tail: str = "TAIL_NUMBER") -> Column:
    """The aircraft behind a tail number: without outer spaces, a-z as A-Z."""
    return F.translate(F.trim(tail), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _minute_bits(hour: int) -> Column:
    """The minutes of one hour between ``_from`` and ``_to`` as bits of a number."""
    first = F.greatest(F.col("_from") - 60 * hour, F.lit(0))
    after = F.least(F.col("_to") - 60 * hour, F.lit(60))
    return F.when(after > first, F.call_function("shiftleft", F.call_function("shiftleft", F.lit(1).cast("long"), after - first) - 1, first)).otherwise(
        F.lit(0).cast("long")
    )


def ground_time_double_count_audit(silver: DataFrame, bounds=None) -> DataFrame:
    """Per date and aircraft: reported ground time, and ground time with every minute in the air counted once.

    Spellings of one tail number are one aircraft. The minutes of a day are bits, so overlapping
    flights are united by an OR that runs before the shuffle, and no flights are sorted or joined.
    """
    low, high = as_bounds(silver, bounds)
    start = F.col("_offset") * MINUTES_PER_DAY
    pieces = (
        flight_intervals(silver)
        .select(FLIGHT_DATE, "TAIL_NUMBER", "START", "END", F.explode(F.array(*map(F.lit, DAY_OFFSETS))).alias("_offset"))
        .select(
            F.date_add(FLIGHT_DATE, F.col("_offset")).alias(FLIGHT_DATE),
            "TAIL_NUMBER",
            F.greatest(F.col("START") - start, F.lit(0)).alias("_from"),
            F.least(F.col("END") - start, F.lit(MINUTES_PER_DAY)).alias("_to"),
        )
        .where((F.col("_to") > F.col("_from")) & F.col(FLIGHT_DATE).between(low, high))
    )
    hours = [f"_h{h}" for h in _HOURS]
    tails = pieces.groupBy(FLIGHT_DATE, "TAIL_NUMBER").agg(
        F.sum(F.col("_to") - F.col("_from")).alias("_summed"), *(F.bit_or(_minute_bits(h)).alias(c) for h, c in zip(_HOURS, hours))
    )
    days = (
        tails.withColumn("AIRCRAFT", aircraft_of())
        .where(F.col("AIRCRAFT") != UNKNOWN_TAIL)
        .groupBy(FLIGHT_DATE, "AIRCRAFT")
        .agg(
            F.count(F.lit(1)).alias("SPELLINGS"),
            F.sum("_summed").alias("SUMMED_MINUTES"),
            F.sum(MINUTES_PER_DAY - F.least("_summed", F.lit(MINUTES_PER_DAY))).alias("REPORTED_AVAILABILITY"),
            *(F.bit_or(c).alias(c) for c in hours),
        )
    )
    flown = reduce(Column.__add__, map(F.bit_count, hours)).cast("bigint")
    return days.withColumn("FLOWN_MINUTES", flown).select(
        FLIGHT_DATE,
        "AIRCRAFT",
        "SPELLINGS",
        "SUMMED_MINUTES",
        "FLOWN_MINUTES",
        "REPORTED_AVAILABILITY",
        (MINUTES_PER_DAY - F.col("FLOWN_MINUTES")).alias("ACTUAL_AVAILABILITY"),
    )


def aircraft_idle_gaps(aircraft_days: DataFrame) -> DataFrame:
    """Stretches of dates without a row of ``aircraft_days`` between two dates that have one, per tail number."""
    by_date = Window.partitionBy("TAIL_NUMBER").orderBy(FLIGHT_DATE)
    following = aircraft_days.where(F.col("TAIL_NUMBER") != UNKNOWN_TAIL).select(
        "TAIL_NUMBER",
        F.date_add(FLIGHT_DATE, 1).alias("FIRST_IDLE_DATE"),
        F.date_sub(F.lead(FLIGHT_DATE).over(by_date), 1).alias("LAST_IDLE_DATE"),
        F.col("AIRLINE").alias("AIRLINE_BEFORE"),
        F.lead("AIRLINE").over(by_date).alias("AIRLINE_AFTER"),
    )
    days = (F.datediff("LAST_IDLE_DATE", "FIRST_IDLE_DATE") + 1).cast("bigint")
    return following.where("LAST_IDLE_DATE >= FIRST_IDLE_DATE").select(
        "TAIL_NUMBER", "FIRST_IDLE_DATE", "LAST_IDLE_DATE", days.alias("IDLE_DAYS"), "AIRLINE_BEFORE", "AIRLINE_AFTER"
    )


def overnight_ground_time_by_airport(silver: DataFrame, airports: DataFrame, bounds=None) -> DataFrame:
    """Per date and airport: aircraft whose last flight of the day ended there, and their ground time that night.

    The last flight starts last, then ends last; ties go to the lowest airline, flight number and
    scheduled departure. Airports match by their exact code, and others keep their code alone.
    """
    flights = flight_intervals(silver, "DESTINATION_AIRPORT").where(F.col("TAIL_NUMBER") != UNKNOWN_TAIL)
    order = F.struct(
        (-F.col("START")).alias("start"), (-F.col("END")).alias("end"), "AIRLINE", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "DESTINATION_AIRPORT"
    )
    last = flights.groupBy(FLIGHT_DATE, "TAIL_NUMBER").agg(F.min(order)["DESTINATION_AIRPORT"].alias("AIRPORT_CODE"))
    nights = aircraft_day_ground_time(silver, bounds).select(FLIGHT_DATE, "TAIL_NUMBER", "NIGHT_AVAILABILITY")
    stands = (
        last.join(nights, [FLIGHT_DATE, "TAIL_NUMBER"], "left")
        .groupBy(FLIGHT_DATE, "AIRPORT_CODE")
        .agg(F.count(F.lit(1)).alias("AIRCRAFT"), F.coalesce(F.sum("NIGHT_AVAILABILITY"), F.lit(0)).cast("bigint").alias("NIGHT_AVAILABILITY"))
    )
    named = airports.groupBy(F.col("IATA_CODE").alias("AIRPORT_CODE")).agg(F.min(F.struct("AIRPORT", "CITY", "STATE")).alias("_place"))
    return stands.join(named, "AIRPORT_CODE", "left").select(FLIGHT_DATE, "AIRPORT_CODE", "_place.*", "AIRCRAFT", "NIGHT_AVAILABILITY")


def airline_monthly_report(silver: DataFrame, carriers: DataFrame, bounds=None) -> DataFrame:
    """Per month and airline: flights, cancellations, late arrivals, delay minutes by cause and mean ground time."""
    month = F.trunc(FLIGHT_DATE, "month").alias("MONTH_START")
    arrived = F.col("ARRIVAL_DELAY")
    causes = ("AIR_SYSTEM", "SECURITY", "AIRLINE", "LATE_AIRCRAFT", "WEATHER")
    counts = {
        "FLIGHTS": F.count(F.lit(1)),
        "CANCELLED_FLIGHTS": F.count_if(F.col("CANCELLED") == 1),
        "DIVERTED_FLIGHTS": F.count_if(F.col("DIVERTED") == 1),
        "ARRIVED_FLIGHTS": F.count(arrived),
        "LATE_ARRIVALS": F.count_if(arrived >= LATE_MINUTES),
    }
    sums = {f"{cause}_MINUTES": F.sum(f"{cause}_DELAY") for cause in causes}
    flown = silver.groupBy(month, "AIRLINE").agg(
        *(v.alias(k) for k, v in (counts | sums).items()), F.avg(arrived).alias("AVG_ARRIVAL_DELAY")
    )
    stood = aircraft_day_ground_time(silver, bounds).groupBy(month, "AIRLINE").agg(
        F.count(F.lit(1)).alias("AIRCRAFT_DAYS"), F.avg("AVAILABILITY").alias("AVG_AVAILABILITY")
    )
    names = carriers.groupBy(F.col("IATA_CODE").alias("AIRLINE")).agg(F.min("AIRLINE").alias("CARRIER_NAME"))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return flown.join(stood, ["MONTH_START", "AIRLINE"], "full").join(names, "AIRLINE", "left").select(
        "MONTH_START", "AIRLINE", "CARRIER_NAME", *map(count, counts), "AVG_ARRIVAL_DELAY", *map(count, sums), count("AIRCRAFT_DAYS"), "AVG_AVAILABILITY"
    )


def _moment(minute: Column) -> Column:
    """Minutes since 1970 of a minute on the flight date's clock."""
    return F.unix_date(FLIGHT_DATE).cast("bigint") * MINUTES_PER_DAY + minute


def aircraft_ground_stays(silver: DataFrame) -> DataFrame:
    """Every stretch between two flights of a tail number in which none of its flights is under way, and where it stood.

    Flights may overlap, so a stay begins at the latest end among all earlier flights. Of several
    airports at one moment, the lowest code counts. Flights that take no time are left out.
    """
    by_start = Window.partitionBy("TAIL_NUMBER").orderBy("_start")
    arrival = F.struct((-F.col("_end")).alias("end"), F.isnull("DESTINATION_AIRPORT").alias("unknown"), F.col("DESTINATION_AIRPORT").alias("airport"))
    stays = (
        flight_intervals(silver, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .where((F.col("TAIL_NUMBER") != UNKNOWN_TAIL) & (F.col("END") > F.col("START")))
        .select("TAIL_NUMBER", _moment(F.col("START")).alias("_start"), _moment(F.col("END")).alias("_end"), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .withColumn("_last", F.min(arrival).over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("DEPARTURE_AIRPORT", F.min("ORIGIN_AIRPORT").over(by_start.rangeBetween(0, 0)))
        .withColumn("_from", -F.col("_last.end"))
        .where("_start > _from")
    )

    def clock(moment: str, name: str) -> tuple[Column, Column]:
        day = F.date_from_unix_date(F.floor(F.col(moment) / MINUTES_PER_DAY).cast("int"))
        return day.alias(f"{name}_DATE"), F.pmod(moment, F.lit(MINUTES_PER_DAY)).cast("int").alias(f"{name}_MINUTE")

    return stays.select(
        "TAIL_NUMBER",
        *clock("_from", "FROM"),
        *clock("_start", "UNTIL"),
        (F.col("_start") - F.col("_from")).alias("GROUND_MINUTES"),
        F.col("_last.airport").alias("ARRIVAL_AIRPORT"),
        "DEPARTURE_AIRPORT",
    )


def late_aircraft_chains(silver: DataFrame) -> DataFrame:
    """Runs of successive flights of a tail number that its late arrival delayed, and the flight before each run.

    Flights without a departure delay never left and are passed over. One sort per tail number
    serves both the runs and the flights before them.
    """
    order = ("_departure", FLIGHT_DATE, "AIRLINE", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE")
    in_turn = Window.partitionBy("TAIL_NUMBER").orderBy(*order)
    late = F.coalesce(F.col("LATE_AIRCRAFT_DELAY") > 0, F.lit(False))
    source = {
        "SOURCE_DATE": FLIGHT_DATE,
        "SOURCE_AIRLINE": "AIRLINE",
        "SOURCE_FLIGHT_NUMBER": "FLIGHT_NUMBER",
        "SOURCE_AIRPORT": "ORIGIN_AIRPORT",
        "SOURCE_ARRIVAL_DELAY": "ARRIVAL_DELAY",
    }
    flights = (
        silver.where(F.col("DEPARTURE_DELAY").isNotNull() & (F.col("TAIL_NUMBER") != UNKNOWN_TAIL))
        .withColumn("_departure", _moment(F.col("SCHEDULED_DEPARTURE_MINUTE") + F.col("DEPARTURE_DELAY")))
        .select(
            "TAIL_NUMBER",
            *order,
            "LATE_AIRCRAFT_DELAY",
            late.alias("_late"),
            # Flights of one run have the same number of punctual flights before them.
            F.count_if(~late).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
            F.lag(F.struct(*(F.col(c).alias(name) for name, c in source.items()))).over(in_turn).alias("_source"),
        )
    )
    runs = flights.where("_late").groupBy("TAIL_NUMBER", "_run").agg(
        F.min(F.struct(*order, "_source")).alias("_first"),
        F.count(F.lit(1)).alias("LATE_FLIGHTS"),
        F.sum("LATE_AIRCRAFT_DELAY").alias("LATE_MINUTES"),
    )
    first = {c: F.col(f"_first.{c}") for c in order[1:]}
    return runs.select(
        first[FLIGHT_DATE], first["AIRLINE"], first["FLIGHT_NUMBER"], "TAIL_NUMBER", first["SCHEDULED_DEPARTURE"],
        "LATE_FLIGHTS", "LATE_MINUTES", *(F.col(f"_first._source.{name}").alias(name) for name in source),
    )
