"""Fleet reports on hand-sized flights, with the expected rows stated directly."""

import datetime as dt

from pyspark.sql import functions as F

from apron.operators import fleet

DAY = dt.date(2025, 3, 1)
BOUNDS = (DAY, DAY + dt.timedelta(days=9))
DDL = (
    "FLIGHT_DATE date, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, SCHEDULED_DEPARTURE int, "
    "SCHEDULED_DEPARTURE_MINUTE int, DEPARTURE_DELAY int, ELAPSED_TIME int, DESTINATION_AIRPORT string, "
    "CANCELLED int, DIVERTED int, ARRIVAL_DELAY int, AIR_SYSTEM_DELAY int, SECURITY_DELAY int, AIRLINE_DELAY int, "
    "LATE_AIRCRAFT_DELAY int, WEATHER_DELAY int"
)


def day(n):
    return DAY + dt.timedelta(days=n)


def flight(n=0, tail="N1", start=600, minutes=60, airline="AA", number=1, to="ATL", delay=0, arrival=None, cause=None, cancelled=0):
    return (day(n), airline, number, tail, start, start, delay, minutes, to, cancelled, 0, arrival, *[cause] * 5)


def silver(spark, rows):
    return spark.createDataFrame(rows, DDL)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_minute_in_the_air_counts_once(spark):
    flights = silver(spark, [
        flight(start=600, minutes=60), flight(start=630, minutes=60, airline="BB"), flight(start=700, minutes=5, tail=" n1 "),
        flight(n=1, start=1430, minutes=20), flight(n=1, start=1435, minutes=3), flight(n=3, tail="N2", start=0, minutes=1440),
        flight(n=3, tail="N2", start=0, minutes=1440, number=2), flight(tail="UNKNOWN"), flight(tail=" unknown"), flight(n=0, tail="N3", start=5, delay=-10, minutes=7),
    ])
    assert rows(fleet.ground_time_double_count_audit(flights, BOUNDS)) == [
        (day(0), "N1", 2, 125, 95, (1440 - 120) + (1440 - 5), 1440 - 95),
        # The minutes before midnight belong to the day before, which is out of bounds.
        (day(0), "N3", 1, 2, 2, 1438, 1438),
        (day(1), "N1", 1, 13, 10, 1427, 1430),
        (day(2), "N1", 1, 10, 10, 1430, 1430),
        (day(3), "N2", 1, 2880, 1440, 0, 0),
    ]


def test_idle_gaps_lie_between_flown_days(spark):
    made = [(day(n), tail, a) for n, tail, a in [(0, "N1", "AA"), (1, "N1", "AA"), (5, "N1", "BB"), (7, "N1", "AA"), (2, "N2", "AA"), (0, "UNKNOWN", "AA"), (9, "UNKNOWN", "AA")]]
    days = spark.createDataFrame(made, "FLIGHT_DATE date, TAIL_NUMBER string, AIRLINE string")
    assert rows(fleet.aircraft_idle_gaps(days)) == [("N1", day(2), day(4), 3, "AA", "BB"), ("N1", day(6), day(6), 1, "BB", "AA")]


def test_overnight_airport_is_where_the_last_flight_ends(spark):
    flights = silver(spark, [
        flight(start=600, to="ATL"), flight(start=900, to="JFK"), flight(start=900, minutes=50, to="SFO"),
        flight(tail="N2", start=1400, minutes=60, to="JFK"), flight(tail="N3", to=None), flight(tail="N4", to="10397"), flight(tail="UNKNOWN"),
        # Same times: the lower airline counts.
        flight(n=1, airline="BB", to="ATL"), flight(n=1, airline="AA", to="SFO"),
        # Evening before its own date only, and that date is out of bounds: no ground-time row.
        flight(n=0, tail="N5", start=0, delay=-60, minutes=30, to="ATL"),
    ])
    airports = spark.createDataFrame([("JFK", "Kennedy", "New York", "NY"), ("SFO", "Francisco", "San", "CA"), ("ATL", "A", "B", "C")], "IATA_CODE string, AIRPORT string, CITY string, STATE string")
    assert rows(fleet.overnight_ground_time_by_airport(flights, airports, BOUNDS)) == [
        (day(0), "10397", None, None, None, 1, 480),
        (day(0), "ATL", "A", "B", "C", 1, 0),
        (day(0), "JFK", "Kennedy", "New York", "NY", 2, 480 + 420),
        (day(0), None, None, None, None, 1, 480),
        (day(1), "SFO", "Francisco", "San", "CA", 1, 480),
    ]


def test_month_per_airline(spark):
    flights = silver(spark, [
        flight(arrival=-5), flight(n=1, arrival=15, cause=3), flight(n=1, number=2, arrival=14), flight(n=2, delay=None, minutes=None, cancelled=1),
        flight(n=3, airline="BB", delay=None, minutes=None, cancelled=1),
        # Flies at the end of the month into the next one.
        flight(n=-1, airline="CC", tail="N9", start=1430, minutes=30),
    ])
    carriers = spark.createDataFrame([("AA", "Alpha"), ("bb", "Beta")], "IATA_CODE string, AIRLINE string")
    february = dt.date(2025, 2, 1)
    assert rows(fleet.airline_monthly_report(flights, carriers, (day(-1), day(9)))) == [
        (february, "CC", None, 1, 0, 0, 0, 0, None, 0, 0, 0, 0, 0, 1, 1430.0),
        (DAY, "AA", "Alpha", 4, 1, 0, 3, 1, 8.0, 3, 3, 3, 3, 3, 2, 1350.0),
        (DAY, "BB", None, 1, 1, 0, 0, 0, None, 0, 0, 0, 0, 0, 0, None),
        (DAY, "CC", None, 0, 0, 0, 0, 0, None, 0, 0, 0, 0, 0, 1, 1420.0),
    ]


def test_stays_lie_between_flights_under_way(spark):
    flights = silver(spark, [
        flight(start=600, minutes=60, to="JFK"),
        # Ends later than the next one, and at the same minute as two others.
        flight(start=700, minutes=300, to="SFO"), flight(start=710, minutes=10, to="XXX"), flight(start=900, minutes=100, to="BOS"),
        flight(start=950, minutes=50, to=None), flight(start=1010, minutes=50, to="LAX"),
        flight(n=2, start=5, delay=-10, minutes=20), flight(n=1, start=30, minutes=0), flight(tail="UNKNOWN"), flight(n=3, tail="UNKNOWN"), flight(tail="N2"),
    ]).withColumn("ORIGIN_AIRPORT", F.concat(F.lit("O"), F.col("SCHEDULED_DEPARTURE").cast("string")))
    assert rows(fleet.aircraft_ground_stays(flights)) == [
        ("N1", day(0), 1000, day(0), 1010, 10, "BOS", "O1010"),
        ("N1", day(0), 1060, day(1), 1435, 1440 + 375, "LAX", "O5"),
        ("N1", day(0), 660, day(0), 700, 40, "JFK", "O700"),
    ]


def test_late_flights_lead_back_to_the_flight_before_them(spark):
    flights = silver(spark, [
        flight(start=100, number=1, arrival=40), flight(start=200, number=2, cause=30), flight(start=300, number=3, delay=None, cause=99),
        flight(n=1, start=100, number=4, cause=20), flight(n=1, start=200, number=5, cause=0, arrival=None), flight(n=1, start=150, delay=100, number=6, cause=7),
        flight(tail="N2", number=7, cause=5), flight(tail="N2", start=700, number=8), flight(tail="UNKNOWN", cause=5),
    ]).withColumn("ORIGIN_AIRPORT", F.lit("ATL"))
    assert rows(fleet.late_aircraft_chains(flights)) == [
        (day(0), "AA", 2, "N1", 200, 2, 50, day(0), "AA", 1, "ATL", 40),
        (day(0), "AA", 7, "N2", 600, 1, 5, None, None, None, None, None),
        (day(1), "AA", 6, "N1", 150, 1, 7, day(1), "AA", 5, "ATL", None),
    ]
