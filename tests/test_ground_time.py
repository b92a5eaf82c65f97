"""Ground time on hand-sized cases, and against a minute-by-minute count."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from apron.operators import intervals
from apron.operators.prepare import prepare_flights

SILVER_DDL = (
    "YEAR int, MONTH int, DAY int, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, "
    "SCHEDULED_DEPARTURE int, DEPARTURE_DELAY int, ELAPSED_TIME int, DEPARTURE_TIME int, ARRIVAL_TIME int"
)

# (day of January 2015, airline, tail, scheduled HHMM, delay, elapsed)
CASES = [
    (2, "AA", "T1", 800, 0, 120),
    (2, "BB", "T2", 5, -11, 194),
    (1, "CC", "T3", 5, -11, 194),
    (2, "DD", "T4", 2230, 0, 300),
    (3, "EE", "T5", 500, 0, 60),
    (2, "FF", "T6", 800, 0, 100),
    (2, "GG", "T6", 1200, 0, 200),
    (2, "II", "T7", 800, 0, 100),
    (2, "HH", "T7", 1200, 0, 100),
    (2, "JJ", "T8", 700, 0, 800),
    (2, "JJ", "T8", 800, 0, 800),
    (2, "KK", "T9", 2300, 1400, 200),
    (5, "LL", "UNKNOWN", 900, None, None),
    (2, "MM", "T11", 900, 5, None),
    (4, "NN", "T12", 2200, 0, 120),
    (4, "OO", "T13", 2330, 0, 60),
    (2, "PP", "T14", 2300, 0, 300),
    (2, "PP", "T14", 2310, 0, 300),
    (2, "QQ", "T15", 800, 0, 60),
    (2, "QQ", "T16", 900, 0, 90),
    (3, "RR", "T17", 2400, 0, 60),
]

EXPECTED = {
    (2, "AA", 1320, 480),
    (1, "BB", 1434, 286),
    (2, "BB", 1252, 480),
    (1, "CC", 1252, 480),
    (2, "DD", 1350, 210),
    (3, "DD", 1230, 480),
    (3, "EE", 1380, 480),
    (2, "GG", 1140, 480),
    (2, "HH", 1240, 480),
    (2, "JJ", 0, 480),
    (3, "KK", 1340, 480),
    (4, "NN", 1320, 420),
    (4, "OO", 1410, 420),
    (5, "OO", 1410, 480),
    (2, "PP", 1330, 0),
    (3, "PP", 950, 480),
    (2, "QQ", 2730, 960),
    (3, "RR", 1380, 480),
}


def _silver(spark, cases, year=2015, month=1):
    rows = [
        (year, month, day, airline, n, tail, sched, delay, elapsed, None, None)
        for n, (day, airline, tail, sched, delay, elapsed) in enumerate(cases)
    ]
    return prepare_flights(spark.createDataFrame(rows, SILVER_DDL))


def test_ground_time_hand_cases(spark):
    gold = intervals.ground_time(_silver(spark, CASES))
    got = {(r.FLIGHT_DATE.day, r.AIRLINE, r.AVAILABILITY, r.NIGHT_AVAILABILITY) for r in gold.collect()}
    assert got == EXPECTED


def test_aircraft_days_sum_to_gold(spark):
    silver = _silver(spark, CASES)
    per_aircraft = intervals.aircraft_day_ground_time(silver).groupBy("FLIGHT_DATE", "AIRLINE").sum(
        "AVAILABILITY", "NIGHT_AVAILABILITY"
    )
    got = {(r[0].day, r[1], r[2], r[3]) for r in per_aircraft.collect()}
    assert got == EXPECTED


def test_anomaly_counts_hand_cases(spark):
    row = intervals.ground_time_anomaly_counts(_silver(spark, CASES)).first()
    # T6 and T7 are shared; T7 ties; T8 flies 1500 minutes; T14's two flights overlap at night.
    assert row.MULTI_AIRLINE_DAYS == 2
    assert row.TIED_DAYS == 1
    assert row.OVER_24H_DAYS == 1
    assert row.OVER_NIGHT_DAYS == 1
    # G5 flies at 05:00 on day 3: the night starting on day 2 has no aircraft-day for T5.
    orphans = {(r.FLIGHT_DATE.day, r.TAIL_NUMBER) for r in intervals.orphan_night_minutes(_silver(spark, CASES)).collect()}
    assert (2, "T5") in orphans


def _brute_force(cases, first, last):
    """Minute-by-minute count of the ground-time definition."""
    day_minutes = defaultdict(lambda: defaultdict(int))
    night_minutes = defaultdict(int)
    for day, airline, tail, sched, delay, elapsed in cases:
        if delay is None or elapsed is None:
            continue
        base = dt.date(2015, 1, day)
        start = (sched // 100 * 60 + sched % 100) % 1440 + delay
        for m in range(start, start + elapsed):
            offset = m // 1440
            if -1 <= offset <= 1:
                day_minutes[(base + dt.timedelta(days=offset), tail)][airline] += 1
            night_offset = (m - 1380) // 1440
            if night_offset in (-1, 0) and (m - 1380) % 1440 < 480:
                night_minutes[(base + dt.timedelta(days=night_offset), tail)] += 1
    gold = defaultdict(lambda: [0, 0])
    for (date, tail), per_airline in day_minutes.items():
        total = sum(per_airline.values())
        if total <= 0 or not first <= date <= last:
            continue
        owner = min(per_airline, key=lambda a: (-per_airline[a], a))
        gold[(date, owner)][0] += 1440 - min(total, 1440)
        gold[(date, owner)][1] += 480 - min(night_minutes[(date, tail)], 480)
    return {(d, a, v[0], v[1]) for (d, a), v in gold.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ground_time_equals_minute_count(spark, seed):
    rnd = random.Random(seed)
    cases = []
    for _ in range(120):
        cancelled = rnd.random() < 0.05
        cases.append(
            (
                rnd.randint(1, 6),
                rnd.choice(["AA", "BB", "CC"]),
                rnd.choice(["T1", "T2", "T3", "T4", "UNKNOWN"]),
                rnd.choice([0, 5, 59, 2359, 2400]) if rnd.random() < 0.2 else rnd.randint(0, 23) * 100 + rnd.randint(0, 59),
                None if cancelled else rnd.randint(-60, 1500) if rnd.random() < 0.1 else rnd.randint(-30, 120),
                None if cancelled else rnd.randint(20, 1700) if rnd.random() < 0.1 else rnd.randint(30, 400),
            )
        )
    days = [c[0] for c in cases]
    expected = _brute_force(cases, dt.date(2015, 1, min(days)), dt.date(2015, 1, max(days)))
    gold = intervals.ground_time(_silver(spark, cases))
    got = {(r.FLIGHT_DATE, r.AIRLINE, r.AVAILABILITY, r.NIGHT_AVAILABILITY) for r in gold.collect()}
    assert got == expected


def test_day_pieces_sum_to_clipped_length(spark):
    silver = _silver(spark, CASES)
    pieces = intervals.interval_day_pieces(intervals.flight_intervals(silver))
    totals = {(r[0], r[1]): r[2] for r in pieces.groupBy("AIRLINE", "SCHEDULED_DEPARTURE").sum("MINUTES").collect()}
    for r in intervals.flight_intervals(silver).collect():
        inside = max(0, min(r.END, 2880) - max(r.START, -1440))
        assert totals.get((r.AIRLINE, r.SCHEDULED_DEPARTURE), 0) == inside
    clipped = {r.AIRLINE: r.LOST_MINUTES for r in intervals.clipped_flight_minutes(intervals.flight_intervals(silver)).collect()}
    # KK starts at minute 2780 and ends at 2980: 100 minutes fall past day D + 1.
    assert clipped == {"KK": 100}
