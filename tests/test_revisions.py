"""Versions, restated figures and correction windows on hand-sized rows."""

import datetime as dt

from apron.operators import revisions
from apron.operators.mastering import upsert_latest

RUN = dt.date(2025, 3, 29)
KEY = "YEAR int, MONTH int, DAY int, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, SCHEDULED_DEPARTURE int"


def at(n):
    return RUN + dt.timedelta(days=n)


def flights(spark, made):
    """Rows from (run in days from RUN, or None for the initial load; flight date; tail; delay)."""
    data = []
    for run, back, tail, delay in made:
        flown, ingested = at(back), dt.datetime.combine(at(-1 if run is None else run), dt.time(6))
        data.append((flown.year, flown.month, flown.day, "AA", 1, tail, 900, delay, ingested, f"f{run}", flown, None if run is None else at(run)))
    return spark.createDataFrame(data, f"{KEY}, DELAY int, INGESTED_AT timestamp, SOURCE string, FLIGHT_DATE date, RUN_DATE date")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equal_rows_continue_a_version_and_returning_values_start_one(spark):
    made = [(None, -2, "N1", 5), (0, -2, "N1", 5), (1, -2, "N1", None), (2, -2, "N1", None), (3, -2, "N1", 5), (1, -2, "N2", None)]
    found = revisions.flight_versions(flights(spark, made)).select("TAIL_NUMBER", "DELAY", "VALID_FROM", "VALID_TO")
    stamp = [dt.datetime.combine(at(n), dt.time(6)) for n in range(-1, 4)]
    assert rows(found) == [("N1", 5, stamp[0], stamp[2]), ("N1", 5, stamp[4], None), ("N1", None, stamp[2], stamp[4]), ("N2", None, stamp[2], None)]


def test_gold_changes_name_what_happened(spark):
    ddl = "FLIGHT_DATE date, AIRLINE string, AVAILABILITY bigint, NIGHT_AVAILABILITY bigint"
    old = spark.createDataFrame([(RUN, "AA", 1, 2), (RUN, "BB", 1, 2), (RUN, "CC", 1, 2)], ddl)
    new = spark.createDataFrame([(RUN, "AA", 1, 2), (RUN, "BB", 1, 3), (RUN, "DD", 7, 8)], ddl)
    assert rows(revisions.gold_changes(old, new)) == [
        (RUN, "BB", "CHANGED", 1, 1, 2, 3), (RUN, "CC", "REMOVED", 1, None, 2, None), (RUN, "DD", "ADDED", None, 7, None, 8),
    ]


def test_corrections_by_age(spark):
    made = [
        (0, -1, "N1", 1), (0, -1, "N2", 1), (0, -1, "N3", 1), (0, -5, "N1", 1),
        # The run two days later is the next one. It changes N1, keeps N2, drops N3 and adds N4; -5 is gone from it.
        (2, -1, "N1", 2), (2, -1, "N2", 1), (2, -1, "N4", 1), (2, 1, "N1", 1),
        # N3 comes back: added against the feed before, although an older one had it.
        (3, -1, "N1", 2), (3, -1, "N3", 1), (3, 1, "N1", 1), (3, -5, "N1", 3),
    ]
    assert rows(revisions.correction_age_profile(flights(spark, made))) == [(2, 1, 0, 0, 0), (3, 2, 1, 1, 1), (4, 1, 0, 1, 2)]


def test_coverage_of_corrections(spark):
    log = spark.createDataFrame([(at(0), "SUCCEEDED"), (at(3), "SUCCEEDED"), (at(5), "FAILED")], "RUN_DATE date, STATUS string")
    dates = spark.createDataFrame([(at(n),) for n in (-9, -8, -7, -6, -5, -4, 2)], "FLIGHT_DATE date")
    found = {r.FLIGHT_DATE: (r.LAST_MERGED_RUN, r.STATE) for r in revisions.correction_coverage(dates, log, at(-1)).collect()}
    assert [found[at(n)] for n in (-9, -8, -7, -6, -5, -4, 2)] == [
        (at(0), "FINAL"), (at(0), "FINAL"), (at(3), "FINAL"), (at(3), "FINAL"), (at(3), "FINAL"), (at(3), "FINAL"), (at(3), "OPEN"),
    ]
    # Three days of corrections that only the failed run held are lost, unless another feed can still come.
    late = log.where("RUN_DATE <> date'2025-03-29' AND STATUS = 'FAILED'")
    found = {r.FLIGHT_DATE: r.STATE for r in revisions.correction_coverage(dates, late, at(-30)).collect()}
    assert [found[at(n)] for n in (-9, -5, -4, 2)] == ["LOST", "LOST", "OPEN", "OPEN"]
    assert {r.STATE for r in revisions.correction_coverage(dates, log.limit(0), at(-30)).collect()} == {"OPEN"}


def test_late_merge_keeps_newer_rows(spark):
    target = flights(spark, [(2, -2, "N1", 2), (None, -2, "N2", 0), (None, -2, "N3", 0)]).drop("RUN_DATE")
    feed = flights(spark, [(0, -2, "N1", 1), (0, -2, "N2", 1), (0, -2, "N4", 1)]).drop("RUN_DATE")
    merged = upsert_latest(target, feed)
    assert rows(merged.select("TAIL_NUMBER", "DELAY")) == [("N1", 2), ("N2", 1), ("N3", 0), ("N4", 1)]
    assert rows(upsert_latest(merged, feed)) == rows(merged)
